"""Sorted suffixes of many short texts, built column by column in external files.

The Burrows-Wheeler transform of a collection grows by one symbol per text and round, from the texts'
ends to their starts. Alongside it grow the lengths of the prefixes that neighbouring suffixes share.
Each round reads the files of the last one in order and writes new ones in order, a part at a time,
so memory holds a few numbers per text and not the sorted suffixes.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np

#: Stands before the first symbol of a text; UTF-8 never holds this byte.
START = 0xFF
PART = 1 << 22


def _least(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of `values[low:high]` for each pair; no stretch is empty."""
    if not len(low):
        return np.empty(0, values.dtype)
    padded = np.append(values, values.dtype.type(np.iinfo(values.dtype).max))
    # From the last pair to the first, so that reduceat skips what lies between two stretches.
    order = np.argsort(low, kind="stable")[::-1]
    found = np.empty(len(low), values.dtype)
    found[order] = np.minimum.reduceat(padded, np.stack([low[order], high[order]], axis=1).reshape(-1))[::2]
    return found


class SuffixFiles:
    """The transform, shared prefixes and window numbers of a collection, each in a file of one folder."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, window: int, folder: str) -> None:
        self.data, self.starts, self.ends = data, bounds[:-1], bounds[1:]
        self.window, self.folder, self.texts = window, folder, len(bounds) - 1
        self.kinds = {"symbols": np.uint8, "shared": np.uint8 if window < 255 else np.uint16, "windows": np.int32}
        sizes = np.diff(bounds)
        self.first_window = np.cumsum(np.maximum(0, sizes - window + 1)) - np.maximum(0, sizes - window + 1)
        self.turn = dict.fromkeys(self.kinds, 0)
        self.rows = self.texts
        first = np.where(sizes > 0, data[np.maximum(self.ends - 1, 0)], START).astype(np.uint8)
        first.tofile(self._file("symbols"))
        np.zeros(self.texts, self.kinds["shared"]).tofile(self._file("shared"))
        self.counts = np.bincount(first, minlength=256)
        active = np.flatnonzero(sizes > 0)
        at, length = active.copy(), 0
        while len(active):
            length += 1
            if length == window:
                np.full(self.rows, -1, np.int32).tofile(self._file("windows"))
            active, at = self._round(active, at, length)

    def _file(self, name: str, coming: bool = False) -> str:
        """The current file of a kind, or the one that the next round writes: two take turns, and only grow."""
        return os.path.join(self.folder, f"{name}-{(self.turn[name] + coming) % 2}")

    def _round(self, active: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Put one more suffix of each active text, `length` symbols long, into its place.

        `at` has the rows of their last suffixes, ascending. Returns the texts that have symbols left
        and the rows of their new suffixes.
        """
        before = self.texts + np.cumsum(np.append(0, self.counts[:START]))[:256]
        active, place, shared, next_place, next_shared = self._places(active, at, before)
        order = np.argsort(place)
        active, place, shared = active[order], place[order], shared[order]
        begin = self.ends[active] - length
        more = begin > self.starts[active]
        symbols = np.where(more, self.data[np.maximum(begin - 1, 0)], START).astype(np.uint8)
        self._merge("symbols", place, symbols)
        self._merge("shared", place, shared, next_place, next_shared)
        if length >= self.window:
            self._merge("windows", place, (self.first_window[active] + begin - self.starts[active]).astype(np.int32))
        self.rows += len(place)
        self.counts += np.bincount(symbols, minlength=256)
        return active[more], place[more]

    def _places(self, active: np.ndarray, at: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """Where the next suffixes go, what they share with the rows before them, and the same for the rows after."""
        seen, since = np.zeros(256, np.int64), np.full(256, np.iinfo(self.kinds["shared"]).max, self.kinds["shared"])
        waiting = np.full(256, -1)  # the new row of a symbol's last occurrence, if that is new
        out: list[tuple[np.ndarray, ...]] = []
        after: list[tuple[np.ndarray, np.ndarray]] = []
        done = 0
        with open(self._file("symbols"), "rb") as symbols, open(self._file("shared"), "rb") as prefixes:
            for start in range(0, self.rows, PART):
                part = np.fromfile(symbols, np.uint8, PART)
                known = np.fromfile(prefixes, self.kinds["shared"], PART)
                order = np.argsort(part, kind="stable")
                counts = np.bincount(part, minlength=256)
                first = np.cumsum(counts) - counts
                until = int(np.searchsorted(at, start + len(part)))
                here, own = at[done:until] - start, active[done:until]
                done = until
                chosen = np.zeros(len(part), bool)
                chosen[here] = True
                rank = np.flatnonzero(chosen[order])
                own = own[np.argsort(part[here], kind="stable")]
                rows = order[rank]
                codes = part[rows]
                place = before[codes] + seen[codes] + rank - first[codes]
                opening = rank == first[codes]
                low = np.where(opening, 0, order[np.maximum(rank - 1, 0)] + 1)
                shared = _least(known, low, rows + 1)
                shared = np.where(opening, np.minimum(shared, since[codes]), shared)
                shared = np.minimum(shared, self.window - 1) + 1
                shared = np.where(opening & (seen[codes] == 0), 0, shared)
                out.append((own, place, shared))
                # The rows after new ones: in this part, or the symbol's first row in a later part.
                followed = rank + 1 < first[codes] + counts[codes]
                follower = order[np.minimum(rank + 1, len(part) - 1)]
                value = _least(known, rows[followed] + 1, follower[followed] + 1)
                after.append((place[followed] + 1, np.minimum(value, self.window - 1) + 1))
                late = np.flatnonzero((waiting >= 0) & (counts > 0))
                if len(late):
                    value = np.minimum(since[late], _least(known, np.zeros(len(late), np.int64), order[first[late]] + 1))
                    after.append((waiting[late] + 1, np.minimum(value, self.window - 1) + 1))
                    waiting[late] = -1
                waiting[codes[~followed]] = place[~followed]
                if start + len(part) < self.rows:
                    last = np.flatnonzero(counts)
                    since = np.minimum(since, known.min())
                    tail = order[first[last] + counts[last] - 1] + 1
                    rest = tail < len(part)
                    since[last] = np.iinfo(self.kinds["shared"]).max
                    since[last[rest]] = _least(known, tail[rest], np.full(rest.sum(), len(part)))
                seen += counts
        return (*map(np.concatenate, zip(*out)), *map(np.concatenate, zip(*after)))

    def _merge(self, name: str, place: np.ndarray, values: np.ndarray, changed: np.ndarray | None = None,
               changes: np.ndarray | None = None) -> None:
        """Write a file anew with `values` inserted so that they stand at `place`, then set `changes`."""
        kind, done = self.kinds[name], 0
        if changed is not None:
            order = np.argsort(changed)
            changed, changes = changed[order], changes[order]
        target = self._file(name, coming=True)
        with open(self._file(name), "rb") as old, open(target, "r+b" if os.path.exists(target) else "wb") as new:
            for start in range(0, self.rows + len(place), PART):
                size = min(PART, self.rows + len(place) - start)
                until = int(np.searchsorted(place, start + size))
                kept, part = np.ones(size, bool), np.empty(size, kind)
                kept[place[done:until] - start] = False
                part[kept] = np.fromfile(old, kind, size - (until - done))
                part[place[done:until] - start] = values[done:until]
                done = until
                if changed is not None:
                    low, high = np.searchsorted(changed, [start, start + size])
                    part[changed[low:high] - start] = changes[low:high]
                part.tofile(new)
        self.turn[name] += 1

    def equal_windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window numbers, group numbers) in sorted order: equal windows have the same group."""
        group = 0
        if not os.path.exists(self._file("windows")):
            return
        with open(self._file("windows"), "rb") as windows, open(self._file("shared"), "rb") as prefixes:
            for _ in range(0, self.rows, PART):
                numbers = np.fromfile(windows, np.int32, PART)
                groups = group + np.cumsum(np.fromfile(prefixes, self.kinds["shared"], PART) < self.window)
                group = int(groups[-1])
                yield numbers[numbers >= 0], groups[numbers >= 0]


def group_equal_windows(data: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """A group number for every window of `window` bytes of a collection, text after text; equal windows share it."""
    with tempfile.TemporaryDirectory(prefix="suffixes-") as folder:
        files = SuffixFiles(data, bounds, window, folder)
        found = np.zeros(int(np.maximum(0, np.diff(bounds) - window + 1).sum()), np.int64)
        for numbers, groups in files.equal_windows():
            found[numbers] = groups
    return found

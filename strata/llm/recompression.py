"""Locally consistent parsing of word sequences by recompression.

Rounds rewrite a sequence of names into a shorter one. The first round joins runs of one name; each
later round splits the names into a left and a right half by a hash and joins every pair of a left
name and the right name after it. A new name is a hash of what it joins, so all tasks of a Spark job
give the same name to the same words without exchanging dictionaries, and equal stretches of words
get equal names inside, whatever surrounds them.

How far a name depends on the words around it is tracked exactly. That tells, for every window of
words, which names the window alone determines. Two equal windows hold the same such names at the
same places, which is how repeats find each other.
"""

from __future__ import annotations

import numpy as np

from strata.llm.text_arrays import mix, stretch_hashes

ROUNDS = 6


def _rounds(words: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every round's names with the word each starts at and the words it depends on: from `low` to before `high`."""
    n = len(words)
    at = np.arange(n, dtype=np.int32)
    found = [(words, at, at, at + np.int32(1))]
    for step in range(ROUNDS):
        names, at, low, high = found[-1]
        if step == 0:
            first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
            length = np.diff(np.append(first, n))
            names = np.where(length > 1, mix(names[first] + length.astype(np.uint64)), names[first])
            found.append((names, at[first], (first - 1).astype(np.int32), (first + length + 1).astype(np.int32)))
        else:
            left = (mix(names + np.uint64(step)) >> np.uint64(63)).astype(bool)
            pair = np.append(left[:-1] & ~left[1:], False)
            after = np.append(names[1:], np.uint64(0))
            joined = np.where(pair, mix(names * np.uint64(0x9E3779B97F4A7C15) + after), names)
            # A left name needs to see what follows, a right name what comes before.
            low = np.where(left, low, np.append(np.int32(-1), low[:-1]))
            high = np.where(left, np.append(high[1:], np.int32(n + 1)), high)
            kept = np.append(True, ~pair[:-1])
            found.append((joined[kept], at[kept], low[kept], high[kept]))
    return found


def landmark_of_windows(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of `window` words, a landmark that the window determines, and where it starts.

    Takes one 64-bit name per word. Of the names that depend on nothing outside the window, those of
    the latest round are taken, and of these the one with the smallest hash, so that neighbouring
    windows mostly share it. The landmark is a hash of all words that the name depends on. Returns two
    arrays with an entry for each place where a window can start.
    """
    n = len(words)
    places = max(0, n - window + 1)
    landmark, start = np.empty(places, np.uint64), np.empty(places, np.int32)
    todo = np.arange(places)
    for step, (names, at, low, high) in reversed(list(enumerate(_rounds(words) if places else []))):
        if not len(todo):
            break
        # The names a window determines stand next to each other: from `first` to before `last`.
        first = np.cumsum(np.bincount(low + 1, minlength=n + 2))[todo]
        last = np.cumsum(np.bincount(high, minlength=n + 2))[todo + window]
        some = last > first
        chosen, first, last = todo[some], first[some], last[some]
        rank = mix(names + np.uint64(step)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(names), dtype=np.uint64)
        best = np.empty(len(chosen), np.uint64)
        span = np.frexp(last - first)[1] - 1
        for power in range(int(span.max(initial=-1)) + 1):  # smallest ranks of 1, 2, 4, ... names in a row
            at_power = np.flatnonzero(span == power)
            best[at_power] = np.minimum(rank[first[at_power]], rank[last[at_power] - (1 << power)])
            rank = np.minimum(rank[:-(1 << power)], rank[1 << power:])
        owner = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
        landmark[chosen] = stretch_hashes(words, low[owner], high[owner])
        start[chosen] = at[owner]
        todo = todo[~some]
    return landmark, start

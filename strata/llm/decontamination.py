"""Documents that hold benchmark items, found within an edit budget.

An item with a budget of k edits is split into k + 1 pieces. A copy with at most k edits leaves one
piece untouched, so exact hits of pieces lead to every copy. Each hit is then verified: Myers's
bit-parallel algorithm finds the smallest edit distance between the item and any stretch of the
text around the hit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_CHARS = 2_000_000


def plain(text: str) -> str:
    """Without regard to case, with single spaces between words."""
    return " ".join(text.casefold().split())


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """The item cut into `budget + 1` pieces of nearly equal length, each with its place."""
    cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> int:
    """The smallest edit distance between `item` and any stretch of `text`.

    One step per character of the text: two integers with a bit per character of the item hold
    where the current column of the distance table rises and where it falls.
    """
    every, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = defaultdict(int)
    for k, char in enumerate(item):
        places[char] |= 1 << k
    rises, falls = every, 0
    distance = best = len(item)
    for char in text:
        equal = places.get(char, 0)
        level = equal | falls
        equal |= ((equal & rises) + rises) ^ rises
        more, less = (falls | ~(equal | rises)) & every, rises & equal
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
            best = min(best, distance)
        more, less = more << 1, less << 1
        rises, falls = (less | ~(level | more)) & every, more & level & every
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no letter or digit touches this stretch of the text."""
    return not (text[max(0, start - 1):start].isalnum() or text[end:end + 1].isalnum())


class ItemFinder:
    """Finds the items of one block, given as plain texts, in other plain texts."""

    def __init__(self, items: tuple[str, ...], edits: float) -> None:
        self.items = items
        self.budgets = [int(edits * len(item)) for item in items]
        owners: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for which, (item, budget) in enumerate(zip(items, self.budgets)):
            for place, piece in pieces(item, budget):
                owners[piece].append((which, place))
        self.pieces = ahocorasick.Automaton()
        for piece, where in owners.items():
            self.pieces.add_word(piece, (len(piece), where))
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """The number and edit distance of every item that the text holds within its budget."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, owners) in self.pieces.iter(text):
            for which, place in owners:
                starts[which].add(end + 1 - length - place)
        for which, found in starts.items():
            item, budget = self.items[which], self.budgets[which]
            if not budget:  # without room for edits, an item is a few words that have to stand by themselves
                if any(stands_alone(text, s, s + len(item)) for s in found):
                    yield which, 0
                continue
            best, low, high = budget + 1, 0, -1
            for start in [*sorted(found), None]:  # stretches around hits that overlap are verified together
                if start is not None and start - budget <= high:
                    high = start + len(item) + budget
                    continue
                if high > 0 and best:
                    best = min(best, best_match(item, text[low:high]))
                if start is not None:
                    low, high = max(0, start - budget), start + len(item) + budget
            if best <= budget:
                yield which, best


@lru_cache(maxsize=1)
def item_finder(items: tuple[str, ...], edits: float) -> ItemFinder:
    """The finder of a block, kept by each Python worker between tasks."""
    return ItemFinder(items, edits)


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items in blocks of at most about `BLOCK_CHARS` characters."""
    rows = benchmark.select(F.col(id_col).alias("item_id"), F.col(text_col).alias("text")).where("text is not null")
    block, held = [], 0
    for row in rows.distinct().toLocalIterator():
        item = plain(row["text"])
        if not item:
            continue
        if block and held + len(item) > BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append((row["item_id"], item))
        held += len(item)
    yield block


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, edits: float = 0.05,
                         id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text") -> DataFrame:
    """Which documents hold which benchmark items: doc_id, item_id, edits, item_chars, text_chars.

    Texts are compared without regard to case, with single spaces. An item may differ by `edits` edits per
    character, rounded down; one too short for any has to stand between words. Short items may be
    common phrases rather than evidence: the lengths of item and text let the caller decide. There is one
    row per document and item, with the best copy's edits; repeated document rows repeat it. Documents
    never move: every block of the benchmark, whatever its size in all, is sent to them in turn.
    Null and empty texts hold nothing, null and empty items are held by nothing. An empty benchmark
    gives no rows. Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("text is not null")
    schema = T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType),
                           T.StructField("item_id", benchmark.schema[item_id_col].dataType),
                           T.StructField("edits", T.IntegerType()), T.StructField("item_chars", T.IntegerType()),
                           T.StructField("text_chars", T.IntegerType())])
    kind = pa.from_numpy_dtype("int32")

    def search(block: list[tuple[object, str]]) -> DataFrame:
        ids, items = [one[0] for one in block], tuple(one[1] for one in block)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = item_finder(items, edits)
            for batch in batches:
                found = [(row, which, distance, len(text)) for row, text in enumerate(plain(t.as_py()) for t in batch["text"])
                         for which, distance in (finder.find(text) if items else ())]
                at, which, distances, sizes = zip(*found) if found else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(at, pa.int64())), pa.array([ids[k] for k in which], item_kind),
                     pa.array(distances, kind), pa.array([len(items[k]) for k in which], kind), pa.array(sizes, kind)], schema.names)

        item_kind = to_arrow_type(schema["item_id"].dataType)
        return rows.mapInArrow(find, schema)

    return reduce(DataFrame.unionByName, map(search, item_blocks(benchmark, item_id_col, item_text_col)))

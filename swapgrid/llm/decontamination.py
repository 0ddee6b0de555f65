"""Finding benchmark items in documents, small edits included.

An item that occurs with at most k edits, cut into k + 1 pieces, has at least
one piece that occurs unchanged.  One automaton looks for all pieces of all
items in a single pass over each text; around every hit, Myers' bit-parallel
algorithm measures the edit distance of the whole item.  Items too short to
bear an edit have to occur unchanged, as words of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.06
#: Items shorter than this are found only if no character differs.
LEAST_EDITED_CHARS = 40
#: Scripts from here on are written without blanks between words.
FIRST_UNSPACED = "\u2e80"
#: Characters of items sent to every task at a time; more items take more passes.
BLOCK_CHARS = 4_000_000

Items = tuple[tuple[int | None, str], ...]


def normalised(text: str | None) -> str:
    """Lower case, with each run of white space as one blank."""
    return " ".join((text or "").lower().split())


def edits_allowed(item: str) -> int:
    return int(len(item) * EDIT_SHARE) if len(item) >= LEAST_EDITED_CHARS else 0


def cuts_a_word(text: str, at: int) -> bool:
    """Whether the position `at` lies within a word."""
    return 0 < at < len(text) and all(char.isalnum() and char < FIRST_UNSPACED for char in text[at - 1 : at + 1])


def nearest_end(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of `item` to any part of `text`, and where that part ends."""
    occurs: dict[str, int] = {}
    for position, char in enumerate(item):
        occurs[char] = occurs.get(char, 0) | 1 << position
    every, last = (1 << len(item)) - 1, 1 << len(item) - 1
    rises, falls, distance = every, 0, len(item)
    best, best_end = distance, 0
    for end, char in enumerate(text, 1):
        equal = occurs.get(char, 0)
        diagonal = equal | falls
        level = ((equal & rises) + rises ^ rises) | equal
        up, down = falls | every & ~(level | rises), rises & level
        distance += bool(up & last) - bool(down & last)
        up, down = up << 1 & every, down << 1 & every
        rises, falls = down | every & ~(diagonal | up), up & diagonal
        if distance < best:
            best, best_end = distance, end
    return best, best_end


class ItemFinder:
    """Looks for benchmark items in one text at a time."""

    def __init__(self, items: Items):
        self._items = [(item_id, item) for item_id, text in items if (item := normalised(text))]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for index, (_, item) in enumerate(self._items):
            cuts = np.linspace(0, len(item), edits_allowed(item) + 2).astype(int).tolist()
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(item[start:end], []).append((index, start))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, (len(piece), places))
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int, int]]:
        """(item_id, edit distance, end in the normalised text) of the nearest occurrence of each item found."""
        if not self._items:
            return []
        text = normalised(text)
        found: dict[int, tuple[int, int]] = {}
        checked: set[tuple[int, int]] = set()
        for end, (length, places) in self._pieces.iter(text):
            for index, offset in places:
                item = self._items[index][1]
                budget = edits_allowed(item)
                if not budget:
                    if index not in found and not cuts_a_word(text, end + 1 - length) and not cuts_a_word(text, end + 1):
                        found[index] = 0, end + 1
                    continue
                # one window serves all hits that place the item's start in the same stretch
                stretch = (end + 1 - length - offset) // (budget + 1)
                if (index, stretch) in checked:
                    continue
                checked.add((index, stretch))
                start = stretch * (budget + 1)
                begin = max(0, start - budget)
                distance, at = nearest_end(item, text[begin : max(0, start + len(item) + 2 * budget)])
                if distance <= budget and distance < found.get(index, (budget + 1,))[0]:
                    found[index] = distance, begin + at
        return [(self._items[index][0], *match) for index, match in sorted(found.items())]


@lru_cache(maxsize=2)
def item_finder(items: Items) -> ItemFinder:
    return ItemFinder(items)


def _matches(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    finder = item_finder(items)
    for batch in batches:
        rows = [(i, *match) for i, text in enumerate(batch.column(1)) for match in finder.find(text.as_py())]
        row, *others = zip(*rows) if rows else [()] * 4
        columns = [pa.array(values, pa.int64()) for values in (row, *others)]
        yield pa.record_batch([batch.column(0).take(columns[0]), *columns[1:]], names=["doc_id", "item_id", "edits", "end"])


def _without_items(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    finder = item_finder(items)
    for batch in batches:
        yield batch.filter(pa.array([not finder.find(text.as_py()) for text in batch.column("text")], pa.bool_()))


def item_blocks(benchmark: DataFrame) -> list[Items]:
    """The benchmark's items in blocks of about `BLOCK_CHARS` characters."""
    benchmark = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("text is not null").distinct()
    blocks = 1 + int((benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    ordered = lambda rows: tuple(sorted(map(tuple, rows), key=lambda item: (item[0] is None, item[0] or 0, item[1])))
    return [ordered(benchmark.where(in_block == block).collect()) for block in range(blocks)]


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents.

    `documents` has doc_id and text, `benchmark` item_id and text; other columns
    are ignored.  Returns a row for each document and item in it: doc_id,
    item_id, edits (edit distance of the nearest occurrence) and end (where
    that ends in the lower-cased text with single blanks).  Items without an
    item_id are looked for too.  Items under `LEAST_EDITED_CHARS` characters are
    found where they stand unchanged and cut no word.  Null and empty texts match
    nothing.
    """
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id bigint, edits bigint, end bigint"
    first, *rest = [
        documents.select("doc_id", "text").mapInArrow(partial(_matches, items=items), schema) for items in item_blocks(benchmark)
    ]
    for matches in rest:
        first = first.unionByName(matches)
    return first


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns kept, that hold no benchmark item; see `benchmark_matches`."""
    for items in item_blocks(benchmark):
        documents = documents.mapInArrow(partial(_without_items, items=items), documents.schema)
    return documents

"""Packing documents into training sequences by best-fit decreasing.

Overlong documents are first cut into full windows.  What is left is packed by
best-fit decreasing over the whole corpus: the longest piece first, each into
the open sequence with the least room that still holds it.

Pieces of equal length are interchangeable, so the packing is planned on the
histogram of piece lengths, which has at most one row per possible length
whatever the size of the corpus.  Executors then place each piece from its rank
among the pieces of its length.  No task sees more than its own pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.llm.tokens import word_encoder

#: Characters encoded at a time by a worker; a longer document is taken alone.
ENCODE_CHARS = 2_000_000

_PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "part_rank"]


def _longs(columns: list[str]) -> str:
    return ", ".join(f"{column} bigint" for column in columns)


class CapacityTree:
    """Segment tree over remaining capacities: which has an open sequence?"""

    def __init__(self, largest: int):
        self._leaves = 1 << largest.bit_length()
        self._open = [False] * (2 * self._leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = self._leaves + capacity
        self._open[node] = is_open
        while node > 1:
            node //= 2
            self._open[node] = self._open[2 * node] or self._open[2 * node + 1]

    def tightest(self, needed: int) -> int | None:
        """Smallest capacity of at least `needed` that is marked open."""
        node = self._leaves + needed
        if self._open[node]:
            return needed
        while node > 1:
            if node % 2 == 0 and self._open[node + 1]:
                node += 1
                break
            node //= 2
        else:
            return None
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        return node - self._leaves


def plan_sequences(histogram: dict[int, int], window: int) -> np.ndarray:
    """Best-fit decreasing over `{length: pieces}`.

    Returns rows (length, first_rank, first_sequence, pieces_per_sequence,
    offset): the pieces of that length from that rank on go, so many to a
    sequence, to consecutive sequences from first_sequence, at that offset.
    Sequences of the same capacity are kept as runs, so the work depends on the
    number of different lengths and not on the number of pieces.
    """
    tree = CapacityTree(window)
    runs: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0

    def put_back(capacity: int, first: int, count: int) -> None:
        if capacity and count:
            runs.setdefault(capacity, []).append((first, count))
            tree.mark(capacity, True)

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                opened = -(-left // (window // length))
                put_back(window, sequences, opened)
                sequences += opened
                capacity = window
            first, count = runs[capacity].pop()
            if not runs[capacity]:
                tree.mark(capacity, False)
            each = min(capacity // length, left)
            used = min(count, left // each)
            plan.append((length, rank, first, each, window - capacity))
            rank, left = rank + used * each, left - used * each
            put_back(capacity - each * length, first, used)
            put_back(capacity, first + used, count - used)
    return np.array(plan, dtype=np.int64).reshape(-1, 5)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_json: str, window: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """Encode whole texts and cut them to pieces, numbered by length within the task."""
    encoder, end = word_encoder(tokenizer_json), np.array([end_id], dtype="<u4").tobytes()
    part, seen = TaskContext.get().partitionId(), np.zeros(window + 1, dtype=np.int64)
    for batch in batches:
        doc_ids, texts = batch.columns
        block = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy()) // ENCODE_CHARS
        for b in np.unique(block):
            rows = np.flatnonzero(block == b)
            pieces = []
            for row, ids in zip(rows, encoder.encode([t or "" for t in texts.take(pa.array(rows)).to_pylist()])):
                ids += end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    length = len(piece) // 4
                    pieces.append((row, start, length, zlib.crc32(piece), total, part, seen[length]))
                    seen[length] += 1
            row, *others = np.array(pieces, dtype=np.int64).T
            yield pa.record_batch([doc_ids.take(pa.array(row)), *map(pa.array, others)], names=_PIECE_COLUMNS)


def _place(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look each piece's sequence and offset up in the plan by (length, rank)."""
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    lengths, starts = np.unique(plan[:, 0], return_index=True)
    rows_of = {n: slice(a, b) for n, a, b in zip(lengths, starts, [*starts[1:], len(plan)])}
    for batch in batches:
        length, rank = (batch.column(name).to_numpy() for name in ("length", "rank"))
        row = np.zeros(len(length), dtype=np.int64)
        for n in np.unique(length):
            of, rows = length == n, rows_of[n]
            row[of] = rows.start + np.searchsorted(plan[rows, 1], rank[of], side="right") - 1
        _, first_rank, first_sequence, each, offset = plan[row].T
        sequence, within = np.divmod(rank - first_rank, each)
        placed = [pa.array(first_sequence + sequence), pa.array(offset + within * length)]
        yield pa.record_batch([*batch.columns[:-1], *placed], names=[*batch.schema.names[:-1], "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer_json: str, window: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack every document into sequences of at most `window` tokens.

    `documents` has doc_id and text; other columns are ignored.  `tokenizer_json`
    is the content of a tokenizer file.  A document's ids are those of its text
    followed by `end_id`, so an empty or null text takes one token.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (over its ids as little-endian unsigned 32-bit numbers),
    doc_tokens, sequence_id and offset.  Sequences are filled without gaps from
    offset 0.  Repeated rows are packed as often as they occur; an empty table
    gives no rows.  Needs a checkpoint folder shared by the cluster.
    """
    pieces = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .mapInArrow(partial(_cut, tokenizer_json=tokenizer_json, window=window, end_id=end_id), _longs(_PIECE_COLUMNS))
        .checkpoint()
    )
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("pieces"))
    histogram = {r["length"]: r["pieces"] for r in by_part.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    earlier_parts = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = by_part.select("length", "part", F.coalesce(F.sum("pieces").over(earlier_parts), F.lit(0)).alias("first_rank"))
    columns = _PIECE_COLUMNS[:5]
    return (
        pieces.join(first_ranks, ["length", "part"])
        .select(*columns, (F.col("first_rank") + F.col("part_rank")).alias("rank"))
        .mapInArrow(partial(_place, plan=plan_sequences(histogram, window)), _longs([*columns, "sequence_id", "offset"]))
    )

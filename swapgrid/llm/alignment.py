"""How the tokens of two tokenizers line up, and which of them meet across a corpus.

Two tokens of a document are linked where their bytes overlap.  A pair of ids
counts the documents that hold it linked, so each document needs the totals of
pairs that any other document may hold.

Tasks keep the (pair, document) records of many documents at a time as a run:
sorted by pair, cut into buckets by the first tokenizer's id and compressed.  A
heap merges up to `FAN_IN` runs of a bucket at once until one is left, which
holds every pair's total.  It is ordered by the first tokenizer's id, so the
highest total of an id is found in passing, and each run takes from it what its
documents need.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from swapgrid.llm.batches import text_blocks
from swapgrid.llm.byte_pairs import TextEncoder, text_encoder

#: Links that a task gathers before it closes a run (8 bytes each).
RUN_LINKS = 6_000_000
#: Buckets of each run; a power of two.
BUCKETS = 64
#: Runs merged at a time.
FAN_IN = 64
#: Totals up to this size go to every executor; larger ones are sent to slices of the runs.
BROADCAST_BYTES = 64_000_000

# A record in one number: 20 bits for each tokenizer's id, 24 for the document's place in its run.
_ID_BITS, _PLACE_BITS = 20, 24

#: What the first pass returns: rows of documents, and rows of buckets with the columns after `groups_sha256`.
_ALIGNED = {
    "run": pa.int64(), "place": pa.int64(), "doc_id": None, "n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(),
    "n_links": pa.int64(), "groups_sha256": pa.string(), "bucket": pa.int32(), "pairs": pa.binary(), "records": pa.binary(),
}
_ALIGNED_DDL = (
    "run bigint, place bigint, doc_id {doc_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups_sha256 string, bucket int, pairs binary, records binary"
)


def _packed(keys: np.ndarray, counts: np.ndarray, key_bits: int) -> bytes:
    """Keys, as steps from one to the next, and their counts as one compressed value, byte by byte of equal weight."""
    steps = np.diff(keys, prepend=0) & ((1 << key_bits) - 1)
    return zstandard.compress(np.stack([steps, counts]).astype("<i8").view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(), 1)


def _unpacked(data: bytes, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    weights = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(2, 8, -1)
    steps, counts = np.ascontiguousarray(weights.transpose(0, 2, 1)).view("<i8")[:, :, 0]
    return np.cumsum(steps) & ((1 << key_bits) - 1), counts


class TokenPairing:
    """Aligns texts as encoded by a byte-level BPE (A) and a sentence-piece model (B)."""

    def __init__(self, encoder: TextEncoder, model: bytes):
        self._encoder, self._pieces = encoder, SentencePieceProcessor(model_proto=model)
        tokens_a = encoder.vocabulary.token_bytes
        in_a = [tokens_a.get(token, b"") for token in range(max(tokens_a) + 1)]
        in_b = [self._piece_bytes(token) for token in range(self._pieces.vocab_size())]
        if max(len(in_a), len(in_b)) > 1 << _ID_BITS:
            raise ValueError(f"ids have to be below {1 << _ID_BITS}")
        self._bytes = pa.array(in_a, pa.binary()), pa.array(in_b, pa.binary())
        self._lengths = tuple(np.array(list(map(len, table)), np.int64) for table in (in_a, in_b))
        self._written_ids = max(len(in_a), len(in_b))
        self._written = pa.array([f"{token}{mark}".encode() for mark in ",|;" for token in range(self._written_ids)], pa.binary())

    def _piece_bytes(self, token: int) -> bytes:
        if self._pieces.is_byte(token):
            return bytes([int(self._pieces.id_to_piece(token)[3:5], 16)])
        if self._pieces.is_control(token) or self._pieces.is_unknown(token):
            return b""
        return self._pieces.id_to_piece(token).replace("▁", " ").encode()

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by A and by B; none where the joined tokens differ from the text."""
        spaced = [f" {text}" for text in texts]
        both = (
            [np.frombuffer(ids, "<u4") for ids in self._encoder.encode(spaced)],
            [np.array(ids, "<u4") for ids in self._pieces.encode(texts, num_threads=1)],
        )
        whole = np.array([bool(text) for text in texts])
        for side, table in zip(both, self._bytes):
            _, ends, data = table.take(pa.array(np.concatenate(side))).buffers()
            data, ends = data.to_pybytes(), np.frombuffer(ends, "<i4")
            cuts = ends[np.cumsum([0, *map(len, side)])]
            for i, text in enumerate(spaced):
                whole[i] &= data[cuts[i] : cuts[i + 1]] == text.encode()
        none = np.array([], "<u4")
        return tuple([ids if kept else none for ids, kept in zip(side, whole)] for side in both)

    def align(self, texts: list[str]) -> tuple[list[tuple], np.ndarray]:
        """(n_a, n_b, n_groups, n_links, groups_sha256) of each text, and all links as (a, b, text) in one number."""
        by_text = self._tokens(texts)
        ids_a, ids_b = (np.concatenate(side).astype(np.int64) for side in by_text)
        if not ids_a.size:
            return [(0, 0, 0, 0, "")] * len(texts), np.array([], np.int64)
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (ids_a, ids_b)))
        text_a, text_b = (np.repeat(np.arange(len(texts)), list(map(len, side))) for side in by_text)
        group_ends = ends_a[np.isin(ends_a, ends_b, assume_unique=True, kind="table")]
        group_a, group_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        closes_a, closes_b = ends_a == group_ends[group_a], ends_b == group_ends[group_b]
        # every stretch between two token ends of either side is the overlap of one link
        link_ends = np.sort(np.concatenate([ends_a, ends_b[~closes_b]]), kind="stable")
        from_a, from_b = np.searchsorted(ends_a, link_ends), np.searchsorted(ends_b, link_ends)
        links = (ids_a[from_a] << _ID_BITS | ids_b[from_b]) << _PLACE_BITS | text_a[from_a]

        # the tokens of each group in writing: those of A, a bar, those of B, a semicolon
        written = np.empty(len(ids_a) + len(ids_b), np.int64)
        written[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = ids_a + self._written_ids * closes_a
        written[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = ids_b + 2 * self._written_ids * closes_b
        _, offsets, data = self._written.take(pa.array(written)).buffers()
        data, offsets = memoryview(data), np.frombuffer(offsets, "<i4")

        count = lambda of_text: np.bincount(of_text, minlength=len(texts))
        n_a, n_b, n_links = count(text_a), count(text_b), count(text_a[from_a])
        cuts = offsets[np.cumsum([0, *(n_a + n_b)])]
        digests = [hashlib.sha256(data[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:])]
        n_groups = count(text_a[np.searchsorted(ends_a, group_ends)])
        return list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), digests)), links


@lru_cache(maxsize=1)
def _pairing(rank_lines: bytes, model: bytes) -> TokenPairing:
    return TokenPairing(text_encoder(rank_lines), model)


def _run_buckets(links: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
    """(bucket, pairs with their documents, records) of a run's links.

    Pairs are in order, each with the number of its documents; their records
    follow in the same order: place of the document, and links there.
    """
    records, links_each = np.unique(links, return_counts=True)
    pairs, places = records >> _PLACE_BITS, records & ((1 << _PLACE_BITS) - 1)
    buckets = (pairs >> _ID_BITS) % BUCKETS
    order = np.argsort(buckets.astype(np.uint8), kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(BUCKETS + 1))
    for bucket, (start, end) in enumerate(zip(cuts, cuts[1:])):
        if end > start:
            rows = order[start:end]
            distinct, documents = np.unique(pairs[rows], return_counts=True)
            yield bucket, _packed(distinct, documents, 2 * _ID_BITS), _packed(places[rows], links_each[rows], _PLACE_BITS)


def _align(
    batches: Iterator[pa.RecordBatch], rank_lines: bytes, model: bytes, run_links: int
) -> Iterator[pa.RecordBatch]:
    """A row for every document, and for every bucket of every run."""
    pairing, run = _pairing(rank_lines, model), TaskContext.get().partitionId() << 32
    gathered, documents, doc_type = [], 0, None

    def rows(count: int, **columns) -> pa.RecordBatch:
        arrays = [pa.array(columns.get(name, [None] * count), kind or doc_type) for name, kind in _ALIGNED.items()]
        return pa.record_batch(arrays, names=list(_ALIGNED))

    def closed_run() -> pa.RecordBatch:
        buckets, pairs, records = list(zip(*_run_buckets(np.concatenate(gathered)))) or [(), (), ()]
        return rows(len(buckets), run=[run] * len(buckets), bucket=buckets, pairs=pairs, records=records)

    for block in text_blocks(batches, "text"):
        doc_ids, texts = block.columns
        doc_type = doc_ids.type
        aligned, links = pairing.align([text or "" for text in texts.to_pylist()])
        columns = dict(zip(("n_a", "n_b", "n_groups", "n_links", "groups_sha256"), zip(*aligned)))
        yield rows(len(aligned), run=[run] * len(aligned), place=range(documents, documents + len(aligned)), doc_id=doc_ids, **columns)
        gathered.append(links + documents)
        documents += len(aligned)
        if sum(map(len, gathered)) >= run_links or documents >= 1 << (_PLACE_BITS - 1):
            yield closed_run()
            gathered, documents, run = [], 0, run + 1
    if gathered:
        yield closed_run()


def _merge_runs(table: pa.Table) -> pa.Table:
    """One run of pairs from several: a heap brings equal pairs together, and their documents are added up."""
    runs = [zip(*map(np.ndarray.tolist, _unpacked(data, 2 * _ID_BITS))) for data in table.column("pairs").to_pylist()]
    totals = [(pair, sum(count for _, count in same)) for pair, same in groupby(heapq.merge(*runs), itemgetter(0))]
    merged = _packed(*np.array(totals, np.int64).T, 2 * _ID_BITS)
    return pa.table([table.column("bucket")[:1], table.column("part")[:1].cast(pa.int64()), pa.array([merged], pa.binary())], names=["bucket", "run", "pairs"])


def _contributions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pairs of each run's buckets add to its documents."""

    def rows(run: int, sums: np.ndarray) -> pa.RecordBatch:
        places = np.flatnonzero(sums[1])
        return pa.record_batch([np.full(len(places), run), places, *sums[:, places]], names=["run", "place", "n_best", "count_sum"])

    current, sums = None, np.zeros((2, 0), np.int64)
    for batch in batches:
        for run, pairs, records, totals in zip(*(batch.column(name).to_pylist() for name in ("run", "pairs", "records", "totals"))):
            if run != current:
                if current is not None:
                    yield rows(current, sums)
                current, sums = run, np.zeros((2, 0), np.int64)
            (own, documents), (all_pairs, counts) = (_unpacked(data, 2 * _ID_BITS) for data in (pairs, totals))
            # totals are ordered by the first tokenizer's id, so those of one id stand together
            id_a = all_pairs >> _ID_BITS
            starts = np.flatnonzero(np.diff(id_a, prepend=-1))
            highest = np.repeat(np.maximum.reduceat(counts, starts), np.diff(starts, append=len(id_a)))
            at = np.repeat(np.searchsorted(all_pairs, own), documents)
            places, links = _unpacked(records, _PLACE_BITS)
            if sums.shape[1] <= places.max():
                sums = np.pad(sums, ((0, 0), (0, places.max() + 1 - sums.shape[1])))
            np.add.at(sums[0], places, links * (counts[at] == highest[at]))
            np.add.at(sums[1], places, links * counts[at])
    if current is not None:
        yield rows(current, sums)


def align_tokenizers(
    documents: DataFrame, rank_lines: bytes, model: bytes, run_links: int = RUN_LINKS
) -> DataFrame:
    """Compare two tokenizers on every document.

    `documents` has doc_id and text; other columns are ignored.  `rank_lines` is
    the rank file of a byte-level BPE (A), which encodes the text after a space,
    and `model` a sentence-piece model (B), which adds that space itself.

    Returns a row per document: doc_id; n_a and n_b, its tokens; n_groups, the
    stretches between byte positions where tokens of both end; n_links, the
    token pairs that overlap; n_best, the links whose pair is found in as many
    documents as any pair with the same A id; count_sum, the documents of each
    link's pair, added up; and groups_sha256, the digest of the groups written
    as `a1,a2|b1;a3|b2,b3`.  A text that is null or empty, or that the tokens of
    either side do not give back, has zeros and an empty digest.  Repeated rows
    count as documents of their own; an empty table gives no rows.  Needs a
    checkpoint folder shared by the cluster.
    """
    schema = _ALIGNED_DDL.format(doc_type=documents.schema["doc_id"].dataType.simpleString())
    aligned = (
        documents.select("doc_id", "text")
        .mapInArrow(partial(_align, rank_lines=rank_lines, model=model, run_links=run_links), schema)
        .checkpoint()
    )
    runs = aligned.where("bucket is not null").select("run", "bucket", "pairs", "records")
    count = runs.agg(F.count_distinct("run")).first()[0]
    slices = math.ceil(count / FAN_IN)

    totals, left = runs.select("run", "bucket", "pairs"), count
    while True:
        left = math.ceil(left / FAN_IN)
        totals = (
            totals.withColumn("part", F.pmod(F.xxhash64("run"), F.lit(max(left, 1))))
            .groupBy("bucket", "part")
            .applyInArrow(_merge_runs, "bucket int, run bigint, pairs binary")
        )
        if left <= 1:
            break
    totals = totals.select("bucket", F.col("pairs").alias("totals")).checkpoint()
    if (totals.agg(F.sum(F.octet_length("totals").cast("bigint"))).first()[0] or 0) <= BROADCAST_BYTES:
        joined = runs.join(F.broadcast(totals), "bucket")
    else:
        sliced = totals.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
        joined = runs.withColumn("slice", F.pmod(F.xxhash64("run"), F.lit(slices)).cast("int")).join(sliced, ["bucket", "slice"])
    added = (
        joined.select("run", "pairs", "records", "totals")
        .mapInArrow(_contributions, "run bigint, place bigint, n_best bigint, count_sum bigint")
        .groupBy("run", "place")
        .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    )
    or_zero = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return (
        aligned.where("bucket is null")
        .join(added, ["run", "place"], "left")
        .select("doc_id", "n_a", "n_b", "n_groups", "n_links", or_zero("n_best"), or_zero("count_sum"), "groups_sha256")
    )

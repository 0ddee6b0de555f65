"""SimHash near-duplicate detection with bit-sliced distance comparison.

Every text gets a 64-bit fingerprint.  Two fingerprints that differ in at most
r bits agree on at least B - r of B blocks of bits, so only fingerprints that
share such a choice of blocks are compared; this loses no link.

Within a bucket, bit planes are stored vertically: plane k holds bit k of 64
fingerprints in one machine word.  Comparing one fingerprint with 64 others
then takes a few bitwise operations per plane, which add the differing bits to
carry-save counters, and words in which all distances have passed the radius
are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.llm.components import SLICES, component_roots

BITS = 64
HASH_SEED = 42
#: Buckets above this many fingerprints are compared as pairs of chunks of about this size.
CHUNK = 2048
#: Fingerprints a bucket is to hold on average when the fingerprints are random.
BUCKET_ROWS = 16
#: Rows of (bucket, chunks) sent to every task; a longer table is joined by a shuffle.
BROADCAST_ROWS = 100_000
#: Bit planes counted between two looks at which words can be abandoned.
PLANES_A_LOOK = 8
#: Buckets up to this size are compared all at once, by shifting the planes of a whole batch.
SHIFTS = 32


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Majority vote over the bits of the text's word shingle hashes; 0 without words.

    A-Z are lower-cased and words end at ASCII white space; a text of fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    last = min(shingle_words, len(words)) - 1
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[last:])], dtype="<u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for block in np.split(hashes, range(65536, len(hashes), 65536)):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
        yield pa.record_batch([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], names=["doc_id", "copy", "fingerprint"])


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Row k: bit k of every fingerprint, 64 to a word, zeros at the end."""
    bits = np.unpackbits(fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((BITS, -(-len(fingerprints) // 64) * 64), dtype=np.uint8)
    padded[:, : len(fingerprints)] = bits.T
    return np.packbits(padded, axis=1, bitorder="little").view("<u8")


def near_words(left: np.ndarray, right: np.ndarray, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Which of the wanted bit positions are at most `radius` apart.

    `left` and `right` have a row of words per bit plane, `wanted` one row.  A
    carry-save counter per position adds up the differing planes.
    """
    near = np.zeros_like(wanted)
    active = np.flatnonzero(wanted)
    over = ~wanted[active]
    counters = [np.zeros_like(over) for _ in range(max(1, radius.bit_length()))]
    for first in range(0, BITS, PLANES_A_LOOK):
        for plane in range(first, first + PLANES_A_LOOK):
            carry = left[plane][active] ^ right[plane][active]
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            over |= carry
        over |= _exceeds(counters, radius)
        alive = ~over != 0
        if not alive.all():
            active, over, counters = active[alive], over[alive], [c[alive] for c in counters]
        if not len(active):
            return near
    near[active] = ~over
    return near


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Positions whose counter, lowest bit first, is above the radius."""
    above = np.zeros_like(counters[0])
    for k, counter in enumerate(counters):
        above = counter & above if radius >> k & 1 else counter | above
    return above


def _positions(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(words.view(np.uint8), bitorder="little"))


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions the smallest label in reach, in place."""
    while True:
        apart = labels[left] != labels[right]
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        a, b = labels[left], labels[right]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, jumped := labels[labels]):
            labels[:] = jumped


def link_buckets(buckets: np.ndarray, fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Smallest position linked to each position, among those of its bucket.

    `buckets` is sorted; each bucket's fingerprints are compared with each other.
    """
    n = len(buckets)
    labels = np.arange(n)
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    sizes = np.diff(np.r_[starts, n])
    size_at = np.repeat(sizes, sizes)
    small = np.flatnonzero((size_at > 1) & (size_at <= SHIFTS))
    if len(small):
        own, planes = buckets[small], bit_planes(fingerprints[small])
        for shift in range(1, int(size_at[small].max())):
            same = np.zeros(planes.shape[1] * 64, dtype=np.uint8)
            same[: len(own) - shift] = own[shift:] == own[:-shift]
            wanted = np.packbits(same, bitorder="little").view("<u8")
            following = np.zeros_like(planes)
            following[:, :-1] = planes[:, 1:] << np.uint64(64 - shift)
            hit = _positions(near_words(planes, following | planes >> np.uint64(shift), wanted, radius))
            _join_labels(labels, small[hit], small[hit + shift])
    for start, size in zip(starts[sizes > SHIFTS], sizes[sizes > SHIFTS]):
        own = fingerprints[start : start + size]
        planes = bit_planes(own)
        words = planes.shape[1]
        all_ones = np.uint64(0xFFFFFFFFFFFFFFFF)
        valid = np.packbits(np.arange(words * 64) < size, bitorder="little").view("<u8")
        for first in range(0, size, 64):
            asked = own[first : first + 64]
            # every plane of each asked fingerprint, spread over whole words, against the bucket's planes
            spread = np.where(asked >> np.arange(BITS, dtype=np.uint64)[:, None] & np.uint64(1), all_ones, np.uint64(0))
            hit = near_words(np.tile(planes, len(asked)), np.repeat(spread, words, axis=1), np.tile(valid, len(asked)), radius)
            row, column = np.divmod(_positions(hit), words * 64)
            _join_labels(labels, start + first + row, start + column)
    return labels


def _bucket_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by bucket; the last bucket of a batch may go on in the next."""
    buckets, fingerprints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in chain(batches, [None]):
        whole = len(buckets)
        if batch is not None:
            buckets, fingerprints = np.r_[buckets, batch.column(0)], np.r_[fingerprints, batch.column(1)]
            whole = int(np.searchsorted(buckets, buckets[-1])) if len(buckets) else 0
        if whole:
            labels = link_buckets(buckets[:whole], fingerprints[:whole].view(np.uint64), radius)
            linked = np.flatnonzero(labels != np.arange(whole))
            yield pa.record_batch([pa.array(fingerprints[linked]), pa.array(fingerprints[labels[linked]])], names=["a", "b"])
        buckets, fingerprints = buckets[whole:], fingerprints[whole:]


def block_masks(fingerprints: int, radius: int) -> list[int]:
    """Masks of the bits that two fingerprints within the radius agree on in at least one case.

    More fingerprints get more and longer masks, so that buckets stay small;
    any number of blocks above the radius finds every link.
    """
    blocks = radius + 2
    while fingerprints >> (BITS * (blocks - radius) // blocks) > BUCKET_ROWS:
        blocks += 1
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - radius)]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all `fingerprint` values within the radius of each other.

    The values are to be distinct.  Of the links within a bucket, only as many
    are returned as connect it the same way.
    """
    signed = [mask - (mask >> 63 << 64) for mask in block_masks(fingerprints.count(), radius)]
    keys = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)]
    keyed = fingerprints.select(F.explode(F.array(*keys)).alias("bucket"), "fingerprint")
    large = (
        keyed.groupBy("bucket")
        .agg(F.ceil(F.count("*") / CHUNK).alias("chunks"))
        .where("chunks > 1")
        .checkpoint()
    )
    if large.count() <= BROADCAST_ROWS:
        large = F.broadcast(large)
    own_chunk = F.pmod(F.xxhash64("fingerprint"), "chunks")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.xxhash64("bucket", F.least(own_chunk, other), F.greatest(own_chunk, other)),
    )
    return (
        keyed.join(large, "bucket", "left")
        .select(F.explode(F.when(F.col("chunks").isNull(), F.array("bucket")).otherwise(cells)).alias("bucket"), "fingerprint")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_bucket_links, radius=radius), "a bigint, b bigint")
    )


def _row_key() -> Column:
    """What rows have in common only if they are repeats: doc_id and a hash of the text."""
    return F.struct(F.col("doc_id").isNull().alias("nameless"), F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("copy"))


def _slice(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(SLICES))


def _grouped(documents: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, copy (hash of the text), fingerprint and first (least row key of the group) for every row.

    Copies of a text and members of a group are spread over slices wherever they
    meet what they have in common.
    """
    prints = (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("copy"))
        .mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "doc_id bigint, copy bigint, fingerprint bigint")
        .checkpoint()
        .withColumn("slice", _slice("doc_id", "copy"))
    )
    least = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "copy")).alias("first")
    distinct = prints.groupBy("fingerprint").agg(least, F.collect_set("slice").alias("slices")).checkpoint()
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), radius)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    rooted = (
        distinct.join(roots, "fingerprint", "left")
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumn("part", _slice("fingerprint"))
    )
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"), F.collect_set("part").alias("parts")).select("root", "first", F.explode("parts").alias("part"))
    found = rooted.drop("first").join(groups, ["root", "part"]).select("fingerprint", "first", F.explode("slices").alias("slice"))
    return prints.join(found, ["fingerprint", "slice"]).select("doc_id", "copy", "fingerprint", "first")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most `radius` bits.

    `documents` has doc_id and text; other columns are ignored.  Returns
    doc_id, fingerprint (bigint) and component_id, the smallest doc_id of the
    document's group, for every row.  A document like no other is a group of
    its own.  Texts without words, null ones included, have fingerprint 0 and
    are linked like any other.  Rows without a doc_id link others too; a group
    of such rows alone has no component_id.  An empty table gives no rows.
    Needs a checkpoint folder shared by the cluster.
    """
    return _grouped(documents, shingle_words, radius).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def one_of_each_group(documents: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document, all columns kept, of each near-duplicate group.

    It is the one with the smallest doc_id, of several the one whose text has the
    least hash; documents without a doc_id come last.  Of repeated rows one stays.
    """
    own = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "copy")
    keys = _grouped(documents, shingle_words, radius).select(own.alias("key"), "first").groupBy("key", "first").count().where("key <> first or count > 1").checkpoint()
    others, repeated = keys.where("key <> first").select("key"), keys.where("key = first").select("key")
    kept = documents.select(_row_key().alias("key"), F.struct("*").alias("row")).join(others, "key", "left_anti")
    if not repeated.isEmpty():
        once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        kept = kept.join(repeated, "key", "left_anti").unionByName(once)
    return kept.select("row.*")

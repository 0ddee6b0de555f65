"""Merkle audit of archive replicas.

Records are hashed, and hashes of records in the same range of offsets are
hashed together, range by range, up to one root per archive.  Two replicas are
compared root by root; only below differing nodes are their children compared,
down to the damaged records.  Ranges are fixed by offset, so a lost record
changes the nodes above it and no others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of an archive under one leaf, and children under one node.
LEAF_BYTES, CHILDREN = 1 << 18, 16
#: Records without an offset are placed from here on by their hash, so that no node gets all of them.
UNPLACED, PLACES = -(1 << 52), 1 << 40


def record_digests(records: DataFrame) -> DataFrame:
    """SHA-256 of each record; rows (archive, at, digest, record_id) with equal ones once."""
    digest = F.coalesce(F.sha2("payload", 256), F.lit(""))
    return (
        records.select(
            F.coalesce("archive", F.lit("")).alias("archive"),
            F.coalesce(F.col("offset").cast("bigint"), F.pmod(F.xxhash64(digest), F.lit(PLACES)) + UNPLACED).alias("at"),
            digest.alias("digest"),
            "record_id",
        )
        .groupBy("archive", "at", "digest")
        .agg(F.min("record_id").alias("record_id"))
    )


def _node(position: Column, size: int) -> Column:
    return F.floor(position / size).cast("bigint")


def _hashed_together(children: DataFrame, size: int) -> DataFrame:
    """Parents of (archive, at, digest): the hash of each run of `size` positions, in order."""
    inside = F.concat_ws(",", F.sort_array(F.collect_list(F.struct("at", "digest")))["digest"])
    places = F.concat_ws(",", F.sort_array(F.collect_list("at")))
    return children.groupBy("archive", _node(F.col("at"), size).alias("at")).agg(F.sha2(F.concat(places, F.lit(";"), inside), 256).alias("digest"))


def merkle_levels(digests: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes from the records' ranges up to the roots."""
    found = [_hashed_together(digests, LEAF_BYTES).checkpoint()]
    for _ in range(levels):
        found.append(_hashed_together(found[-1], CHILDREN).checkpoint())
    return found


def _differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Positions whose digests are not the same on both sides."""
    sides = left.select("archive", "at", "digest", F.lit(1).alias("side")).unionByName(right.select("archive", "at", "digest", F.lit(2).alias("side")))
    counted = sides.groupBy("archive", "at").agg(F.min("digest").alias("a"), F.max("digest").alias("b"), F.countDistinct("side").alias("sides"))
    return counted.where("a <> b or sides = 1").select("archive", "at")


def audit_replicas(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas of the same archives.

    Both have archive, offset, payload (binary) and record_id; other columns
    are ignored.  Returns archive, offset, record_id and fault: `changed`,
    `missing` (not in the replica) or `added` (in the replica only).  A null
    payload differs from an empty one; a null archive counts as ""; records
    without an offset are compared by payload alone and returned with offset
    -1; repeated rows count once.  Needs a checkpoint folder shared by the
    cluster.
    """
    digests = [record_digests(side).checkpoint() for side in (primary, replica)]
    last = max(side.agg(F.max("at")).first()[0] or 0 for side in digests)
    levels = 0
    while last // LEAF_BYTES >= CHILDREN**levels:
        levels += 1
    trees = [merkle_levels(side, levels) for side in digests]
    suspect = None
    for left, right in zip(*(reversed(tree) for tree in trees)):
        if suspect is not None:
            parent = suspect.select(F.col("archive"), F.col("at").alias("parent"))
            left, right = (s.withColumn("parent", _node(F.col("at"), CHILDREN)).join(parent, ["archive", "parent"], "left_semi") for s in (left, right))
        suspect = _differing(left, right).checkpoint()
    ranges = suspect.select("archive", F.col("at").alias("parent"))
    sides = [s.withColumn("parent", _node(F.col("at"), LEAF_BYTES)).join(ranges, ["archive", "parent"], "left_semi") for s in digests]
    own, other = (s.select("archive", "at", "digest", "record_id", F.lit(name).alias("side")) for s, name in zip(sides, ("missing", "added")))
    alone = own.unionByName(other).groupBy("archive", "at", "digest").agg(F.min("record_id").alias("record_id"), F.min("side").alias("a"), F.max("side").alias("b")).where("a = b")
    faults = alone.groupBy("archive", "at").agg(
        F.min("record_id").alias("record_id"), F.when(F.min("a") == F.max("a"), F.min("a")).otherwise("changed").alias("fault")
    )
    return faults.select("archive", F.when(F.col("at") < UNPLACED + PLACES, -1).otherwise(F.col("at")).alias("offset"), "record_id", "fault")

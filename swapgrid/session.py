"""Spark session settings and the shared output folder.

Reports write their tables below one shared folder.  On a cluster that folder
must be reachable by every executor, so it is taken from the session: the
``spark.swapgrid.outputDir`` setting if present, otherwise the checkpoint
folder the cluster names in ``spark.checkpoint.dir``.  Nothing here falls back
to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.swapgrid.outputDir"

# Settings every job relies on: UTC session time (all timestamps are zone-less),
# adaptive execution for runtime re-planning, skew-join splitting for the hub
# station that carries a large share of all swaps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoint files go when nothing refers to them any more
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # stream state on local disk, with snapshots in the stream's checkpoint, not on the heap
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "swapgrid",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder in effect for this session, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None) or None


def output_root(spark: SparkSession) -> str:
    """Shared folder below which report tables are written."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"No shared output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir "
            "to a folder every executor can reach."
        )
    return posixpath.join(base, "swapgrid")


def output_path(spark: SparkSession, *parts: str) -> str:
    """Path of a report table below the shared output folder."""
    return posixpath.join(output_root(spark), *parts)


def source_key(source_dir: str) -> str:
    """Stable short folder name for a source folder, so outputs written from
    different sources never mix."""
    return hashlib.sha1(source_dir.encode("utf-8")).hexdigest()[:12]

"""Every version of a swap event, with the time it held.

An event that is sent again with another time corrects the earlier one.  The
history is kept as a table in buckets of event ids; later rows change only the
events that they name, and only their buckets are written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapgrid.sources.schemas import SCHEMAS

BUCKETS = 256


def event_correction_history(swaps: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Distinct rows with an event_id, and which version of their event they are.

    Versions of an event are its different times in order, one without a time
    first.  Each holds until the next one's time; rows that differ in anything
    else are conflicting and share a version.

    With `bucket`, a value that depends on event_id alone, rows get it as a
    column and those of a bucket lie in one partition.
    """
    versions, event = swaps.where("event_id is not null").distinct(), ["event_id"]
    if bucket is not None:
        versions, event = versions.withColumn("bucket", bucket).repartition("bucket"), ["bucket", "event_id"]
    by_time = Window.partitionBy(*event).orderBy("event_ts")
    same_time = by_time.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        versions.withColumn("version", F.dense_rank().over(by_time).cast("bigint"))
        # of rows that share a time, only the last is followed by another time
        .withColumn("next_ts", F.nullif(F.lead("event_ts").over(by_time), F.col("event_ts")))
        .withColumn("valid_to", F.max("next_ts").over(same_time))
        .withColumn("is_current", F.col("valid_to").isNull())
        .withColumn("conflicting", F.count("*").over(same_time) > 1)
        .drop("next_ts")
    )


def add_to_history(spark: SparkSession, path: str, later: DataFrame) -> None:
    """Take rows into the history table at `path`, which is made if there is none.

    The table then equals one built from all rows at once, in whatever order and
    how often they came.  Needs a checkpoint folder shared by the cluster.
    """
    columns, bucket = SCHEMAS["swap_events"].names, F.pmod(F.xxhash64("event_id"), F.lit(BUCKETS)).cast("int")
    rows = later.select(*columns, bucket.alias("bucket")).where("event_id is not null")
    try:
        kept = spark.read.parquet(path).select(*columns, "bucket")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.checkpoint()
        rows = kept.join(F.broadcast(rows.select("bucket").distinct()), "bucket", "left_semi").unionByName(rows)  # 256 buckets at most
    history = event_correction_history(rows.drop("bucket"), bucket)
    # the buckets were read from the same table, so they are complete before any is replaced
    history.checkpoint().write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


EVENT_CORRECTION_HISTORY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM swap_events WHERE event_id IS NOT NULL),
versions AS (
    SELECT event_id, event_ts, count(*) AS n, row_number() OVER w AS version, lead(event_ts) OVER w AS valid_to
    FROM rows GROUP BY 1, 2 WINDOW w AS (PARTITION BY event_id ORDER BY event_ts NULLS FIRST)
)
SELECT r.*, v.version, v.valid_to, v.valid_to IS NULL AS is_current, v.n > 1 AS conflicting
FROM rows r JOIN versions v ON r.event_id = v.event_id AND r.event_ts IS NOT DISTINCT FROM v.event_ts
"""

"""Queue-wait alerts per station from the live swap stream.

The stream keeps waits per station and clock hour.  Each micro-batch writes its
changed hours, works the alerts of the stations concerned out anew and writes
those as well, so late rows correct earlier alerts.  A station's alerts are
those of its newest batch.  Both are written under the batch's number: a batch
repeated after a stop replaces its own rows and counts nothing twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import hour_start
from swapgrid.streaming.swap_stream import BATCH_COLUMN, read_swap_stream

LIMIT_SEC, ALLOWED_SHARE = 600, "0.1"
ALERT_COLUMNS = ("station_id", "alert_start", "alert_end", "breached_hours", "waits", "waits_over_limit", "longest_wait_sec")


def hourly_waits(swaps: DataFrame, limit_sec: float = LIMIT_SEC) -> DataFrame:
    """Waits, those over the limit and the longest one per station and clock hour."""
    known = swaps.where("station_id is not null and event_ts is not null and queue_wait_sec >= 0")
    return known.groupBy("station_id", hour_start().alias("hour_start")).agg(
        F.count("*").alias("waits"),
        F.count_if(F.col("queue_wait_sec") > limit_sec).alias("waits_over_limit"),
        F.max("queue_wait_sec").alias("longest_wait_sec"),
    )


def queue_alerts(hours: DataFrame, allowed_share: str = ALLOWED_SHARE) -> DataFrame:
    """Unbroken runs of hours in which more than `allowed_share` of a station's waits are over the limit.

    The share is given as text, so that exactly that share is no breach.
    """
    breached = hours.where(F.col("waits_over_limit") > F.col("waits") * F.lit(allowed_share).cast("decimal(10,9)"))
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour_start"))
    in_order = Window.partitionBy("station_id").orderBy("hour_start")
    return (
        breached.withColumn("run", hour - F.row_number().over(in_order))
        .groupBy("station_id", "run")
        .agg(
            F.min("hour_start").alias("alert_start"),
            F.timestamp_add("HOUR", F.lit(1), F.max("hour_start")).alias("alert_end"),
            F.count("*").alias("breached_hours"),
            F.sum("waits").alias("waits"),
            F.sum("waits_over_limit").alias("waits_over_limit"),
            F.max("longest_wait_sec").alias("longest_wait_sec"),
        )
        .select(*ALERT_COLUMNS)
    )


def _newest(written: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch that wrote each key."""
    latest = written.groupBy(*keys).agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return written.join(latest, [*keys, BATCH_COLUMN]).drop(BATCH_COLUMN)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they stand, also while the stream runs."""
    return _newest(spark.read.parquet(posixpath.join(root, "alerts")), ["station_id"]).where("alert_start is not null").select(*ALERT_COLUMNS)


def streaming_queue_alerts(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None,
    limit_sec: float = LIMIT_SEC, allowed_share: str = ALLOWED_SHARE,
) -> DataFrame:
    """Run the alert stream to the end of the available input, resuming from its
    checkpoint below `root`, and return the alerts as they stand."""
    hours_path, alerts_path = posixpath.join(root, "hours"), posixpath.join(root, "alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        part = f"{BATCH_COLUMN}={batch_id}"
        batch.write.mode("overwrite").parquet(posixpath.join(hours_path, part))
        session = batch.sparkSession
        stations = session.read.parquet(posixpath.join(hours_path, part)).select("station_id").distinct()
        hours = _newest(session.read.parquet(hours_path).join(stations, "station_id", "left_semi"), ["station_id", "hour_start"])
        # a station left without alerts gets an empty row, which withdraws its earlier ones
        stations.join(queue_alerts(hours, allowed_share), "station_id", "left").write.mode("overwrite").parquet(posixpath.join(alerts_path, part))

    (
        hourly_waits(read_swap_stream(spark, source_dir, max_files_per_trigger), limit_sec)
        .writeStream.outputMode("update")
        .option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(write)
        .start()
        .awaitTermination()
    )
    return current_alerts(spark, root)


STREAMING_QUEUE_ALERTS_SQL = """
WITH hours AS (
    SELECT station_id, date_trunc('hour', event_ts) AS h, count(*) AS waits,
           count(*) FILTER (WHERE queue_wait_sec > 600) AS over_limit, max(queue_wait_sec) AS longest
    FROM swap_events WHERE station_id IS NOT NULL AND event_ts IS NOT NULL AND queue_wait_sec >= 0 GROUP BY 1, 2
),
breached AS (
    SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY station_id ORDER BY h) AS run
    FROM hours WHERE 10 * over_limit > waits
)
SELECT station_id, min(h) AS alert_start, max(h) + INTERVAL 1 HOUR AS alert_end, count(*) AS breached_hours,
       sum(waits)::BIGINT AS waits, sum(over_limit)::BIGINT AS waits_over_limit, max(longest) AS longest_wait_sec
FROM breached GROUP BY station_id, run
"""

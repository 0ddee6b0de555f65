"""Structured Streaming over swap events.

Swap events arrive as Parquet files.  Late rows (hours to days late, or with
stray timestamps) must still count, so no watermark is used: a watermark would
drop exactly those rows.  The keyed counters keep their running totals in the
state store (one row per key, bounded by stations x hours or by months), and
each micro-batch's updated rows are written to a change table partitioned by
batch id.  A replayed batch after a failure overwrites its own partition, so
nothing is counted twice.  After each run the new batches are folded into a
table of totals, the newest row per key, so no batch is read again by later
runs; change batches and totals older than the newest totals may be expired.

The de-duplicated event table uses ``dropDuplicates`` on event_id with a file
sink, whose commit log makes the append exactly-once across restarts.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapgrid.functions.outcomes import (
    count_where,
    hour_start,
    is_completed,
    month_start,
    outcome_counts,
    pct,
)
from swapgrid.operators.quality import MAX_PLAUSIBLE_KM
from swapgrid.sources.schemas import SWAP_EVENTS

BATCH_COLUMN, LAST_BATCH_COLUMN = "batch_id", "last_batch"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_swap_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Swap events as a stream.

    ``<source_dir>/swap_events.parquet`` may be a folder that new files land
    in, or a single file; in the latter case the source folder is watched for
    files of that name only.
    """
    reader = spark.readStream.schema(SWAP_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    landing = posixpath.join(source_dir, "swap_events.parquet")
    if _is_directory(spark, landing):
        return reader.parquet(landing)
    return reader.option("pathGlobFilter", "swap_events.parquet").parquet(source_dir)


def _write_changes(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch id lives in the folder name (a partition column on read).
        batch.write.mode("overwrite").parquet(posixpath.join(path, f"{BATCH_COLUMN}={batch_id}"))

    return write


def run_keyed_counter(
    aggregated: DataFrame, changes_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start a streaming aggregation whose updated rows go to the change table."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_changes(changes_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _last_written(spark: SparkSession, path: str, column: str) -> int:
    """Largest value of an integer partition column among folders written to the end, or -1."""
    jvm = spark.sparkContext._jvm
    finished = jvm.org.apache.hadoop.fs.Path(path, f"{column}=*/_SUCCESS")
    fs = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(finished) or []), default=-1)


def current_counters(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Newest row per key (the newest row when keyless), after folding new change batches into the totals."""
    changes_path, _, totals_path = _paths(root)
    folded, last = _last_written(spark, totals_path, LAST_BATCH_COLUMN), _last_written(spark, changes_path, BATCH_COLUMN)
    totals = lambda batch: spark.read.parquet(posixpath.join(totals_path, f"{LAST_BATCH_COLUMN}={batch}"))
    if last <= folded and folded >= 0:
        return totals(folded)
    rows = spark.read.parquet(changes_path).where(F.col(BATCH_COLUMN) > folded)
    measures = [c for c in rows.columns if c not in keys and c != BATCH_COLUMN]
    if folded >= 0:
        rows = rows.unionByName(totals(folded).withColumn(BATCH_COLUMN, F.lit(folded)))
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*measures), BATCH_COLUMN).alias("r")).select(*keys, "r.*")
    newest.write.mode("overwrite").parquet(posixpath.join(totals_path, f"{LAST_BATCH_COLUMN}={last}"))
    return totals(last)


def _paths(root: str) -> tuple[str, str, str]:
    """Folders of a counter's change batches, stream checkpoint and totals."""
    return posixpath.join(root, "changes"), posixpath.join(root, "checkpoint"), posixpath.join(root, "totals")


def station_hour_counters(stream: DataFrame) -> DataFrame:
    """Running outcome counters per (station, clock hour)."""
    return stream.filter(F.col("event_ts").isNotNull() & F.col("station_id").isNotNull()).groupBy(
        "station_id", hour_start().alias("hour_start")
    ).agg(
        *outcome_counts(
            "total_attempts",
            "failed_attempts",
            "no_battery_failures",
            "system_error_failures",
            "completed_swaps",
            "abandoned_attempts",
        )
    )


def monthly_counters(stream: DataFrame) -> DataFrame:
    """Running outcome counters and completed revenue per month."""
    return stream.filter(F.col("event_ts").isNotNull()).groupBy(month_start().alias("month")).agg(
        *outcome_counts(
            "total_attempts",
            "completed_swaps",
            "failed_attempts",
            "abandoned_attempts",
            "cancelled_attempts",
        ),
        F.sum(F.when(is_completed(), F.col("amount_charged_inr"))).alias("revenue_sum"),
    )


def quality_counters(stream: DataFrame, max_km: float = MAX_PLAUSIBLE_KM) -> DataFrame:
    """Running data-quality counters over every swap row."""
    c = F.col

    def outside_0_100(name: str) -> Column:
        return count_where((c(name) < 0) | (c(name) > 100))

    return stream.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(c("event_id").isNull()).alias("missing_event_ids"),
        count_where(c("rider_id").isNull()).alias("missing_rider_ids"),
        count_where(c("station_id").isNull()).alias("missing_station_ids"),
        count_where(c("event_ts").isNull()).alias("missing_timestamps"),
        count_where(c("event_type").isNull()).alias("missing_event_types"),
        count_where(c("queue_wait_sec") < 0).alias("negative_queue_waits"),
        count_where(c("km_since_last_swap") < 0).alias("negative_km_readings"),
        count_where(c("km_since_last_swap") > max_km).alias("unusually_high_km_readings"),
        outside_0_100("soc_in_pct").alias("invalid_soc_in"),
        outside_0_100("soc_out_pct").alias("invalid_soc_out"),
        outside_0_100("soh_in_pct").alias("invalid_soh_in"),
        outside_0_100("soh_out_pct").alias("invalid_soh_out"),
        count_where(c("amount_charged_inr") < 0).alias("negative_charges"),
        count_where(c("discount_inr") < 0).alias("negative_discounts"),
        count_where(is_completed() & c("battery_out_id").isNull()).alias(
            "completed_without_output_battery"
        ),
    )


def streaming_station_hour_swaps(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the station-hour counter stream to the end of the available input
    (resuming from its checkpoint) and return the current counters."""
    changes, checkpoint, _ = _paths(root)
    stream = read_swap_stream(spark, source_dir, max_files_per_trigger)
    run_keyed_counter(station_hour_counters(stream), changes, checkpoint).awaitTermination()
    return current_counters(spark, root, ["station_id", "hour_start"])


def streaming_monthly_kpis(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the monthly KPI counter stream and return the current monthly KPIs."""
    changes, checkpoint, _ = _paths(root)
    stream = read_swap_stream(spark, source_dir, max_files_per_trigger)
    run_keyed_counter(monthly_counters(stream), changes, checkpoint).awaitTermination()
    current = current_counters(spark, root, ["month"])
    return current.select(
        "month",
        "total_attempts",
        "completed_swaps",
        "failed_attempts",
        "abandoned_attempts",
        "cancelled_attempts",
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        pct(F.col("abandoned_attempts"), F.col("total_attempts")).alias("abandonment_rate_pct"),
        F.round("revenue_sum", 2).alias("completed_revenue_inr"),
    )


def streaming_swap_quality_counters(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the quality counter stream and return the current one-row counters."""
    changes, checkpoint, _ = _paths(root)
    stream = read_swap_stream(spark, source_dir, max_files_per_trigger)
    run_keyed_counter(quality_counters(stream), changes, checkpoint).awaitTermination()
    return current_counters(spark, root, [])


def streaming_dedup_swap_events(
    spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each new event_id once to a Parquet table and return the table."""
    table = posixpath.join(root, "table")
    checkpoint = posixpath.join(root, "checkpoint")
    stream = read_swap_stream(spark, source_dir, max_files_per_trigger)
    query = (
        stream.filter(F.col("event_id").isNotNull())
        .dropDuplicates(["event_id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(SWAP_EVENTS).parquet(table)


# Reference SQL (DuckDB) for the final state of each stream over a whole table.

STREAMING_STATION_HOUR_SWAPS_SQL = """
SELECT station_id, date_trunc('hour', event_ts) AS hour_start,
       count(*) AS total_attempts,
       count(*) FILTER (WHERE event_type IN ('failed_no_charged_battery', 'failed_system_error'))
           AS failed_attempts,
       count(*) FILTER (WHERE event_type = 'failed_no_charged_battery') AS no_battery_failures,
       count(*) FILTER (WHERE event_type = 'failed_system_error') AS system_error_failures,
       count(*) FILTER (WHERE event_type = 'swap_completed') AS completed_swaps,
       count(*) FILTER (WHERE event_type = 'abandoned_queue') AS abandoned_attempts
FROM swap_events WHERE event_ts IS NOT NULL AND station_id IS NOT NULL
GROUP BY 1, 2
"""

STREAMING_MONTHLY_KPIS_SQL = """
SELECT date_trunc('month', event_ts)::DATE AS month,
       count(*) AS total_attempts,
       count(*) FILTER (WHERE event_type = 'swap_completed') AS completed_swaps,
       count(*) FILTER (WHERE event_type IN ('failed_no_charged_battery', 'failed_system_error'))
           AS failed_attempts,
       count(*) FILTER (WHERE event_type = 'abandoned_queue') AS abandoned_attempts,
       count(*) FILTER (WHERE event_type = 'cancelled_by_rider') AS cancelled_attempts,
       round(100.0::DOUBLE * count(*) FILTER (WHERE event_type IN
             ('failed_no_charged_battery', 'failed_system_error')) / count(*), 2) AS failure_rate_pct,
       round(100.0::DOUBLE * count(*) FILTER (WHERE event_type = 'abandoned_queue') / count(*), 2)
           AS abandonment_rate_pct,
       round(sum(amount_charged_inr) FILTER (WHERE event_type = 'swap_completed'), 2)
           AS completed_revenue_inr
FROM swap_events WHERE event_ts IS NOT NULL GROUP BY 1
"""

STREAMING_SWAP_QUALITY_COUNTERS_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE event_id IS NULL) AS missing_event_ids,
       count(*) FILTER (WHERE rider_id IS NULL) AS missing_rider_ids,
       count(*) FILTER (WHERE station_id IS NULL) AS missing_station_ids,
       count(*) FILTER (WHERE event_ts IS NULL) AS missing_timestamps,
       count(*) FILTER (WHERE event_type IS NULL) AS missing_event_types,
       count(*) FILTER (WHERE queue_wait_sec < 0) AS negative_queue_waits,
       count(*) FILTER (WHERE km_since_last_swap < 0) AS negative_km_readings,
       count(*) FILTER (WHERE km_since_last_swap > 300) AS unusually_high_km_readings,
       count(*) FILTER (WHERE soc_in_pct < 0 OR soc_in_pct > 100) AS invalid_soc_in,
       count(*) FILTER (WHERE soc_out_pct < 0 OR soc_out_pct > 100) AS invalid_soc_out,
       count(*) FILTER (WHERE soh_in_pct < 0 OR soh_in_pct > 100) AS invalid_soh_in,
       count(*) FILTER (WHERE soh_out_pct < 0 OR soh_out_pct > 100) AS invalid_soh_out,
       count(*) FILTER (WHERE amount_charged_inr < 0) AS negative_charges,
       count(*) FILTER (WHERE discount_inr < 0) AS negative_discounts,
       count(*) FILTER (WHERE event_type = 'swap_completed' AND battery_out_id IS NULL)
           AS completed_without_output_battery
FROM swap_events
"""

"""Cleaned copies of the two large facts, with invalid rows quarantined."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import OUTCOMES, hour_start, month_start, zoneless

PERIOD_START = dt.datetime(2024, 1, 1)
PERIOD_END = dt.datetime(2025, 7, 1)


def swap_event_is_valid(
    period_start: dt.datetime = PERIOD_START, period_end: dt.datetime = PERIOD_END
) -> Column:
    """Required keys present, timestamp inside [start, end), a known outcome."""
    ts = F.col("event_ts")
    return F.coalesce(
        F.col("event_id").isNotNull()
        & ts.isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("event_type").isin(*OUTCOMES)
        & (ts >= zoneless(period_start))
        & (ts < zoneless(period_end)),
        F.lit(False),
    )


def split_swap_events(swaps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse exact repeats, then split into (valid rows with a month
    column, invalid rows).  Rows that share an event_id but differ are all
    kept: they are corrections, not repeats."""
    unique_rows = swaps.dropDuplicates()
    flagged = unique_rows.withColumn("_valid", swap_event_is_valid())
    valid = flagged.filter(F.col("_valid")).drop("_valid").withColumn("month", month_start())
    invalid = flagged.filter(~F.col("_valid")).drop("_valid")
    return valid, invalid


def clean_swap_events(swaps: DataFrame) -> DataFrame:
    """Valid, de-duplicated swap events with a month column."""
    return split_swap_events(swaps)[0]


def telemetry_row_is_valid() -> Column:
    hour = F.col("hour_start")
    return F.coalesce(
        F.col("station_id").isNotNull()
        & hour.isNotNull()
        & (hour_start("hour_start") == hour),
        F.lit(False),
    )


def split_station_hourly(telemetry: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(clean, invalid, conflicting) telemetry rows.

    Invalid: a NULL key or an hour_start not on the hour.  Exact repeats
    collapse to one row; a station-hour left with more than one distinct row
    is conflicting and goes to quarantine as a whole.  The valid rows are
    hash-partitioned once on (station_id, hour_start); both the repeat removal
    and the per-station-hour count reuse that partitioning.
    """
    flagged = telemetry.withColumn("_valid", telemetry_row_is_valid())
    invalid = flagged.filter(~F.col("_valid")).drop("_valid")
    valid = (
        flagged.filter(F.col("_valid"))
        .drop("_valid")
        .repartition("station_id", "hour_start")
        .dropDuplicates()
    )
    per_key = Window.partitionBy("station_id", "hour_start")
    counted = valid.withColumn("_versions", F.count(F.lit(1)).over(per_key))
    clean = counted.filter(F.col("_versions") == 1).drop("_versions")
    conflicting = counted.filter(F.col("_versions") > 1).drop("_versions")
    return clean, invalid, conflicting


def clean_station_hourly(telemetry: DataFrame) -> DataFrame:
    """Telemetry with one row per station-hour; invalid and conflicting rows
    left out."""
    return split_station_hourly(telemetry)[0]


# Reference SQL (DuckDB) stating what the cleaned tables hold.

CLEAN_SWAP_EVENTS_SQL = """
SELECT *, date_trunc('month', event_ts)::DATE AS month
FROM (SELECT DISTINCT * FROM swap_events) d
WHERE event_id IS NOT NULL AND event_ts IS NOT NULL AND station_id IS NOT NULL
  AND event_type IN ('swap_completed', 'failed_no_charged_battery', 'failed_system_error',
                     'abandoned_queue', 'cancelled_by_rider')
  AND event_ts >= TIMESTAMP '2024-01-01 00:00:00' AND event_ts < TIMESTAMP '2025-07-01 00:00:00'
"""

CLEAN_STATION_HOURLY_SQL = """
WITH v AS (
    SELECT DISTINCT * FROM station_hourly_status
    WHERE station_id IS NOT NULL AND hour_start IS NOT NULL
      AND date_trunc('hour', hour_start) = hour_start
)
SELECT * FROM v
WHERE (station_id, hour_start) IN (
    SELECT (station_id, hour_start) FROM v GROUP BY station_id, hour_start HAVING count(*) = 1
)
"""

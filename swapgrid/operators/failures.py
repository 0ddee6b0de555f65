"""Failure breakdowns by month, firmware, sync mode, city and station, and the
join-free station failure diagnostic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import clean_label, month_start, outcome_counts, pct
from swapgrid.functions.sqltext import ABANDON, CANCEL, FAILED, NO_BATTERY, SYS_ERROR, cnt, rate
from swapgrid.operators.rollups import outcome_rollup, pair_with_station_city, resum


def _failure_rate():
    return pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct")


def failure_monthly(swaps: DataFrame) -> DataFrame:
    """Monthly failure counts by cause with the failure rate; NULL month for
    rows without a timestamp."""
    return swaps.groupBy(month_start().alias("month")).agg(
        *outcome_counts(
            "total_attempts",
            "failed_attempts",
            "no_charged_battery_failures",
            "system_error_failures",
            "abandoned_attempts",
            "cancelled_attempts",
        )
    ).withColumn("failure_rate_pct", _failure_rate())


def _by_label(swaps: DataFrame, column: str, label: str) -> DataFrame:
    return swaps.groupBy(clean_label(column).alias(label)).agg(
        *outcome_counts(
            "total_attempts",
            "failed_attempts",
            "no_charged_battery_failures",
            "system_error_failures",
        )
    ).withColumn("failure_rate_pct", _failure_rate())


def failure_firmware(swaps: DataFrame) -> DataFrame:
    """Failures per station firmware (trimmed, blank or NULL as 'Unknown')."""
    return _by_label(swaps, "station_firmware", "firmware")


def failure_sync_mode(swaps: DataFrame) -> DataFrame:
    """Failures per data sync mode (trimmed, blank or NULL as 'Unknown').

    The label is derived first and grouped second, so the raw column of the
    same name never shadows it.
    """
    return _by_label(swaps, "sync_mode", "sync_mode")


def _city_failures(swaps: DataFrame, stations: DataFrame, *keys: str) -> DataFrame:
    paired = pair_with_station_city(outcome_rollup(swaps, "station_id"), stations).withColumn(
        "city", F.coalesce(F.col("city"), F.lit("Unknown"))
    )
    return resum(paired, *keys).select(
        *keys,
        "total_attempts",
        "failed_attempts",
        "no_charged_battery_failures",
        "system_error_failures",
        "abandoned_attempts",
        _failure_rate(),
    )


def failure_city(swaps: DataFrame, stations: DataFrame) -> DataFrame:
    """Failures per raw city of the swap's station, NULL city as 'Unknown'."""
    return _city_failures(swaps, stations, "city")


def failure_station(swaps: DataFrame, stations: DataFrame) -> DataFrame:
    """Failures per (station_id, city), NULL city as 'Unknown'."""
    return _city_failures(swaps, stations, "station_id", "city")


def firmware_monthly_failures(swaps: DataFrame) -> DataFrame:
    """System-error and total failure rates per firmware and month, to follow
    firmware roll-outs."""
    return swaps.groupBy(
        clean_label("station_firmware").alias("firmware"), month_start().alias("month")
    ).agg(
        *outcome_counts("total_attempts", "failed_attempts", "system_error_failures")
    ).select(
        "firmware",
        "month",
        "total_attempts",
        "failed_attempts",
        "system_error_failures",
        _failure_rate(),
        pct(F.col("system_error_failures"), F.col("total_attempts")).alias("system_error_rate_pct"),
    )


def station_failure_diagnostic(swaps: DataFrame) -> DataFrame:
    """Join-free recount per station_id with two consistency flags.

    count_check: failed = no-battery + system-error; rate_check: failed <=
    attempts.  Counting straight from swaps exposes any fan-out a join to the
    station master would add.
    """
    counted = swaps.groupBy("station_id").agg(
        *outcome_counts(
            "total_attempts",
            "failed_attempts",
            "no_battery_failures",
            "system_error_failures",
            "abandoned_attempts",
        )
    )
    return counted.select(
        "station_id",
        "total_attempts",
        "failed_attempts",
        "no_battery_failures",
        "system_error_failures",
        "abandoned_attempts",
        (F.col("failed_attempts") == F.col("no_battery_failures") + F.col("system_error_failures")).alias(
            "count_check"
        ),
        (F.col("failed_attempts") <= F.col("total_attempts")).alias("rate_check"),
        _failure_rate(),
    )


def station_failure_checks(diagnostic: DataFrame) -> DataFrame:
    """How many stations hold each value of each consistency flag."""
    long = diagnostic.select(
        F.stack(
            F.lit(2),
            F.lit("count_check"), F.col("count_check"),
            F.lit("rate_check"), F.col("rate_check"),
        ).alias("check_name", "check_value")
    )
    return long.groupBy("check_name", "check_value").agg(F.count(F.lit(1)).alias("stations"))


def station_failure_top10(diagnostic: DataFrame) -> DataFrame:
    """Ten stations with the highest raw failure rate (ties by station_id)."""
    return diagnostic.orderBy(
        F.desc_nulls_last("failure_rate_pct"), F.asc_nulls_last("station_id")
    ).limit(10)


# Reference SQL (DuckDB) stating what the reports above return.

FAILURE_MONTHLY_SQL = f"""
SELECT date_trunc('month', event_ts)::DATE AS month,
       count(*) AS total_attempts,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(NO_BATTERY)} AS no_charged_battery_failures,
       {cnt(SYS_ERROR)} AS system_error_failures,
       {cnt(ABANDON)} AS abandoned_attempts,
       {cnt(CANCEL)} AS cancelled_attempts,
       {rate(cnt(FAILED))} AS failure_rate_pct
FROM swap_events GROUP BY 1
"""

_LABEL_MEASURES = f"""
       count(*) AS total_attempts,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(NO_BATTERY)} AS no_charged_battery_failures,
       {cnt(SYS_ERROR)} AS system_error_failures,
       {rate(cnt(FAILED))} AS failure_rate_pct"""

FAILURE_FIRMWARE_SQL = f"""
SELECT coalesce(nullif(trim(station_firmware), ''), 'Unknown') AS firmware, {_LABEL_MEASURES}
FROM swap_events GROUP BY 1
"""

FAILURE_SYNC_MODE_SQL = f"""
SELECT coalesce(nullif(trim(sync_mode), ''), 'Unknown') AS sync_mode, {_LABEL_MEASURES}
FROM swap_events GROUP BY 1
"""

_CITY_MEASURES = f"""
       count(*) AS total_attempts,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(NO_BATTERY)} AS no_charged_battery_failures,
       {cnt(SYS_ERROR)} AS system_error_failures,
       {cnt(ABANDON)} AS abandoned_attempts,
       {rate(cnt(FAILED))} AS failure_rate_pct"""

FAILURE_CITY_SQL = f"""
SELECT coalesce(s.city, 'Unknown') AS city, {_CITY_MEASURES}
FROM swap_events e LEFT JOIN stations s ON e.station_id = s.station_id
GROUP BY 1
"""

FAILURE_STATION_SQL = f"""
SELECT e.station_id, coalesce(s.city, 'Unknown') AS city, {_CITY_MEASURES}
FROM swap_events e LEFT JOIN stations s ON e.station_id = s.station_id
GROUP BY 1, 2
"""

FIRMWARE_MONTHLY_FAILURES_SQL = f"""
SELECT coalesce(nullif(trim(station_firmware), ''), 'Unknown') AS firmware,
       date_trunc('month', event_ts)::DATE AS month,
       count(*) AS total_attempts,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(SYS_ERROR)} AS system_error_failures,
       {rate(cnt(FAILED))} AS failure_rate_pct,
       {rate(cnt(SYS_ERROR))} AS system_error_rate_pct
FROM swap_events GROUP BY 1, 2
"""

STATION_FAILURE_DIAGNOSTIC_SQL = f"""
WITH c AS (
    SELECT station_id, count(*) AS total_attempts,
           {cnt(FAILED)} AS failed_attempts,
           {cnt(NO_BATTERY)} AS no_battery_failures,
           {cnt(SYS_ERROR)} AS system_error_failures,
           {cnt(ABANDON)} AS abandoned_attempts
    FROM swap_events GROUP BY station_id
)
SELECT *, failed_attempts = no_battery_failures + system_error_failures AS count_check,
       failed_attempts <= total_attempts AS rate_check,
       {rate("failed_attempts", "total_attempts")} AS failure_rate_pct
FROM c
"""

STATION_FAILURE_CHECKS_SQL = f"""
WITH d AS ({STATION_FAILURE_DIAGNOSTIC_SQL})
SELECT 'count_check' AS check_name, count_check AS check_value, count(*) AS stations
FROM d GROUP BY 2
UNION ALL
SELECT 'rate_check', rate_check, count(*) FROM d GROUP BY 2
"""

STATION_FAILURE_TOP10_SQL = f"""
SELECT * FROM ({STATION_FAILURE_DIAGNOSTIC_SQL}) d
ORDER BY failure_rate_pct DESC NULLS LAST, station_id ASC NULLS LAST
LIMIT 10
"""

"""Swap failures conditioned on hourly station telemetry.

Swaps are first reduced to one row per (station, clock hour); only that
aggregate meets the telemetry table, on an exact (station_id, hour_start)
equi-join.  The aggregate is already hash-partitioned on the join keys, so the
join shuffles only the telemetry side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.dates import band
from swapgrid.functions.outcomes import hour_start, outcome_counts, pct
from swapgrid.functions.sqltext import ABANDON, DONE, FAILED, NO_BATTERY, SYS_ERROR, cnt, rate

STATION_HOUR_MEASURES = (
    "total_attempts",
    "failed_attempts",
    "no_battery_failures",
    "system_error_failures",
    "completed_swaps",
    "abandoned_attempts",
)
TELEMETRY_COLUMNS = (
    "charged_2w_avg",
    "charged_2w_min",
    "charged_3w_min",
    "packs_charging",
    "packs_quarantined",
    "chargers_online",
    "ambient_temp_c",
    "cabinet_temp_c",
    "avg_charge_minutes",
    "outage_minutes",
    "grid_kwh",
    "telemetry_status",
)


def station_hour_swaps(swaps: DataFrame) -> DataFrame:
    """Swap outcomes per (station_id, start of the clock hour)."""
    return swaps.groupBy("station_id", hour_start().alias("hour_start")).agg(
        *outcome_counts(*STATION_HOUR_MEASURES)
    )


def station_hour_analysis(hour_swaps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Station-hour outcomes left-joined with that station-hour's telemetry.

    Exact key equality: NULL keys and hours not on the hour never match.
    Repeated telemetry rows repeat the station-hour.
    """
    readings = telemetry.select(
        "station_id", "hour_start", *TELEMETRY_COLUMNS, F.lit(1).alias("telemetry_matched")
    )
    joined = hour_swaps.join(readings, on=["station_id", "hour_start"], how="left")
    return joined.select(
        "station_id",
        "hour_start",
        *STATION_HOUR_MEASURES,
        *TELEMETRY_COLUMNS,
        F.coalesce(F.col("telemetry_matched"), F.lit(0)).cast("int").alias("telemetry_matched"),
    )


def telemetry_join_validation(analysis: DataFrame) -> DataFrame:
    """Totals after the telemetry join and the share of matched station-hours;
    totals above the swap counts would reveal fan-out."""
    return analysis.agg(
        F.coalesce(F.sum("total_attempts"), F.lit(0)).alias("total_attempts"),
        F.coalesce(F.sum("failed_attempts"), F.lit(0)).alias("failed_attempts"),
        F.count(F.lit(1)).alias("station_hour_rows"),
        F.coalesce(F.sum("telemetry_matched"), F.lit(0)).cast("long").alias("matched_station_hours"),
    ).withColumn(
        "telemetry_match_pct", pct(F.col("matched_station_hours"), F.col("station_hour_rows"))
    )


def inventory_group(col: str = "charged_2w_avg") -> Column:
    c = F.col(col)
    return band(
        c,
        [
            (c < 3, "Low: below 3"),
            (c < 6, "Moderate: 3 to below 6"),
            (None, "High: 6 or more"),
        ],
    )


def outage_group(col: str = "outage_minutes") -> Column:
    c = F.col(col)
    return band(
        c,
        [
            (c == 0, "No outage"),
            (c <= 15, "1-15 outage minutes"),
            (c <= 30, "16-30 outage minutes"),
            (None, "More than 30 outage minutes"),
        ],
    )


def quarantine_group(col: str = "packs_quarantined") -> Column:
    c = F.col(col)
    return band(
        c,
        [
            (c == 0, "No quarantined packs"),
            (c <= 2, "1-2 quarantined packs"),
            (None, "More than 2 quarantined packs"),
        ],
    )


def temperature_group(col: str = "ambient_temp_c") -> Column:
    c = F.col(col)
    return band(
        c,
        [
            (c < 20, "Below 20 C"),
            (c < 30, "20-29.9 C"),
            (c < 40, "30-39.9 C"),
            (None, "40 C or above"),
        ],
    )


def _condition_report(
    analysis: DataFrame, groups: list[tuple[str, Column]], extra: tuple[str, ...]
) -> DataFrame:
    summed = analysis.groupBy(*[g.alias(name) for name, g in groups]).agg(
        F.count(F.lit(1)).alias("station_hours"),
        F.sum("total_attempts").alias("total_attempts"),
        F.sum("failed_attempts").alias("failed_attempts"),
        *[F.sum(m).alias(m) for m in extra],
    )
    return summed.select(
        *[name for name, _ in groups],
        "station_hours",
        "total_attempts",
        "failed_attempts",
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        *extra,
    )


def failure_by_inventory(analysis: DataFrame) -> DataFrame:
    """Failure rate of station-hours by charged two-wheeler pack inventory."""
    return _condition_report(
        analysis, [("inventory_group", inventory_group())], ("no_battery_failures", "completed_swaps")
    )


def failure_by_outage(analysis: DataFrame) -> DataFrame:
    """Failure rate of station-hours by power outage minutes."""
    return _condition_report(
        analysis, [("outage_group", outage_group())], ("system_error_failures", "no_battery_failures")
    )


def failure_by_quarantine(analysis: DataFrame) -> DataFrame:
    """Failure rate of station-hours by quarantined pack count."""
    return _condition_report(
        analysis, [("quarantine_group", quarantine_group())], ("no_battery_failures",)
    )


def failure_by_temperature(analysis: DataFrame) -> DataFrame:
    """Failure rate of station-hours by ambient temperature band."""
    return _condition_report(
        analysis,
        [("temperature_group", temperature_group())],
        ("system_error_failures", "no_battery_failures"),
    )


def failure_by_inventory_and_outage(analysis: DataFrame) -> DataFrame:
    """Failure rate of station-hours by inventory band crossed with outage band."""
    return _condition_report(
        analysis,
        [("inventory_group", inventory_group()), ("outage_group", outage_group())],
        (),
    )


# Reference SQL (DuckDB) stating what the reports above return.

STATION_HOUR_SWAPS_SQL = f"""
SELECT station_id, date_trunc('hour', event_ts) AS hour_start,
       count(*) AS total_attempts,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(NO_BATTERY)} AS no_battery_failures,
       {cnt(SYS_ERROR)} AS system_error_failures,
       {cnt(DONE)} AS completed_swaps,
       {cnt(ABANDON)} AS abandoned_attempts
FROM swap_events GROUP BY 1, 2
"""

STATION_HOUR_ANALYSIS_SQL = f"""
SELECT s.*, {", ".join("t." + c for c in TELEMETRY_COLUMNS)},
       CASE WHEN t.station_id IS NULL THEN 0 ELSE 1 END::INT AS telemetry_matched
FROM ({STATION_HOUR_SWAPS_SQL}) s
LEFT JOIN station_hourly_status t
  ON s.station_id = t.station_id AND s.hour_start = t.hour_start
"""

TELEMETRY_JOIN_VALIDATION_SQL = f"""
SELECT coalesce(sum(total_attempts), 0)::BIGINT AS total_attempts,
       coalesce(sum(failed_attempts), 0)::BIGINT AS failed_attempts,
       count(*) AS station_hour_rows,
       coalesce(sum(telemetry_matched), 0)::BIGINT AS matched_station_hours,
       round(100.0::DOUBLE * sum(telemetry_matched) / nullif(count(*), 0), 2) AS telemetry_match_pct
FROM ({STATION_HOUR_ANALYSIS_SQL}) a
"""

_INVENTORY_SQL = """CASE WHEN charged_2w_avg IS NULL THEN 'Unknown'
     WHEN charged_2w_avg < 3 THEN 'Low: below 3'
     WHEN charged_2w_avg < 6 THEN 'Moderate: 3 to below 6'
     ELSE 'High: 6 or more' END"""
_OUTAGE_SQL = """CASE WHEN outage_minutes IS NULL THEN 'Unknown'
     WHEN outage_minutes = 0 THEN 'No outage'
     WHEN outage_minutes <= 15 THEN '1-15 outage minutes'
     WHEN outage_minutes <= 30 THEN '16-30 outage minutes'
     ELSE 'More than 30 outage minutes' END"""
_QUARANTINE_SQL = """CASE WHEN packs_quarantined IS NULL THEN 'Unknown'
     WHEN packs_quarantined = 0 THEN 'No quarantined packs'
     WHEN packs_quarantined <= 2 THEN '1-2 quarantined packs'
     ELSE 'More than 2 quarantined packs' END"""
_TEMPERATURE_SQL = """CASE WHEN ambient_temp_c IS NULL THEN 'Unknown'
     WHEN ambient_temp_c < 20 THEN 'Below 20 C'
     WHEN ambient_temp_c < 30 THEN '20-29.9 C'
     WHEN ambient_temp_c < 40 THEN '30-39.9 C'
     ELSE '40 C or above' END"""


def _condition_sql(groups: list[tuple[str, str]], extra: tuple[str, ...]) -> str:
    keys = ", ".join(f"{expr} AS {name}" for name, expr in groups)
    sums = "".join(f", sum({m})::BIGINT AS {m}" for m in extra)
    return f"""
SELECT {keys}, count(*) AS station_hours,
       sum(total_attempts)::BIGINT AS total_attempts,
       sum(failed_attempts)::BIGINT AS failed_attempts,
       {rate("sum(failed_attempts)", "sum(total_attempts)")} AS failure_rate_pct{sums}
FROM ({STATION_HOUR_ANALYSIS_SQL}) a
GROUP BY {", ".join(str(i + 1) for i in range(len(groups)))}
"""


FAILURE_BY_INVENTORY_SQL = _condition_sql(
    [("inventory_group", _INVENTORY_SQL)], ("no_battery_failures", "completed_swaps")
)
FAILURE_BY_OUTAGE_SQL = _condition_sql(
    [("outage_group", _OUTAGE_SQL)], ("system_error_failures", "no_battery_failures")
)
FAILURE_BY_QUARANTINE_SQL = _condition_sql(
    [("quarantine_group", _QUARANTINE_SQL)], ("no_battery_failures",)
)
FAILURE_BY_TEMPERATURE_SQL = _condition_sql(
    [("temperature_group", _TEMPERATURE_SQL)], ("system_error_failures", "no_battery_failures")
)
FAILURE_BY_INVENTORY_AND_OUTAGE_SQL = _condition_sql(
    [("inventory_group", _INVENTORY_SQL), ("outage_group", _OUTAGE_SQL)], ()
)

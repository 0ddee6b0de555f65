"""Network KPIs: monthly, per city, per station, rankings and headline numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import (
    completed_revenue,
    count_where,
    is_failed,
    month_start,
    outcome_counts,
    pct,
    rounded_mean,
)
from swapgrid.functions.sqltext import ABANDON, DONE, FAILED, cnt, exact_mean, rate
from swapgrid.operators.quantiles import join_null_safe, exact_percentiles
from swapgrid.operators.rollups import (
    avg_wait,
    outcome_rollup,
    pair_with_station_city,
    resum,
    revenue,
)

CITY_METRICS = (
    "total_attempts",
    "completed_swaps",
    "failure_rate_pct",
    "abandonment_rate_pct",
    "completed_revenue_inr",
    "avg_queue_wait_sec",
)
STATION_RANK_METRICS = (
    "total_attempts",
    "completed_swaps",
    "failure_rate_pct",
    "completed_revenue_inr",
)


def monthly_network_totals(swaps: DataFrame) -> DataFrame:
    """Per calendar month of event_ts (NULL timestamps form a NULL month):
    attempts, outcomes, failure and abandonment rates, completed revenue and
    mean queue wait, in one pass."""
    totals = (
        swaps.groupBy(month_start().alias("month"))
        .agg(
            *outcome_counts(
                "total_attempts",
                "completed_swaps",
                "failed_attempts",
                "abandoned_attempts",
                "cancelled_attempts",
            ),
            completed_revenue(),
            rounded_mean("queue_wait_sec").alias("avg_queue_wait_sec"),
        )
    )
    return totals.select(
        "month",
        "total_attempts",
        "completed_swaps",
        "failed_attempts",
        "abandoned_attempts",
        "cancelled_attempts",
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        pct(F.col("abandoned_attempts"), F.col("total_attempts")).alias("abandonment_rate_pct"),
        "completed_revenue_inr",
        "avg_queue_wait_sec",
    )


def monthly_network_kpis(swaps: DataFrame) -> DataFrame:
    """The monthly totals with the exact median queue wait.

    The median is found by bucket refinement over (month, wait, count) rows
    (``quantiles.exact_percentiles``), so no task holds a month's waits.
    """
    months = swaps.withColumn("month", month_start())
    medians = exact_percentiles(months, ["month"], "queue_wait_sec", {"median_queue_wait_sec": 0.5})
    totals = monthly_network_totals(swaps)
    return join_null_safe(totals, medians, ["month"], "left").select(*totals.columns, "median_queue_wait_sec")


def _city_measures() -> list:
    return [
        "total_attempts",
        "completed_swaps",
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        pct(F.col("abandoned_attempts"), F.col("total_attempts")).alias("abandonment_rate_pct"),
    ]


def city_network_kpis(swaps: DataFrame, stations: DataFrame) -> DataFrame:
    """Swap KPIs per raw city of the swap's station (NULL city for unmatched
    swaps).  A station listed on several master rows counts its swaps once per
    row, as a plain left join of swaps to stations would."""
    paired = pair_with_station_city(outcome_rollup(swaps, "station_id"), stations)
    return resum(paired, "city").select(
        "city",
        *_city_measures(),
        revenue().alias("completed_revenue_inr"),
        avg_wait().alias("avg_queue_wait_sec"),
    )


def station_network_kpis(swaps: DataFrame, stations: DataFrame) -> DataFrame:
    """Swap KPIs per (station_id, city); a station with two city spellings in
    the master gives two rows, each counting all its swaps."""
    paired = pair_with_station_city(outcome_rollup(swaps, "station_id"), stations)
    return resum(paired, "station_id", "city").select(
        "station_id",
        "city",
        *_city_measures(),
        avg_wait().alias("avg_queue_wait_sec"),
        revenue().alias("completed_revenue_inr"),
    )


def city_monthly_kpis(swaps: DataFrame, stations: DataFrame) -> DataFrame:
    """Attempts, completed swaps, failure rate and revenue per (city, month)."""
    rollup = outcome_rollup(swaps, "station_id", month_start().alias("month"))
    paired = pair_with_station_city(rollup, stations)
    return resum(paired, "city", "month").select(
        "city",
        "month",
        "total_attempts",
        "completed_swaps",
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        revenue().alias("completed_revenue_inr"),
    )


def station_top10_completed(station_kpis: DataFrame) -> DataFrame:
    """Ten stations with the most completed swaps (ties by station, city)."""
    return station_kpis.orderBy(
        F.desc("completed_swaps"),
        F.asc_nulls_last("station_id"),
        F.asc_nulls_last("city"),
    ).limit(10)


def _unpivot(df: DataFrame, ids: list[str], metrics: tuple[str, ...]) -> DataFrame:
    return df.unpivot(
        ids,
        [F.col(m).cast("double").alias(m) for m in metrics],
        "metric",
        "value",
    )


def city_metric_ranks(city_kpis: DataFrame) -> DataFrame:
    """Every city ranked on each city KPI, highest value first (NULL last,
    ties by city with NULL city last)."""
    long = _unpivot(city_kpis, ["city"], CITY_METRICS)
    order = Window.partitionBy("metric").orderBy(
        F.desc_nulls_last("value"), F.asc_nulls_last("city")
    )
    return long.select(
        "metric", "city", "value", F.row_number().over(order).cast("int").alias("rank")
    )


def station_top15_by_metric(station_kpis: DataFrame) -> DataFrame:
    """Top 15 (station, city) rows for each of four station KPIs."""
    long = _unpivot(station_kpis, ["station_id", "city"], STATION_RANK_METRICS)
    order = Window.partitionBy("metric").orderBy(
        F.desc_nulls_last("value"),
        F.asc_nulls_last("station_id"),
        F.asc_nulls_last("city"),
    )
    return (
        long.withColumn("rank", F.row_number().over(order).cast("int"))
        .filter(F.col("rank") <= 15)
        .select("metric", "rank", "station_id", "city", "value")
    )


def executive_kpis(monthly_kpis: DataFrame, monthly_riders: DataFrame) -> DataFrame:
    """Latest-month completed swaps, revenue, failure rate and active riders,
    as (metric, month, value) rows."""
    latest = monthly_kpis.filter(F.col("month").isNotNull()).agg(
        F.max_by(
            F.struct("month", "completed_swaps", "completed_revenue_inr", "failure_rate_pct"),
            "month",
        ).alias("k")
    ).select("k.*")
    riders = monthly_riders.select("month", "monthly_active_riders")
    joined = latest.join(riders, on="month", how="left")
    return joined.select(
        "month",
        F.stack(
            F.lit(4),
            F.lit("completed_swaps"), F.col("completed_swaps").cast("double"),
            F.lit("completed_revenue_inr"), F.col("completed_revenue_inr").cast("double"),
            F.lit("active_riders"), F.coalesce(F.col("monthly_active_riders"), F.lit(0)).cast("double"),
            F.lit("failure_rate_pct"), F.col("failure_rate_pct").cast("double"),
        ).alias("metric", "value"),
    ).select("metric", "month", "value")


def station_locations(stations: DataFrame, swaps: DataFrame) -> DataFrame:
    """Stations with both coordinates present, with swap volume and failure
    rate counted from swaps of that station_id (no pairing with the master)."""
    located = (
        stations.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("station_id")
        .agg(F.min(F.struct("latitude", "longitude", "city")).alias("p"))
        .select("station_id", "p.city", "p.latitude", "p.longitude")
    )
    volume = swaps.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        count_where(is_failed()).alias("failed_attempts"),
    )
    joined = located.join(volume, on="station_id", how="left")
    return joined.select(
        "station_id",
        "city",
        "latitude",
        "longitude",
        F.coalesce(F.col("total_attempts"), F.lit(0)).alias("total_attempts"),
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
    )


# Reference SQL (DuckDB) stating what the reports above return.

MONTHLY_NETWORK_KPIS_SQL = f"""
SELECT date_trunc('month', event_ts)::DATE AS month,
       count(*) AS total_attempts,
       {cnt(DONE)} AS completed_swaps,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(ABANDON)} AS abandoned_attempts,
       {cnt("event_type = 'cancelled_by_rider'")} AS cancelled_attempts,
       {rate(cnt(FAILED))} AS failure_rate_pct,
       {rate(cnt(ABANDON))} AS abandonment_rate_pct,
       round(sum(amount_charged_inr) FILTER (WHERE {DONE}), 2) AS completed_revenue_inr,
       {exact_mean("queue_wait_sec")} AS avg_queue_wait_sec,
       median(queue_wait_sec) AS median_queue_wait_sec
FROM swap_events
GROUP BY 1
"""

_PAIRED_MEASURES = f"""
       count(*) AS total_attempts,
       {cnt(DONE)} AS completed_swaps,
       {rate(cnt(FAILED))} AS failure_rate_pct,
       {rate(cnt(ABANDON))} AS abandonment_rate_pct"""

CITY_NETWORK_KPIS_SQL = f"""
SELECT s.city, {_PAIRED_MEASURES},
       round(sum(e.amount_charged_inr) FILTER (WHERE {DONE}), 2) AS completed_revenue_inr,
       {exact_mean("e.queue_wait_sec")} AS avg_queue_wait_sec
FROM swap_events e LEFT JOIN stations s ON e.station_id = s.station_id
GROUP BY s.city
"""

STATION_NETWORK_KPIS_SQL = f"""
SELECT e.station_id, s.city, {_PAIRED_MEASURES},
       {exact_mean("e.queue_wait_sec")} AS avg_queue_wait_sec,
       round(sum(e.amount_charged_inr) FILTER (WHERE {DONE}), 2) AS completed_revenue_inr
FROM swap_events e LEFT JOIN stations s ON e.station_id = s.station_id
GROUP BY e.station_id, s.city
"""

CITY_MONTHLY_KPIS_SQL = f"""
SELECT s.city, date_trunc('month', e.event_ts)::DATE AS month,
       count(*) AS total_attempts,
       {cnt(DONE)} AS completed_swaps,
       {rate(cnt(FAILED))} AS failure_rate_pct,
       round(sum(e.amount_charged_inr) FILTER (WHERE {DONE}), 2) AS completed_revenue_inr
FROM swap_events e LEFT JOIN stations s ON e.station_id = s.station_id
GROUP BY 1, 2
"""

STATION_TOP10_COMPLETED_SQL = f"""
SELECT * FROM ({STATION_NETWORK_KPIS_SQL}) k
ORDER BY completed_swaps DESC, station_id ASC NULLS LAST, city ASC NULLS LAST
LIMIT 10
"""

CITY_METRIC_RANKS_SQL = f"""
WITH k AS ({CITY_NETWORK_KPIS_SQL}),
long AS (
    SELECT 'total_attempts' AS metric, city, total_attempts::DOUBLE AS value FROM k
    UNION ALL SELECT 'completed_swaps', city, completed_swaps::DOUBLE FROM k
    UNION ALL SELECT 'failure_rate_pct', city, failure_rate_pct FROM k
    UNION ALL SELECT 'abandonment_rate_pct', city, abandonment_rate_pct FROM k
    UNION ALL SELECT 'completed_revenue_inr', city, completed_revenue_inr FROM k
    UNION ALL SELECT 'avg_queue_wait_sec', city, avg_queue_wait_sec FROM k
)
SELECT metric, city, value,
       row_number() OVER (PARTITION BY metric
                          ORDER BY value DESC NULLS LAST, city ASC NULLS LAST)::INT AS rank
FROM long
"""

STATION_TOP15_BY_METRIC_SQL = f"""
WITH k AS ({STATION_NETWORK_KPIS_SQL}),
long AS (
    SELECT 'total_attempts' AS metric, station_id, city, total_attempts::DOUBLE AS value FROM k
    UNION ALL SELECT 'completed_swaps', station_id, city, completed_swaps::DOUBLE FROM k
    UNION ALL SELECT 'failure_rate_pct', station_id, city, failure_rate_pct FROM k
    UNION ALL SELECT 'completed_revenue_inr', station_id, city, completed_revenue_inr FROM k
),
ranked AS (
    SELECT metric, station_id, city, value,
           row_number() OVER (PARTITION BY metric ORDER BY value DESC NULLS LAST,
                              station_id ASC NULLS LAST, city ASC NULLS LAST)::INT AS rank
    FROM long
)
SELECT metric, rank, station_id, city, value FROM ranked WHERE rank <= 15
"""

EXECUTIVE_KPIS_SQL = f"""
WITH m AS ({MONTHLY_NETWORK_KPIS_SQL}),
latest AS (SELECT * FROM m WHERE month = (SELECT max(month) FROM m)),
mau AS (
    SELECT count(DISTINCT rider_id) AS riders
    FROM swap_events
    WHERE {DONE} AND event_ts IS NOT NULL
      AND date_trunc('month', event_ts)::DATE = (SELECT month FROM latest)
)
SELECT 'completed_swaps' AS metric, month, completed_swaps::DOUBLE AS value FROM latest
UNION ALL SELECT 'completed_revenue_inr', month, completed_revenue_inr FROM latest
UNION ALL SELECT 'active_riders', (SELECT month FROM latest), coalesce((SELECT riders FROM mau), 0)::DOUBLE
UNION ALL SELECT 'failure_rate_pct', month, failure_rate_pct FROM latest
"""

STATION_LOCATIONS_SQL = f"""
WITH located AS (
    SELECT station_id,
           first(city ORDER BY latitude, longitude, city NULLS FIRST) AS city,
           min(latitude) AS latitude,
           first(longitude ORDER BY latitude, longitude) AS longitude
    FROM stations
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    GROUP BY station_id
),
volume AS (
    SELECT station_id, count(*) AS total_attempts, {cnt(FAILED)} AS failed_attempts
    FROM swap_events GROUP BY station_id
)
SELECT l.station_id, l.city, l.latitude, l.longitude,
       coalesce(v.total_attempts, 0) AS total_attempts,
       {rate("v.failed_attempts", "v.total_attempts")} AS failure_rate_pct
FROM located l LEFT JOIN volume v ON l.station_id = v.station_id
"""

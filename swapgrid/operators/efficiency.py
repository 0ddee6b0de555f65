"""Queue waits, abandonment and revenue / energy efficiency per swap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import (
    EXACT_DECIMAL,
    count_where,
    is_abandoned_text,
    is_completed,
    month_start,
    rounded_mean,
    rounded_ratio,
    safe_div,
)
from swapgrid.functions.sqltext import DONE, cnt, exact_mean, exact_round
from swapgrid.operators.quantiles import exact_percentiles

DEFAULT_TARIFF_INR_PER_KWH = 9.0
TOP_N = 15
# Right-closed queue-wait bands (upper bound, label); the last band is open.
WAIT_BANDS = ((2, "≤2"), (5, "2–5"), (10, "5–10"), (20, "10–20"), (30, "20–30"), (None, "30+"))


def queue_wait_summary(swaps: DataFrame) -> DataFrame:
    """Mean, median and 90th percentile (linear interpolation) of non-negative
    queue waits in minutes, and how many there are."""
    minutes = swaps.filter(F.col("queue_wait_sec") >= 0).select(
        (F.col("queue_wait_sec") / F.lit(60.0)).alias("w")
    )
    # Exact quantiles by bucket refinement: a global percentile aggregate
    # would merge every distinct wait in one task.
    quantiles = exact_percentiles(minutes, [], "w", {"median": 0.5, "p90": 0.9})
    totals = minutes.agg(
        rounded_mean("w").alias("mean_wait_min"),
        F.count(F.lit(1)).alias("queue_records"),
        F.lit(0).alias("_one"),
    )
    return totals.join(quantiles.withColumn("_one", F.lit(0)), "_one", "left").select(
        "mean_wait_min",
        F.round("median", 2).alias("median_wait_min"),
        F.round("p90", 2).alias("p90_wait_min"),
        "queue_records",
    )


def _abandonment(df: DataFrame, key: str) -> DataFrame:
    return df.select(
        key,
        "abandoned",
        "total",
        (F.lit(100.0) * F.col("abandoned") / F.col("total")).alias("abandonment_rate_pct"),
    ).orderBy(F.desc("abandonment_rate_pct"), F.asc(key)).limit(TOP_N)


def abandonment_by_station(swaps: DataFrame) -> DataFrame:
    """Fifteen stations with the highest share of abandoned or cancelled swaps."""
    per_station = (
        swaps.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            count_where(is_abandoned_text()).alias("abandoned"),
            F.count(F.lit(1)).alias("total"),
        )
    )
    return _abandonment(per_station, "station_id")


def abandonment_by_city(swaps: DataFrame, stations: DataFrame) -> DataFrame:
    """Fifteen cities with the highest share of abandoned or cancelled swaps.

    Swaps are counted per station first; only those counts meet the station
    master (inner pairing: unmatched swaps and NULL cities drop out)."""
    per_station = swaps.groupBy("station_id").agg(
        count_where(is_abandoned_text()).alias("abandoned"),
        F.count(F.lit(1)).alias("total"),
    )
    cities = stations.filter(F.col("city").isNotNull()).select("station_id", "city")
    per_city = (
        per_station.join(cities, on="station_id", how="inner")
        .groupBy("city")
        .agg(F.sum("abandoned").alias("abandoned"), F.sum("total").alias("total"))
    )
    return _abandonment(per_city, "city")


def abandonment_by_wait_band(swaps: DataFrame) -> DataFrame:
    """Abandonment rate per right-closed queue-wait band in minutes; all six bands are
    returned, an empty band with a NULL rate."""
    w = F.col("queue_wait_sec") / 60
    band_no = None
    for i, (upper, _) in enumerate(WAIT_BANDS, start=1):
        if upper is None:
            band_no = band_no.otherwise(F.lit(i))
        else:
            band_no = (F.when(w <= upper, F.lit(i)) if band_no is None
                       else band_no.when(w <= upper, F.lit(i)))
    banded = swaps.filter(w.isNotNull()).select(band_no.alias("b"), is_abandoned_text().alias("a"))
    counts = banded.agg(
        *[
            agg
            for i in range(1, len(WAIT_BANDS) + 1)
            for agg in (
                count_where(F.col("b") == i).alias(f"n{i}"),
                count_where((F.col("b") == i) & F.col("a")).alias(f"a{i}"),
            )
        ]
    )
    return counts.select(
        F.stack(
            F.lit(len(WAIT_BANDS)),
            *[
                part
                for i, (_, label) in enumerate(WAIT_BANDS, start=1)
                for part in (
                    F.lit(label),
                    F.lit(i),
                    safe_div(F.lit(100.0) * F.col(f"a{i}"), F.col(f"n{i}")),
                )
            ],
        ).alias("wait_band", "band_order", "abandonment_rate_pct")
    )


def monthly_efficiency(
    monthly_kpis: DataFrame,
    telemetry: DataFrame,
    tariff_inr_per_kwh: float = DEFAULT_TARIFF_INR_PER_KWH,
) -> DataFrame:
    """Revenue and grid energy cost per completed swap for the latest 15
    months; energy is the month's summed telemetry grid_kwh (summed exactly,
    so the result does not depend on how rows are partitioned)."""
    energy = telemetry.groupBy(month_start("hour_start").alias("month")).agg(
        F.sum(F.col("grid_kwh").cast(EXACT_DECIMAL)).alias("grid_kwh")
    )
    months = monthly_kpis.filter(F.col("month").isNotNull()).select(
        "month", "completed_swaps", "completed_revenue_inr"
    )
    joined = months.join(energy, on="month", how="left")
    cost = F.col("grid_kwh") * F.lit(tariff_inr_per_kwh).cast("decimal(12,4)")
    result = joined.select(
        "month",
        "completed_swaps",
        F.round("completed_revenue_inr", 2).alias("completed_revenue_inr"),
        rounded_ratio(F.col("completed_revenue_inr"), F.col("completed_swaps")).alias(
            "revenue_per_completed_swap_inr"
        ),
        F.round("grid_kwh", 2).cast("double").alias("grid_kwh"),
        F.round(cost, 2).cast("double").alias("energy_cost_inr"),
        rounded_ratio(cost, F.col("completed_swaps")).alias("energy_cost_per_completed_swap_inr"),
    )
    return result.orderBy(F.desc("month")).limit(TOP_N)


def station_efficiency_revenue(swaps: DataFrame) -> DataFrame:
    """Fifteen stations with the highest revenue per completed swap."""
    per_station = (
        swaps.filter(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            count_where(is_completed()).alias("completed_swaps"),
            F.sum(F.when(is_completed(), F.col("amount_charged_inr"))).alias("revenue"),
        )
    )
    per_swap = safe_div(F.col("revenue"), F.col("completed_swaps"))
    return (
        per_station.select(
            "station_id",
            "completed_swaps",
            F.round("revenue", 2).alias("completed_revenue_inr"),
            rounded_ratio(F.col("revenue"), F.col("completed_swaps")).alias(
                "revenue_per_completed_swap_inr"
            ),
            per_swap.alias("rank_value"),
        )
        .orderBy(F.desc_nulls_last("rank_value"), F.asc("station_id"))
        .limit(TOP_N)
        .drop("rank_value")
    )


def station_efficiency_kwh(swaps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Fifteen stations using the least grid energy per completed swap."""
    completed = (
        swaps.filter(is_completed() & F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("completed_swaps"))
    )
    energy = telemetry.groupBy("station_id").agg(
        F.sum(F.col("grid_kwh").cast(EXACT_DECIMAL)).alias("grid_kwh")
    )
    return (
        completed.join(energy, on="station_id", how="inner")
        .filter(F.col("grid_kwh").isNotNull())
        .select(
            "station_id",
            "completed_swaps",
            F.round("grid_kwh", 3).cast("double").alias("grid_kwh"),
            rounded_ratio(F.col("grid_kwh"), F.col("completed_swaps"), 3).alias(
                "kwh_per_completed_swap"
            ),
            (F.col("grid_kwh") / F.col("completed_swaps")).alias("rank_value"),
        )
        .orderBy(F.asc("rank_value"), F.asc("station_id"))
        .limit(TOP_N)
        .drop("rank_value")
    )


def station_contribution_margin(
    swaps: DataFrame, telemetry: DataFrame, batteries: DataFrame, tariff_inr_per_kwh: float = 9.0, battery_life_swaps: int = 1500
) -> DataFrame:
    """What each station earns per month after grid energy and the wear of the batteries it hands out.

    A swap wears a battery by its purchase cost over the swaps it lasts for.
    Swaps are added up per station, month and battery before they meet the
    battery master.
    """
    or_zero = lambda column: F.coalesce(column, F.lit(0.0)).alias(column)
    costs = batteries.groupBy(F.col("battery_id").alias("battery_out_id")).agg(F.max("purchase_cost_inr").alias("cost"))
    sold = (
        swaps.where(is_completed() & F.col("station_id").isNotNull() & F.col("event_ts").isNotNull())
        .groupBy("station_id", month_start().alias("month"), "battery_out_id")
        .agg(F.count("*").alias("swaps"), F.sum("amount_charged_inr").alias("revenue_inr"))
        .join(costs, "battery_out_id", "left")
        .groupBy("station_id", "month")
        .agg(
            F.sum("swaps").alias("completed_swaps"),
            F.sum("revenue_inr").alias("revenue_inr"),
            F.sum(F.col("swaps") * F.col("cost") / battery_life_swaps).alias("battery_wear_inr"),
            F.sum(F.when(F.col("cost").isNull(), F.col("swaps"))).alias("uncosted_swaps"),
        )
    )
    energy = (
        telemetry.where("station_id is not null and hour_start is not null")
        .groupBy("station_id", month_start("hour_start").alias("month"))
        .agg((F.sum("grid_kwh") * tariff_inr_per_kwh).alias("energy_cost_inr"))
    )
    count = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return (
        sold.join(energy, ["station_id", "month"], "full")
        .select(
            "station_id", "month", count("completed_swaps"), or_zero("revenue_inr"), or_zero("energy_cost_inr"), or_zero("battery_wear_inr"), count("uncosted_swaps")
        )
        .withColumn("contribution_margin_inr", F.col("revenue_inr") - F.col("energy_cost_inr") - F.col("battery_wear_inr"))
    )


# Reference SQL (DuckDB) stating what the reports above return.

QUEUE_WAIT_SUMMARY_SQL = f"""
SELECT {exact_mean("w")} AS mean_wait_min, round(median(w), 2) AS median_wait_min,
       round(quantile_cont(w, 0.9), 2) AS p90_wait_min, count(*) AS queue_records
FROM (SELECT queue_wait_sec / 60.0 AS w FROM swap_events WHERE queue_wait_sec >= 0) q
"""

_ABANDONED_SQL = "coalesce(regexp_matches(lower(trim(event_type)), 'abandon|cancel'), false)"

ABANDONMENT_BY_STATION_SQL = f"""
SELECT station_id, count(*) FILTER (WHERE {_ABANDONED_SQL}) AS abandoned, count(*) AS total,
       100.0::DOUBLE * count(*) FILTER (WHERE {_ABANDONED_SQL}) / count(*) AS abandonment_rate_pct
FROM swap_events WHERE station_id IS NOT NULL GROUP BY 1
ORDER BY abandonment_rate_pct DESC, station_id ASC LIMIT 15
"""

ABANDONMENT_BY_CITY_SQL = f"""
SELECT s.city, count(*) FILTER (WHERE {_ABANDONED_SQL}) AS abandoned, count(*) AS total,
       100.0::DOUBLE * count(*) FILTER (WHERE {_ABANDONED_SQL}) / count(*) AS abandonment_rate_pct
FROM swap_events e JOIN stations s ON e.station_id = s.station_id
WHERE s.city IS NOT NULL GROUP BY 1
ORDER BY abandonment_rate_pct DESC, city ASC LIMIT 15
"""

ABANDONMENT_BY_WAIT_BAND_SQL = f"""
WITH bands(wait_band, band_order) AS (
    VALUES ('≤2', 1), ('2–5', 2), ('5–10', 3), ('10–20', 4), ('20–30', 5), ('30+', 6)
),
b AS (
    SELECT CASE WHEN queue_wait_sec <= 120 THEN 1 WHEN queue_wait_sec <= 300 THEN 2
                WHEN queue_wait_sec <= 600 THEN 3 WHEN queue_wait_sec <= 1200 THEN 4
                WHEN queue_wait_sec <= 1800 THEN 5 ELSE 6 END AS band_order,
           {_ABANDONED_SQL} AS a
    FROM swap_events WHERE queue_wait_sec IS NOT NULL
)
SELECT bands.wait_band, bands.band_order::INT AS band_order,
       100.0::DOUBLE * count(*) FILTER (WHERE b.a) / nullif(count(b.band_order), 0) AS abandonment_rate_pct
FROM bands LEFT JOIN b ON bands.band_order = b.band_order
GROUP BY 1, 2
"""

MONTHLY_EFFICIENCY_SQL = f"""
WITH k AS (
    SELECT date_trunc('month', event_ts)::DATE AS month, {cnt(DONE)} AS completed_swaps,
           round(sum(amount_charged_inr) FILTER (WHERE {DONE}), 2) AS completed_revenue_inr
    FROM swap_events WHERE event_ts IS NOT NULL GROUP BY 1
),
g AS (
    SELECT date_trunc('month', hour_start)::DATE AS month,
           sum(grid_kwh::DECIMAL(38,12)) AS grid_kwh
    FROM station_hourly_status GROUP BY 1
)
SELECT k.month, k.completed_swaps, k.completed_revenue_inr,
       {exact_round("k.completed_revenue_inr", "k.completed_swaps")} AS revenue_per_completed_swap_inr,
       {exact_round("g.grid_kwh")} AS grid_kwh,
       {exact_round("g.grid_kwh * 9")} AS energy_cost_inr,
       {exact_round("g.grid_kwh * 9", "k.completed_swaps")} AS energy_cost_per_completed_swap_inr
FROM k LEFT JOIN g ON k.month = g.month
ORDER BY k.month DESC LIMIT 15
"""

STATION_EFFICIENCY_REVENUE_SQL = f"""
WITH s AS (
    SELECT station_id, {cnt(DONE)} AS completed_swaps,
           sum(amount_charged_inr) FILTER (WHERE {DONE}) AS revenue
    FROM swap_events WHERE station_id IS NOT NULL GROUP BY 1
)
SELECT station_id, completed_swaps, round(revenue, 2) AS completed_revenue_inr,
       {exact_round("revenue", "completed_swaps")} AS revenue_per_completed_swap_inr
FROM s ORDER BY revenue / nullif(completed_swaps, 0) DESC NULLS LAST, station_id ASC LIMIT 15
"""

STATION_EFFICIENCY_KWH_SQL = f"""
WITH c AS (
    SELECT station_id, count(*) AS completed_swaps FROM swap_events
    WHERE {DONE} AND station_id IS NOT NULL GROUP BY 1
),
g AS (SELECT station_id, sum(grid_kwh::DECIMAL(38,12)) AS grid_kwh FROM station_hourly_status GROUP BY 1)
SELECT c.station_id, c.completed_swaps, {exact_round("g.grid_kwh", "1", 3)} AS grid_kwh,
       {exact_round("g.grid_kwh", "c.completed_swaps", 3)} AS kwh_per_completed_swap
FROM c JOIN g ON c.station_id = g.station_id
WHERE g.grid_kwh IS NOT NULL
ORDER BY g.grid_kwh / c.completed_swaps ASC, c.station_id ASC LIMIT 15
"""

STATION_CONTRIBUTION_MARGIN_SQL = f"""
WITH cost AS (SELECT battery_id, max(purchase_cost_inr) AS cost FROM batteries GROUP BY 1),
parts AS (
    SELECT station_id, date_trunc('month', event_ts)::DATE AS month, 1 AS swaps, coalesce(amount_charged_inr, 0) AS revenue, 0.0::DOUBLE AS energy,
           coalesce(cost / 1500, 0) AS wear, (cost IS NULL)::INT AS uncosted
    FROM swap_events LEFT JOIN cost ON battery_id = battery_out_id WHERE {DONE} AND event_ts IS NOT NULL
    UNION ALL
    SELECT station_id, date_trunc('month', hour_start)::DATE, 0, 0, 9 * coalesce(grid_kwh, 0), 0, 0 FROM station_hourly_status WHERE hour_start IS NOT NULL
)
SELECT station_id, month, sum(swaps)::BIGINT AS completed_swaps, sum(revenue)::DOUBLE AS revenue_inr, sum(energy)::DOUBLE AS energy_cost_inr,
       sum(wear)::DOUBLE AS battery_wear_inr, sum(uncosted)::BIGINT AS uncosted_swaps, sum(revenue - energy - wear)::DOUBLE AS contribution_margin_inr
FROM parts WHERE station_id IS NOT NULL GROUP BY 1, 2
"""

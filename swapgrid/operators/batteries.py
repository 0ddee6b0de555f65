"""Battery health: master coercion, quality, health bands, breakdowns, usage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.dates import band, parse_text_date
from swapgrid.functions.outcomes import count_where, outcome_counts, pct, rounded_mean
from swapgrid.functions.sqltext import (
    ABANDON,
    DONE,
    FAILED,
    NO_BATTERY,
    SYS_ERROR,
    cnt,
    exact_mean,
    rate,
)

DATE_COLUMNS = ("manufacture_date", "commission_date", "retired_date")
DEFAULT_CUTOFF = dt.date(2025, 6, 30)


def coerce_battery_columns(batteries: DataFrame) -> DataFrame:
    """Battery master with its text dates parsed strictly (bad text to NULL);
    every row and column kept in input order."""
    return batteries.select(
        *[
            parse_text_date(name).alias(name) if name in DATE_COLUMNS else F.col(name)
            for name in batteries.columns
        ]
    )


def health_category(col: str = "current_soh_pct") -> Column:
    """First-match health band of a state-of-health percentage."""
    c = F.col(col)
    return band(
        c,
        [
            (c >= 90, "Excellent (90%+)"),
            (c >= 80, "Good (80-89.9%)"),
            (c >= 70, "Aging (70-79.9%)"),
            (None, "Critical (<70%)"),
        ],
    )


def battery_features(batteries: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Coerced master plus SOH change, reported degradation, health band and
    age in days (to retirement, or to ``cutoff`` while in service; NULL when
    commission is unknown or the age would be negative)."""
    coerced = coerce_battery_columns(batteries)
    end = F.coalesce(F.col("retired_date"), F.lit(cutoff))
    age = F.datediff(end, F.col("commission_date"))
    return coerced.select(
        *coerced.columns,
        (F.col("current_soh_pct") - F.col("initial_soh_pct")).alias("soh_change_pct"),
        (F.col("initial_soh_pct") - F.col("current_soh_pct")).alias("reported_degradation_pct"),
        health_category().alias("health_category"),
        F.when(age >= 0, age).cast("int").alias("age_days"),
    )


def battery_quality(batteries: DataFrame) -> DataFrame:
    """One-row quality summary of the battery master."""
    c = F.col
    coerced = coerce_battery_columns(batteries)
    return coerced.agg(
        F.count(F.lit(1)).alias("total_batteries"),
        (
            F.count_distinct("battery_id")
            + F.when(count_where(c("battery_id").isNull()) > 0, 1).otherwise(0)
        ).alias("distinct_ids"),
        count_where(c("initial_soh_pct").isNull()).alias("missing_initial_soh"),
        count_where(c("current_soh_pct").isNull()).alias("missing_current_soh"),
        count_where(c("initial_soh_pct") < 0).alias("initial_soh_below_0"),
        count_where(c("initial_soh_pct") > 100).alias("initial_soh_above_100"),
        count_where(c("current_soh_pct") < 0).alias("current_soh_below_0"),
        count_where(c("current_soh_pct") > 100).alias("current_soh_above_100"),
        count_where(c("initial_soh_pct") - c("current_soh_pct") < 0).alias(
            "negative_reported_degradation"
        ),
        count_where(c("commission_date").isNull()).alias("missing_commission_date"),
        count_where(c("retired_date") < c("commission_date")).alias("retired_before_commission"),
    ).select(
        "total_batteries",
        (c("total_batteries") - c("distinct_ids")).alias("duplicate_battery_ids"),
        "missing_initial_soh",
        "missing_current_soh",
        "initial_soh_below_0",
        "initial_soh_above_100",
        "current_soh_below_0",
        "current_soh_above_100",
        "negative_reported_degradation",
        "missing_commission_date",
        "retired_before_commission",
    )


def _mean(col: str, alias: str) -> Column:
    return rounded_mean(col).alias(alias)


def battery_health_overall(features: DataFrame) -> DataFrame:
    """One-row fleet health summary over battery_features rows."""
    return features.agg(
        F.count(F.lit(1)).alias("total_batteries"),
        F.count("current_soh_pct").alias("valid_current_soh"),
        _mean("initial_soh_pct", "average_initial_soh_pct"),
        _mean("current_soh_pct", "average_current_soh_pct"),
        _mean("reported_degradation_pct", "average_reported_degradation_pct"),
        count_where(F.col("current_soh_pct") < 80).alias("batteries_below_80_soh"),
        count_where(F.col("current_soh_pct") < 70).alias("batteries_below_70_soh"),
        F.count("retired_date").alias("retired_batteries"),
        _mean("age_days", "average_age_days"),
    )


def battery_health_distribution(features: DataFrame) -> DataFrame:
    """Distinct batteries, mean SOH and age per health band."""
    return features.groupBy("health_category").agg(
        F.count_distinct("battery_id").alias("battery_count"),
        _mean("current_soh_pct", "average_current_soh_pct"),
        _mean("initial_soh_pct", "average_initial_soh_pct"),
        _mean("age_days", "average_age_days"),
    )


def battery_health_by_pack_type(features: DataFrame) -> DataFrame:
    """Health, degradation, age and retirements per raw pack type."""
    return features.groupBy("pack_type").agg(
        F.count_distinct("battery_id").alias("battery_count"),
        _mean("initial_soh_pct", "average_initial_soh_pct"),
        _mean("current_soh_pct", "average_current_soh_pct"),
        _mean("reported_degradation_pct", "average_degradation_pct"),
        _mean("age_days", "average_age_days"),
        F.count("retired_date").alias("retired_batteries"),
    )


def battery_health_by_supplier(features: DataFrame) -> DataFrame:
    """Health, degradation and retirements per raw supplier."""
    return features.groupBy("supplier").agg(
        F.count_distinct("battery_id").alias("battery_count"),
        _mean("initial_soh_pct", "average_initial_soh_pct"),
        _mean("current_soh_pct", "average_current_soh_pct"),
        _mean("reported_degradation_pct", "average_degradation_pct"),
        F.count("retired_date").alias("retired_batteries"),
    )


def battery_health_by_lot(batteries: DataFrame) -> DataFrame:
    """Rows and mean current SOH per (manufacturing lot, supplier)."""
    return batteries.groupBy("manufacturing_lot", "supplier").agg(
        F.count(F.lit(1)).alias("battery_count"),
        _mean("current_soh_pct", "average_current_soh_pct"),
    )


def battery_retirement_reasons(features: DataFrame) -> DataFrame:
    """Retired batteries per raw retirement reason with mean SOH and age."""
    return (
        features.filter(F.col("retired_date").isNotNull())
        .groupBy("retirement_reason")
        .agg(
            F.count_distinct("battery_id").alias("retired_battery_count"),
            _mean("current_soh_pct", "average_current_soh_pct"),
            _mean("age_days", "average_age_days"),
        )
    )


def incoming_soh_category(col: str = "soh_in_pct") -> Column:
    c = F.col(col)
    return band(
        c,
        [
            (c < 70, "Below 70%"),
            (c < 80, "70-79.9%"),
            (c < 90, "80-89.9%"),
            (None, "90%+"),
        ],
    )


def swap_outcomes_by_incoming_soh(swaps: DataFrame) -> DataFrame:
    """Swap outcomes, failure rate and mean wait per health band of the
    incoming battery."""
    return swaps.groupBy(incoming_soh_category().alias("incoming_soh_category")).agg(
        *outcome_counts(
            "total_attempts",
            "completed_swaps",
            "failed_attempts",
            "no_battery_failures",
            "system_error_failures",
            "abandoned_attempts",
        ),
        rounded_mean("queue_wait_sec").alias("avg_queue_wait_sec"),
    ).select(
        "incoming_soh_category",
        "total_attempts",
        "completed_swaps",
        "failed_attempts",
        "no_battery_failures",
        "system_error_failures",
        "abandoned_attempts",
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        "avg_queue_wait_sec",
    )


def battery_usage_counts(swaps: DataFrame) -> DataFrame:
    """Appearances of each battery as incoming and outgoing pack.

    Both id columns are stacked into one stream and counted per id in a single
    map-side-combined aggregation."""
    stacked = swaps.select(
        F.stack(
            F.lit(2),
            F.col("battery_in_id"), F.lit(1), F.lit(0),
            F.col("battery_out_id"), F.lit(0), F.lit(1),
        ).alias("battery_id", "is_in", "is_out")
    ).filter(F.col("battery_id").isNotNull())
    return stacked.groupBy("battery_id").agg(
        F.sum("is_in").cast("long").alias("incoming_appearances"),
        F.sum("is_out").cast("long").alias("outgoing_appearances"),
    ).withColumn(
        "total_appearances", F.col("incoming_appearances") + F.col("outgoing_appearances")
    )


def battery_usage_vs_soh(usage: DataFrame, batteries: DataFrame) -> DataFrame:
    """Least-squares line of current SOH (y) on total appearances (x) per raw
    pack type with at least three points; slope, intercept and r2 are NULL
    when every x is equal."""
    points = (
        batteries.filter(F.col("current_soh_pct").isNotNull())
        .select("battery_id", "pack_type", F.col("current_soh_pct").alias("y"))
        .join(usage.select("battery_id", "total_appearances"), on="battery_id", how="left")
        .withColumn("x", F.coalesce(F.col("total_appearances"), F.lit(0)).cast("double"))
    )
    fit = points.groupBy("pack_type").agg(
        F.count(F.lit(1)).alias("points"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    ).filter(F.col("points") >= 3)
    slope = F.col("cxy") / F.nullif(F.col("vx"), F.lit(0.0))
    return fit.select(
        "pack_type",
        "points",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(
            F.col("vx") != 0,
            F.col("cxy") * F.col("cxy") / F.nullif(F.col("vx") * F.col("vy"), F.lit(0.0)),
        ).alias("r2"),
    )


def battery_soh_monthly_trend(features: DataFrame) -> DataFrame:
    """Mean current SOH per commissioning month, every month from the first to
    the last present (gaps with 0 batteries and NULL mean)."""
    dated = features.filter(F.col("commission_date").isNotNull()).withColumn(
        "month", F.trunc("commission_date", "month")
    )
    per_month = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("batteries"),
        F.avg("current_soh_pct").alias("average_current_soh_pct"),
    )
    calendar = dated.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    return calendar.join(per_month, on="month", how="left").select(
        "month",
        F.coalesce(F.col("batteries"), F.lit(0)).alias("batteries"),
        "average_current_soh_pct",
    )


# Reference SQL (DuckDB) stating what the reports above return.


def _text_date_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(trim({col}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN try_strptime(trim({col}), '%Y-%m-%d')::DATE END"
    )


COERCE_BATTERY_COLUMNS_SQL = f"""
SELECT battery_id, pack_type, supplier, manufacturing_lot,
       {_text_date_sql("manufacture_date")} AS manufacture_date,
       {_text_date_sql("commission_date")} AS commission_date,
       {_text_date_sql("retired_date")} AS retired_date,
       retirement_reason, rated_capacity_kwh, purchase_cost_inr, initial_soh_pct, current_soh_pct
FROM batteries
"""

BATTERY_FEATURES_SQL = f"""
WITH c AS ({COERCE_BATTERY_COLUMNS_SQL}),
a AS (SELECT *, date_diff('day', commission_date, coalesce(retired_date, DATE '2025-06-30')) AS age
      FROM c)
SELECT battery_id, pack_type, supplier, manufacturing_lot, manufacture_date, commission_date,
       retired_date, retirement_reason, rated_capacity_kwh, purchase_cost_inr, initial_soh_pct,
       current_soh_pct,
       current_soh_pct - initial_soh_pct AS soh_change_pct,
       initial_soh_pct - current_soh_pct AS reported_degradation_pct,
       CASE WHEN current_soh_pct IS NULL THEN 'Unknown'
            WHEN current_soh_pct >= 90 THEN 'Excellent (90%+)'
            WHEN current_soh_pct >= 80 THEN 'Good (80-89.9%)'
            WHEN current_soh_pct >= 70 THEN 'Aging (70-79.9%)'
            ELSE 'Critical (<70%)' END AS health_category,
       CASE WHEN age >= 0 THEN age END::INT AS age_days
FROM a
"""

BATTERY_QUALITY_SQL = f"""
WITH c AS ({COERCE_BATTERY_COLUMNS_SQL})
SELECT count(*) AS total_batteries,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT battery_id FROM batteries)) AS duplicate_battery_ids,
       {cnt("initial_soh_pct IS NULL")} AS missing_initial_soh,
       {cnt("current_soh_pct IS NULL")} AS missing_current_soh,
       {cnt("initial_soh_pct < 0")} AS initial_soh_below_0,
       {cnt("initial_soh_pct > 100")} AS initial_soh_above_100,
       {cnt("current_soh_pct < 0")} AS current_soh_below_0,
       {cnt("current_soh_pct > 100")} AS current_soh_above_100,
       {cnt("initial_soh_pct - current_soh_pct < 0")} AS negative_reported_degradation,
       {cnt("commission_date IS NULL")} AS missing_commission_date,
       {cnt("retired_date < commission_date")} AS retired_before_commission
FROM c
"""

BATTERY_HEALTH_OVERALL_SQL = f"""
SELECT count(*) AS total_batteries, count(current_soh_pct) AS valid_current_soh,
       {exact_mean("initial_soh_pct")} AS average_initial_soh_pct,
       {exact_mean("current_soh_pct")} AS average_current_soh_pct,
       {exact_mean("reported_degradation_pct")} AS average_reported_degradation_pct,
       {cnt("current_soh_pct < 80")} AS batteries_below_80_soh,
       {cnt("current_soh_pct < 70")} AS batteries_below_70_soh,
       count(retired_date) AS retired_batteries,
       {exact_mean("age_days")} AS average_age_days
FROM ({BATTERY_FEATURES_SQL}) f
"""

BATTERY_HEALTH_DISTRIBUTION_SQL = f"""
SELECT health_category, count(DISTINCT battery_id) AS battery_count,
       {exact_mean("current_soh_pct")} AS average_current_soh_pct,
       {exact_mean("initial_soh_pct")} AS average_initial_soh_pct,
       {exact_mean("age_days")} AS average_age_days
FROM ({BATTERY_FEATURES_SQL}) f GROUP BY 1
"""

BATTERY_HEALTH_BY_PACK_TYPE_SQL = f"""
SELECT pack_type, count(DISTINCT battery_id) AS battery_count,
       {exact_mean("initial_soh_pct")} AS average_initial_soh_pct,
       {exact_mean("current_soh_pct")} AS average_current_soh_pct,
       {exact_mean("reported_degradation_pct")} AS average_degradation_pct,
       {exact_mean("age_days")} AS average_age_days,
       count(retired_date) AS retired_batteries
FROM ({BATTERY_FEATURES_SQL}) f GROUP BY 1
"""

BATTERY_HEALTH_BY_SUPPLIER_SQL = f"""
SELECT supplier, count(DISTINCT battery_id) AS battery_count,
       {exact_mean("initial_soh_pct")} AS average_initial_soh_pct,
       {exact_mean("current_soh_pct")} AS average_current_soh_pct,
       {exact_mean("reported_degradation_pct")} AS average_degradation_pct,
       count(retired_date) AS retired_batteries
FROM ({BATTERY_FEATURES_SQL}) f GROUP BY 1
"""

BATTERY_HEALTH_BY_LOT_SQL = f"""
SELECT manufacturing_lot, supplier, count(*) AS battery_count,
       {exact_mean("current_soh_pct")} AS average_current_soh_pct
FROM batteries GROUP BY 1, 2
"""

BATTERY_RETIREMENT_REASONS_SQL = f"""
SELECT retirement_reason, count(DISTINCT battery_id) AS retired_battery_count,
       {exact_mean("current_soh_pct")} AS average_current_soh_pct,
       {exact_mean("age_days")} AS average_age_days
FROM ({BATTERY_FEATURES_SQL}) f WHERE retired_date IS NOT NULL GROUP BY 1
"""

SWAP_OUTCOMES_BY_INCOMING_SOH_SQL = f"""
SELECT CASE WHEN soh_in_pct IS NULL THEN 'Unknown'
            WHEN soh_in_pct < 70 THEN 'Below 70%'
            WHEN soh_in_pct < 80 THEN '70-79.9%'
            WHEN soh_in_pct < 90 THEN '80-89.9%'
            ELSE '90%+' END AS incoming_soh_category,
       count(*) AS total_attempts,
       {cnt(DONE)} AS completed_swaps,
       {cnt(FAILED)} AS failed_attempts,
       {cnt(NO_BATTERY)} AS no_battery_failures,
       {cnt(SYS_ERROR)} AS system_error_failures,
       {cnt(ABANDON)} AS abandoned_attempts,
       {rate(cnt(FAILED))} AS failure_rate_pct,
       {exact_mean("queue_wait_sec")} AS avg_queue_wait_sec
FROM swap_events GROUP BY 1
"""

BATTERY_USAGE_COUNTS_SQL = """
WITH u AS (
    SELECT battery_in_id AS battery_id, 1 AS i, 0 AS o FROM swap_events WHERE battery_in_id IS NOT NULL
    UNION ALL
    SELECT battery_out_id, 0, 1 FROM swap_events WHERE battery_out_id IS NOT NULL
)
SELECT battery_id, sum(i)::BIGINT AS incoming_appearances, sum(o)::BIGINT AS outgoing_appearances,
       (sum(i) + sum(o))::BIGINT AS total_appearances
FROM u GROUP BY 1
"""

BATTERY_USAGE_VS_SOH_SQL = f"""
WITH p AS (
    SELECT b.pack_type, coalesce(u.total_appearances, 0)::DOUBLE AS x, b.current_soh_pct AS y
    FROM batteries b LEFT JOIN ({BATTERY_USAGE_COUNTS_SQL}) u ON b.battery_id = u.battery_id
    WHERE b.current_soh_pct IS NOT NULL
)
SELECT pack_type, count(*) AS points,
       CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM p GROUP BY 1 HAVING count(*) >= 3
"""

BATTERY_SOH_MONTHLY_TREND_SQL = f"""
WITH f AS (
    SELECT date_trunc('month', commission_date)::DATE AS month, current_soh_pct
    FROM ({BATTERY_FEATURES_SQL}) x WHERE commission_date IS NOT NULL
),
cal AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM f
)
SELECT cal.month, count(f.month) AS batteries, avg(f.current_soh_pct) AS average_current_soh_pct
FROM cal LEFT JOIN f ON cal.month = f.month GROUP BY 1
"""

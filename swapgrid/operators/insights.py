"""Findings tables: (category, metric, value, interpretation) rows built from
the small rider aggregates, plus short executive headlines.

All inputs here are already aggregated (a handful of rows per segment, month
or status), so windows over the whole input are cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINDINGS_COLUMNS = ("category", "metric", "value", "interpretation")
JAN_2024 = dt.date(2024, 1, 1)
JAN_2024_MONTHS = (1, 3, 6, 12)


def _finding(category: str, metric: Column | str, value: Column, text: Column) -> list[Column]:
    metric_col = F.lit(metric) if isinstance(metric, str) else metric
    return [F.lit(category), metric_col, value.cast("double"), text]


def _rows(df: DataFrame, findings: list[list[Column]]) -> DataFrame:
    return df.select(
        F.stack(F.lit(len(findings)), *[c for f in findings for c in f]).alias(*FINDINGS_COLUMNS)
    )


def union_findings(*parts: DataFrame) -> DataFrame:
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def segment_findings(segment_summary: DataFrame) -> DataFrame:
    """Engagement totals and each segment's riders, swaps, revenue and shares."""
    everything = Window.partitionBy()
    with_totals = segment_summary.select(
        "rider_segment",
        F.col("rider_count").cast("double").alias("riders"),
        F.col("completed_swaps").cast("double").alias("swaps"),
        F.coalesce(F.col("total_revenue_inr"), F.lit(0.0)).alias("revenue"),
        F.sum("rider_count").over(everything).cast("double").alias("all_riders"),
        F.sum(F.coalesce(F.col("total_revenue_inr"), F.lit(0.0))).over(everything).alias("all_revenue"),
    )
    rider_share = F.when(
        F.col("all_riders") > 0, F.lit(100.0) * F.col("riders") / F.col("all_riders")
    ).otherwise(F.lit(0.0))
    revenue_share = F.when(
        F.col("all_revenue") != 0, F.lit(100.0) * F.col("revenue") / F.col("all_revenue")
    ).otherwise(F.lit(0.0))
    seg = F.col("rider_segment")
    per_segment = _rows(
        with_totals,
        [
            _finding(
                "Engagement Segment",
                F.concat(seg, F.lit(" riders")),
                F.col("riders"),
                F.format_string("%.0f riders in %s.", F.col("riders"), seg),
            ),
            _finding(
                "Engagement Segment",
                F.concat(seg, F.lit(" completed swaps")),
                F.col("swaps"),
                F.format_string("%.0f completed swaps by %s riders.", F.col("swaps"), seg),
            ),
            _finding(
                "Engagement Segment",
                F.concat(seg, F.lit(" revenue inr")),
                F.col("revenue"),
                F.format_string("What %s riders paid for completed swaps, before any cost.", seg),
            ),
            _finding(
                "Engagement Segment",
                F.concat(seg, F.lit(" rider share pct")),
                rider_share,
                F.format_string("%.2f%% of riders are %s.", rider_share, seg),
            ),
            _finding(
                "Engagement Segment",
                F.concat(seg, F.lit(" revenue share pct")),
                revenue_share,
                F.format_string("%.2f%% of completed-swap revenue comes from %s.", revenue_share, seg),
            ),
        ],
    )
    totals = segment_summary.agg(
        F.sum("rider_count").alias("riders"),
        F.sum("completed_swaps").alias("swaps"),
        F.sum(F.coalesce(F.col("total_revenue_inr"), F.lit(0.0))).alias("revenue"),
    )
    overall = _rows(
        totals,
        [
            _finding("Engagement", "total_riders", F.col("riders"),
                     F.lit("All riders that fall into a segment.")),
            _finding("Engagement", "total_completed_swaps", F.col("swaps"),
                     F.lit("Swaps completed by the riders of all segments.")),
            _finding("Engagement", "total_revenue_inr", F.col("revenue"),
                     F.lit("What riders paid for completed swaps, before any cost.")),
        ],
    )
    return union_findings(overall, per_segment)


def growth_findings(monthly_riders: DataFrame) -> DataFrame:
    """First and latest monthly actives, growth between them and the latest
    month-over-month change."""
    ends = monthly_riders.agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("latest_month"),
        F.min_by("monthly_active_riders", "month").cast("double").alias("first"),
        F.max_by("monthly_active_riders", "month").cast("double").alias("latest"),
        F.max_by("active_rider_growth_pct", "month").alias("mom"),
    )
    first_label = F.date_format("first_month", "yyyy-MM")
    latest_label = F.date_format("latest_month", "yyyy-MM")
    growth = F.lit(100.0) * (F.col("latest") - F.col("first")) / F.nullif(F.col("first"), F.lit(0.0))
    return _rows(
        ends,
        [
            _finding("Growth", "first_month_active_riders", F.col("first"),
                     F.format_string("Active riders in the first month, %s.", first_label)),
            _finding("Growth", "latest_month_active_riders", F.col("latest"),
                     F.format_string("Active riders in the latest month, %s.", latest_label)),
            _finding("Growth", "growth_first_to_latest_pct", growth,
                     F.format_string("Change in active riders from %s to %s.", first_label, latest_label)),
            _finding("Growth", "latest_month_over_month_pct", F.col("mom"),
                     F.format_string("Month-over-month change in active riders in %s.", latest_label)),
        ],
    )


def cohort_findings(retention: DataFrame) -> DataFrame:
    """January 2024 cohort retention at months 1, 3, 6 and 12, and mean
    retention by cohort age over all cohorts."""
    january = retention.filter(
        (F.col("cohort_month") == F.lit(JAN_2024)) & F.col("month_number").isin(*JAN_2024_MONTHS)
    ).select(
        F.lit("Cohort Retention").alias("category"),
        F.format_string("jan_2024_month_%d_retention_pct", F.col("month_number")).alias("metric"),
        F.col("retention_rate_pct").cast("double").alias("value"),
        F.format_string(
            "Share of the January 2024 cohort still swapping %d months later.", F.col("month_number")
        ).alias("interpretation"),
    )
    by_age = retention.groupBy("month_number").agg(
        F.avg("retention_rate_pct").alias("value"), F.count(F.lit(1)).alias("cohorts")
    ).select(
        F.lit("Cohort Retention").alias("category"),
        F.format_string("avg_month_%d_retention_pct", F.col("month_number")).alias("metric"),
        F.col("value").cast("double").alias("value"),
        F.format_string(
            "Unweighted mean retention over %d cohorts at month %d.",
            F.col("cohorts"),
            F.col("month_number"),
        ).alias("interpretation"),
    )
    return union_findings(january, by_age)


def inactivity_findings(churn_summary: DataFrame) -> DataFrame:
    """Active and inactive riders and the inactive share of all riders."""
    status = F.lower(F.col("churn_status"))
    inactive = F.coalesce(status.contains("inactive"), F.lit(False))
    active = F.coalesce(status.contains("active"), F.lit(False)) & ~inactive
    totals = churn_summary.agg(
        F.coalesce(F.sum(F.when(inactive, F.col("rider_count"))), F.lit(0)).cast("double").alias("inactive"),
        F.coalesce(F.sum(F.when(active, F.col("rider_count"))), F.lit(0)).cast("double").alias("active"),
        F.coalesce(F.sum("rider_count"), F.lit(0)).cast("double").alias("all"),
    )
    share = F.when(F.col("all") > 0, F.lit(100.0) * F.col("inactive") / F.col("all")).otherwise(F.lit(0.0))
    return _rows(
        totals,
        [
            _finding("Inactivity", "inactive_riders", F.col("inactive"),
                     F.lit("Riders whose last completed swap is before the final 30 days.")),
            _finding("Inactivity", "active_riders", F.col("active"),
                     F.lit("Riders with a completed swap in the final 30 days.")),
            _finding("Inactivity", "inactive_share_of_all_pct", share,
                     F.format_string("%.2f%% of all riders are inactive.", share)),
        ],
    )


def headline_findings(
    monthly_kpis: DataFrame,
    city_failures: DataFrame,
    pack_health: DataFrame,
    monthly_riders: DataFrame,
) -> DataFrame:
    """Five executive headlines as (finding, value, subject) rows."""
    months = monthly_kpis.filter(F.col("month").isNotNull()).agg(
        (F.max_by("completed_swaps", "month") - F.min_by("completed_swaps", "month"))
        .cast("double")
        .alias("swaps"),
        (F.max_by("completed_revenue_inr", "month") - F.min_by("completed_revenue_inr", "month"))
        .cast("double")
        .alias("revenue"),
    ).select(
        F.stack(
            F.lit(2),
            F.lit("completed_swaps_latest_vs_first"), F.col("swaps"), F.lit(None).cast("string"),
            F.lit("revenue_latest_vs_first"), F.col("revenue"), F.lit(None).cast("string"),
        ).alias("finding", "value", "subject")
    )
    worst_city = city_failures.filter(F.col("failure_rate_pct").isNotNull()).agg(
        F.min_by(
            F.struct("failure_rate_pct", "city"),
            F.struct((-F.col("failure_rate_pct")).alias("r"), F.col("city")),
        ).alias("w")
    ).select(
        F.lit("highest_failure_city").alias("finding"),
        F.col("w.failure_rate_pct").cast("double").alias("value"),
        F.col("w.city").alias("subject"),
    )
    weakest_pack = pack_health.filter(F.col("average_current_soh_pct").isNotNull()).agg(
        F.min_by(
            F.struct("average_current_soh_pct", "pack_type"),
            F.struct("average_current_soh_pct", "pack_type"),
        ).alias("w")
    ).select(
        F.lit("lowest_soh_pack_type").alias("finding"),
        F.col("w.average_current_soh_pct").cast("double").alias("value"),
        F.col("w.pack_type").alias("subject"),
    )
    peak = monthly_riders.agg(
        F.min_by(
            F.struct("monthly_active_riders", "month"),
            F.struct((-F.col("monthly_active_riders")).alias("r"), F.col("month")),
        ).alias("p")
    ).select(
        F.lit("peak_monthly_active_riders").alias("finding"),
        F.col("p.monthly_active_riders").cast("double").alias("value"),
        F.date_format("p.month", "yyyy-MM").alias("subject"),
    )
    return months.unionByName(worst_city).unionByName(weakest_pack).unionByName(peak)

"""Findings, queue / abandonment / efficiency, approximate and cleaning jobs."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import (
    approx,
    batteries,
    cleaning,
    efficiency,
    failures,
    insights,
    network,
    riders,
)
from swapgrid.session import output_path, source_key
from swapgrid.sources.sinks import write_table
from swapgrid.sources.tables import SourceTables
from swapgrid.streaming import queue_alerts, swap_stream

# Findings -------------------------------------------------------------------


def _segment_summary(activity: DataFrame) -> DataFrame:
    return riders.rider_segment_summary(riders.rider_segments(activity))


def _churn_summary(swaps: DataFrame, activity: DataFrame) -> DataFrame:
    details = riders.rider_churn_details(activity, riders.analysis_end(swaps))
    return riders.rider_churn_summary(details)


def segment_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    swaps = SourceTables(spark, source_dir).swap_events
    return insights.segment_findings(_segment_summary(riders.rider_activity_metrics(swaps)))


def growth_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    swaps = SourceTables(spark, source_dir).swap_events
    return insights.growth_findings(riders.monthly_active_riders(swaps))


def cohort_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    swaps = SourceTables(spark, source_dir).swap_events
    return insights.cohort_findings(riders.rider_cohort_retention(swaps))


def inactivity_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    swaps = SourceTables(spark, source_dir).swap_events
    return insights.inactivity_findings(_churn_summary(swaps, riders.rider_activity_metrics(swaps)))


def findings_table(swaps: DataFrame, activity: DataFrame | None = None) -> DataFrame:
    """Engagement, growth, cohort and inactivity findings in one table.

    ``activity`` (rider_activity_metrics of ``swaps``) may be passed in when
    it is already materialized, so both rider-level findings reuse it."""
    if activity is None:
        activity = riders.rider_activity_metrics(swaps)
    return insights.union_findings(
        insights.segment_findings(_segment_summary(activity)),
        insights.growth_findings(riders.monthly_active_riders(swaps)),
        insights.cohort_findings(riders.rider_cohort_retention(swaps)),
        insights.inactivity_findings(_churn_summary(swaps, activity)),
    )


def headline_table(t: SourceTables) -> DataFrame:
    swaps = t.swap_events
    return insights.headline_findings(
        network.monthly_network_totals(swaps),
        failures.failure_city(swaps, t.stations),
        batteries.battery_health_by_pack_type(batteries.battery_features(t.batteries)),
        riders.monthly_active_riders(swaps),
    )


def headline_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    return headline_table(SourceTables(spark, source_dir))


# Queue, abandonment, efficiency --------------------------------------------


def queue_wait_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return efficiency.queue_wait_summary(SourceTables(spark, source_dir).swap_events)


def abandonment_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return efficiency.abandonment_by_city(t.swap_events, t.stations)


def abandonment_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return efficiency.abandonment_by_station(SourceTables(spark, source_dir).swap_events)


def abandonment_by_wait_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return efficiency.abandonment_by_wait_band(SourceTables(spark, source_dir).swap_events)


def monthly_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return efficiency.monthly_efficiency(
        network.monthly_network_totals(t.swap_events), t.station_hourly_status
    )


def station_efficiency_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return efficiency.station_efficiency_revenue(SourceTables(spark, source_dir).swap_events)


def station_efficiency_kwh(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return efficiency.station_efficiency_kwh(t.swap_events, t.station_hourly_status)


# Approximate measures -------------------------------------------------------


def approx_monthly_queue_wait_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_queue_wait_quantiles(SourceTables(spark, source_dir).swap_events)


def approx_monthly_active_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_monthly_active_riders(SourceTables(spark, source_dir).swap_events)


def approx_station_queue_p90(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_station_queue_p90(SourceTables(spark, source_dir).swap_events)


# Cleaned facts --------------------------------------------------------------


def clean_swap_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write de-duplicated valid swap events partitioned by month and the
    invalid rows to a quarantine table; return the written clean table."""
    valid, invalid = cleaning.split_swap_events(SourceTables(spark, source_dir).swap_events)
    base = output_path(spark, "clean", source_key(source_dir))
    clean_path = posixpath.join(base, "swap_events")
    # each month in as few tasks, and so files, as its size asks for
    write_table(valid.hint("rebalance", "month"), clean_path, partition_by=["month"])
    write_table(invalid, posixpath.join(base, "swap_events_quarantine"))
    written = spark.read.parquet(clean_path)
    return written.select(*valid.columns)


def clean_station_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean one-row-per-station-hour telemetry and quarantine invalid
    and conflicting rows; return the written clean table."""
    clean, invalid, conflicting = cleaning.split_station_hourly(
        SourceTables(spark, source_dir).station_hourly_status
    )
    base = output_path(spark, "clean", source_key(source_dir))
    clean_path = posixpath.join(base, "station_hourly_status")
    write_table(clean, clean_path)
    write_table(invalid, posixpath.join(base, "station_hourly_invalid"))
    write_table(conflicting, posixpath.join(base, "station_hourly_conflicting"))
    return spark.read.parquet(clean_path)


# Streams --------------------------------------------------------------------


def _stream_root(spark: SparkSession, name: str, source_dir: str) -> str:
    return output_path(spark, "streams", name, source_key(source_dir))


def streaming_station_hour_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, "station_hour_swaps", source_dir)
    return swap_stream.streaming_station_hour_swaps(spark, source_dir, root)


def streaming_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, "monthly_kpis", source_dir)
    return swap_stream.streaming_monthly_kpis(spark, source_dir, root)


def streaming_swap_quality_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, "swap_quality_counters", source_dir)
    return swap_stream.streaming_swap_quality_counters(spark, source_dir, root)


def streaming_dedup_swap_events(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _stream_root(spark, "dedup_swap_events", source_dir)
    return swap_stream.streaming_dedup_swap_events(spark, source_dir, root)


def streaming_queue_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    return queue_alerts.streaming_queue_alerts(spark, source_dir, _stream_root(spark, "queue_alerts", source_dir))

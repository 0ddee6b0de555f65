"""Telemetry, battery and rider jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import batteries, riders, telemetry
from swapgrid.sources.tables import SourceTables


# Telemetry-conditioned failures -------------------------------------------


def station_hour_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.station_hour_swaps(SourceTables(spark, source_dir).swap_events)


def station_hour_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return telemetry.station_hour_analysis(
        telemetry.station_hour_swaps(t.swap_events), t.station_hourly_status
    )


def telemetry_join_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.telemetry_join_validation(station_hour_analysis(spark, source_dir))


def failure_by_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.failure_by_inventory(station_hour_analysis(spark, source_dir))


def failure_by_outage(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.failure_by_outage(station_hour_analysis(spark, source_dir))


def failure_by_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.failure_by_quarantine(station_hour_analysis(spark, source_dir))


def failure_by_temperature(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.failure_by_temperature(station_hour_analysis(spark, source_dir))


def failure_by_inventory_and_outage(spark: SparkSession, source_dir: str) -> DataFrame:
    return telemetry.failure_by_inventory_and_outage(station_hour_analysis(spark, source_dir))


# Batteries ------------------------------------------------------------------


def coerce_battery_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.coerce_battery_columns(SourceTables(spark, source_dir).batteries)


def battery_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_features(SourceTables(spark, source_dir).batteries)


def battery_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_quality(SourceTables(spark, source_dir).batteries)


def battery_health_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_health_overall(battery_features(spark, source_dir))


def battery_health_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_health_distribution(battery_features(spark, source_dir))


def battery_health_by_pack_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_health_by_pack_type(battery_features(spark, source_dir))


def battery_health_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_health_by_supplier(battery_features(spark, source_dir))


def battery_health_by_lot(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_health_by_lot(SourceTables(spark, source_dir).batteries)


def battery_retirement_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_retirement_reasons(battery_features(spark, source_dir))


def swap_outcomes_by_incoming_soh(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.swap_outcomes_by_incoming_soh(SourceTables(spark, source_dir).swap_events)


def battery_usage_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_usage_counts(SourceTables(spark, source_dir).swap_events)


def battery_usage_vs_soh(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return batteries.battery_usage_vs_soh(
        batteries.battery_usage_counts(t.swap_events), t.batteries
    )


def battery_soh_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return batteries.battery_soh_monthly_trend(battery_features(spark, source_dir))


# Riders ---------------------------------------------------------------------


def analysis_end_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.analysis_end_date(SourceTables(spark, source_dir).swap_events)


def rider_activity_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_activity_metrics(SourceTables(spark, source_dir).swap_events)


def rider_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_activity_summary(rider_activity_metrics(spark, source_dir))


def rider_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_top10(rider_activity_metrics(spark, source_dir))


def rider_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_segments(rider_activity_metrics(spark, source_dir))


def rider_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_segment_summary(rider_segments(spark, source_dir))


def monthly_active_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.monthly_active_riders(SourceTables(spark, source_dir).swap_events)


def rider_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_cohort_retention(SourceTables(spark, source_dir).swap_events)


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.cohort_matrix(rider_cohort_retention(spark, source_dir))


def rider_churn_details(spark: SparkSession, source_dir: str) -> DataFrame:
    swaps = SourceTables(spark, source_dir).swap_events
    return riders.rider_churn_details(
        riders.rider_activity_metrics(swaps), riders.analysis_end(swaps)
    )


def rider_churn_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_churn_summary(rider_churn_details(spark, source_dir))


def rider_churn_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_churn_rate(rider_churn_details(spark, source_dir))

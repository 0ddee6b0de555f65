"""Jobs that follow batteries and riders, and plan ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import efficiency, forecasts, history, last_known, lifetimes, movements, places, riders, routes, search
from swapgrid.plans.assets import rider_churn_details, rider_segments
from swapgrid.session import output_path, source_key
from swapgrid.sources.tables import SourceTables


def battery_custody(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.battery_custody(SourceTables(spark, source_dir).swap_events)


def failed_swap_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.failed_swap_recovery(SourceTables(spark, source_dir).swap_events)


def battery_soh_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.battery_soh_forecast(SourceTables(spark, source_dir).swap_events)


def station_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecasts.station_demand_forecast(SourceTables(spark, source_dir).swap_events)


def station_failure_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return forecasts.station_failure_risk(t.swap_events, t.station_hourly_status)


def reactivation_test_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.reactivation_test_groups(rider_churn_details(spark, source_dir))


def telemetry_as_of_swap(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return last_known.telemetry_as_of_swap(t.swap_events, t.station_hourly_status)


def nearest_stocked_station(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return places.nearest_stocked_station(t.swap_events, t.stations, t.station_hourly_status)


def battery_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetimes.battery_survival(SourceTables(spark, source_dir).batteries)


def firmware_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetimes.firmware_change_points(SourceTables(spark, source_dir).swap_events)


def ticket_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return search.ticket_search(SourceTables(spark, source_dir).support_tickets)


def rolling_active_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rolling_active_riders(SourceTables(spark, source_dir).swap_events)


def event_correction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take the folder's swap events into its history table, and return the table."""
    path = output_path(spark, "event_history", source_key(source_dir))
    history.add_to_history(spark, path, SourceTables(spark, source_dir).swap_events)
    return history.read_history(spark, path)


def station_contribution_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return efficiency.station_contribution_margin(t.swap_events, t.station_hourly_status, t.batteries)


def rider_privacy_release(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_privacy_release(SourceTables(spark, source_dir).riders, rider_segments(spark, source_dir))


def station_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.station_flow_rank(SourceTables(spark, source_dir).swap_events)

"""Network KPI and failure-breakdown jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import failures, network, riders
from swapgrid.sources.tables import SourceTables


def monthly_network_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.monthly_network_kpis(SourceTables(spark, source_dir).swap_events)


def city_network_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return network.city_network_kpis(t.swap_events, t.stations)


def station_network_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return network.station_network_kpis(t.swap_events, t.stations)


def city_monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return network.city_monthly_kpis(t.swap_events, t.stations)


def station_top10_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_top10_completed(station_network_kpis(spark, source_dir))


def city_metric_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.city_metric_ranks(city_network_kpis(spark, source_dir))


def station_top15_by_metric(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_top15_by_metric(station_network_kpis(spark, source_dir))


def executive_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    swaps = SourceTables(spark, source_dir).swap_events
    return network.executive_kpis(
        network.monthly_network_totals(swaps), riders.monthly_active_riders(swaps)
    )


def station_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return network.station_locations(t.stations, t.swap_events)


def failure_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.failure_monthly(SourceTables(spark, source_dir).swap_events)


def failure_firmware(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.failure_firmware(SourceTables(spark, source_dir).swap_events)


def failure_sync_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.failure_sync_mode(SourceTables(spark, source_dir).swap_events)


def failure_city(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return failures.failure_city(t.swap_events, t.stations)


def failure_station(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return failures.failure_station(t.swap_events, t.stations)


def firmware_monthly_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.firmware_monthly_failures(SourceTables(spark, source_dir).swap_events)


def station_failure_diagnostic(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.station_failure_diagnostic(SourceTables(spark, source_dir).swap_events)


def station_failure_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.station_failure_checks(station_failure_diagnostic(spark, source_dir))


def station_failure_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    return failures.station_failure_top10(station_failure_diagnostic(spark, source_dir))

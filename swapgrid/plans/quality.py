"""Data-quality jobs over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swapgrid.operators import quality
from swapgrid.sources.schemas import TABLE_NAMES
from swapgrid.sources.tables import SourceTables, load_stored_tables, load_tables

# Tables each multi-table check looks at.
ID_TABLES = (
    "swap_events",
    "station_hourly_status",
    "stations",
    "riders",
    "batteries",
    "support_tickets",
    "fleet_partners",
)
RANGE_TABLES = ("swap_events", "stations")
TIME_TABLES = (
    "swap_events",
    "station_hourly_status",
    "stations",
    "riders",
    "batteries",
    "support_tickets",
)


def dataset_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.dataset_row_counts(load_tables(spark, source_dir, TABLE_NAMES))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_profile(load_stored_tables(spark, source_dir, TABLE_NAMES))


def table_schema_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_schema_catalog(spark, load_stored_tables(spark, source_dir, TABLE_NAMES))


def swap_events_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.swap_events_quality(SourceTables(spark, source_dir).swap_events)


def event_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.event_type_distribution(SourceTables(spark, source_dir).swap_events)


def timestamp_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.timestamp_range(SourceTables(spark, source_dir).swap_events)


def station_telemetry_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.station_telemetry_quality(SourceTables(spark, source_dir).station_hourly_status)


def reference_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return quality.reference_integrity(t.swap_events, t.riders, t.stations, t.batteries)


def station_reference_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.station_reference_duplicates(SourceTables(spark, source_dir).stations)


def rider_master_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return quality.rider_master_coverage(t.riders, t.swap_events)


def identifier_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.identifier_uniqueness(load_tables(spark, source_dir, ID_TABLES))


def source_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.source_range_checks(load_tables(spark, source_dir, RANGE_TABLES))


def timestamp_parse_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.timestamp_parse_checks(load_tables(spark, source_dir, TIME_TABLES))


def firmware_timestamp_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.firmware_timestamp_span(SourceTables(spark, source_dir).swap_events)

"""End-to-end report jobs: compute a family of tables, write each one below
the shared output folder, and return the family's main table as written.

Intermediates that several tables read (the station-hour analysis, rider
activity) are written once and read back, so each is computed once and a lost
executor re-reads files instead of recomputing the plan.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swapgrid.operators import (
    batteries,
    efficiency,
    failures,
    network,
    quality,
    riders,
    telemetry,
)
from swapgrid.plans.operations import findings_table, headline_table
from swapgrid.session import output_path, source_key
from swapgrid.sources.schemas import TABLE_NAMES
from swapgrid.sources.sinks import export_tables, write_tables, written_table
from swapgrid.sources.tables import REJECTED_LINE, SourceTables, try_read_table

log = logging.getLogger(__name__)


def _folder(spark: SparkSession, report: str, source_dir: str) -> str:
    return output_path(spark, "reports", report, source_key(source_dir))


def _write_all(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> None:
    write_tables(tables, folder)


def _main(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    return written_table(spark, df, posixpath.join(folder, name)).select(*df.columns)


def ingest_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every raw source with its declared schema, write it as a typed
    Parquet table, register it as a view by name, and report what was loaded.

    Sources are Parquet tables or CSV exports.  A missing source is logged and
    skipped.  Lines of a CSV export that do not fit the schema keep what could
    be read; they are counted in the log, and the written table has their text
    in an extra column."""
    folder = output_path(spark, "tables", source_key(source_dir))
    loaded = []
    for name in TABLE_NAMES:
        df = try_read_table(spark, source_dir, name)
        if df is None:
            log.warning("source %s not found below %s; skipped", name, source_dir)
            continue
        table = written_table(spark, df, posixpath.join(folder, name))
        if REJECTED_LINE in table.columns:
            rejected = table.where(F.col(REJECTED_LINE).isNotNull()).count()
            if rejected:
                log.warning("%d lines of source %s do not fit its schema", rejected, name)
            table = table.drop(REJECTED_LINE)
        table.createOrReplaceTempView(name)
        loaded.append(
            table.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("dataset"),
                "row_count",
                F.lit(len(table.columns)).cast("int").alias("column_count"),
            )
        )
    if not loaded:
        return spark.createDataFrame([], "dataset string, row_count bigint, column_count int")
    result = loaded[0]
    for part in loaded[1:]:
        result = result.unionByName(part)
    return result


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every raw-data validation and return all counts as one long
    (report, metric, value) table."""
    t = SourceTables(spark, source_dir)
    folder = _folder(spark, "data_quality", source_dir)
    tables = {name: t.table(name) for name in TABLE_NAMES}
    parts = {
        "dataset_row_counts": quality.dataset_row_counts(tables),
        "swap_events_quality": quality.swap_events_quality(t.swap_events),
        "event_type_distribution": quality.event_type_distribution(t.swap_events),
        "timestamp_range": quality.timestamp_range(t.swap_events),
        "station_telemetry_quality": quality.station_telemetry_quality(t.station_hourly_status),
        "reference_integrity": quality.reference_integrity(
            t.swap_events, t.riders, t.stations, t.batteries
        ),
    }
    _write_all(spark, folder, parts)
    written = {name: spark.read.parquet(posixpath.join(folder, name)) for name in parts}
    long = quality.quality_long_table(
        written["swap_events_quality"],
        written["station_telemetry_quality"],
        written["reference_integrity"],
        written["timestamp_range"],
    )
    return _main(spark, folder, "quality_findings", long)


def network_kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write monthly, city and station KPI tables; return the monthly one."""
    t = SourceTables(spark, source_dir)
    folder = _folder(spark, "network_kpis", source_dir)
    _write_all(
        spark,
        folder,
        {
            "city_network_kpis": network.city_network_kpis(t.swap_events, t.stations),
            "station_network_kpis": network.station_network_kpis(t.swap_events, t.stations),
        },
    )
    return _main(spark, folder, "monthly_network_kpis", network.monthly_network_kpis(t.swap_events))


def failure_breakdown_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write failure breakdowns by firmware, city, station and sync mode;
    return the monthly breakdown."""
    t = SourceTables(spark, source_dir)
    folder = _folder(spark, "failure_breakdowns", source_dir)
    _write_all(
        spark,
        folder,
        {
            "failure_firmware": failures.failure_firmware(t.swap_events),
            "failure_city": failures.failure_city(t.swap_events, t.stations),
            "failure_station": failures.failure_station(t.swap_events, t.stations),
            "failure_sync_mode": failures.failure_sync_mode(t.swap_events),
        },
    )
    return _main(spark, folder, "failure_monthly", failures.failure_monthly(t.swap_events))


def telemetry_failure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize the station-hour analysis once, write the four condition
    reports from it, and return the join validation row."""
    t = SourceTables(spark, source_dir)
    folder = _folder(spark, "telemetry_failures", source_dir)
    hour_swaps = telemetry.station_hour_swaps(t.swap_events)
    analysis = written_table(
        spark,
        telemetry.station_hour_analysis(hour_swaps, t.station_hourly_status),
        posixpath.join(folder, "station_hour_analysis"),
    )
    _write_all(
        spark,
        folder,
        {
            "failure_by_inventory": telemetry.failure_by_inventory(analysis),
            "failure_by_outage": telemetry.failure_by_outage(analysis),
            "failure_by_quarantine": telemetry.failure_by_quarantine(analysis),
            "failure_by_temperature": telemetry.failure_by_temperature(analysis),
        },
    )
    return _main(
        spark, folder, "telemetry_join_validation", telemetry.telemetry_join_validation(analysis)
    )


def battery_health_report(spark: SparkSession, source_dir: str, cutoff=batteries.DEFAULT_CUTOFF) -> DataFrame:
    """Write battery checks, breakdowns, usage and incoming-SOH outcomes;
    return the fleet health summary."""
    t = SourceTables(spark, source_dir)
    folder = _folder(spark, "battery_health", source_dir)
    features = written_table(
        spark,
        batteries.battery_features(t.batteries, cutoff),
        posixpath.join(folder, "battery_features"),
    )
    _write_all(
        spark,
        folder,
        {
            "battery_quality": batteries.battery_quality(t.batteries),
            "battery_health_distribution": batteries.battery_health_distribution(features),
            "battery_health_by_pack_type": batteries.battery_health_by_pack_type(features),
            "battery_health_by_supplier": batteries.battery_health_by_supplier(features),
            "battery_retirement_reasons": batteries.battery_retirement_reasons(features),
            "swap_outcomes_by_incoming_soh": batteries.swap_outcomes_by_incoming_soh(t.swap_events),
            "battery_usage_counts": batteries.battery_usage_counts(t.swap_events),
        },
    )
    return _main(spark, folder, "battery_health_overall", batteries.battery_health_overall(features))


def rider_retention_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rider segments, monthly actives, cohorts, churn and master
    coverage; return the per-rider activity table.  Fails when no swap event
    has a timestamp."""
    t = SourceTables(spark, source_dir)
    swaps = t.swap_events
    folder = _folder(spark, "rider_retention", source_dir)
    end_date = written_table(
        spark, riders.analysis_end_date(swaps), posixpath.join(folder, "analysis_end_date")
    )
    activity = written_table(
        spark, riders.rider_activity_metrics(swaps), posixpath.join(folder, "rider_activity_metrics")
    )
    segments = riders.rider_segments(activity)
    end = end_date.first()["analysis_end_date"]
    details = riders.rider_churn_details(activity, F.lit(end))
    retention = riders.rider_cohort_retention(swaps)
    _write_all(
        spark,
        folder,
        {
            "rider_segments": segments,
            "rider_segment_summary": riders.rider_segment_summary(segments),
            "monthly_active_riders": riders.monthly_active_riders(swaps),
            "rider_cohort_retention": retention,
            "rider_churn_details": details,
            "rider_churn_summary": riders.rider_churn_summary(details),
            "rider_churn_rate": riders.rider_churn_rate(details),
            "rider_master_coverage": quality.rider_master_coverage(t.riders, swaps),
        },
    )
    return activity.select(*riders.rider_activity_metrics(swaps).columns)


def rider_insights_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the combined findings table."""
    folder = _folder(spark, "rider_insights", source_dir)
    swaps = SourceTables(spark, source_dir).swap_events
    activity = written_table(
        spark, riders.rider_activity_metrics(swaps), posixpath.join(folder, "rider_activity_metrics")
    )
    return _main(spark, folder, "findings", findings_table(swaps, activity))


def station_failure_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write repeated station-master rows, the consistency-flag counts and the
    ten worst stations; return the join-free diagnostic."""
    t = SourceTables(spark, source_dir)
    folder = _folder(spark, "station_failure_checks", source_dir)
    diagnostic = written_table(
        spark,
        failures.station_failure_diagnostic(t.swap_events),
        posixpath.join(folder, "station_failure_diagnostic"),
    )
    _write_all(
        spark,
        folder,
        {
            "station_reference_duplicates": quality.station_reference_duplicates(t.stations),
            "station_failure_checks": failures.station_failure_checks(diagnostic),
            "station_failure_top10": failures.station_failure_top10(diagnostic),
        },
    )
    return diagnostic


def dashboard_tables(t: SourceTables) -> dict[str, DataFrame]:
    """The named set of dashboard tables."""
    swaps = t.swap_events
    return {
        "monthly_network_kpis": network.monthly_network_kpis(swaps),
        "city_network_kpis": network.city_network_kpis(swaps, t.stations),
        "station_network_kpis": network.station_network_kpis(swaps, t.stations),
        "failure_city": failures.failure_city(swaps, t.stations),
        "failure_station": failures.failure_station(swaps, t.stations),
        "queue_wait_summary": efficiency.queue_wait_summary(swaps),
        "battery_health_by_pack_type": batteries.battery_health_by_pack_type(
            batteries.battery_features(t.batteries)
        ),
        "monthly_active_riders": riders.monthly_active_riders(swaps),
        "rider_cohort_retention": riders.rider_cohort_retention(swaps),
        "headline_findings": headline_table(t),
    }


def executive_dashboard_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every non-empty dashboard table under its name; return the
    written table names and row counts."""
    folder = _folder(spark, "dashboard", source_dir)
    return export_tables(spark, dashboard_tables(SourceTables(spark, source_dir)), folder)

"""Streams resume from their checkpoints without double counting; report
jobs write their side tables and return their main table."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from compare import assert_same_rows
from swapgrid.plans import reports
from swapgrid.session import output_path, source_key
from swapgrid.streaming import queue_alerts as qa
from swapgrid.streaming import swap_stream as st


def _landing(sf_small: str, parts: int = 4) -> tuple[str, list[str]]:
    """Split the swap events into ``parts`` files written to a fresh folder, in
    table order; returns the folder and the files not yet delivered."""
    table = pq.read_table(os.path.join(sf_small, "swap_events.parquet"))
    staging = tempfile.mkdtemp(prefix="swapgrid-stage-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    source = tempfile.mkdtemp(prefix="swapgrid-source-")
    os.makedirs(os.path.join(source, "swap_events.parquet"))
    return source, files


def _deliver(source: str, files: list[str]) -> None:
    for path in files:
        os.link(path, os.path.join(source, "swap_events.parquet", os.path.basename(path)))


def test_counters_resume_without_double_counting(spark, sf_small):
    source, files = _landing(sf_small)
    root = tempfile.mkdtemp(prefix="swapgrid-stream-")
    _deliver(source, files[:2])
    first = st.streaming_station_hour_swaps(spark, source, os.path.join(root, "hours"), max_files_per_trigger=1)
    assert_same_rows(first, source, st.STREAMING_STATION_HOUR_SWAPS_SQL)
    monthly = st.streaming_monthly_kpis(spark, source, os.path.join(root, "months"), max_files_per_trigger=1)
    assert_same_rows(monthly, source, st.STREAMING_MONTHLY_KPIS_SQL)
    # the stream stops; more files land; a rerun resumes from the checkpoint
    _deliver(source, files[2:])
    again = st.streaming_station_hour_swaps(spark, source, os.path.join(root, "hours"), max_files_per_trigger=1)
    assert_same_rows(again, sf_small, st.STREAMING_STATION_HOUR_SWAPS_SQL)
    monthly = st.streaming_monthly_kpis(spark, source, os.path.join(root, "months"), max_files_per_trigger=1)
    assert_same_rows(monthly, sf_small, st.STREAMING_MONTHLY_KPIS_SQL)
    quality = st.streaming_swap_quality_counters(spark, source, os.path.join(root, "quality"), 2)
    assert_same_rows(quality, sf_small, st.STREAMING_SWAP_QUALITY_COUNTERS_SQL)
    # a rerun with nothing new changes nothing
    unchanged = st.streaming_station_hour_swaps(spark, source, os.path.join(root, "hours"))
    assert_same_rows(unchanged, sf_small, st.STREAMING_STATION_HOUR_SWAPS_SQL)
    # without the batches that are folded into the totals, the counters stay right
    later = tempfile.mkdtemp(prefix="swapgrid-expired-")
    for kept in ("checkpoint", "totals"):
        shutil.copytree(os.path.join(root, "hours", kept), os.path.join(later, kept))
    assert_same_rows(st.streaming_station_hour_swaps(spark, source, later), sf_small, st.STREAMING_STATION_HOUR_SWAPS_SQL)


def test_queue_alerts_are_corrected_after_a_restart(spark, sf_small):
    source, files = _landing(sf_small)
    root = tempfile.mkdtemp(prefix="swapgrid-alerts-")
    _deliver(source, files[1:])
    first = qa.streaming_queue_alerts(spark, source, root, max_files_per_trigger=1)
    assert_same_rows(first, source, qa.STREAMING_QUEUE_ALERTS_SQL)
    _deliver(source, files[:1])
    for _ in range(2):  # the second run finds nothing new
        assert_same_rows(qa.streaming_queue_alerts(spark, source, root), sf_small, qa.STREAMING_QUEUE_ALERTS_SQL)


def test_dedup_stream_keeps_one_row_per_event_id(spark, sf_small):
    source, files = _landing(sf_small)
    root = tempfile.mkdtemp(prefix="swapgrid-dedup-")
    _deliver(source, files[:3])
    st.streaming_dedup_swap_events(spark, source, root, max_files_per_trigger=1)
    _deliver(source, files[3:])
    table = st.streaming_dedup_swap_events(spark, source, root, max_files_per_trigger=1)
    raw = spark.read.parquet(os.path.join(sf_small, "swap_events.parquet"))
    ids = raw.filter("event_id IS NOT NULL").select("event_id").distinct().count()
    assert table.count() == ids
    assert table.select("event_id").distinct().count() == ids
    # every kept row is one of the input rows of its id
    same_row = [table[c].eqNullSafe(raw[c]) for c in table.columns]
    assert table.join(raw, on=same_row, how="left_anti").count() == 0


def test_reports_write_side_tables(spark, sf_small):
    main = reports.telemetry_failure_report(spark, sf_small)
    assert main.count() == 1
    folder = output_path(spark, "reports", "telemetry_failures", source_key(sf_small))
    for name in ("station_hour_analysis", "failure_by_inventory", "failure_by_outage",
                 "failure_by_quarantine", "failure_by_temperature", "telemetry_join_validation"):
        assert spark.read.parquet(os.path.join(folder, name)).count() > 0, name


def test_dashboard_export_skips_empty_tables(spark, sf_small):
    from swapgrid.sources.tables import SourceTables

    named = set(reports.dashboard_tables(SourceTables(spark, sf_small)))
    written = {
        row["table_name"]: row["row_count"]
        for row in reports.executive_dashboard_export(spark, sf_small).collect()
    }
    assert written and set(written) <= named
    folder = output_path(spark, "reports", "dashboard", source_key(sf_small))
    for name, rows in written.items():
        assert rows > 0
        assert spark.read.parquet(os.path.join(folder, name)).count() == rows


def test_ingest_reports_every_source(spark, sf_small):
    loaded = {row["dataset"]: row for row in reports.ingest_raw_sources(spark, sf_small).collect()}
    assert len(loaded) == 8
    assert loaded["swap_events"]["column_count"] == 17
    assert spark.table("swap_events").count() == loaded["swap_events"]["row_count"]


def test_ingest_skips_a_missing_source(spark, sf_small):
    source = tempfile.mkdtemp(prefix="swapgrid-partial-")
    shutil.copyfile(os.path.join(sf_small, "stations.parquet"), os.path.join(source, "stations.parquet"))
    loaded = [row["dataset"] for row in reports.ingest_raw_sources(spark, source).collect()]
    assert loaded == ["stations"]

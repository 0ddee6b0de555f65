"""Tables that the report jobs write, quarantined rows, and raw CSV exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from compare import assert_same_rows

from swapgrid.operators import batteries, quality
from swapgrid.plans import operations, reports
from swapgrid.session import output_path, source_key
from swapgrid.sources.schemas import STATION_HOURLY_STATUS, SWAP_EVENTS


def test_quality_report_repeats_the_counts_of_its_parts(spark, sf_small):
    rows = {(row["report"], row["metric"]): row["value"] for row in reports.data_quality_report(spark, sf_small).collect()}
    written = output_path(spark, "reports", "data_quality", source_key(sf_small))
    for name in ("swap_events_quality", "station_telemetry_quality"):
        counts = spark.read.parquet(os.path.join(written, name)).first().asDict()
        assert {metric: value for (report, metric), value in rows.items() if report == name} == counts
    assert_same_rows(spark.read.parquet(os.path.join(written, "swap_events_quality")), sf_small, quality.SWAP_EVENTS_QUALITY_SQL)
    assert_same_rows(spark.read.parquet(os.path.join(written, "reference_integrity")), sf_small, quality.REFERENCE_INTEGRITY_SQL)


def _source_with(spark, name, schema, rows):
    source = tempfile.mkdtemp(prefix="swapgrid-made-")
    full = [{**dict.fromkeys(schema.fieldNames()), **row} for row in rows]
    spark.createDataFrame(full, schema).write.parquet(os.path.join(source, f"{name}.parquet"))
    return source


def test_invalid_swaps_are_quarantined(spark):
    good = {"event_id": "e1", "event_ts": dt.datetime(2024, 2, 3, 4), "station_id": "s1", "event_type": "swap_completed"}
    bad = [{**good, "event_id": None}, {**good, "event_type": "unknown"}, {**good, "event_ts": dt.datetime(2023, 12, 31)}]
    march = {**good, "event_id": "e2", "event_ts": dt.datetime(2024, 3, 1)}
    source = _source_with(spark, "swap_events", SWAP_EVENTS, [good, good, march, *bad])
    assert sorted(row["event_id"] for row in operations.clean_swap_events(spark, source).collect()) == ["e1", "e2"]
    base = output_path(spark, "clean", source_key(source))
    assert spark.read.parquet(os.path.join(base, "swap_events_quarantine")).count() == 3


def test_each_month_is_written_to_few_files(spark, sf_small):
    operations.clean_swap_events(spark, sf_small)
    base = os.path.join(output_path(spark, "clean", source_key(sf_small)), "swap_events").removeprefix("file:")
    months = [name for name in os.listdir(base) if name.startswith("month=")]
    assert months and all(len([f for f in os.listdir(os.path.join(base, m)) if f.endswith(".parquet")]) == 1 for m in months)


def test_invalid_and_conflicting_telemetry_is_quarantined(spark):
    hour = dt.datetime(2024, 2, 3, 4)
    rows = [
        {"station_id": "s1", "hour_start": hour, "grid_kwh": 1.0},
        {"station_id": "s1", "hour_start": hour, "grid_kwh": 1.0},
        {"station_id": "s2", "hour_start": hour, "grid_kwh": 1.0},
        {"station_id": "s2", "hour_start": hour, "grid_kwh": 2.0},
        {"station_id": None, "hour_start": hour},
        {"station_id": "s3", "hour_start": hour + dt.timedelta(minutes=5)},
    ]
    source = _source_with(spark, "station_hourly_status", STATION_HOURLY_STATUS, rows)
    assert [row["station_id"] for row in operations.clean_station_hourly(spark, source).collect()] == ["s1"]
    base = output_path(spark, "clean", source_key(source))
    read = lambda name: sorted(str(row["station_id"]) for row in spark.read.parquet(os.path.join(base, name)).collect())
    assert read("station_hourly_invalid") == ["None", "s3"]
    assert read("station_hourly_conflicting") == ["s2", "s2"]


def test_csv_exports_are_ingested(spark):
    # made-up tickets: a quoted line break, both forms of times, and a line that does not fit
    source = tempfile.mkdtemp(prefix="swapgrid-csv-")
    with open(os.path.join(source, "support_tickets.csv"), "w") as export:
        export.write("ticket_id,rider_id,station_id,created_ts,category,priority,status,resolved_ts,description\n")
        export.write('1,r1,s1,2024-01-01T10:00:00,app,low,open,,"first line\nsecond line"\n')
        export.write("2,r2,s1,2024-01-01 11:30:00,app,low,closed,2024-01-02 08:00:00,plain\n")
        export.write("3,r3,s1,yesterday,app,low,open,,no time\n")
    loaded = reports.ingest_raw_sources(spark, source).collect()
    assert [tuple(row) for row in loaded] == [("support_tickets", 3, 9)]
    rows = spark.table("support_tickets").orderBy("ticket_id").collect()
    assert [row["created_ts"] for row in rows] == [dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 11, 30), None]
    assert rows[0]["description"] == "first line\nsecond line"
    stored = spark.read.parquet(output_path(spark, "tables", source_key(source), "support_tickets"))
    assert [row["ticket_id"] for row in stored.where("rejected_line is not null").collect()] == [3]

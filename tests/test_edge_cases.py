"""Edge cases on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from swapgrid.operators import batteries, efficiency, network, quality
from swapgrid.sources.schemas import BATTERIES, STATION_HOURLY_STATUS, STATIONS, SWAP_EVENTS
from swapgrid.sources.tables import read_csv_table

D = dt.datetime


def swap(event_id, ts, rider, station, event_type, wait=None, amount=None, soh_in=None, **extra):
    row = {f.name: None for f in SWAP_EVENTS.fields}
    row.update(
        event_id=event_id,
        event_ts=ts,
        rider_id=rider,
        station_id=station,
        event_type=event_type,
        queue_wait_sec=wait,
        amount_charged_inr=amount,
        soh_in_pct=soh_in,
        **extra,
    )
    return row


def swaps_df(spark, rows):
    return spark.createDataFrame(rows, SWAP_EVENTS)


def test_health_bands_are_first_match(spark):
    rows = [
        {**{f.name: None for f in BATTERIES.fields}, "battery_id": f"B{i}", "current_soh_pct": soh}
        for i, soh in enumerate([95.0, 90.0, 89.9, 80.0, 70.0, 69.9, None])
    ]
    got = [
        r["health_category"]
        for r in batteries.battery_features(spark.createDataFrame(rows, BATTERIES))
        .orderBy("battery_id")
        .collect()
    ]
    assert got == [
        "Excellent (90%+)",
        "Excellent (90%+)",
        "Good (80-89.9%)",
        "Good (80-89.9%)",
        "Aging (70-79.9%)",
        "Critical (<70%)",
        "Unknown",
    ]


def test_text_dates_parse_strictly(spark):
    texts = [" 2024-02-29", "2023-02-30", "N/A", "", None, "2024-1-5", "2024-03-01 "]
    rows = [
        {**{f.name: None for f in BATTERIES.fields}, "battery_id": f"B{i}", "commission_date": t}
        for i, t in enumerate(texts)
    ]
    got = [
        r["commission_date"]
        for r in batteries.coerce_battery_columns(spark.createDataFrame(rows, BATTERIES))
        .orderBy("battery_id")
        .collect()
    ]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, dt.date(2024, 3, 1)]


def test_wait_bands_are_right_closed_and_all_present(spark):
    waits = [60 * minutes for minutes in (0.0, 2.0, 2.01, 5.0, 30.0, 30.1, -4.0)]
    rows = [
        swap(f"E{i}", D(2024, 1, 1), "R", "S", "abandoned_queue" if i % 2 else "swap_completed", w)
        for i, w in enumerate(waits)
    ]
    got = {
        r["wait_band"]: (r["band_order"], r["abandonment_rate_pct"])
        for r in efficiency.abandonment_by_wait_band(swaps_df(spark, rows)).collect()
    }
    # odd rows are abandoned.  In minutes, <=2 holds 0, 2 and -4 (one abandoned); 2-5 holds
    # 2.01 and 5 (one); 20-30 holds 30 (none); 30+ holds 30.1 (abandoned).
    assert got["≤2"] == (1, pytest.approx(100.0 / 3))
    assert got["2–5"] == (2, 50.0)
    assert got["5–10"] == (3, None)
    assert got["10–20"] == (4, None)
    assert got["20–30"] == (5, 0.0)
    assert got["30+"] == (6, 100.0)


def test_growth_from_zero_is_null(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 0), (dt.date(2024, 2, 1), 5)], "month date, monthly_active_riders long"
    )
    from pyspark.sql import Window

    prev = F.lag("monthly_active_riders").over(Window.orderBy("month"))
    from swapgrid.functions.outcomes import pct

    got = monthly.select(pct(F.col("monthly_active_riders") - prev, prev).alias("g")).collect()
    assert [r["g"] for r in got] == [None, None]


def test_exact_rounding_of_a_half_cent_mean(spark):
    rows = [
        {**{f.name: None for f in BATTERIES.fields}, "battery_id": "B1", "supplier": "S", "current_soh_pct": 86.43},
        {**{f.name: None for f in BATTERIES.fields}, "battery_id": "B2", "supplier": "S", "current_soh_pct": 86.40},
    ]
    got = batteries.battery_health_by_lot(spark.createDataFrame(rows, BATTERIES)).first()
    assert got["average_current_soh_pct"] == 86.42


def test_duplicate_station_rows_multiply_city_swaps(spark):
    stations = spark.createDataFrame(
        [
            {**{f.name: None for f in STATIONS.fields}, "station_id": "S1", "city": "Alpha"},
            {**{f.name: None for f in STATIONS.fields}, "station_id": "S1", "city": "alpha "},
        ],
        STATIONS,
    )
    df = swaps_df(
        spark,
        [swap("E0", D(2024, 1, 1), "R", "S1", "swap_completed"), swap("E1", D(2024, 1, 1), "R", None, "x")],
    )
    by_city = {r["city"]: r["total_attempts"] for r in network.city_network_kpis(df, stations).collect()}
    assert by_city == {"Alpha": 1, "alpha ": 1, None: 1}
    dupes = quality.station_reference_duplicates(stations).collect()
    assert [(r["station_id"], r["reference_rows"]) for r in dupes] == [("S1", 2)]


def test_repeated_station_hour_and_null_hour_count_as_duplicates(spark):
    base = {f.name: None for f in STATION_HOURLY_STATUS.fields}
    rows = [
        {**base, "station_id": "S1", "hour_start": D(2024, 1, 1, 5)},
        {**base, "station_id": "S1", "hour_start": D(2024, 1, 1, 5), "grid_kwh": 3.0},
        {**base, "station_id": "S1", "hour_start": None},
    ]
    got = quality.station_telemetry_quality(spark.createDataFrame(rows, STATION_HOURLY_STATUS)).first()
    assert got["total_rows"] == 3
    assert got["duplicate_station_hours"] == 2
    assert got["missing_timestamps"] == 1


def test_ragged_quoted_csv_reads_permissively(spark, scratch):
    import os

    path = os.path.join(scratch, "stations_ragged.csv")
    with open(path, "w") as handle:
        handle.write("station_id,station_name,city,latitude,longitude,opened_date,charger_count,operator_model\n")
        handle.write('S1,"Ring ""North"" Hub",Alpha,12.5,77.1,2024-01-02,8,owned\n')
        handle.write("S2,Short Row,Beta\n")
        handle.write("S3,Bad Date,Gamma,1,2,2024-02-30,x,owned\n")
    got = {r["station_id"]: r for r in read_csv_table(spark, path, STATIONS).collect()}
    assert got["S1"]["station_name"] == 'Ring "North" Hub'
    assert got["S2"]["latitude"] is None and got["S2"]["city"] == "Beta"
    assert got["S3"]["opened_date"] is None and got["S3"]["charger_count"] is None


def plan_of(frame, capsys) -> str:
    capsys.readouterr()
    frame.explain()
    return capsys.readouterr().out


def test_unknown_ids_are_counted_without_join_or_sort(spark, capsys):
    swaps = spark.createDataFrame(
        [("r1", "s1", "b1", "b9"), ("r9", "s1", "b9", None), ("r9", None, "r1", "b1"), (None, "S1", None, "b1")],
        "rider_id string, station_id string, battery_in_id string, battery_out_id string",
    )
    master = lambda kind, ids: spark.createDataFrame([(i,) for i in ids], f"{kind}_id string")
    report = quality.reference_integrity(swaps, master("rider", ["r1", "r1"]), master("station", ["s1", None]), master("battery", ["b1"]))
    assert {tuple(row) for row in report.collect()} == {
        ("Unknown rider IDs", 2), ("Unknown station IDs", 1), ("Unknown incoming battery IDs", 2), ("Unknown outgoing battery IDs", 1),
    }
    plan = plan_of(report, capsys)
    assert "Join" not in plan and "Sort" not in plan


def test_profile_shuffles_no_whole_rows(spark, capsys):
    rows = [("a", None, 1.5), (None, "a", 1.5), ("a", None, 1.5), (None, None, None), (None, None, None), (None, None, None), ("a", "a", 0.0), ("a", "a", -0.0)]
    profile = quality.table_profile({"t": spark.createDataFrame(rows, "h1 string, h2 string, missing double")})
    found = profile.first()
    assert (found["rows"], found["missing_cells"], found["missing_percentage"], found["duplicate_rows"]) == (8, 12, 50.0, 4)
    assert "Join" not in plan_of(profile, capsys)


def test_distinct_keys_are_counted_by_tasks_of_bounded_size(spark, capsys, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 10)
    swaps = swaps_df(spark, [swap(f"E{i % 40}" if i % 5 else None, D(2024, 1, 1), "R", "S", "x") for i in range(95)])
    found = quality.swap_events_quality(swaps)
    first = found.first()
    assert (first["total_rows"], first["unique_event_ids"], first["duplicate_event_ids"], first["missing_event_ids"]) == (95, 32, 63, 19)
    plan = plan_of(found, capsys)
    assert re.search(r"hashpartitioning\(event_id#\d+, 10\)", plan)  # ten tasks for 95 rows
    assert set(re.findall(r"keys=\[event_id#\d+\], functions=\[(.*?)\]", plan)) == {""}

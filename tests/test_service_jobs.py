"""Telemetry as of a swap, nearest stock, survival, change points, history, search and rolling riders."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from swapgrid.operators import history, lifetimes, places, routes, search
from swapgrid.plans import planning
from swapgrid.sources.tables import read_table


def brute_stretches(attempts, failures, penalty):
    """Cheapest division over all sets of cuts."""
    def cost(n, f):
        return -2 * sum(part * np.log(part / n) for part in (f, n - f) if part)

    days, best = len(attempts), None
    for count in range(days):
        for cuts in combinations(range(1, days), count):
            edges = [0, *cuts, days]
            total = sum(penalty + cost(sum(attempts[a:b]), sum(failures[a:b])) for a, b in zip(edges, edges[1:]))
            if best is None or total < best[0] - 1e-7:
                best = total, edges[:-1]
    return best[1]


def test_stretches_equal_brute_force():
    rng = np.random.default_rng(2)
    for _ in range(60):
        days = int(rng.integers(1, 10))
        attempts = rng.integers(1, 30, days)
        failures = rng.binomial(attempts, rng.choice([0.0, 0.1, 0.9, 1.0], days))
        for penalty in (0.5, 4.0, 15.0):
            assert lifetimes.best_stretches(attempts, failures, penalty) == brute_stretches(attempts, failures, penalty)
    # any of three days could be the cut or none: the fewest stretches, then the earliest
    assert lifetimes.best_stretches(np.full(4, 2), np.ones(4, int), 0.0) == [0]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_change_points_cover_every_station_day(spark, data_root, tables):
    source = str(data_root / tables)
    _, days = duck_rows(source, lifetimes.STATION_DAYS_SQL)
    _, firmware = duck_rows(source, "SELECT station_id, event_ts::DATE, trim(station_firmware), count(*) FROM swap_events WHERE trim(station_firmware) <> '' AND event_ts IS NOT NULL GROUP BY 1, 2, 3")
    rows = sorted(map(tuple, planning.firmware_change_points(spark, source).collect()))
    want = []
    for station in sorted({day[0] for day in days}):
        own = [day[1:] for day in days if day[0] == station]
        firsts = lifetimes.best_stretches(np.array([n for _, n, _ in own]), np.array([f for *_, f in own]), 15.0)
        for first, end in zip(firsts, [*firsts[1:], len(own)]):
            (start, *_), (last, *_) = own[first], own[end - 1]
            attempts, failed = (sum(day[i] for day in own[first:end]) for i in (1, 2))
            used = {}
            for _, _, name, n in (f for f in firmware if f[0] == station and start <= f[1] <= last):
                used[name] = used.get(name, 0) + n
            main = min(used, key=lambda name: (-used[name], name), default=None)
            want.append((station, start, last, attempts, failed, pytest.approx(100 * failed / attempts), main))
    assert rows == want


def test_history_grows_to_the_one_built_anew(spark, data_root, scratch):
    source = str(data_root / "odd")
    swaps, path = read_table(spark, source, "swap_events"), str(Path(scratch) / "history")
    parts = swaps.randomSplit([0.3, 0.3, 0.4], seed=1)
    for later in (parts[2], parts[0], parts[1].unionByName(parts[0])):
        history.add_to_history(spark, path, later)
    assert_same_rows(history.read_history(spark, path), source, history.EVENT_CORRECTION_HISTORY_SQL)


def test_history_versions_events_within_their_bucket(spark):
    at = lambda hour: hour and dt.datetime(2024, 1, 1, hour)
    # made-up events: a repeated row, a row without a time, two rows that conflict, and rows without an id
    rows = [("a", at(2), 1), ("a", at(2), 1), ("a", None, 1), ("a", None, 2), ("a", at(5), 1), ("a", at(5), 2), ("b", None, 1), (None, at(1), 1), (None, None, 1)]
    swaps = spark.createDataFrame(rows, "event_id string, event_ts timestamp_ntz, soc int")
    want = [
        ("a", None, 1, 1, at(2), False, True), ("a", None, 2, 1, at(2), False, True), ("a", at(2), 1, 2, at(5), False, False),
        ("a", at(5), 1, 3, None, True, True), ("a", at(5), 2, 3, None, True, True), ("b", None, 1, 1, None, True, False),
    ]
    by_bucket = history.event_correction_history(swaps, F.length("event_id"))
    for found in (history.event_correction_history(swaps), by_bucket.drop("bucket")):
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    # one shuffle to drop repeated rows, one to bring a bucket together
    assert by_bucket._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2


def test_nearest_place_over_poles_and_date_line(spark):
    rng = np.random.default_rng(4)
    towns = [(0.0, 179.99), (89.9, 10.0), (-89.9, 0.0), (12.9, 77.6), (13.0, 77.7), (40.0, -120.0)]
    spots = [(f"S{i:03}", *(float(v) for v in rng.normal(towns[i % 6], 0.05 * 10 ** (i % 3)))) for i in range(150)]
    spots = [(name, min(90.0, max(-90.0, a)), (b + 180) % 360 - 180) for name, a, b in spots]
    rows = [(name, hour, "2w", (a, b)) for name, a, b in spots for hour in (0, 1)]
    schema = "station_id string, hour_start int, vehicle string, place struct<latitude: double, longitude: double>"
    in_stock = {(row[0], row[1]) for i, row in enumerate(rows) if i % 7 in (0, 1)}
    stocked = [row for row in rows if (row[0], row[1]) in in_stock]
    found = places.nearest_in_stock(spark.createDataFrame(rows, schema), spark.createDataFrame(stocked, schema)).collect()

    def distance(a, b):
        (p, q), (r, s) = np.radians(a), np.radians(b)
        return 2 * 6371 * np.arcsin(min(1, np.sqrt(np.sin((p - r) / 2) ** 2 + np.cos(p) * np.cos(r) * np.sin((q - s) / 2) ** 2)))

    assert len(found) == len(rows)
    place = {row[0]: row[3] for row in rows}
    for row in found:
        others = [(distance(place[row["station_id"]], place[name]), name) for name, hour in in_stock if hour == row["hour_start"] and name != row["station_id"]]
        assert row["nearest"]["distance_km"] == pytest.approx(min(others)[0], abs=1e-6)


def test_only_hours_without_stock_nearby_search_all_stations(spark, monkeypatch):
    searched, search_all = [], places._nearest_others
    monkeypatch.setattr(places, "_nearest_others", lambda wanted, offered, same, most: searched.append((same, wanted.count())) or search_all(wanted, offered, same, most))
    schema = "station_id string, hour_start int, vehicle string, place struct<latitude: double, longitude: double>"
    rows = [(f"S{i:02}", hour, "2w", (0.0, i / 100)) for i in range(20) for hour in range(3)]
    stocked = [row for row in rows if row[1] == 0 or (row[1] == 1 and row[0] in ("S00", "S19"))]
    found = places.nearest_in_stock(spark.createDataFrame(rows, schema), spark.createDataFrame(stocked, schema)).collect()
    nearest = {(row["station_id"], row["hour_start"]): row["nearest"]["station_id"] for row in found}
    assert len(found) == len(nearest) == 40
    assert (nearest["S00", 0], nearest["S09", 1], nearest["S10", 1], nearest["S00", 1]) == ("S01", "S00", "S19", "S19")
    assert searched[0] == ([], 20) and searched[1][0] == ["hour_start", "vehicle"] and searched[1][1] < 40


def test_searches_read_no_table_again_and_only_hours_that_need_it(spark, sf_tiny, monkeypatch):
    searched, search_all = [], places._nearest_others
    monkeypatch.setattr(places, "_nearest_others", lambda wanted, offered, same, most: searched.append((wanted, offered)) or search_all(wanted, offered, same, most))
    planning.nearest_stocked_station(spark, sf_tiny)
    assert [rows.inputFiles() for pair in searched for rows in pair] == [[]] * 2 * len(searched)

    searched.clear()
    schema = "station_id string, hour_start int, vehicle string, place struct<latitude: double, longitude: double>"
    rows = [(f"S{i:02}", hour, "2w", (0.0, i / 100)) for i in range(20) for hour in range(3)]
    stocked = [row for row in rows if row[1] == 0 or (row[1] == 1 and row[0] in ("S00", "S19"))]
    places.nearest_in_stock(spark.createDataFrame(rows, schema), spark.createDataFrame(stocked, schema))
    assert {(row["station_id"], row["hour_start"]) for row in searched[1][1].collect()} == {("S00", 1), ("S19", 1)}


def test_search_of_odd_texts(spark):
    texts = ["Pack  PACK-pack, e\u0301te\u0301", None, "", "...", "morning 漢字 42"]
    tickets = spark.createDataFrame(list(enumerate(texts)), "ticket_id bigint, description string")
    find = lambda text: {row["ticket_id"]: row["matched_words"] for row in search.ticket_search(tickets, text).collect()}
    assert find("pack Pack 漢字 nothing") == {0: 1, 4: 1} and find("42 morning, E\u0301TE\u0301") == {0: 1, 4: 2}
    assert find("nothing") == find(" .. ") == {}


def test_flow_between_apart_and_dead_end_stations(spark):
    # two rings that no move joins, a dead end and a station nobody moves from or to
    routes_taken = ["ABCABCA", "DEFD", "DE", "AX", "Y", "GHGHG"]
    start = dt.datetime(2024, 1, 1)
    rows = [(f"r{n}", place, start + dt.timedelta(hours=9 * i)) for n, route in enumerate(routes_taken) for i, place in enumerate(route)]
    swaps = spark.createDataFrame(rows * 2, "rider_id string, station_id string, event_ts timestamp_ntz").selectExpr("*", "'swap_completed' AS event_type")
    found = {row["station_id"]: row for row in routes.station_flow_rank(swaps).collect()}
    names = sorted(found)
    moves = np.zeros((len(names), len(names)))
    for route in routes_taken:
        for a, b in zip(route, route[1:]):
            moves[names.index(a), names.index(b)] += 1
    leaving = moves.sum(1, keepdims=True)
    chances = np.where(leaving > 0, 0.15 / len(names) + 0.85 * moves / np.maximum(leaving, 1), 1 / len(names))
    share = np.linalg.matrix_power(chances, 400)[0]
    assert [found[name]["flow_share"] for name in names] == pytest.approx(list(share), abs=1e-9)
    assert [found[name]["moves_out"] for name in names] == list(leaving[:, 0])
    assert routes.station_flow_rank(swaps.limit(0)).count() == 0

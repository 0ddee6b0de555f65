"""Findings against a brute-force recomputation from exact SQL rows, and the
approximate queries against their stated error bounds."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from compare import duck_rows
from swapgrid.operators import network as n
from swapgrid.plans import assets, operations


def _rows(source_dir, sql):
    cols, rows = duck_rows(source_dir, sql)
    return [dict(zip(cols, row)) for row in rows]


def _values(df):
    return {(row["category"], row["metric"]): row["value"] for row in df.collect()}


def _assert_values(got, want):
    assert set(got) == set(want)
    for key, value in want.items():
        if value is None:
            assert got[key] is None, key
        else:
            assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-9), key


def test_cohort_findings(spark, sf_small):
    import datetime as dt

    rows = [row.asDict() for row in assets.rider_cohort_retention(spark, sf_small).collect()]
    want = {}
    by_age = defaultdict(list)
    for row in rows:
        by_age[row["month_number"]].append(row["retention_rate_pct"])
        if row["cohort_month"] == dt.date(2024, 1, 1) and row["month_number"] in (1, 3, 6, 12):
            want[("Cohort Retention", f"jan_2024_month_{row['month_number']}_retention_pct")] = row[
                "retention_rate_pct"
            ]
    for age, rates in by_age.items():
        want[("Cohort Retention", f"avg_month_{age}_retention_pct")] = sum(rates) / len(rates)
    _assert_values(_values(operations.cohort_findings(spark, sf_small)), want)


def test_findings_table_is_the_union(spark, sf_small):
    from swapgrid.sources.tables import SourceTables

    table = operations.findings_table(SourceTables(spark, sf_small).swap_events)
    assert table.columns == ["category", "metric", "value", "interpretation"]
    parts = sum(
        getattr(operations, name)(spark, sf_small).count()
        for name in ("segment_findings", "growth_findings", "cohort_findings", "inactivity_findings")
    )
    assert table.count() == parts
    assert table.filter("interpretation IS NULL").count() == 0


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    lo = bisect.bisect_left(sorted_values, value)
    hi = bisect.bisect_right(sorted_values, value)
    target = q * n
    return lo <= target + 0.01 * n and hi >= target - 0.01 * n


def test_approx_monthly_queue_wait_quantiles(spark, sf_small):
    exact = defaultdict(list)
    for row in _rows(
        sf_small,
        "SELECT date_trunc('month', event_ts)::DATE AS m, queue_wait_sec AS w FROM swap_events "
        "WHERE event_ts IS NOT NULL AND queue_wait_sec IS NOT NULL",
    ):
        exact[row["m"]].append(row["w"])
    got = operations.approx_monthly_queue_wait_quantiles(spark, sf_small).collect()
    assert {row["month"] for row in got} == set(exact)
    for row in got:
        values = sorted(exact[row["month"]])
        assert row["n"] == len(values)
        assert _rank_ok(values, row["p50_wait_sec"], 0.5)
        assert _rank_ok(values, row["p90_wait_sec"], 0.9)


def test_approx_station_queue_p90(spark, sf_small):
    exact = defaultdict(list)
    for row in _rows(
        sf_small,
        "SELECT station_id AS s, queue_wait_sec AS w FROM swap_events "
        "WHERE station_id IS NOT NULL AND queue_wait_sec IS NOT NULL",
    ):
        exact[row["s"]].append(row["w"])
    got = operations.approx_station_queue_p90(spark, sf_small).collect()
    assert {row["station_id"] for row in got} == set(exact)
    for row in got:
        values = sorted(exact[row["station_id"]])
        assert row["n"] == len(values)
        assert _rank_ok(values, row["p90_wait_sec"], 0.9)

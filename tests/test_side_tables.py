"""Jobs over support tickets, city weather and fleet partners: compared with
their reference SQL, plus edge cases on small rows built here (all values are
made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import assert_same_rows
from swapgrid.operators import context as c
from swapgrid.plans import context
from swapgrid.sources.schemas import (
    CITY_DAILY_CONTEXT,
    FLEET_PARTNERS,
    RIDERS,
    STATIONS,
    SUPPORT_TICKETS,
    SWAP_EVENTS,
)

CASES = [
    (context.support_ticket_summary, c.SUPPORT_TICKET_SUMMARY_SQL),
    (context.station_ticket_rates, c.STATION_TICKET_RATES_SQL),
    (context.city_daily_swap_context, c.CITY_DAILY_SWAP_CONTEXT_SQL),
    (context.failure_rates_by_weather, c.FAILURE_RATES_BY_WEATHER_SQL),
    (context.fleet_partner_activity, c.FLEET_PARTNER_ACTIVITY_SQL),
]
IDS = [job.__name__ for job, _ in CASES]
D = dt.datetime


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_sf001(spark, sf_small, job, sql):
    assert_same_rows(job(spark, sf_small), sf_small, sql, tol=1e-9)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, data_root, job, sql):
    odd = str(data_root / "odd")
    assert_same_rows(job(spark, odd), odd, sql, tol=1e-9)


def _rows(schema, *dicts):
    return [{**{f.name: None for f in schema.fields}, **d} for d in dicts]


def _swap(event_id, ts, rider, station, event_type, amount=None, discount=None):
    return dict(
        event_id=event_id,
        event_ts=ts,
        rider_id=rider,
        station_id=station,
        event_type=event_type,
        amount_charged_inr=amount,
        discount_inr=discount,
    )


def test_ticket_resolution_before_creation_is_kept_apart(spark):
    tickets = spark.createDataFrame(
        _rows(
            SUPPORT_TICKETS,
            dict(ticket_id=1, category=" queue ", priority="low", status="resolved",
                 created_ts=D(2024, 1, 1, 10), resolved_ts=D(2024, 1, 1, 13)),
            dict(ticket_id=2, category="queue", priority="low", status="resolved",
                 created_ts=D(2024, 1, 2, 10), resolved_ts=D(2024, 1, 2, 11, 30)),
            dict(ticket_id=3, category="queue", priority="low", status="resolved",
                 created_ts=D(2024, 1, 3, 10), resolved_ts=D(2024, 1, 3, 9)),
            dict(ticket_id=4, category="", priority=None, status="open",
                 created_ts=D(2024, 1, 4, 10)),
        ),
        SUPPORT_TICKETS,
    )
    rows = {(r.category, r.priority, r.status): r for r in c.support_ticket_summary(tickets).collect()}
    queue = rows[("queue", "low", "resolved")]
    assert (queue.ticket_count, queue.resolved_tickets, queue.invalid_resolutions) == (3, 2, 1)
    assert queue.avg_resolution_hours == 2.25
    unknown = rows[("Unknown", "Unknown", "open")]
    assert unknown.resolved_tickets == 0 and unknown.avg_resolution_hours is None


def test_station_ticket_rates_keep_both_sides(spark):
    swaps = spark.createDataFrame(
        _rows(
            SWAP_EVENTS,
            _swap("E1", D(2024, 1, 1), "R1", "S1", "swap_completed"),
            _swap("E2", D(2024, 1, 1), "R1", "S1", "failed_system_error"),
            _swap("E3", D(2024, 1, 1), "R1", None, "swap_completed"),
        ),
        SWAP_EVENTS,
    )
    tickets = spark.createDataFrame(
        _rows(
            SUPPORT_TICKETS,
            dict(ticket_id=1, station_id="S1", status="resolved"),
            dict(ticket_id=2, station_id="S9", status="open"),
            dict(ticket_id=3, station_id=None, status=None),
        ),
        SUPPORT_TICKETS,
    )
    got = {r.station_id: r for r in c.station_ticket_rates(tickets, swaps).collect()}
    assert set(got) == {"S1", "S9", None}
    assert (got["S1"].total_attempts, got["S1"].ticket_count) == (2, 1)
    assert got["S1"].tickets_per_1000_attempts == 500.0
    assert got["S9"].total_attempts == 0 and got["S9"].tickets_per_1000_attempts is None
    assert (got[None].total_attempts, got[None].unresolved_tickets) == (1, 1)


def test_city_context_matches_case_and_blanks(spark):
    swaps = spark.createDataFrame(
        _rows(
            SWAP_EVENTS,
            _swap("E1", D(2024, 3, 1, 8), "R1", "S1", "swap_completed"),
            _swap("E2", D(2024, 3, 1, 9), "R1", "S1", "failed_no_charged_battery"),
            _swap("E3", D(2024, 3, 1, 9), "R1", "S2", "abandoned_queue"),
            _swap("E4", None, "R1", "S1", "swap_completed"),
            _swap("E5", D(2024, 3, 2, 9), "R1", "S9", "swap_completed"),
        ),
        SWAP_EVENTS,
    )
    stations = spark.createDataFrame(
        _rows(
            STATIONS,
            dict(station_id="S1", city="Ondara "),
            dict(station_id="S1", city="ONDARA"),
            dict(station_id="S2", city=" ondara"),
        ),
        STATIONS,
    )
    ctx = spark.createDataFrame(
        _rows(
            CITY_DAILY_CONTEXT,
            dict(city="Ondara", context_date=dt.date(2024, 3, 1), rain_mm=20.0,
                 max_temp_c=41.0, is_public_holiday=True, aqi=250),
        ),
        CITY_DAILY_CONTEXT,
    )
    daily = c.city_daily_swap_context(swaps, stations, ctx)
    got = {(r.city, r.swap_date): r for r in daily.collect()}
    assert set(got) == {("Ondara", dt.date(2024, 3, 1)), ("Unknown", dt.date(2024, 3, 2))}
    ondara = got[("Ondara", dt.date(2024, 3, 1))]
    assert (ondara.total_attempts, ondara.failed_attempts, ondara.abandoned_attempts) == (3, 1, 1)
    assert ondara.rain_mm == 20.0 and got[("Unknown", dt.date(2024, 3, 2))].rain_mm is None
    bands = {(r.dimension, r.band): r.total_attempts for r in c.failure_rates_by_weather(daily).collect()}
    assert bands[("rain", "moderate")] == 3 and bands[("rain", "unknown")] == 1
    assert bands[("max_temp", "40_and_above")] == 3
    assert bands[("public_holiday", "holiday")] == 3
    assert bands[("aqi", "poor")] == 3


def test_fleet_partner_contract_window_and_orphans(spark):
    swaps = spark.createDataFrame(
        _rows(
            SWAP_EVENTS,
            _swap("E1", D(2024, 1, 10), "R1", "S1", "swap_completed", 100.0, 10.0),
            _swap("E2", D(2024, 6, 10), "R1", "S1", "swap_completed", 90.0, 10.0),
            _swap("E3", None, "R1", "S1", "swap_completed", 50.0, 0.0),
            _swap("E4", D(2024, 1, 11), "R2", "S1", "cancelled_by_rider"),
            _swap("E5", D(2024, 1, 11), "R3", "S1", "swap_completed", 80.0, 0.0),
        ),
        SWAP_EVENTS,
    )
    riders = spark.createDataFrame(
        _rows(
            RIDERS,
            dict(rider_id="R1", fleet_partner_id=1),
            dict(rider_id="R1", fleet_partner_id=1),
            dict(rider_id="R2", fleet_partner_id=1),
            dict(rider_id="R3", fleet_partner_id=99),
            dict(rider_id="R4", fleet_partner_id=None),
        ),
        RIDERS,
    )
    partners = spark.createDataFrame(
        _rows(
            FLEET_PARTNERS,
            dict(partner_id=1, partner_name="P1", contract_start=dt.date(2024, 1, 1),
                 contract_end=dt.date(2024, 3, 31), negotiated_discount_pct=10.0),
            dict(partner_id=2, partner_name="P2", contract_start=dt.date(2024, 1, 1)),
        ),
        FLEET_PARTNERS,
    )
    got = {r.partner_id: r for r in c.fleet_partner_activity(swaps, riders, partners).collect()}
    assert set(got) == {1, 2, 99}
    p1 = got[1]
    assert (p1.enrolled_riders, p1.active_riders, p1.total_attempts) == (2, 2, 4)
    assert (p1.completed_swaps, p1.completed_in_contract, p1.completed_outside_contract) == (3, 1, 2)
    assert (p1.revenue_inr, p1.discount_inr) == (240.0, 20.0)
    assert p1.effective_discount_pct == round(100 * 20 / 260, 2)
    assert got[2].enrolled_riders == 0 and got[2].revenue_inr is None
    assert got[99].partner_name is None and got[99].completed_swaps == 1

"""Declared schemas of the eight raw sources.

Timestamps carry no time zone (TIMESTAMP_NTZ).  Battery dates stay text on
read because the raw files hold bad values ('N/A', '2023-02-30', blanks);
``operators.batteries.coerce_battery_columns`` turns them into dates.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, D, I, L, TS, DT, B = (
    StringType(),
    DoubleType(),
    IntegerType(),
    LongType(),
    TimestampNTZType(),
    DateType(),
    BooleanType(),
)

SWAP_EVENTS = _schema(
    ("event_id", S),
    ("event_ts", TS),
    ("rider_id", S),
    ("station_id", S),
    ("event_type", S),
    ("battery_in_id", S),
    ("battery_out_id", S),
    ("queue_wait_sec", D),
    ("km_since_last_swap", D),
    ("soc_in_pct", D),
    ("soc_out_pct", D),
    ("soh_in_pct", D),
    ("soh_out_pct", D),
    ("amount_charged_inr", D),
    ("discount_inr", D),
    ("station_firmware", S),
    ("sync_mode", S),
)

STATION_HOURLY_STATUS = _schema(
    ("station_id", S),
    ("hour_start", TS),
    ("charged_2w_avg", D),
    ("charged_2w_min", D),
    ("charged_3w_min", D),
    ("packs_charging", I),
    ("packs_quarantined", I),
    ("chargers_online", I),
    ("ambient_temp_c", D),
    ("cabinet_temp_c", D),
    ("avg_charge_minutes", D),
    ("outage_minutes", D),
    ("grid_kwh", D),
    ("telemetry_status", S),
)

STATIONS = _schema(
    ("station_id", S),
    ("station_name", S),
    ("city", S),
    ("latitude", D),
    ("longitude", D),
    ("opened_date", DT),
    ("charger_count", I),
    ("operator_model", S),
)

RIDERS = _schema(
    ("rider_id", S),
    ("signup_date", DT),
    ("home_city", S),
    ("vehicle_type", S),
    ("plan_type", S),
    ("fleet_partner_id", L),
)

BATTERIES = _schema(
    ("battery_id", S),
    ("pack_type", S),
    ("supplier", S),
    ("manufacturing_lot", S),
    ("manufacture_date", S),
    ("commission_date", S),
    ("retired_date", S),
    ("retirement_reason", S),
    ("rated_capacity_kwh", D),
    ("purchase_cost_inr", D),
    ("initial_soh_pct", D),
    ("current_soh_pct", D),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", L),
    ("rider_id", S),
    ("station_id", S),
    ("created_ts", TS),
    ("category", S),
    ("priority", S),
    ("status", S),
    ("resolved_ts", TS),
    ("description", S),
)

CITY_DAILY_CONTEXT = _schema(
    ("city", S),
    ("context_date", DT),
    ("rain_mm", D),
    ("max_temp_c", D),
    ("min_temp_c", D),
    ("is_public_holiday", B),
    ("aqi", I),
)

FLEET_PARTNERS = _schema(
    ("partner_id", L),
    ("partner_name", S),
    ("city", S),
    ("fleet_size", I),
    ("contract_start", DT),
    ("contract_end", DT),
    ("negotiated_discount_pct", D),
)

# Source name -> schema, in the order reports list them.
SCHEMAS: dict[str, StructType] = {
    "swap_events": SWAP_EVENTS,
    "station_hourly_status": STATION_HOURLY_STATUS,
    "stations": STATIONS,
    "riders": RIDERS,
    "batteries": BATTERIES,
    "support_tickets": SUPPORT_TICKETS,
    "city_daily_context": CITY_DAILY_CONTEXT,
    "fleet_partners": FLEET_PARTNERS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

"""Swap outcomes set against the side tables: rider support tickets, city
weather and calendar, and fleet-partner contracts.

Every job reduces the swap fact to a small roll-up first (per station, per
station and day, or per rider and day) and only then meets a side table, so
the fact is shuffled once on a key whose hot values (the hub station, heavy
riders) are already collapsed to one row per key by the map-side partial
aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import (
    EXACT_DECIMAL,
    clean_label,
    event_is,
    is_completed,
    outcome_counts,
    pct,
    rounded_ratio,
)
from swapgrid.functions.sqltext import ABANDON, DONE, FAILED, cnt, exact_round, rate

MICROS_PER_HOUR = 3_600_000_000


def _exact_sum(col: Column) -> Column:
    return F.sum(col.cast(EXACT_DECIMAL))


def _round2(col: Column) -> Column:
    return F.round(col, 2).cast("double")


# ---------------------------------------------------------------------------
# support tickets


def _resolution_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("created_ts"), F.col("resolved_ts"))


def support_ticket_summary(tickets: DataFrame) -> DataFrame:
    """Tickets per category, priority and status (trimmed; blank or NULL as
    'Unknown') with resolution times.

    A resolution counts when resolved_ts is set and not before created_ts;
    resolved_ts before created_ts is counted apart as an invalid resolution
    and kept out of the mean.
    """
    micros = _resolution_micros()
    valid = micros >= 0
    return (
        tickets.groupBy(
            clean_label("category").alias("category"),
            clean_label("priority").alias("priority"),
            clean_label("status").alias("status"),
        )
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.count("rider_id").alias("tickets_with_rider"),
            F.count("station_id").alias("tickets_with_station"),
            F.count_if(valid).alias("resolved_tickets"),
            F.count_if(micros < 0).alias("invalid_resolutions"),
            _exact_sum(F.when(valid, micros)).alias("_micros"),
        )
        .withColumn(
            "avg_resolution_hours",
            rounded_ratio(F.col("_micros"), F.col("resolved_tickets") * F.lit(MICROS_PER_HOUR)),
        )
        .drop("_micros")
    )


def station_ticket_rates(tickets: DataFrame, swaps: DataFrame) -> DataFrame:
    """Per station: swap attempts and failures beside its support tickets, and
    tickets per 1,000 attempts.

    Both sides are rolled up per station before a full outer join, so stations
    with tickets but no swaps (and the other way round) are kept; tickets and
    swaps without a station share one NULL-station row.
    """
    swap_side = swaps.groupBy("station_id").agg(
        *outcome_counts("total_attempts", "failed_attempts")
    )
    ticket_side = tickets.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.coalesce(F.trim(F.col("status")), F.lit("")) != "resolved").alias(
            "unresolved_tickets"
        ),
    )
    joined = swap_side.alias("s").join(
        ticket_side.alias("t"),
        F.col("s.station_id").eqNullSafe(F.col("t.station_id")),
        "full",
    )
    attempts = F.coalesce(F.col("total_attempts"), F.lit(0))
    tickets_n = F.coalesce(F.col("ticket_count"), F.lit(0))
    return joined.select(
        F.coalesce(F.col("s.station_id"), F.col("t.station_id")).alias("station_id"),
        attempts.alias("total_attempts"),
        F.coalesce(F.col("failed_attempts"), F.lit(0)).alias("failed_attempts"),
        tickets_n.alias("ticket_count"),
        F.coalesce(F.col("unresolved_tickets"), F.lit(0)).alias("unresolved_tickets"),
        F.round(F.lit(1000.0) * tickets_n / F.nullif(attempts, F.lit(0)), 2).alias(
            "tickets_per_1000_attempts"
        ),
    )


# ---------------------------------------------------------------------------
# weather and calendar


def _city_key(col: str = "city") -> Column:
    """City text matched case- and blank-insensitively."""
    return F.nullif(F.lower(F.trim(F.col(col))), F.lit(""))


def station_city_keys(stations: DataFrame) -> DataFrame:
    """One city key per station_id; a station listed under differing cities
    takes the smallest key so each swap is counted once."""
    return (
        stations.select("station_id", _city_key().alias("city_key"))
        .where(F.col("station_id").isNotNull() & F.col("city_key").isNotNull())
        .groupBy("station_id")
        .agg(F.min("city_key").alias("city_key"))
    )


DAILY_COUNTS = ("total_attempts", "completed_swaps", "failed_attempts", "abandoned_attempts")


def city_daily_swap_context(
    swaps: DataFrame, stations: DataFrame, context: DataFrame
) -> DataFrame:
    """Swap outcomes per city and day beside that day's weather and calendar.

    Swaps without a timestamp have no day and are left out.  Swaps of stations
    missing from the master (or with no city) form the 'Unknown' city.  A
    city-day with swaps but no context row keeps NULL weather.
    """
    per_station_day = swaps.where(F.col("event_ts").isNotNull()).groupBy(
        "station_id", F.to_date("event_ts").alias("swap_date")
    ).agg(*outcome_counts(*DAILY_COUNTS))
    per_city_day = (
        per_station_day.join(station_city_keys(stations), "station_id", "left")
        .groupBy("city_key", "swap_date")
        .agg(*[F.sum(c).alias(c) for c in DAILY_COUNTS])
    )
    ctx = context.select(
        _city_key().alias("city_key"),
        F.col("city").alias("context_city"),
        F.col("context_date").alias("swap_date"),
        "rain_mm",
        "max_temp_c",
        "min_temp_c",
        "is_public_holiday",
        "aqi",
    )
    joined = per_city_day.join(ctx, ["city_key", "swap_date"], "left")
    return joined.select(
        F.coalesce(F.col("context_city"), F.col("city_key"), F.lit("Unknown")).alias("city"),
        "swap_date",
        *DAILY_COUNTS,
        pct(F.col("failed_attempts"), F.col("total_attempts")).alias("failure_rate_pct"),
        pct(F.col("abandoned_attempts"), F.col("total_attempts")).alias("abandonment_rate_pct"),
        "rain_mm",
        "max_temp_c",
        "min_temp_c",
        "is_public_holiday",
        "aqi",
    )


def _bands(value: Column, edges: list[tuple[float, str]], top: str) -> Column:
    """First band whose upper edge lies above ``value``; NULL is 'unknown'."""
    expr = F.when(value.isNull(), F.lit("unknown"))
    for edge, label in edges:
        expr = expr.when(value < F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(top))


# Daily rainfall categories (mm) of the Indian meteorological service:
# very light 0.1-2.4, light 2.5-15.5, moderate 15.6-64.4, heavy 64.5 and above
# (heavy, very heavy and extremely heavy are one band here).
RAIN_BANDS = [(0.1, "no_rain"), (2.5, "very_light"), (15.6, "light"), (64.5, "moderate")]
RAIN_TOP = "heavy"
# Daily maximum temperature (deg C) in 5-degree steps.
HEAT_BANDS = [(25.0, "below_25"), (30.0, "25_to_30"), (35.0, "30_to_35"), (40.0, "35_to_40")]
HEAT_TOP = "40_and_above"
# Indian national air quality index categories: good 0-50, satisfactory
# 51-100, moderate 101-200, poor 201-300, very poor 301-400, severe 401+.
AQI_BANDS = [(51, "good"), (101, "satisfactory"), (201, "moderate"), (301, "poor"), (401, "very_poor")]
AQI_TOP = "severe"


def failure_rates_by_weather(daily: DataFrame) -> DataFrame:
    """Failure and abandonment rates per weather or calendar band, one block of
    rows per dimension (rain, max_temp, public_holiday, aqi).

    Input is ``city_daily_swap_context``; city-days without context fall in
    the 'unknown' band of each dimension.
    """
    holiday = (
        F.when(F.col("is_public_holiday").isNull(), F.lit("unknown"))
        .when(F.col("is_public_holiday"), F.lit("holiday"))
        .otherwise(F.lit("working_day"))
    )
    dims = F.array(
        F.struct(F.lit("rain").alias("dimension"), _bands(F.col("rain_mm"), RAIN_BANDS, RAIN_TOP).alias("band")),
        F.struct(F.lit("max_temp").alias("dimension"), _bands(F.col("max_temp_c"), HEAT_BANDS, HEAT_TOP).alias("band")),
        F.struct(F.lit("public_holiday").alias("dimension"), holiday.alias("band")),
        F.struct(F.lit("aqi").alias("dimension"), _bands(F.col("aqi"), AQI_BANDS, AQI_TOP).alias("band")),
    )
    long = daily.select(F.inline(dims), *DAILY_COUNTS)
    return (
        long.groupBy("dimension", "band")
        .agg(F.count(F.lit(1)).alias("city_days"), *[F.sum(c).alias(c) for c in DAILY_COUNTS])
        .withColumn("failure_rate_pct", pct(F.col("failed_attempts"), F.col("total_attempts")))
        .withColumn(
            "abandonment_rate_pct", pct(F.col("abandoned_attempts"), F.col("total_attempts"))
        )
    )


# ---------------------------------------------------------------------------
# fleet partners


def fleet_partner_activity(
    swaps: DataFrame, riders: DataFrame, partners: DataFrame
) -> DataFrame:
    """Swap activity of each fleet partner's riders against the contract.

    A rider belongs to the partner named by riders.fleet_partner_id (a rider
    listed under two partners counts for both).  Completed swaps are split by
    whether their day lies inside the contract window (contract_end NULL is
    open-ended; a swap without a timestamp is outside).  Revenue and discount
    sum the raw amounts of completed swaps.  Partner ids that riders name but
    the partner table lacks are kept with NULL partner details.
    """
    fleet_riders = (
        riders.where(F.col("fleet_partner_id").isNotNull() & F.col("rider_id").isNotNull())
        .select("rider_id", F.col("fleet_partner_id").alias("partner_id"))
        .distinct()
    )
    done = is_completed()
    rider_day = swaps.where(F.col("rider_id").isNotNull()).groupBy(
        "rider_id", F.to_date("event_ts").alias("swap_date")
    ).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(done).alias("completed"),
        _exact_sum(F.when(done, F.col("amount_charged_inr"))).alias("revenue"),
        _exact_sum(F.when(done, F.col("discount_inr"))).alias("discount"),
    )
    window = partners.select("partner_id", "contract_start", "contract_end")
    in_contract = (
        F.col("swap_date").isNotNull()
        & (F.col("swap_date") >= F.col("contract_start"))
        & (F.col("swap_date") <= F.coalesce(F.col("contract_end"), F.col("swap_date")))
    )
    per_partner = (
        rider_day.join(fleet_riders, "rider_id")
        .join(window, "partner_id", "left")
        .groupBy("partner_id")
        .agg(
            F.count_distinct("rider_id").alias("active_riders"),
            F.sum("attempts").alias("total_attempts"),
            F.sum("completed").alias("completed_swaps"),
            F.sum(F.when(in_contract, F.col("completed")).otherwise(F.lit(0))).alias(
                "completed_in_contract"
            ),
            F.sum("revenue").alias("revenue"),
            F.sum("discount").alias("discount"),
        )
    )
    enrolled = fleet_riders.groupBy("partner_id").agg(F.count(F.lit(1)).alias("enrolled_riders"))
    base = partners.join(enrolled, "partner_id", "full").join(per_partner, "partner_id", "left")
    zero = F.lit(0)
    completed = F.coalesce(F.col("completed_swaps"), zero)
    in_window = F.coalesce(F.col("completed_in_contract"), zero)
    gross = F.col("revenue") + F.col("discount")
    return base.select(
        "partner_id",
        "partner_name",
        "city",
        "fleet_size",
        "contract_start",
        "contract_end",
        "negotiated_discount_pct",
        F.coalesce(F.col("enrolled_riders"), zero).alias("enrolled_riders"),
        F.coalesce(F.col("active_riders"), zero).alias("active_riders"),
        F.coalesce(F.col("total_attempts"), zero).alias("total_attempts"),
        completed.alias("completed_swaps"),
        in_window.alias("completed_in_contract"),
        (completed - in_window).alias("completed_outside_contract"),
        _round2(F.col("revenue")).alias("revenue_inr"),
        _round2(F.col("discount")).alias("discount_inr"),
        F.round(
            (F.lit(100) * F.col("discount") / F.nullif(gross, F.lit(0))).cast("double"), 2
        ).alias("effective_discount_pct"),
    )


# ---------------------------------------------------------------------------
# reference SQL (DuckDB, raw tables as views)


def _label(col: str) -> str:
    return f"coalesce(nullif(trim({col}), ''), 'Unknown')"


_RES_US = "(epoch_us(resolved_ts) - epoch_us(created_ts))"

SUPPORT_TICKET_SUMMARY_SQL = f"""
SELECT {_label('category')} AS category, {_label('priority')} AS priority,
       {_label('status')} AS status,
       count(*) AS ticket_count, count(rider_id) AS tickets_with_rider,
       count(station_id) AS tickets_with_station,
       {cnt(f'{_RES_US} >= 0')} AS resolved_tickets,
       {cnt(f'{_RES_US} < 0')} AS invalid_resolutions,
       {exact_round(f'sum({_RES_US}) FILTER (WHERE {_RES_US} >= 0)',
                    f'{cnt(f"{_RES_US} >= 0")} * {MICROS_PER_HOUR}')} AS avg_resolution_hours
FROM support_tickets GROUP BY ALL
"""

STATION_TICKET_RATES_SQL = """
WITH s AS (
  SELECT station_id, count(*) AS total_attempts, {failed} AS failed_attempts
  FROM swap_events GROUP BY station_id),
t AS (
  SELECT station_id, count(*) AS ticket_count,
         count(*) FILTER (WHERE coalesce(trim(status), '') <> 'resolved') AS unresolved_tickets
  FROM support_tickets GROUP BY station_id)
SELECT coalesce(s.station_id, t.station_id) AS station_id,
       coalesce(total_attempts, 0) AS total_attempts,
       coalesce(failed_attempts, 0) AS failed_attempts,
       coalesce(ticket_count, 0) AS ticket_count,
       coalesce(unresolved_tickets, 0) AS unresolved_tickets,
       round(1000.0::DOUBLE * coalesce(ticket_count, 0) / nullif(coalesce(total_attempts, 0), 0), 2)
         AS tickets_per_1000_attempts
FROM s FULL OUTER JOIN t ON s.station_id IS NOT DISTINCT FROM t.station_id
""".format(failed=cnt(FAILED))

CITY_DAILY_SWAP_CONTEXT_SQL = f"""
WITH sc AS (
  SELECT station_id, min(nullif(lower(trim(city)), '')) AS city_key
  FROM stations WHERE station_id IS NOT NULL AND nullif(lower(trim(city)), '') IS NOT NULL
  GROUP BY station_id),
d AS (
  SELECT sc.city_key, e.event_ts::DATE AS swap_date,
         count(*) AS total_attempts, {cnt(DONE)} AS completed_swaps,
         {cnt(FAILED)} AS failed_attempts, {cnt(ABANDON)} AS abandoned_attempts
  FROM swap_events e LEFT JOIN sc ON e.station_id = sc.station_id
  WHERE e.event_ts IS NOT NULL GROUP BY ALL)
SELECT coalesce(c.city, d.city_key, 'Unknown') AS city, d.swap_date,
       total_attempts, completed_swaps, failed_attempts, abandoned_attempts,
       {rate('failed_attempts', 'total_attempts')} AS failure_rate_pct,
       {rate('abandoned_attempts', 'total_attempts')} AS abandonment_rate_pct,
       c.rain_mm, c.max_temp_c, c.min_temp_c, c.is_public_holiday, c.aqi
FROM d LEFT JOIN city_daily_context c
  ON d.city_key = nullif(lower(trim(c.city)), '') AND d.swap_date = c.context_date
"""


def _band_sql(col: str, edges: list[tuple[float, str]], top: str) -> str:
    whens = " ".join(f"WHEN {col} < {edge} THEN '{label}'" for edge, label in edges)
    return f"CASE WHEN {col} IS NULL THEN 'unknown' {whens} ELSE '{top}' END"


FAILURE_RATES_BY_WEATHER_SQL = f"""
WITH daily AS ({CITY_DAILY_SWAP_CONTEXT_SQL}),
long AS (
  SELECT 'rain' AS dimension, {_band_sql('rain_mm', RAIN_BANDS, RAIN_TOP)} AS band, * FROM daily
  UNION ALL
  SELECT 'max_temp', {_band_sql('max_temp_c', HEAT_BANDS, HEAT_TOP)}, * FROM daily
  UNION ALL
  SELECT 'public_holiday', CASE WHEN is_public_holiday IS NULL THEN 'unknown'
         WHEN is_public_holiday THEN 'holiday' ELSE 'working_day' END, * FROM daily
  UNION ALL
  SELECT 'aqi', {_band_sql('aqi', AQI_BANDS, AQI_TOP)}, * FROM daily)
SELECT dimension, band, count(*) AS city_days,
       sum(total_attempts) AS total_attempts, sum(completed_swaps) AS completed_swaps,
       sum(failed_attempts) AS failed_attempts, sum(abandoned_attempts) AS abandoned_attempts,
       {rate('sum(failed_attempts)', 'sum(total_attempts)')} AS failure_rate_pct,
       {rate('sum(abandoned_attempts)', 'sum(total_attempts)')} AS abandonment_rate_pct
FROM long GROUP BY dimension, band
"""

FLEET_PARTNER_ACTIVITY_SQL = f"""
WITH fr AS (
  SELECT DISTINCT rider_id, fleet_partner_id AS partner_id FROM riders
  WHERE fleet_partner_id IS NOT NULL AND rider_id IS NOT NULL),
act AS (
  SELECT fr.partner_id, count(DISTINCT e.rider_id) AS active_riders,
         count(*) AS total_attempts, {cnt(DONE)} AS completed_swaps,
         count(*) FILTER (WHERE {DONE} AND e.event_ts::DATE >= p.contract_start
                          AND e.event_ts::DATE <= coalesce(p.contract_end, e.event_ts::DATE))
           AS completed_in_contract,
         sum(amount_charged_inr::DECIMAL(38,12)) FILTER (WHERE {DONE}) AS revenue,
         sum(discount_inr::DECIMAL(38,12)) FILTER (WHERE {DONE}) AS discount
  FROM swap_events e JOIN fr ON e.rider_id = fr.rider_id
  LEFT JOIN fleet_partners p ON p.partner_id = fr.partner_id
  GROUP BY fr.partner_id),
enr AS (SELECT partner_id, count(*) AS enrolled_riders FROM fr GROUP BY partner_id),
base AS (
  SELECT coalesce(p.partner_id, enr.partner_id) AS partner_id, p.partner_name, p.city,
         p.fleet_size, p.contract_start, p.contract_end, p.negotiated_discount_pct,
         enr.enrolled_riders
  FROM fleet_partners p FULL OUTER JOIN enr ON p.partner_id = enr.partner_id)
SELECT base.partner_id, partner_name, city, fleet_size, contract_start, contract_end,
       negotiated_discount_pct,
       coalesce(enrolled_riders, 0) AS enrolled_riders,
       coalesce(active_riders, 0) AS active_riders,
       coalesce(total_attempts, 0) AS total_attempts,
       coalesce(completed_swaps, 0) AS completed_swaps,
       coalesce(completed_in_contract, 0) AS completed_in_contract,
       coalesce(completed_swaps, 0) - coalesce(completed_in_contract, 0)
         AS completed_outside_contract,
       {exact_round('revenue')} AS revenue_inr,
       {exact_round('discount')} AS discount_inr,
       round(100 * discount / nullif(revenue + discount, 0), 2)::DOUBLE AS effective_discount_pct
FROM base LEFT JOIN act ON base.partner_id = act.partner_id
"""

"""The last telemetry that was known when a swap was tried.

Readings hold until the next one, however long the gap.  Their stretches are cut
at every clock hour with swaps, so that swaps find theirs by an equi-join on
station and hour: a busy station is spread over its hours, and no station's
swaps have to be put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import hour_start

READINGS = ("charged_2w_avg", "outage_minutes", "packs_quarantined", "ambient_temp_c")
MICROS_PER_MINUTE = 60_000_000


def telemetry_as_of_swap(swaps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every swap attempt with the latest reading of each kind that its station had sent by then.

    Of several readings for the same time the smallest counts; a missing one
    leaves the earlier reading in force.  Attempts without a station or time,
    and those before a station's first telemetry, keep NULLs.
    """
    reading = telemetry.where("station_id is not null and hour_start is not null").select(
        "station_id", F.col("hour_start").alias("since"), F.col("hour_start").alias("last_hour_start"), *READINGS
    )
    busy_hours = swaps.where("station_id is not null and event_ts is not null").select("station_id", hour_start().alias("since")).distinct()
    points = reading.unionByName(busy_hours, allowMissingColumns=True).groupBy("station_id", "since")
    # as many rows per station as there are hours, however many swaps it has
    in_time = Window.partitionBy("station_id").orderBy("since")
    known = lambda column: F.last(column, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias(column)
    stretches = points.agg(*[F.min(column).alias(column) for column in ("last_hour_start", *READINGS)]).select(
        "station_id", "since", F.lead("since").over(in_time).alias("until"), *map(known, ("last_hour_start", *READINGS))
    )
    s, t = swaps.select("event_id", "event_ts", "station_id", "event_type").alias("s"), stretches.alias("t")
    at: Column = F.col("s.event_ts")
    holds = (
        (F.col("s.station_id") == F.col("t.station_id"))
        & (hour_start("s.event_ts") == hour_start("t.since"))
        & (F.col("t.since") <= at)
        & (F.col("t.until").isNull() | (at < F.col("t.until")))
    )
    age = F.timestamp_diff("MICROSECOND", F.col("t.last_hour_start"), at) / F.lit(float(MICROS_PER_MINUTE))
    return s.join(t, holds, "left").select(
        "event_id", "event_ts", "s.station_id", "event_type", "last_hour_start", age.alias("telemetry_age_minutes"), *READINGS
    )


def _latest_sql(column: str) -> str:
    return f"""(SELECT station_id, hour_start, min({column}) AS {column} FROM station_hourly_status
     WHERE {column} IS NOT NULL AND hour_start IS NOT NULL GROUP BY 1, 2) AS by_{column}
    ON s.station_id = by_{column}.station_id AND s.event_ts >= by_{column}.hour_start"""


TELEMETRY_AS_OF_SWAP_SQL = f"""
SELECT s.event_id, s.event_ts, s.station_id, s.event_type, seen.hour_start AS last_hour_start,
       date_diff('microsecond', seen.hour_start, s.event_ts) / 60000000.0::DOUBLE AS telemetry_age_minutes,
       {", ".join(READINGS)}
FROM swap_events s
ASOF LEFT JOIN (SELECT DISTINCT station_id, hour_start FROM station_hourly_status WHERE hour_start IS NOT NULL) AS seen
    ON s.station_id = seen.station_id AND s.event_ts >= seen.hour_start
ASOF LEFT JOIN {" ASOF LEFT JOIN ".join(map(_latest_sql, READINGS))}
"""

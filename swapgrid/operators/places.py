"""Where stations are, and which one with stock is nearest to another.

Places are points in space, indexed by the cube they lie in.  A search looks into
a cube and those around it, first small ones, then larger ones for the stations
that found nothing near enough.  In space there is no date line and no pole to
make an exception for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import NO_CHARGED_BATTERY, event_is, hour_start

EARTH_RADIUS_KM = 6371.0
#: Edges of the cubes; the last ones take in the whole earth.
CUBE_KM = (10.0, 80.0, 640.0, 2.1 * EARTH_RADIUS_KM)
#: Nearest stations that are asked for stock before all others are.
NEIGHBOURS = 6
#: Column of telemetry with the least stock of an hour, by vehicle type.
STOCK_COLUMNS = {"2w": "charged_2w_min", "3w": "charged_3w_min"}


def station_places(stations: DataFrame) -> DataFrame:
    """One usable place per station: of several the smallest (latitude, longitude)."""
    usable = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ((F.col("latitude") != 0) | (F.col("longitude") != 0))
    return stations.where(usable & F.col("station_id").isNotNull()).groupBy("station_id").agg(F.min(F.struct("latitude", "longitude")).alias("place"))


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance over the ground between two places (latitude, longitude)."""
    half = lambda part: F.pow(F.sin(F.radians(b[part] - a[part]) / 2), F.lit(2.0))
    along = half("latitude") + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * half("longitude")
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(along), F.lit(1.0)))


def _cube(place: Column, edge_km: float) -> list[Column]:
    """Numbers of the cube that a place lies in."""
    latitude, longitude = F.radians(place["latitude"]), F.radians(place["longitude"])
    point = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis * F.lit(EARTH_RADIUS_KM / edge_km)) for axis in point]


def _within_a_cube(distance_km: Column, edge_km: float) -> Column:
    """Whether a distance, straight through the earth, is no longer than a cube's edge."""
    return 2 * EARTH_RADIUS_KM * F.sin(distance_km / (2 * EARTH_RADIUS_KM)) <= edge_km


def _nearest_others(wanted: DataFrame, offered: DataFrame, same: list[str], most: int) -> DataFrame:
    """Up to `most` nearest other stations of those that agree in the columns `same`.

    Adds `nearest` to the rows of `wanted`: (distance_km, station_id), nearest
    first.  Rows without any other station are left out.
    """
    found = []
    for edge_km in CUBE_KM:
        near = F.array(*[F.array(*[F.lit(step) for step in (x, y, z)]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
        x, y, z = _cube(F.col("place"), edge_km)
        looks_into = wanted.withColumn("step", F.explode(near)).withColumn("cube", F.array(x + F.col("step")[0], y + F.col("step")[1], z + F.col("step")[2]))
        offers = offered.select(*same, F.array(x, y, z).alias("cube"), F.col("station_id").alias("other_id"), F.col("place").alias("other_place"))
        candidate = F.struct(great_circle_km(F.col("place"), F.col("other_place")).alias("distance_km"), F.col("other_id").alias("station_id"))
        other = F.when(F.col("other_id") != F.col("station_id"), candidate)
        nearest = F.array_compact(F.array(F.min(other))) if most == 1 else F.slice(F.sort_array(F.collect_list(other)), 1, most)
        seen = (
            looks_into.join(offers.hint("merge"), [*same, "cube"], "left")  # offers may be too many to broadcast
            .groupBy("station_id", *same)
            .agg(F.first("place").alias("place"), nearest.alias("nearest"))
            .checkpoint()
        )
        # a station nearer than the farthest of those found would be in a cube that was looked into
        settled = _within_a_cube(F.get("nearest", F.lit(most - 1))["distance_km"], edge_km) if edge_km < CUBE_KM[-1] else F.size("nearest") > 0
        found.append(seen.where(settled))
        wanted = seen.where(~F.coalesce(settled, F.lit(False))).drop("nearest")
        if wanted.isEmpty():
            break
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def nearest_in_stock(wanted: DataFrame, stocked: DataFrame) -> DataFrame:
    """The nearest other station with stock.

    `wanted` and `stocked` have station_id, hour_start, vehicle and place; both
    have a row per station, hour and vehicle, and a station has one place.
    Returns the rows of `wanted` for which any other station had stock, with
    `nearest` (distance_km, station_id); of equal distances the smaller
    station_id.  Needs a checkpoint folder shared by the cluster.

    Stations stay where they are, so the neighbours of each are found once.  Most
    often one of them had stock.  Only hours when none had search all stations.
    """
    key = ["station_id", "hour_start", "vehicle"]
    spots = lambda rows: rows.select("station_id", "place").distinct()
    neighbours = _nearest_others(spots(wanted), spots(stocked), [], NEIGHBOURS)
    others = neighbours.select("station_id", F.posexplode("nearest.station_id").alias("rank", "other_id"))
    asked = wanted.select(*key).join(others, "station_id")
    offers = stocked.select("hour_start", "vehicle", F.col("station_id").alias("other_id"), F.lit(True).alias("in_stock"))
    seen = (
        asked.join(offers.hint("merge"), ["hour_start", "vehicle", "other_id"], "left")
        .groupBy(*key)
        .agg(F.min(F.when(F.col("in_stock"), F.col("rank"))).alias("rank"))
        .join(neighbours, "station_id")
        .select(*key, "place", F.get("nearest", F.col("rank")).alias("nearest"))
        .checkpoint()
    )
    found = seen.where("nearest is not null").drop("place")
    left = seen.where("nearest is null").drop("nearest")
    if left.isEmpty():
        return found
    # only stock of these hours can help; there are 8,766 hours a year, however many stations and swaps
    hours = F.broadcast(left.select("hour_start", "vehicle").distinct())
    offered = stocked.join(hours, ["hour_start", "vehicle"], "left_semi")
    return found.unionByName(_nearest_others(left, offered, ["hour_start", "vehicle"], 1).select(*key, F.get("nearest", F.lit(0)).alias("nearest")))


def nearest_stocked_station(swaps: DataFrame, stations: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Where riders could have gone when a station had no charged battery for them.

    For every such attempt, the nearest other station that never ran out of
    charged packs in that clock hour, for two- and for three-wheelers.  Without
    telemetry of that hour a station has no stock.  Needs a checkpoint folder
    shared by the cluster.
    """
    places = station_places(stations)
    attempts = swaps.where(event_is(NO_CHARGED_BATTERY) & F.col("station_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "event_id", "event_ts", "station_id", hour_start().alias("hour_start")
    )
    by_vehicle = lambda value: F.explode(F.create_map(*[part for name, column in STOCK_COLUMNS.items() for part in (F.lit(name), value(column))]))
    # the searches go over stock and attempts several times, so both are rolled up once and kept
    stock = (
        telemetry.where("hour_start is not null")
        .groupBy("station_id", "hour_start")
        .agg(*[F.min(column).alias(column) for column in STOCK_COLUMNS.values()])
        .join(places, "station_id")
        .checkpoint()
    )
    stocked = stock.select("station_id", "hour_start", by_vehicle(F.col).alias("vehicle", "packs"), "place").where("packs >= 1")
    # attempts of one station and hour have the same answer
    wanted = attempts.select("station_id", "hour_start").distinct().join(places, "station_id").checkpoint()
    wanted = wanted.select("*", by_vehicle(lambda _: F.lit(1)).alias("vehicle", "packs")).drop("packs")
    of = lambda vehicle: F.max(F.when(F.col("vehicle") == vehicle, F.col("nearest")))
    nearest = nearest_in_stock(wanted, stocked).groupBy("station_id", "hour_start").agg(*[of(vehicle).alias(vehicle) for vehicle in STOCK_COLUMNS])
    pair = lambda vehicle: [F.col(vehicle)["station_id"].alias(f"nearest_{vehicle}_station_id"), F.col(vehicle)["distance_km"].alias(f"distance_{vehicle}_km")]
    return attempts.join(nearest, ["station_id", "hour_start"], "left").select("event_id", "event_ts", "station_id", *pair("2w"), *pair("3w"))


def _nearest_sql(vehicle: str, column: str) -> str:
    return f"""near_{vehicle} AS (
    SELECT w.station_id, w.hour, min(struct_pack(km := 2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(p.latitude - w.latitude) / 2), 2)
               + cos(radians(w.latitude)) * cos(radians(p.latitude)) * pow(sin(radians(p.longitude - w.longitude) / 2), 2)))),
               id := p.station_id)) AS nearest
    FROM wanted w
    JOIN (SELECT station_id, hour_start FROM station_hourly_status GROUP BY 1, 2 HAVING min({column}) >= 1) t ON t.hour_start = w.hour
    JOIN places p ON p.station_id = t.station_id AND p.station_id <> w.station_id
    GROUP BY 1, 2
)"""


NEAREST_STOCKED_STATION_SQL = f"""
WITH places AS (
    SELECT DISTINCT ON (station_id) station_id, latitude, longitude FROM stations
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    ORDER BY station_id, latitude, longitude
),
attempts AS (
    SELECT event_id, event_ts, station_id, date_trunc('hour', event_ts) AS hour FROM swap_events
    WHERE event_type = 'failed_no_charged_battery' AND station_id IS NOT NULL AND event_ts IS NOT NULL
),
wanted AS (SELECT DISTINCT station_id, hour, latitude, longitude FROM attempts JOIN places USING (station_id)),
{_nearest_sql("2w", "charged_2w_min")},
{_nearest_sql("3w", "charged_3w_min")}
SELECT a.event_id, a.event_ts, a.station_id, n2.nearest.id AS nearest_2w_station_id, n2.nearest.km AS distance_2w_km,
       n3.nearest.id AS nearest_3w_station_id, n3.nearest.km AS distance_3w_km
FROM attempts a LEFT JOIN near_2w n2 USING (station_id, hour) LEFT JOIN near_3w n3 USING (station_id, hour)
"""

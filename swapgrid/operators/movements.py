"""Where batteries go, and where riders go after an attempt that came to nothing.

Both follow events in time order.  A battery or rider can have a large part of
all swaps, so order is established within short stretches of time first, and
only one row per stretch is compared across them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import COMPLETED, OUTCOMES, is_completed
from swapgrid.functions.sqltext import DONE

MICROS_PER_MINUTE = 60_000_000
LOST = tuple(outcome for outcome in OUTCOMES if outcome != COMPLETED)


def _breaks(move: str, before: str) -> Column:
    """Whether a movement can't follow the one before it; false without one before."""
    now, then = F.col(move), F.col(before)
    same_rider = ~now["outward"] & then["outward"] & (now["rider_id"] == then["rider_id"])
    same_station = now["outward"] & ~then["outward"] & (now["station_id"] == then["station_id"])
    return then.isNotNull() & ~(same_rider | same_station)


def battery_custody(swaps: DataFrame) -> DataFrame:
    """Who holds each battery, and how often its chain of hand-overs breaks.

    A completed swap moves one battery from the rider into the station and
    another one out.  A battery can go in only from the rider it went out to,
    and out only from the station it went into; anything else is a broken link.
    Repeated movements count once.
    """
    leg = lambda battery, outward: F.struct(F.col(battery).alias("battery_id"), F.lit(outward).alias("outward"))
    moves = (
        swaps.where(is_completed() & F.col("event_ts").isNotNull() & F.col("station_id").isNotNull() & F.col("rider_id").isNotNull())
        .select("event_ts", "event_id", "station_id", "rider_id", F.inline(F.array(leg("battery_in_id", False), leg("battery_out_id", True))))
        .where("battery_id is not null")
        .select(
            "battery_id",
            F.to_date("event_ts").alias("day"),
            F.struct("event_ts", "event_id", "outward", "station_id", "rider_id").alias("move"),
        )
    )
    in_day = Window.partitionBy("battery_id", "day").orderBy("move")
    days = (
        moves.withColumn("before", F.lag("move").over(in_day))
        .where(~F.col("move").eqNullSafe(F.col("before")))
        .groupBy("battery_id", "day")
        .agg(F.count("*").alias("movements"), F.count_if(_breaks("move", "before")).alias("broken"), F.min("move").alias("first"), F.max("move").alias("last"))
    )
    in_life = Window.partitionBy("battery_id").orderBy("day")
    outward = F.col("final")["outward"]
    return (
        days.withColumn("before", F.lag("last").over(in_life))
        .groupBy("battery_id")
        .agg(
            F.sum("movements").alias("movements"),
            F.max("last").alias("final"),
            F.sum(F.col("broken") + _breaks("first", "before").cast("bigint")).alias("broken_links"),
        )
        .select(
            "battery_id", "movements", F.col("final")["event_ts"].alias("last_moved_ts"),
            F.when(outward, "rider").otherwise("station").alias("holder_type"),
            F.when(outward, F.col("final")["rider_id"]).otherwise(F.col("final")["station_id"]).alias("holder_id"),
            "broken_links",
        )
    )


def failed_swap_recovery(swaps: DataFrame, window_hours: int = 24) -> DataFrame:
    """Whether riders completed a swap within `window_hours` of a lost attempt, and where.

    Lost attempts are failed, abandoned or cancelled ones.  The recovery is the
    rider's next completed swap; of several at the same instant, one at the
    attempt's own station counts.
    """
    span = window_hours * 60 * MICROS_PER_MINUTE
    known = swaps.where("rider_id is not null and station_id is not null and event_ts is not null").select(
        "rider_id", "station_id", "event_type",
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_ts")).alias("at"),
    )
    known = known.where(F.col("event_type").isin(*OUTCOMES)).withColumn("stretch", F.floor(F.col("at") / F.lit(span)))
    completed = known.where(is_completed())
    # the next completed swap is in the attempt's own stretch of time or is the first of the next one
    later = Window.partitionBy("rider_id", "stretch").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    first_of_next = completed.groupBy("rider_id", (F.col("stretch") - 1).alias("stretch")).agg(F.min("at").alias("first_of_next"))
    lost = (
        known.withColumn("next", F.min(F.when(is_completed(), F.col("at"))).over(later))
        .where(F.col("event_type").isin(*LOST))
        .join(first_of_next, ["rider_id", "stretch"], "left")
        .withColumn("next", F.coalesce("next", "first_of_next"))
        .withColumn("next", F.when(F.col("next") - F.col("at") <= span, F.col("next")))
    )
    here = completed.select("rider_id", "station_id", F.col("at").alias("next"), F.lit(True).alias("here")).distinct()
    minutes = (F.col("next") - F.col("at")) / F.lit(float(MICROS_PER_MINUTE))
    return (
        lost.join(here, ["rider_id", "station_id", "next"], "left")
        .groupBy("station_id", "event_type")
        .agg(
            F.count("*").alias("lost_attempts"),
            F.count("here").alias("recovered_same_station"),
            F.count_if(F.col("next").isNotNull() & F.col("here").isNull()).alias("recovered_elsewhere"),
            F.count_if(F.col("next").isNull()).alias("not_recovered"),
            (100.0 * F.count("next") / F.count("*")).alias("recovery_rate_pct"),
            F.avg(minutes).alias("mean_minutes_to_recovery"),
        )
    )


BATTERY_CUSTODY_SQL = f"""
WITH done AS (
    SELECT * FROM swap_events
    WHERE {DONE} AND event_ts IS NOT NULL AND station_id IS NOT NULL AND rider_id IS NOT NULL
),
moves AS (
    SELECT battery_in_id AS battery_id, 0 AS outward, event_id, event_ts, station_id, rider_id FROM done
    UNION
    SELECT battery_out_id, 1, event_id, event_ts, station_id, rider_id FROM done
),
chain AS (
    SELECT *, row_number() OVER w AS n, lag(outward) OVER w AS last_outward,
           lag(station_id) OVER w AS last_station, lag(rider_id) OVER w AS last_rider
    FROM moves WHERE battery_id IS NOT NULL
    WINDOW w AS (PARTITION BY battery_id ORDER BY event_ts, event_id NULLS FIRST, outward, station_id, rider_id)
)
SELECT battery_id, count(*) AS movements, max(event_ts) AS last_moved_ts,
       CASE WHEN arg_max(outward, n) = 0 THEN 'station' ELSE 'rider' END AS holder_type,
       CASE WHEN arg_max(outward, n) = 0 THEN arg_max(station_id, n) ELSE arg_max(rider_id, n) END AS holder_id,
       count(*) FILTER (WHERE n > 1 AND (outward = last_outward OR (outward = 0 AND rider_id <> last_rider)
                                         OR (outward = 1 AND station_id <> last_station))) AS broken_links
FROM chain GROUP BY 1
"""

FAILED_SWAP_RECOVERY_SQL = f"""
WITH known AS (
    SELECT * FROM swap_events WHERE rider_id IS NOT NULL AND station_id IS NOT NULL AND event_ts IS NOT NULL
),
lost AS (
    SELECT *, min(event_ts) FILTER (WHERE {DONE}) OVER (
        PARTITION BY rider_id ORDER BY event_ts
        RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND INTERVAL 24 HOURS FOLLOWING) AS next_ts
    FROM known
),
placed AS (
    SELECT *, EXISTS (SELECT 1 FROM known k WHERE k.{DONE} AND k.rider_id = lost.rider_id
                      AND k.station_id = lost.station_id AND k.event_ts = lost.next_ts) AS here
    FROM lost
    WHERE event_type IN ('failed_no_charged_battery', 'failed_system_error', 'abandoned_queue', 'cancelled_by_rider')
)
SELECT station_id, event_type, count(*) AS lost_attempts, count(*) FILTER (WHERE here) AS recovered_same_station,
       count(*) FILTER (WHERE next_ts IS NOT NULL AND NOT here) AS recovered_elsewhere,
       count(*) FILTER (WHERE next_ts IS NULL) AS not_recovered,
       100.0::DOUBLE * count(next_ts) / count(*) AS recovery_rate_pct,
       avg(date_diff('microsecond', event_ts, next_ts) / 60000000.0::DOUBLE) AS mean_minutes_to_recovery
FROM placed GROUP BY 1, 2
"""

"""How much riders' routes between stations depend on each station."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import is_completed
from swapgrid.functions.sqltext import DONE

#: Steps along the moves between two extrapolations.
STEPS = 6


def station_moves(swaps: DataFrame) -> DataFrame:
    """Moves between consecutive completed swaps of a rider at different stations: from_id, to_id, moves.

    A rider can have a large part of all swaps, so swaps are put in order within
    each day, and only a day's first and last swap are compared across days.
    """
    done = (
        swaps.where(is_completed() & F.col("rider_id").isNotNull() & F.col("station_id").isNotNull() & F.col("event_ts").isNotNull())
        .select("rider_id", F.to_date("event_ts").alias("day"), F.struct("event_ts", "station_id").alias("swap"))
        .distinct()
    )
    in_day = done.withColumn("before", F.lag("swap").over(Window.partitionBy("rider_id", "day").orderBy("swap")))
    days = done.groupBy("rider_id", "day").agg(F.min("swap").alias("swap"), F.max("swap").alias("last"))
    over_days = days.withColumn("before", F.lag("last").over(Window.partitionBy("rider_id").orderBy("day")))
    pairs = in_day.select("before", "swap").unionByName(over_days.select("before", "swap"))
    return (
        pairs.select(F.col("before.station_id").alias("from_id"), F.col("swap.station_id").alias("to_id"))
        .where("from_id <> to_id").groupBy("from_id", "to_id").agg(F.count("*").alias("moves"))
    )


def _weights(visits: DataFrame) -> np.ndarray:
    """Weights, adding up to 1, with which the latest steps come closest to standing still."""
    changes = [F.col(f"v{i + 1}") - F.col(f"v{i}") for i in range(STEPS)]
    pairs = [(i, j) for i in range(STEPS) for j in range(i, STEPS)]
    sums = visits.agg(*[F.sum(changes[i] * changes[j]) for i, j in pairs]).first()
    products = np.zeros((STEPS, STEPS))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    # changes of equal size; the small addition allows for changes that follow from each other
    scale = 1 / np.sqrt(products.diagonal())
    solved = scale * np.linalg.solve(products * np.outer(scale, scale) + 1e-14 * np.eye(STEPS), scale)
    return solved / solved.sum()


def station_flow_rank(swaps: DataFrame, follow: float = 0.85, tolerance: float = 1e-9, most_steps: int = 240) -> DataFrame:
    """Moves into and out of each station, and the share of steps an endless traveller spends there.

    At each step the traveller follows one of the station's outgoing moves with
    probability `follow`; otherwise, and where there are none, any station is
    equally likely.  Both kinds of restart spread evenly, so shares are in
    proportion to the expected visits between restarts: 1 plus what flows in.
    These are found by repeated steps over the moves, extrapolated every few
    steps, until no more than `tolerance` of all visits is still to come.  The
    driver sees sums only.  Needs a checkpoint folder shared by the cluster.
    """
    moves = station_moves(swaps).checkpoint()
    out = moves.groupBy(F.col("from_id").alias("station_id")).agg(F.sum("moves").alias("moves_out"))
    into = moves.groupBy(F.col("to_id").alias("station_id")).agg(F.sum("moves").alias("moves_in"))
    served = swaps.where(is_completed() & F.col("rider_id").isNotNull() & F.col("station_id").isNotNull() & F.col("event_ts").isNotNull())
    stations = (
        served.select("station_id").distinct().join(into, "station_id", "left").join(out, "station_id", "left")
        .select("station_id", F.coalesce("moves_in", F.lit(0)).alias("moves_in"), F.coalesce("moves_out", F.lit(0)).alias("moves_out"))
        .checkpoint()
    )
    visits = stations.withColumn("v0", F.lit(1.0))
    for step in range(most_steps):
        i = step % STEPS
        before, after = f"v{i}", f"v{i + 1}"
        leaving = visits.where("moves_out > 0").select(F.col("station_id").alias("from_id"), (follow * F.col(before) / F.col("moves_out")).alias("per_move"))
        arriving = moves.join(leaving, "from_id").groupBy(F.col("to_id").alias("station_id")).agg(F.sum(F.col("moves") * F.col("per_move")).alias("arriving"))
        visits = visits.join(arriving, "station_id", "left").withColumn(after, 1 + F.coalesce("arriving", F.lit(0.0))).drop("arriving").checkpoint()
        total, change = visits.agg(F.sum(after), F.sum(F.abs(F.col(after) - F.col(before)))).first()
        if total is None or change <= tolerance * (1 - follow) * total:
            return visits.select("station_id", "moves_in", "moves_out", (F.col(after) / F.lit(total)).alias("flow_share"))
        if i == STEPS - 1:
            best = sum((float(w) * F.col(f"v{n + 1}") for n, w in enumerate(_weights(visits))), F.lit(0.0))
            visits = visits.select("station_id", "moves_in", "moves_out", best.alias("v0"))
    raise RuntimeError(f"Station shares did not settle within {most_steps} steps")


STATION_FLOW_RANK_SQL = f"""
WITH RECURSIVE done AS (
    SELECT DISTINCT rider_id, station_id, event_ts FROM swap_events
    WHERE {DONE} AND rider_id IS NOT NULL AND station_id IS NOT NULL AND event_ts IS NOT NULL
),
legs AS (
    SELECT lag(station_id) OVER (PARTITION BY rider_id ORDER BY event_ts, station_id) AS a, station_id AS b FROM done
),
moves AS (SELECT a, b, count(*) AS n FROM legs WHERE a <> b GROUP BY 1, 2),
stations AS (SELECT DISTINCT station_id AS s FROM done),
leaving AS (SELECT a, sum(n) AS n FROM moves GROUP BY 1),
chances AS (
    SELECT f.s AS a, t.s AS b,
           CASE WHEN l.n IS NULL THEN 1.0::DOUBLE / (SELECT count(*) FROM stations)
                ELSE 0.15::DOUBLE / (SELECT count(*) FROM stations) + 0.85::DOUBLE * coalesce(m.n, 0) / l.n END AS p
    FROM stations f CROSS JOIN stations t LEFT JOIN leaving l ON l.a = f.s LEFT JOIN moves m ON m.a = f.s AND m.b = t.s
),
walk AS (
    SELECT 0 AS step, s, 1.0::DOUBLE / (SELECT count(*) FROM stations) AS share FROM stations
    UNION ALL
    SELECT step + 1, b, sum(share * p) FROM walk JOIN chances ON a = s WHERE step < 150 GROUP BY step, b
)
SELECT s AS station_id, coalesce((SELECT sum(n) FROM moves WHERE b = s), 0)::BIGINT AS moves_in,
       coalesce((SELECT sum(n) FROM moves WHERE a = s), 0)::BIGINT AS moves_out, share AS flow_share
FROM walk WHERE step = 150
"""

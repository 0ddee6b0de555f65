"""Pre-aggregation of swap events before they meet a dimension.

City and station reports pair each swap with every station-master row of the
same station_id.  Joining the swap fact itself would shuffle every swap (and
put the hub station's share into one join partition).  Instead swaps are first
reduced to one row per station (plus any extra keys such as month) with
additive measures; that small roll-up is paired with the station master and
summed again.  Because every measure is a sum, pairing a station's roll-up row
with k master rows gives exactly what pairing each of its swaps would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import EXACT_DECIMAL, is_completed, outcome_counts, rounded_ratio

COUNT_MEASURES = (
    "total_attempts",
    "completed_swaps",
    "failed_attempts",
    "no_charged_battery_failures",
    "system_error_failures",
    "abandoned_attempts",
    "cancelled_attempts",
)
SUM_MEASURES = COUNT_MEASURES + ("wait_sum", "wait_n", "revenue_sum")


def outcome_rollup(swaps: DataFrame, *keys: str | Column) -> DataFrame:
    """Additive swap measures per key: outcome counts, queue-wait sum and count,
    and the sum of non-NULL completed amounts (NULL when there is none)."""
    return swaps.groupBy(*keys).agg(
        *outcome_counts(*COUNT_MEASURES),
        F.sum(F.col("queue_wait_sec").cast(EXACT_DECIMAL)).alias("wait_sum"),
        F.count("queue_wait_sec").alias("wait_n"),
        F.sum(F.when(is_completed(), F.col("amount_charged_inr"))).alias("revenue_sum"),
    )


def pair_with_station_city(rollup: DataFrame, stations: DataFrame) -> DataFrame:
    """Pair each roll-up row with every station-master row of its station_id.

    Unmatched rows (and a NULL station_id) are kept once with a NULL city.
    """
    master = stations.select("station_id", "city")
    return rollup.join(master, on="station_id", how="left")


def resum(paired: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum the roll-up measures again over coarser keys."""
    return paired.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in SUM_MEASURES])


def avg_wait(digits: int = 2) -> Column:
    return rounded_ratio(F.col("wait_sum"), F.col("wait_n"), digits)


def revenue(digits: int = 2) -> Column:
    return F.round(F.col("revenue_sum"), digits)

"""Bounded-memory approximate versions of holistic measures.

Exact medians and distinct counts need every value (or every distinct value)
of a group in one task.  These use mergeable sketches instead: quantile
summaries (``percentile_approx``) and HyperLogLog++ (``approx_count_distinct``),
whose size is fixed by the accuracy, not by the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import is_completed, month_start

# Rank error of percentile_approx is about 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct count.
DISTINCT_RSD = 0.01


def approx_monthly_queue_wait_quantiles(swaps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile queue wait per month."""
    waits = swaps.filter(F.col("event_ts").isNotNull() & F.col("queue_wait_sec").isNotNull())
    q = F.percentile_approx("queue_wait_sec", [0.5, 0.9], accuracy)
    return waits.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("q")
    ).select("month", "n", F.col("q")[0].alias("p50_wait_sec"), F.col("q")[1].alias("p90_wait_sec"))


def approx_monthly_active_riders(swaps: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact completed swaps and approximate distinct riders per month."""
    completed = swaps.filter(is_completed() & F.col("event_ts").isNotNull())
    return completed.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("completed_swaps"),
        F.approx_count_distinct("rider_id", rsd).alias("approx_active_riders"),
    )


def approx_station_queue_p90(swaps: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 90th percentile queue wait per station."""
    waits = swaps.filter(F.col("station_id").isNotNull() & F.col("queue_wait_sec").isNotNull())
    return waits.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("queue_wait_sec", 0.9, accuracy).alias("p90_wait_sec"),
    )

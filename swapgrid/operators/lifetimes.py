"""How long batteries last, and when stations' failure rates changed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swapgrid.functions.outcomes import is_failed
from swapgrid.functions.sqltext import FAILED
from swapgrid.operators.batteries import COERCE_BATTERY_COLUMNS_SQL, DEFAULT_CUTOFF, coerce_battery_columns

FIRST_DAY, LAST_DAY = dt.date(2024, 1, 1), dt.date(2025, 6, 30)
#: What another stretch must at least improve the fit by, in twice the log-likelihood.
PENALTY = 15.0


def battery_survival(batteries: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Kaplan-Meier estimate of each supplier's share of batteries still in service after so many days.

    Batteries in service at the cutoff count as at risk up to their age then, and
    not as retired.  One row per supplier and age at which a battery retired.
    """
    retires = F.coalesce(F.col("retired_date") <= F.lit(cutoff), F.lit(False))
    served = F.datediff(F.when(retires, F.col("retired_date")).otherwise(F.lit(cutoff)), F.col("commission_date"))
    ages = (
        coerce_battery_columns(batteries)
        .select("battery_id", "supplier", "commission_date", "retired_date")
        .distinct()
        .select("supplier", served.alias("service_days"), retires.alias("retires"))
        .where("service_days >= 0")
        .groupBy("supplier", "service_days")
        .agg(F.count("*").alias("batteries"), F.count_if("retires").alias("retired"))
    )
    # one row per supplier and age from here on
    by_age = Window.partitionBy("supplier").orderBy("service_days")
    at_risk = ages.withColumn("at_risk", F.sum("batteries").over(by_age.rowsBetween(0, Window.unboundedFollowing))).where("retired > 0")
    left, gone = F.col("at_risk") - F.col("retired"), F.col("retired")
    up_to_age = by_age.rowsBetween(Window.unboundedPreceding, 0)
    return (
        at_risk.withColumn("survival", F.product(left / F.col("at_risk")).over(up_to_age))
        .withColumn("variance", F.sum(gone / F.nullif(F.col("at_risk") * left, F.lit(0))).over(up_to_age))
        .select(
            "supplier", "service_days", "at_risk", "retired", "survival",
            F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("variance")).alias("survival_std_error"),
        )
    )


def best_stretches(attempts: np.ndarray, failures: np.ndarray, penalty: float) -> list[int]:
    """First day of each stretch of the cheapest division of a row of days.

    A stretch costs twice the negative log-likelihood of one failure rate, and
    the penalty.  Of equally cheap divisions the one with fewer stretches counts,
    then the one with the earliest cuts.
    """
    days = len(attempts)
    n_before, f_before = (np.concatenate([[0], np.cumsum(values)]).astype(float) for values in (attempts, failures))
    surprise = lambda part, whole: np.where(part > 0, part * np.log(np.maximum(part, 1) / whole), 0.0)
    cost, stretches, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days, int)
    for first in range(days - 1, -1, -1):
        n, f = n_before[first + 1 :] - n_before[first], f_before[first + 1 :] - f_before[first]
        total = penalty - 2 * (surprise(f, n) + surprise(n - f, n)) + cost[first + 1 :]
        cheapest = np.flatnonzero(total <= total.min() + 1e-9 * max(1.0, abs(total.min())))
        best = cheapest[stretches[first + 1 :][cheapest].argmin()]
        cost[first], stretches[first], following[first] = total[best], stretches[first + 1 + best] + 1, first + 1 + best
    firsts = [0]
    while following[firsts[-1]] < days:
        firsts.append(int(following[firsts[-1]]))
    return firsts


def _station_stretches(days: pa.Table, penalty: float) -> pa.Table:
    """Stretches of one station's days."""
    days = days.sort_by("day")
    firsts = best_stretches(days.column("attempts").to_numpy(), days.column("failed_attempts").to_numpy(), penalty)
    lasts = [first - 1 for first in [*firsts[1:], days.num_rows]]
    return pa.table([days.column("station_id").take(pa.array(firsts)), days.column("day").take(pa.array(firsts)), days.column("day").take(pa.array(lasts))], names=["station_id", "first_day", "last_day"])


def firmware_change_points(
    swaps: DataFrame, penalty: float = PENALTY, first_day: dt.date = FIRST_DAY, last_day: dt.date = LAST_DAY
) -> DataFrame:
    """Stretches of days in which a station's failure rate was steady, and the firmware it mostly ran.

    Swaps are counted per station, day and firmware first, so the search for
    change points sees one row per day of a station.
    """
    firmware = F.nullif(F.trim("station_firmware"), F.lit(""))
    counts = (
        swaps.withColumn("day", F.to_date("event_ts"))
        .where(F.col("station_id").isNotNull() & F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .groupBy("station_id", "day", firmware.alias("firmware"))
        .agg(F.count("*").alias("attempts"), F.count_if(is_failed()).alias("failed_attempts"))
    )
    totals = [F.sum(column).alias(column) for column in ("attempts", "failed_attempts")]
    stretches = (
        counts.groupBy("station_id", "day")
        .agg(*totals)
        .groupBy("station_id")
        .applyInArrow(lambda days: _station_stretches(days, penalty), "station_id string, first_day date, last_day date")
    )
    by_firmware = (
        stretches.join(counts, "station_id")
        .where(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("station_id", "first_day", "last_day", "firmware")
        .agg(*totals)
    )
    most_used = F.min(F.when(F.col("firmware").isNotNull(), F.struct(-F.col("attempts"), F.col("firmware").alias("name"))))
    return by_firmware.groupBy("station_id", "first_day", "last_day").agg(*totals, most_used["name"].alias("main_firmware")).select(
        "station_id", "first_day", "last_day", "attempts", "failed_attempts",
        (100.0 * F.col("failed_attempts") / F.col("attempts")).alias("failure_rate_pct"), "main_firmware",
    )


BATTERY_SURVIVAL_SQL = f"""
WITH b AS (
    SELECT DISTINCT battery_id, supplier, commission_date, retired_date FROM ({COERCE_BATTERY_COLUMNS_SQL})
),
s AS (
    SELECT supplier, coalesce(retired_date <= DATE '2025-06-30', false) AS gone,
           date_diff('day', commission_date, least(retired_date, DATE '2025-06-30')) AS days
    FROM b WHERE commission_date IS NOT NULL
),
r AS (
    SELECT g.supplier, g.days, g.retired,
           (SELECT count(*) FROM s WHERE s.supplier IS NOT DISTINCT FROM g.supplier AND s.days >= g.days) AS at_risk
    FROM (SELECT supplier, days, count(*) AS retired FROM s WHERE gone AND days >= 0 GROUP BY 1, 2) g
),
k AS (
    SELECT *, product(1 - retired / at_risk::DOUBLE) OVER w AS survival,
           sum(retired / nullif(at_risk * (at_risk - retired), 0)::DOUBLE) OVER w AS variance
    FROM r WINDOW w AS (PARTITION BY supplier ORDER BY days)
)
SELECT supplier, days AS service_days, at_risk, retired, survival,
       CASE WHEN survival > 0 THEN survival * sqrt(variance) END AS survival_std_error
FROM k
"""

STATION_DAYS_SQL = f"""
SELECT station_id, event_ts::DATE AS day, count(*) AS attempts, count(*) FILTER (WHERE {FAILED}) AS failed_attempts
FROM swap_events
WHERE station_id IS NOT NULL AND event_ts >= TIMESTAMP '2024-01-01' AND event_ts < TIMESTAMP '2025-07-01'
GROUP BY 1, 2 ORDER BY 1, 2
"""

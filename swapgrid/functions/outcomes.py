"""Column expressions shared by the reports.

Swap outcomes compare ``event_type`` exactly (case and blanks matter); any
other or NULL type counts only in the attempt total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five outcome values a swap attempt can have.
COMPLETED = "swap_completed"
NO_CHARGED_BATTERY = "failed_no_charged_battery"
SYSTEM_ERROR = "failed_system_error"
ABANDONED = "abandoned_queue"
CANCELLED = "cancelled_by_rider"
OUTCOMES = (COMPLETED, NO_CHARGED_BATTERY, SYSTEM_ERROR, ABANDONED, CANCELLED)
FAILURES = (NO_CHARGED_BATTERY, SYSTEM_ERROR)


def event_is(value: str, col: str = "event_type") -> Column:
    return F.col(col) == F.lit(value)


def is_completed(col: str = "event_type") -> Column:
    return event_is(COMPLETED, col)


def is_failed(col: str = "event_type") -> Column:
    return F.col(col).isin(*FAILURES)


def count_where(predicate: Column) -> Column:
    """Rows where ``predicate`` is true (NULL counts as false)."""
    return F.count_if(predicate)


def total_attempts() -> Column:
    return F.count(F.lit(1)).alias("total_attempts")


def pct(numerator: Column, denominator: Column, digits: int | None = 2) -> Column:
    """100 * numerator / denominator as DOUBLE, NULL when the denominator is 0.

    Rounded half away from zero to ``digits`` places unless ``digits`` is None.
    """
    value = F.lit(100.0) * numerator / F.nullif(denominator, F.lit(0))
    return F.round(value, digits) if digits is not None else value


# Exact decimal type for rounded means: summing doubles can land a mean such as
# (86.43 + 86.40) / 2 just below 86.415 and round it the wrong way.
EXACT_DECIMAL = "decimal(38,12)"


def rounded_mean(col: str | Column, digits: int = 2) -> Column:
    """Mean of non-NULL values rounded half away from zero, computed in exact
    decimal arithmetic and returned as DOUBLE (NULL when there are none)."""
    value = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(value.cast(EXACT_DECIMAL)), digits).cast("double")


def rounded_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator in exact decimal arithmetic, rounded half away
    from zero, as DOUBLE; NULL when the denominator is 0 or NULL."""
    exact = numerator.cast(EXACT_DECIMAL) / F.nullif(denominator, F.lit(0))
    return F.round(exact, digits).cast("double")


def safe_div(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return numerator / F.nullif(denominator, F.lit(0))


def month_start(col: str = "event_ts") -> Column:
    """First day of the calendar month, as DATE (NULL stays NULL)."""
    return F.trunc(F.col(col), "month")


def hour_start(col: str = "event_ts") -> Column:
    """Start of the clock hour, put together from its parts so that no time zone
    and none of its clock changes come into play."""
    ts = F.col(col)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0))


def zoneless(moment: dt.datetime) -> Column:
    """A fixed TIMESTAMP_NTZ; passed as text, as a datetime would be shifted by the machine's time zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def clean_label(col: str, unknown: str = "Unknown") -> Column:
    """Trimmed text; NULL or empty becomes ``unknown``.  Case is kept."""
    return F.coalesce(F.nullif(F.trim(F.col(col)), F.lit("")), F.lit(unknown))


def outcome_counts(*names: str) -> list[Column]:
    """Named outcome counters, in the order asked for.

    Known names: total_attempts, completed_swaps, failed_attempts,
    no_charged_battery_failures / no_battery_failures,
    system_error_failures, abandoned_attempts, cancelled_attempts.
    """
    exprs = {
        "total_attempts": F.count(F.lit(1)),
        "completed_swaps": count_where(is_completed()),
        "failed_attempts": count_where(is_failed()),
        "no_charged_battery_failures": count_where(event_is(NO_CHARGED_BATTERY)),
        "no_battery_failures": count_where(event_is(NO_CHARGED_BATTERY)),
        "system_error_failures": count_where(event_is(SYSTEM_ERROR)),
        "abandoned_attempts": count_where(event_is(ABANDONED)),
        "cancelled_attempts": count_where(event_is(CANCELLED)),
    }
    return [exprs[name].alias(name) for name in names]


def completed_revenue(alias: str = "completed_revenue_inr", null_as_zero: bool = False) -> Column:
    """Revenue of completed swaps rounded to 2 places.

    By default NULL amounts are skipped and the result is NULL when no
    completed row has an amount; with ``null_as_zero`` NULL amounts count as 0
    and the result is 0 when there is no completed row.
    """
    if null_as_zero:
        total = F.coalesce(
            F.sum(F.when(is_completed(), F.coalesce(F.col("amount_charged_inr"), F.lit(0.0)))),
            F.lit(0.0),
        )
    else:
        total = F.sum(F.when(is_completed(), F.col("amount_charged_inr")))
    return F.round(total, 2).alias(alias)


def is_abandoned_text(col: str = "event_type") -> Column:
    """Loose abandonment test: lower-cased, trimmed text mentions abandon or cancel.

    NULL is not abandoned.
    """
    return F.coalesce(F.lower(F.trim(F.col(col))).rlike("abandon|cancel"), F.lit(False))


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar-month boundaries between two month starts."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))

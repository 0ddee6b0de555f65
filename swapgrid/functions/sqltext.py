"""Shared fragments of the reference SQL kept beside the operators.

Each operator module holds SQL constants (DuckDB dialect, over the raw tables
registered as views under their own names) that state independently what the
operator returns; the test suite runs both and compares.
"""

FAILED = "event_type IN ('failed_no_charged_battery', 'failed_system_error')"
DONE = "event_type = 'swap_completed'"
NO_BATTERY = "event_type = 'failed_no_charged_battery'"
SYS_ERROR = "event_type = 'failed_system_error'"
ABANDON = "event_type = 'abandoned_queue'"
CANCEL = "event_type = 'cancelled_by_rider'"


def cnt(predicate: str) -> str:
    return f"count(*) FILTER (WHERE {predicate})"


def rate(numerator: str, denominator: str = "count(*)") -> str:
    return f"round(100.0::DOUBLE * ({numerator}) / nullif({denominator}, 0), 2)"


_SCALE = 10**12


def exact_round(total: str, count: str = "1", digits: int = 2) -> str:
    """total / count rounded half away from zero in exact integer arithmetic.

    ``total`` must be an exact DECIMAL expression (scale at most 12); the
    quotient is formed on HUGEINT so no binary floating point enters before
    the rounding, matching the decimal arithmetic the operators use.
    """
    s = f"(({total})::DECIMAL(38,12) * {_SCALE})::HUGEINT"
    n = f"({count})::HUGEINT"
    f = 10**digits
    return (
        f"(CASE WHEN {n} = 0 OR {s} IS NULL THEN NULL ELSE "
        f"(sign({s}) * ((abs({s}) * {2 * f} + {n} * {_SCALE}) // (2 * {n} * {_SCALE})))::DOUBLE "
        f"/ {f} END)"
    )


def exact_mean(value: str, digits: int = 2) -> str:
    """Mean of non-NULL ``value`` rounded half away from zero, exactly."""
    return exact_round(f"sum(({value})::DECIMAL(38,12))", f"count({value})", digits)

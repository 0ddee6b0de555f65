"""Strict parsing of text dates and banding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A text date is valid only in this exact shape, after trimming blanks.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_text_date(col: str | Column) -> Column:
    """Trimmed text as DATE when it is a real calendar date yyyy-MM-dd, else NULL.

    Empty text, 'N/A', impossible days such as 2023-02-30 and NULL all give
    NULL; nothing raises.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date")
    return F.when(text.rlike(DATE_TEXT_PATTERN), parsed)


def band(value: Column, bands: list[tuple[Column | None, str]], unknown: str = "Unknown") -> Column:
    """First-match label: NULL gives ``unknown``, then each (condition, label) in
    order; a condition of None is the catch-all."""
    expr = F.when(value.isNull(), F.lit(unknown))
    for condition, label in bands:
        if condition is None:
            return expr.otherwise(F.lit(label))
        expr = expr.when(condition, F.lit(label))
    return expr

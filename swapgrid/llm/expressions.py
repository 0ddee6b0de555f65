"""Column expression helpers for whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, wherever the optimizer moves the expression."""
    return F.transform(F.array(value), body)[0]


def words_between(text: Column, separators: str) -> Column:
    """The text's words, cut at runs of a character class."""
    return F.array_remove(F.split(text, f"{separators}+"), "")


def count_matching(text: Column, characters: str) -> Column:
    """Characters of a class in the text."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{characters}++", ""))

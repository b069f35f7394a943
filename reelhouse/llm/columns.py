"""Column expressions over whole texts, evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"
NOT_ALPHANUMERIC = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column, between: str) -> Column:
    """The pieces of ``text`` between matches of ``between``, without empty ones; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), between), lambda w: w != "")


def alphanumeric_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    return words(F.translate(text, UPPER, LOWER), NOT_ALPHANUMERIC)

"""Parsing of crawled number, flag and date text into the stored types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasegrid.functions.text import strip_ws

# Text accepted for a boolean column (compared trimmed, in any case).
TRUE_TEXT = ["true", "t", "1", "yes"]
FALSE_TEXT = ["false", "f", "0", "no"]


def plain_decimal(c: Column, precision: int, scale: int) -> Column:
    """Decimal of plain text ('$', ',' and '+' refused), rounded half away from zero.

    Null when the text is not a number or overflows the precision.
    """
    ok = ~c.rlike(r"[$,+]")
    return F.when(ok, c.try_cast(f"decimal({precision},{scale})"))


def rounded_int(c: Column, type_name: str = "int") -> Column:
    """Integer of numeric text, rounded ('12.0' -> 12); null if out of range."""
    return F.round(c.try_cast("decimal(38,9)"), 0).try_cast(type_name)


def flag(c: Column) -> Column:
    """Boolean of true/false/t/f/1/0/yes/no text; null for anything else."""
    t = F.lower(strip_ws(c))
    return F.when(t.isin(TRUE_TEXT), F.lit(True)).when(t.isin(FALSE_TEXT), F.lit(False))


def iso_date(c: Column) -> Column:
    """Date of 'YYYY-MM-DD' text."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def iso_timestamp(c: Column) -> Column:
    """Timestamp of ISO-8601 text (date, optional time and zone); null otherwise."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}"), c.try_cast("timestamp"))

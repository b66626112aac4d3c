"""Blocklist rule lines: resource types and url wildcard patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasegrid.functions.text import strip_ws

TYPE_LISTS = ["resource_types"]


def read_blocklist(rules: DataFrame) -> DataFrame:
    """Distinct (list_name, kind, value) of rule lines; blanks and '#' comments dropped."""
    value = strip_ws(F.col("line"))
    kind = F.when(F.col("list_name").isin(TYPE_LISTS), F.lit("type")).otherwise(F.lit("pattern"))
    return (rules.select("list_name", kind.alias("kind"), value.alias("value"))
            .filter((F.col("value") != "") & ~F.col("value").startswith("#"))
            .distinct())

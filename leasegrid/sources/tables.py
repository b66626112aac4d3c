"""Read the stored tables and raw record tables with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasegrid.schemas import TABLE_DDL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its fixed schema.

    The schema is given, never inferred, so a scan reads only the footer
    and the projected columns; filters on it reach the parquet reader.
    """
    return spark.read.schema(TABLE_DDL[name]).parquet(table_path(root, name))


def read_snapshots(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Page snapshots, optionally of one kind (exact, case-sensitive match).

    The kind filter is pushed to the parquet scan, so row groups of other
    kinds are skipped by their statistics.
    """
    df = read_table(spark, root, "page_snapshots")
    if kind is not None:
        df = df.filter(df.kind == kind)
    return df

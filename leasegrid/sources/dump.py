"""Database dumps: text files in which ``COPY`` blocks hold the rows of several tables.

A block starts with ``COPY schema.table (columns) FROM stdin;`` and ends with a
line ``\\.``; whatever stands between blocks is no data. Large dump files are read
in many splits, so a line finds its block by its place: the last block edge
before it in its split, or else the state that the splits before it left.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leasegrid.session import new_work_dir
from leasegrid.sources.copy_text import END_MARKER, copy_lines, copy_value

HEADER = r"^COPY (?:[^ .(]+\.)?([^ .(]+) \(([^)]*)\) FROM stdin;$"


def write_dump(df: DataFrame, path: str, table: str) -> None:
    """Write the rows of ``table`` as a dump; every file holds a complete block."""
    columns = ", ".join(df.columns)

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines(values: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([values], ["value"])

        yield lines(pa.array(["--", f"-- Data for {table}", "--", "", "SET client_encoding = 'UTF8';", "",
                              f"COPY public.{table} ({columns}) FROM stdin;"]))
        for batch in batches:
            yield lines(batch.column(0))
        yield lines(pa.array([END_MARKER, ""]))

    copy_lines(df).mapInArrow(block, "value string").write.mode("errorifexists").text(path)


def read_dump(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every data line of a dump with its ``table`` and the block's ``columns``."""
    split = ["file", "start"]
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line"), "value")
    # Inside a block, a line that looks like a header is data: only a header that
    # follows an end, or nothing, opens a block.
    edges = lines.filter(F.col("value").rlike(HEADER) | (F.col("value") == END_MARKER)).withColumn(
        "is_end", F.col("value") == END_MARKER)
    follows = F.lag("is_end", 1, True).over(Window.partitionBy("file").orderBy("start", "line"))
    edges = edges.withColumn("real", F.col("is_end") | follows).filter("real").select(
        *split, "line", F.when(~F.col("is_end"), F.col("value")).alias("header"), F.lit(True).alias("edge"))
    placed = lines.join(edges, [*split, "line"], "left")
    so_far = Window.partitionBy(*split).orderBy("line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.when(F.col("edge"), F.struct("header"))
    placed = placed.withColumn("own", F.last(state, ignorenulls=True).over(so_far))
    left = lines.select(*split).distinct().join(
        edges.groupBy(*split).agg(F.max_by(F.struct("header"), "line").alias("state")), split, "left")
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select(*split, F.last("state", ignorenulls=True).over(earlier).alias("before"))
    header = F.coalesce("own", "before").header
    return placed.join(left, split).filter(F.col("edge").isNull() & header.isNotNull()).select(
        F.regexp_extract(header, HEADER, 1).alias("table"),
        F.split(F.regexp_extract(header, HEADER, 2), r",\s*").alias("columns"), "value")


def dumped_tables(spark: SparkSession, paths: list[str], schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """The tables of a dump with the given types; columns that the dump lacks are null."""
    work = new_work_dir(spark, "dump-lines")
    read_dump(spark, paths).write.partitionBy("table").parquet(work)
    lines = spark.read.schema("columns array<string>, value string, table string").parquet(work)
    tables = {}
    for name, schema in schemas.items():
        fields = F.split("value", "\t")
        tables[name] = lines.filter(F.col("table") == name).select(*(
            copy_value(F.get(fields, F.array_position("columns", F.lit(f.name)).cast("int") - 1), f.dataType).alias(f.name)
            for f in schema))
    return tables

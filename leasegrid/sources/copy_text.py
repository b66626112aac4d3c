"""Database dump text: tab-separated columns, '\\N' for null, a final '\\.' line.

Text values escape backslash, tab, newline and carriage return with a
backslash, so one line is always one row. Reading splits lines on tabs,
restores escapes and casts each column to the table's fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType, TimestampType, _parse_datatype_string

NULL_TEXT = "\\N"
END_MARKER = "\\."
_HOLD = "\u0000"


def _escape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    c = F.replace(c, F.lit("\t"), F.lit("\\t"))
    c = F.replace(c, F.lit("\n"), F.lit("\\n"))
    return F.replace(c, F.lit("\r"), F.lit("\\r"))


def _unescape(c: Column) -> Column:
    c = F.replace(c, F.lit("\\\\"), F.lit(_HOLD))
    c = F.replace(c, F.lit("\\t"), F.lit("\t"))
    c = F.replace(c, F.lit("\\n"), F.lit("\n"))
    c = F.replace(c, F.lit("\\r"), F.lit("\r"))
    return F.replace(c, F.lit(_HOLD), F.lit("\\"))


def copy_lines(df: DataFrame) -> DataFrame:
    """Each row as one line of dump text, in the column ``value``."""
    fields = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, TimestampType):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSSx")
        elif isinstance(f.dataType, BooleanType):
            c = F.when(c, "t").when(~c, "f")
        fields.append(F.coalesce(_escape(c.cast("string")), F.lit(NULL_TEXT)))
    return df.select(F.concat_ws("\t", *fields).alias("value"))


def copy_value(raw: Column, data_type: DataType) -> Column:
    """A field of dump text as a value of the given type."""
    return F.when(raw != NULL_TEXT, _unescape(raw)).try_cast(data_type)


def write_copy_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as dump text under ``path`` (data parts plus an end-marker part)."""
    copy_lines(df).write.mode("errorifexists").text(path)
    spark = df.sparkSession
    spark.createDataFrame([(END_MARKER,)], "value STRING").write.mode("append").text(path)


def read_copy_text(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read dump text with a fixed schema; the end marker is not a row."""
    st = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    lines = spark.read.text(path).filter(F.col("value") != END_MARKER)
    parts = F.split(F.col("value"), "\t")
    cols = []
    for i, f in enumerate(st.fields):
        cols.append(copy_value(F.get(parts, F.lit(i)), f.dataType).alias(f.name))
    return lines.select(*cols)

"""Intermediate results as tables in the cluster's shared folder.

A written table cuts the lineage: a lost executor costs a reread, not a
recomputation, and a result that several later steps use is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from leasegrid.session import new_work_dir


def saved(df: DataFrame, purpose: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder, split ``by`` a column, and return a reader of it."""
    path = new_work_dir(df.sparkSession, purpose)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Rejects tables: the records a job refuses, each with its reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasegrid.session import new_work_dir


def write_rejects(spark: SparkSession, rejects: DataFrame, job: str) -> str:
    """Write ``rejects`` to a new folder below the shared folder; returns its path."""
    path = new_work_dir(spark, f"{job}-rejects")
    rejects.write.mode("errorifexists").parquet(path)
    return path

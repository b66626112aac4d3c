"""Compare the members of groups with each other in blocks of bounded size.

A group is dealt into parts, and every two parts of it meet in one place, so a
group that holds a large share of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["group", "i", "j"]


def in_blocks(rows: DataFrame, parts: Column) -> DataFrame:
    """Copy each row to every pair of parts ``i <= j`` of its group that includes its own ``part``.

    ``rows`` has ``group`` and ``id``; ``parts`` is an aggregate over a group
    that gives the number of its parts.
    """
    counts = rows.groupBy("group").agg(F.ceil(parts).cast("int").alias("_parts"))
    dealt = rows.join(counts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "_parts").cast("int"))
    return dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other")).withColumns(
        {"i": F.least("part", "_other"), "j": F.greatest("part", "_other")}).drop("_parts", "_other")


def together(rows: DataFrame) -> DataFrame:
    """Bring the rows of each pair of parts together, for :func:`runs`."""
    return rows.repartition(*KEYS).sortWithinPartitions(*KEYS)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one pair of parts at a time."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if not len(table):
            continue
        keys = np.stack([table[k].to_numpy() for k in KEYS])
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
        start = 0
        for cut in cuts:
            yield table.slice(start, cut - start).combine_chunks()
            start = cut
        rest = table.slice(start)
    if rest is not None and len(rest):
        yield rest.combine_chunks()

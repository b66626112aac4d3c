"""Mix overlapping sources to target sizes by min-cost flow.

A document may belong to several sources. Documents are summed up by membership
pattern (the set of their sources). The flow sends each pattern's words to the
quotas of its sources; every further repetition of a pattern costs more than the
one before, so words are repeated only where quotas can't be met otherwise. Then
each pattern's documents are taken in a seeded order until its flow is reached.
Only one row per pattern and per source comes to the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from leasegrid.llm import words
from leasegrid.llm.store import saved

WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of all words.
SHARE = 1.5
MAX_REPEATS = 2
#: Documents of a pattern are cut off exactly within a slice of about this many.
SLICE_ROWS = 10_000


def target_sizes(sizes: dict, weights: Sequence[float], share: float, repeats: int) -> dict:
    """Share ``share`` of all words among sources by weight.

    Weights go round the sources in code point order, null last. A target stops
    at ``repeats`` times its source's size; the excess is shared by weight among
    the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, targets = share * sum(sizes.values()), set(order), {}
    while open_:
        total = sum(weight[s] for s in order if s in open_)
        full = [s for s in order if s in open_ and left * weight[s] / total >= repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
            open_.discard(s)
    return targets


def route(supply: list[int], members: list[list[int]], quota: list[int], repeats: int) -> list[int]:
    """Words each pattern sends in a cheapest maximal flow to the quotas.

    ``members[p]`` lists the sources of pattern ``p``. Costs lie on repetitions
    only and rise with each, so it is cheapest to open one repetition at a time
    and to push all flow it allows along augmenting paths, rerouting what was
    sent before.
    """
    sent: list[dict[int, int]] = [dict.fromkeys(m, 0) for m in members]
    left, room = [0] * len(supply), list(quota)
    users: dict[int, list[int]] = {}
    for p, own in enumerate(members):
        for s in own:
            users.setdefault(s, []).append(p)
    for _ in range(repeats):
        left = [a + b for a, b in zip(left, supply, strict=True)]
        for start in range(len(supply)):
            while left[start]:
                # Breadth first from the pattern to a source with room.
                came: dict[int, tuple[int, int | None]] = {}
                seen, queue, end = {start}, deque([start]), None
                while queue and end is None:
                    p = queue.popleft()
                    for s in members[p]:
                        if s in came:
                            continue
                        came[s] = (p, None)
                        if room[s]:
                            end = s
                            break
                        for q in users[s]:
                            if q not in seen and sent[q][s]:
                                seen.add(q)
                                came[-1 - q] = (s, None)
                                queue.append(q)
                if end is None:
                    break
                path, s = [], end
                while True:
                    p = came[s][0]
                    path.append((p, s))
                    if p == start:
                        break
                    s = came[-1 - p][0]
                    path.append((p, ~s))
                amount = min([left[start], room[end], *(sent[p][~s] for p, s in path if s < 0)])
                for p, s in path:
                    sent[p][s if s >= 0 else ~s] += amount if s >= 0 else -amount
                left[start] -= amount
                room[end] -= amount
    return [sum(x.values()) for x in sent]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [np.diff(words.spans(c, words.NOT_SPACE)[2]) for c in words.chunks(batch["text"])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["sources"], pa.array(np.concatenate([np.zeros(0, np.int64), *sizes]))],
            ["doc_id", "sources", "size"])


def fill(sizes: Sequence[int], room: int) -> list[bool]:
    """Which documents, in the given order, fill ``room`` words.

    One that no longer fits is passed over for smaller ones. In the end the smallest
    of those is exchanged for others where that comes closer to ``room``.
    """
    taken = []
    for size in sizes:
        taken.append(size <= room)
        room -= size * taken[-1]
    passed = min(((size, i) for i, size in enumerate(sizes) if not taken[i]), default=None)
    if passed:
        other, excess = list(taken), passed[0] - room
        for i in range(len(sizes) - 1, -1, -1):
            if taken[i] and sizes[i] <= excess:
                other[i], excess = False, excess - sizes[i]
        other[passed[1]] = True
        if excess < room:
            return other
    return taken


def _fill(slice_: pa.Table) -> pa.Table:
    slice_ = slice_.sort_by([("draw", "ascending"), ("doc_id", "ascending"), ("size", "ascending")])
    more = fill(slice_["size"].to_pylist(), slice_["room"][0].as_py())
    return slice_.drop_columns(["draw", "pattern", "room"]).append_column("more", pa.array(more))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How many words of each document a mix with given source weights takes.

    ``docs`` has ``doc_id``, ``text`` and ``sources`` (an array, null elements
    allowed; a null or empty array is a document without a source, which is never
    taken). Other columns are ignored. Returns ``doc_id``, ``sources``, ``size``
    (words), ``copies`` (0 to ``repeats``) and ``taken`` (words times copies), and
    the sizes and targets of the sources as ``source_size`` and ``target``, in the
    order of ``sources``. Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    members = F.array_distinct(F.coalesce("sources", F.array().cast("array<string>")))
    rows = saved(
        docs.select("doc_id", members.alias("sources"), "text")
        .mapInArrow(_count_words, "doc_id long, sources array<string>, size long")
        .withColumn("pattern", F.to_json(F.array_sort("sources")))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed))), "word-counts")

    patterns = rows.groupBy("pattern").agg(
        F.first("sources").alias("sources"), F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes: dict = {}
    for p in patterns:
        for s in p.sources:
            sizes[s] = sizes.get(s, 0) + p.size
    targets = target_sizes(sizes, weights, share, repeats)
    number = {s: i for i, s in enumerate(sizes)}
    flows = route([p.size for p in patterns], [[number[s] for s in p.sources] for p in patterns],
                  [round(targets[s]) for s in sizes], repeats)
    plan = [(p.pattern, f // p.size if p.size else 0, f % p.size if p.size else 0, p.rows // SLICE_ROWS + 1,
             [sizes[s] for s in p.sources], [targets[s] for s in p.sources])
            for p, f in zip(patterns, flows, strict=True)]
    plan = spark.createDataFrame(
        plan, "pattern string, whole long, rest long, slices long, source_size array<long>, target array<double>")
    rows = rows.join(F.broadcast(plan), "pattern").withColumn("slice", F.pmod("draw", "slices"))

    # The slices before the cut are taken, those after it are not; the slice with
    # the cut is filled document by document.
    before = Window.partitionBy("pattern").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = rows.groupBy("pattern", "slice").agg(F.sum("size").alias("_words")).select(
        "pattern", "slice", "_words", F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    rows = rows.join(slices, ["pattern", "slice"])
    at_cut = (F.col("_before") < F.col("rest")) & (F.col("_before") + F.col("_words") > F.col("rest"))
    columns = ["doc_id", "sources", "size", "whole", "source_size", "target"]
    cut = rows.where(at_cut).select(*columns, "draw", "pattern", (F.col("rest") - F.col("_before")).alias("room"))
    cut = cut.groupBy("pattern").applyInArrow(_fill, StructType([*cut.select(columns).schema.fields, StructField("more", BooleanType())]))
    others = rows.where(~at_cut).select(*columns, (F.col("_before") < F.col("rest")).alias("more"))
    copies = F.col("whole") + F.col("more").cast("long")
    return others.unionByName(cut).select(
        "doc_id", "sources", "size", copies.alias("copies"), (copies * F.col("size")).alias("taken"), "source_size", "target")


def mixed(docs: DataFrame) -> DataFrame:
    """``docs``, whose ``source`` names one source each, as often as the mix takes them.

    Rows that share an id, or have none, are taken equally often.
    """
    copies = mix(docs.select("doc_id", "text", F.array("source").alias("sources"))).groupBy(F.col("doc_id").alias("id")).agg(
        F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the ``documents`` table, whose documents have one source each."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    mixed = mix(docs.select("doc_id", "text", F.array("source").alias("sources")))
    return mixed.select(
        "doc_id", "size", F.col("source_size")[0].alias("source_size"), F.col("target")[0].alias("target"), "taken")

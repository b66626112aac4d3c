"""Trie of the turns that conversations start with, and totals over its subtrees.

Conversations that begin with the same turns share a path from the root. A path is
named by the sums of its turns' digests, so a long conversation is numbered and
named in slices, never in one task.

Subtree totals come from parallel tree contraction. A pass first compresses every
chain of nodes with one child, by doubling how far each of them points, then rakes
all leaves into their parents. What a pass removes is written down; in the end the
passes are undone from last to first, which gives every node its total. The number
of joins grows with the logarithms of the longest chain and of the number of nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasegrid.llm.store import saved

#: Turn numbers in a slice of a conversation.
SLICE = 1024
#: Conversation ids in a slice of those that end at one node.
ID_SLICE = 1024

ROOT = "0:0"


def _so_far(rows: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add the sum of each value over a conversation's turns up to each turn.

    Sums are taken within slices; then one row per slice carries them on.
    """
    turns = Window.partitionBy("conv_id", "slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    slices = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("conv_id", "slice").agg(*(F.sum(v).alias(f"_{name}") for name, v in values.items()))
    earlier = earlier.withColumns({f"_{name}": F.coalesce(F.sum(f"_{name}").over(slices), F.lit(0)) for name in values})
    within = rows.withColumns({name: F.sum(v).over(turns) for name, v in values.items()})
    return within.join(earlier, ["conv_id", "slice"]).withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in values}).drop(*(f"_{name}" for name in values))


def numbered(turns: DataFrame) -> DataFrame:
    """Turns with ``depth``, their place in the conversation from 1.

    Turns are ordered by ``turn``, null first, then by role and text. Null roles and
    texts become empty. Turns without a ``conv_id`` belong to no conversation and are
    left out. Repeated rows are turns of their own.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / SLICE), F.lit(-(1 << 62))).alias("slice"))
    return _so_far(rows, ["turn", "role", "text"], {"depth": F.lit(1).cast("long")})


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn: the names of the path down to it (``path``) and of the path above it."""
    digest = F.sha2(F.concat_ws(":", "depth", F.char_length("role"), "role", "text"), 256)
    rows = numbered(turns).withColumn("_digest", digest)
    own = {f"sum{i}": F.conv(F.substring("_digest", 1 + 15 * i, 15), 16, 10).cast("decimal(20,0)") for i in (0, 1)}
    return _so_far(rows, ["depth"], own).select(
        "conv_id", "depth", F.char_length("text").cast("long").alias("chars"), F.concat_ws(":", *own).alias("path"),
        F.concat_ws(":", *(F.col(name) - value for name, value in own.items())).alias("above"))


def _compressed(unary: DataFrame) -> DataFrame:
    """For each node with one child: the first node below it that has none or several.

    Returns ``node``, its ``parent``, that ``end``, the ``steps`` to it, and ``leaves``
    and ``saving`` summed over the chain from the node to before the end.
    """
    moving = saved(unary.select("node", "parent", F.col("child").alias("end"), F.lit(1).cast("long").alias("steps"),
                                "leaves", "saving"), "chains")
    columns, arrived = moving.columns, []
    while not moving.isEmpty():
        ahead = reduce(DataFrame.unionByName, arrived, moving).select(
            F.col("node").alias("via"), F.col("end").alias("next"),
            *(F.col(c).alias(f"next_{c}") for c in ("steps", "leaves", "saving")))
        hop = moving.join(ahead, F.col("end") == F.col("via"), "left")
        hop = saved(hop.select(
            "node", "parent", F.coalesce("next", "end").alias("end"),
            *((F.col(c) + F.coalesce(f"next_{c}", F.lit(0))).alias(c) for c in ("steps", "leaves", "saving")),
            F.col("via").isNotNull().alias("moved")), "chains")
        arrived.append(hop.where("NOT moved").select(*columns))
        moving = hop.where("moved").select(*columns)
    return reduce(DataFrame.unionByName, arrived, moving)


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saving`` over each node's subtree, itself included.

    ``tree`` has ``node``, ``parent`` (null for a root), ``kids`` (the number of
    children), ``child`` (any one of them) and the two values.
    """
    passes = []
    while not tree.isEmpty():
        chains = _compressed(tree.where("kids = 1"))
        # A chain's top node has the most steps to the end. The end takes its place below the top's parent.
        tops = chains.groupBy("end").agg(F.max(F.struct("steps", "parent", "leaves", "saving")).alias("top"))
        shrunk = saved(tree.where("kids <> 1").join(tops, F.col("node") == F.col("end"), "left").select(
            "node", F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent")).alias("parent"),
            "kids", "leaves", "saving", *(F.coalesce(f"top.{c}", F.lit(0)).alias(f"chain_{c}") for c in ("leaves", "saving"))),
            "tree")
        passes.append((chains, shrunk.where("kids = 0").select("node", "leaves", "saving")))
        inner = F.col("kids") > 0
        given = shrunk.groupBy(F.col("parent").alias("_parent")).agg(
            F.count_if(inner).alias("_kids"), F.min(F.when(inner, F.col("node"))).alias("child"),
            *(F.sum(F.col(f"chain_{c}") + F.when(inner, 0).otherwise(F.col(c))).alias(f"_{c}") for c in ("leaves", "saving")))
        tree = saved(shrunk.where(inner).join(given, F.col("node") == F.col("_parent")).select(
            "node", "parent", F.col("_kids").alias("kids"), "child",
            *((F.col(c) + F.col(f"_{c}")).alias(c) for c in ("leaves", "saving"))), "tree")

    totals = tree.select("node", "leaves", "saving")
    for chains, leaves in reversed(passes):
        totals = totals.unionByName(leaves)
        ends = totals.select(F.col("node").alias("end"), F.col("leaves").alias("_leaves"), F.col("saving").alias("_saving"))
        totals = saved(totals.unionByName(chains.join(ends, "end").select(
            "node", *((F.col(c) + F.col(f"_{c}")).alias(c) for c in ("leaves", "saving")))), "subtrees")
    return totals


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's slices of ids, which arrive in order."""
    path, digest = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["path"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if name == path:
                digest.update(b",")
            else:
                if path is not None:
                    done.append((path, digest.hexdigest()))
                path, digest = name, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([{"path": p, "ends_sha256": d} for p, d in done], _DIGESTS)
    if path is not None:
        yield pa.RecordBatch.from_pylist([{"path": path, "ends_sha256": digest.hexdigest()}], _DIGESTS)


_DIGESTS = pa.schema([("path", pa.string()), ("ends_sha256", pa.string())])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations' turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as
    :func:`numbered` says; other columns are ignored. ``conversations`` has the
    ``conv_id`` of conversations that count even without turns. A node is a distinct
    sequence of first turns; the root is the empty one. No conversations, no nodes.

    Returns per node ``conv_id`` (the smallest conversation that starts with it),
    ``depth`` (its number of turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree), ``saved_tokens`` (characters
    that its subtree stores once instead of for every conversation) and ``ends_sha256``
    (of the ids of the conversations that end there, ascending, joined by commas).
    """
    paths = saved(_paths(turns), "paths")
    last = paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
    ends = paths.join(last, ["conv_id", "depth"]).select("conv_id", "path")
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(last, "conv_id", "left_anti")
        ends = ends.unionByName(silent.withColumn("path", F.lit(ROOT)))
    ends = saved(ends, "path-ends")

    nodes = paths.groupBy("path", "above", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.lit(ROOT).alias("path"), F.lit(None).cast("string").alias("above"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("chars"), "conv_id", "n_convs")
    nodes = saved(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")
    parents = nodes.select(F.col("path").alias("above"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = saved(nodes.join(parents, "above", "left"), "nodes")
    kids = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"), F.min("node").alias("child"))
    nodes = saved(nodes.join(kids, "node", "left").withColumn("kids", F.coalesce("kids", F.lit(0))), "nodes")

    totals = subtree_totals(nodes.select(
        "node", "parent", "kids", "child", (F.col("kids") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saving")))
    ids = ends.groupBy("path", F.floor(F.col("conv_id") / ID_SLICE).alias("slice")).agg(
        F.concat_ws(",", F.array_sort(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))
    digests = ids.repartition("path").sortWithinPartitions("path", "slice").select("path", "ids").mapInArrow(
        _digests, "path string, ends_sha256 string")
    return nodes.join(totals, "node").join(digests, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.col("kids").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saving").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

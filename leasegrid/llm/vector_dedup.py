"""Near-duplicate embeddings by dual traversal of cover trees.

Exact: every pair of equal label with a cosine of at least ``COSINE`` is counted.

Vectors are dealt into cells around a bounded number of pivots. A vector also
visits another cell when it is close enough to the border for a link across it.
Within a cell's block a cover tree nests levels of halving radii, and both sides
go down it together: a pair of nodes whose centres are further apart than the
threshold plus both covering radii holds no link and is dropped with all below.

How much is pruned depends on the data. Vectors without any clusters, all about as
far from each other, are compared pair by pair, in blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm.blocks import in_blocks, runs, together
from leasegrid.llm.components import components
from leasegrid.llm.store import saved

COSINE = 0.98
#: Distance of two unit vectors with that cosine, and room for rounding.
REACH = (2 - 2 * COSINE) ** 0.5 + 1e-9
#: Members of a cell that a block holds of either side.
BLOCK = 4096
#: Pivots are broadcast: at most this many vectors.
MAX_PIVOTS = 4096
#: Covering radii of the tree's levels.
RADII = (1.0, 0.5, 0.25, 0.125)
#: Pairs that are followed down the tree, and those compared, at a time.
PAIRS = 1 << 18
COMPARED = 1 << 14

_CELL = "group long, id long, copies long, guest boolean, embedding array<float>"


def unit(column: pa.Array) -> np.ndarray:
    """List values of equal length as unit vectors in double precision."""
    rows = column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)
    return rows / np.linalg.norm(rows / np.abs(rows).max(1, keepdims=True), axis=1, keepdims=True) / np.abs(rows).max(
        1, keepdims=True)


def _cells(pivots: dict[str, tuple[int, np.ndarray]]) -> Callable:
    """Send each vector to the cell of its nearest pivot, and as a guest to earlier ones in reach.

    Vectors of a label without a pivot share one cell, numbered below zero by the label's hash.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = np.array(batch["kind"].to_pylist(), object)
            for kind in dict.fromkeys(kinds):
                rows = batch.filter(pa.array(kinds == kind))
                if kind not in pivots:
                    yield pa.RecordBatch.from_arrays(
                        [rows["alone"], rows["id"], rows["copies"], pa.array(np.zeros(len(rows), bool)), rows["embedding"]],
                        ["group", "id", "copies", "guest", "embedding"])
                    continue
                first, centres = pivots[kind]
                near = unit(rows["embedding"]) @ centres.T
                home = near.argmax(1)
                # Distances between pivots, with room for rounding.
                gaps = np.sqrt(np.maximum(2 - 2 * (centres[home] @ centres.T), 0)) + 1e-6
                lead = near[np.arange(len(home)), home][:, None] - near
                visits = (lead <= REACH * gaps) & (np.arange(len(centres)) < home[:, None])
                visits[np.arange(len(home)), home] = True
                row, cell = np.nonzero(visits)
                taken = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell + first), taken["id"], taken["copies"], pa.array(cell != home[row]), taken["embedding"]],
                    ["group", "id", "copies", "guest", "embedding"])

    return deal


def _net(points: np.ndarray, members: np.ndarray, radius: float) -> list[np.ndarray]:
    """Cells of ``members`` within ``radius`` of their first one; these centres are further apart."""
    cells, least = [], 1 - radius * radius / 2
    while len(members):
        near = points[members[:64]] @ points[members].T >= least
        free = np.ones(len(members), bool)
        for row in range(len(near)):
            if free[row]:
                own = near[row] & free
                own[row] = True
                cells.append(members[own])
                free ^= own
        members = members[free]
    return cells


def cover_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of a cover tree: centres, covering radii, and where each node's children start.

    A node's centre is one of the points below it. The children of a level's nodes
    are consecutive in the next level; the last level holds every point once.
    """
    cells, levels = [np.arange(len(points))], []
    for radius in RADII:
        found = [_net(points, c, radius) if len(c) > 1 else [c] for c in cells]
        if levels:
            levels[-1][2] = np.cumsum([0, *map(len, found)])
        cells = [c for own in found for c in own]
        reach = np.zeros(len(cells))
        for i, c in enumerate(cells):
            if len(c) > 1:
                reach[i] = np.sqrt(max(0, 2 - 2 * (points[c] @ points[c[0]]).min()))
        levels.append([np.array([c[0] for c in cells]), reach, None])
        if len(cells) == len(points):
            break
    levels[-1][2] = np.cumsum([0, *map(len, cells)])
    levels.append([np.concatenate(cells), np.zeros(len(points)), None])
    return [tuple(level) for level in levels]


def close_pairs(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of different unit vectors with a cosine of at least ``COSINE``, each once."""
    levels = cover_tree(points)

    def descend(depth: int, p: np.ndarray, q: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``p`` and ``q``: nodes of a level that may hold links; a node pairs with itself too."""
        starts = levels[depth][2]
        below, reach, _ = levels[depth + 1]
        many = np.diff(starts)
        ends = np.cumsum(many[p] * many[q])
        at = 0
        while at < len(p):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
            a, b = p[at:stop], q[at:stop]
            counts = many[a] * many[b]
            pair = np.repeat(np.arange(len(a)), counts)
            inner = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts)
            x, y = starts[a[pair]] + inner // many[b[pair]], starts[b[pair]] + inner % many[b[pair]]
            once = (x <= y) if depth + 2 < len(levels) else (x < y)
            once |= a[pair] != b[pair]
            x, y = x[once], y[once]
            cosine = np.concatenate([np.zeros(0), *(
                np.einsum("ij,ij->i", points[below[x[i:i + COMPARED]]], points[below[y[i:i + COMPARED]]])
                for i in range(0, len(x), COMPARED))])
            if depth + 2 == len(levels):
                yield below[x[cosine >= COSINE]], below[y[cosine >= COSINE]]
            else:
                near = np.sqrt(np.maximum(2 - 2 * cosine, 0)) <= REACH + reach[x] + reach[y] + 1e-7
                if near.any():
                    yield from descend(depth + 1, x[near], y[near])
            at = stop

    centres, reach, _ = levels[0]
    for first in range(0, len(centres), 256):
        rows = slice(first, first + 256)
        cosine = points[centres[rows]] @ points[centres[first:]].T
        most = REACH + 1e-7 + reach[rows, None] + reach[first:]
        p, q = np.nonzero(np.triu(2 - 2 * cosine <= most * most))
        yield from descend(0, p + first, q + first)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's number of links within a block, and the smallest id they lead to."""
    for group in runs(batches):
        ids, copies, guest, part = (group[c].to_numpy() for c in ("id", "copies", "guest", "part"))
        one_part = group["i"][0] == group["j"][0]
        count, least = np.zeros(len(ids), np.int64), ids.copy()
        pairs = []
        for x, y in close_pairs(unit(group["embedding"].chunk(0))):
            keep = ~(guest[x] & guest[y]) & (one_part | (part[x] != part[y]))
            x, y = x[keep], y[keep]
            np.add.at(count, x, copies[y])
            np.add.at(count, y, copies[x])
            pairs.append((x, y))
        while True:
            before = least.copy()
            for x, y in pairs:
                np.minimum.at(least, x, least[y])
                np.minimum.at(least, y, least[x])
            if (before == least).all():
                break
        linked = pa.array(count > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(count), pa.array(least)], ["id", "n_links", "least"]).filter(linked)


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Links among embeddings of equal label.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns per row ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable, its own included) and
    ``kept``. Vectors that are null, empty, zero or hold null or non-finite
    components, and those without a label or an id, are linked with nothing, nor
    are vectors of different lengths with each other. Equal vectors are compared
    with others once.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding").withColumn("kind", F.when(
        F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull(), F.concat_ws(":", F.col("label").cast("string"), F.size("embedding"))))
    rows = rows.withColumn("kind", F.when(F.col("label").isNotNull(), F.col("kind")))
    digest = F.sha2(F.to_json(F.struct("kind", "embedding")), 256)
    rows = saved(rows.withColumn("class", F.when(F.col("kind").isNotNull(), digest)), "vectors")
    classes = saved(rows.where("class IS NOT NULL").groupBy("class").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("kind").alias("kind"),
        F.first("embedding").alias("embedding")), "vector-classes")

    wanted = min(MAX_PIVOTS, classes.count() // BLOCK + 1)
    chosen = classes.orderBy(F.xxhash64("id")).limit(wanted).select("kind", "embedding")
    sample = [(r.kind, r.embedding) for r in chosen.collect()]
    pivots: dict[str, tuple[int, np.ndarray]] = {}
    for kind in sorted({k for k, _ in sample}):
        own = unit(pa.array([e for k, e in sample if k == kind], pa.list_(pa.float32())))
        pivots[kind] = (sum(len(c) for _, c in pivots.values()), own)

    cells = saved(classes.select(
        "kind", "id", "copies", "embedding", (-F.abs(F.shiftright(F.xxhash64("kind"), 1)) - 1).alias("alone")).mapInArrow(_cells(pivots), _CELL), "vector-cells")
    found = saved(together(in_blocks(cells, F.count("*") / BLOCK)).mapInArrow(
        _links, "id long, n_links long, least long"), "vector-links")
    reached = components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    totals = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    result = classes.join(totals, "id", "left").join(reached, "id", "left").select(
        "class", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "class").join(result, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))


def near_vectors_of_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among the ``embeddings`` table."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))

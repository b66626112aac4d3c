"""Near-duplicate documents by SetSketch registers.

Each document's set of word shingles becomes registers: the minimum of an
exponentially distributed hash over the set, truncated to exponentially spaced
steps. Sketches of parts merge by taking the larger registers, and two documents
agree in a register about as often as their sets overlap.

1. Documents with equal sets are one class; its smallest id stands for all.
2. Bands of registers put similar classes into common buckets. Each member is
   compared with its bucket's smallest id: first by the likelihood of the overlap
   given both sketches, then on the full sets.
3. Members of a bucket that this leaves in different components are compared with
   each other too, in blocks that hold the full sets, so that no link within a
   bucket is lost. A block hands on only links that join components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm import words
from leasegrid.llm.blocks import in_blocks, runs, together
from leasegrid.llm.bloom import bloom_filter, maybe_in, without
from leasegrid.llm.components import components
from leasegrid.llm.store import saved

SHINGLE_WORDS = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
REGISTERS = 256
#: A pair of 75 % overlap shares none of the 32 bands once in 190,000 cases.
BANDS = 32
BAND_REGISTERS = 4
#: SetSketch's base, rate and largest register.
BASE, RATE, LAST = 1.001, 20.0, 2**16 - 1
#: Sketches that put the overlap below this are not compared on full sets; it is
#: 4.5 standard deviations of the estimate below the threshold.
LEAST_LIKELY = 0.63
#: Members of a bucket, and shingles in them, that a block holds of either side.
BLOCK = 2048
BLOCK_SHINGLES = 2_000_000

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, REGISTERS, dtype=np.uint32)


def shingle_sets(chunk: words.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingle hashes in ascending order, and where rows start.

    A row of fewer words than a shingle has its whole sequence as one shingle; a
    row without words has none.
    """
    found = words.words(chunk, words.NOT_SPACE)
    values, offsets = words.grams(found, SHINGLE_WORDS)
    counts = np.diff(found.offsets)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in np.unique(counts[short]):
            rows = counts[short] == k
            own, starts = words.grams(found, int(k))
            whole[rows] = own[starts[short[rows]]] + np.uint64(k)
        values = np.insert(values, offsets[short], whole)
        offsets = offsets + np.searchsorted(short, np.arange(len(offsets)))
    for start, end in zip(offsets[:-1], offsets[1:], strict=True):
        values[start:end].sort()
    if not len(values):
        return values, offsets
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]


def registers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """SetSketch registers of every row's set; rows without elements have zeros."""
    out = np.zeros((len(offsets) - 1, REGISTERS), np.uint16)
    rows = np.flatnonzero(np.diff(offsets))
    if not len(rows):
        return out
    short, starts = (values >> np.uint64(32)).astype(np.uint32), offsets[:-1][rows]
    least = np.empty((REGISTERS, len(rows)), np.uint32)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((short ^ _SHIFTS[i]) * _FACTORS[i], starts)
    exponential = -np.log1p(-(least.T + 0.5) / 2.0**32) / RATE
    out[rows] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LAST)
    return out


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Slices of an array as binary values."""
    ends = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, ends, pa.py_buffer(np.ascontiguousarray(values))])


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(dtype).reshape(len(column), -1)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words.chunks(batch["text"]):
            values, offsets = shingle_sets(chunk)
            rows = len(offsets) - 1
            keys = [hashlib.blake2b(values[a:b], digest_size=16).digest()
                    for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(chunk.first, rows), pa.array(np.diff(offsets)), pa.array(keys, pa.binary()),
                _binary(registers(values, offsets), np.arange(rows + 1) * REGISTERS)],
                ["doc_id", "n_shingles", "set_key", "registers"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in words.chunks(batch["text"]):
            values, offsets = shingle_sets(chunk)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(chunk.first, len(offsets) - 1), _binary(values, offsets)], ["id", "shingles"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        used = _matrix(batch["registers"], np.uint16)[:, :BANDS * BAND_REGISTERS]
        keys = np.ascontiguousarray(used).view(np.uint64)
        bands = np.tile(np.arange(BANDS, dtype=np.int32), len(batch))
        keys = words.mixed(keys.ravel() + words.mixed(bands.astype(np.uint64)))
        ids = np.repeat(batch["id"].to_numpy(zero_copy_only=False), BANDS)
        for at in range(0, len(ids), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[part].view(np.int64)), pa.array(bands[part]), pa.array(ids[part])], ["bucket", "band", "id"])


def log_likelihood(overlap: float, sizes: tuple, greater: np.ndarray, less: np.ndarray) -> np.ndarray:
    """Log-likelihood of an overlap, given in how many registers each side is larger."""
    share = sizes[0] / (sizes[0] + sizes[1])

    def ahead(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    first, second = ahead(share - (1 - share) * overlap), ahead(1 - share - share * overlap)
    equal = np.clip(1 - first - second, 1e-9, 1)
    return greater * np.log(first) + less * np.log(second) + (REGISTERS - greater - less) * np.log(equal)


def may_overlap(first: np.ndarray, second: np.ndarray, sizes: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether the likeliest overlap of two sketched sets is ``LEAST_LIKELY`` or more.

    The likelihood has one peak, so it suffices that it still rises there. Sets
    whose sizes alone rule out the threshold never pass.
    """
    greater, less = (first > second).sum(-1), (first < second).sum(-1)
    rise = (log_likelihood(LEAST_LIKELY + 1e-4, sizes, greater, less)
            - log_likelihood(LEAST_LIKELY - 1e-4, sizes, greater, less))
    return (rise >= 0) & (100 * np.minimum(*sizes) >= PERCENT * np.maximum(*sizes))


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            sizes = tuple(batch[c].to_numpy() for c in ("n_a", "n_b"))
            keep = may_overlap(*(_matrix(batch[c], np.uint16) for c in ("registers_a", "registers_b")), sizes)
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def _linked(a: pa.Scalar, b: pa.Scalar) -> bool:
    """Whether two full shingle sets overlap enough."""
    both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b)])
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= PERCENT * (len(both) - common)


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = [_linked(a, b) for a, b in zip(batch["shingles_a"], batch["shingles_b"], strict=True)]
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join different components within a bucket's pair of blocks."""
    for group in runs(batches):
        ids, part, size = (group[c].to_numpy() for c in ("id", "part", "n"))
        component = group["component"].to_numpy().copy()
        sets = group["shingles"].chunk(0)
        sketches = _matrix(group["registers"].chunk(0), np.uint16)
        bands = np.ascontiguousarray(sketches[:, :BANDS * BAND_REGISTERS]).view(np.uint64)
        band, one_block = group["band"][0].as_py(), group["i"][0] == group["j"][0]
        links: list[tuple[int, int]] = []
        for row in range(len(ids) - 1):
            other = np.flatnonzero(component[row + 1:] != component[row]) + row + 1
            if not one_block:
                other = other[part[other] != part[row]]
            # A pair that shares several buckets is compared in the first.
            other = other[(bands[other] == bands[row]).argmax(1) == band]
            if len(other):
                other = other[may_overlap(sketches[other], sketches[row], (size[other], np.full(len(other), size[row])))]
            for o in other:
                if component[o] != component[row] and _linked(sets[int(o)], sets[row]):
                    component[component == component[o]] = component[row]
                    links.append((ids[row], ids[o]))
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _sides(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Join ``columns`` of ``table`` to both ids of every pair."""
    for side in ("b", "a"):
        pairs = pairs.join(table.select(F.col("id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _sets_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``id`` and full shingle set of the documents with the given ids, and of a few others."""
    ids = saved(ids.distinct(), "wanted-ids")
    wanted = maybe_in(docs.select("doc_id", "text"), "doc_id", bloom_filter(ids, "id", ids.count()), "_maybe")
    return saved(wanted.where("_maybe").select("doc_id", "text").mapInArrow(_sets, "id long, shingles binary"), "shingle-sets")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of documents whose shingle sets overlap by 75 % or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per
    row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links, its own included) and ``kept`` (whether it is that one). Documents
    without words are linked with nothing. Rows with a null id are linked with
    nothing either and are kept; rows that share an id count as one document.
    """
    sketches = saved(docs.select("doc_id", "text").mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_key binary, registers binary"), "sketches")
    classes = saved(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")), "classes")

    banded = classes.select("id", "registers").mapInArrow(_bands, "bucket long, band int, id long")
    hubs = banded.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    members = saved(banded.join(hubs, "bucket").where("id <> hub"), "buckets")
    stars = members.select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = saved(_sides(stars, classes, ["n", "registers"]).mapInArrow(_likely, "a long, b long"), "likely-pairs")
    sets = _sets_of(likely.select(F.explode(F.array("a", "b")).alias("id")), docs)
    links = saved(_sides(likely, sets, ["shingles"]).mapInArrow(_confirmed, "a long, b long"), "near-links")

    placed = members.join(components(links), "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high").select("bucket")
    apart = saved(placed.join(mixed, "bucket").join(classes.select("id", "n"), "id").select(
        F.col("bucket").alias("group"), "band", "id", "n", "component"), "mixed-buckets")
    blocks = in_blocks(apart, F.greatest(F.count("*") / BLOCK, F.sum("n") / BLOCK_SHINGLES))
    blocks = blocks.join(classes.select("id", "registers"), "id").join(_sets_of(apart.select("id"), docs), "id")
    links = links.unionByName(together(blocks).mapInArrow(_across, "a long, b long"))

    found = saved(classes.select("set_key", "id").join(components(links), "id", "left").select(
        "set_key", F.coalesce("component", "id").alias("component_id")), "near-components")
    # The second join column lets Spark split a class that holds very many rows.
    key = F.when(F.col("n_shingles") > 0, F.col("set_key"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketches.withColumn("set_key", key).withColumn("_short", F.substring("set_key", 1, 4)).join(
        found.withColumn("_short", F.substring("set_key", 1, 4)), ["set_key", "_short"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of every group of near-duplicates.

    Rows that share an id stay or go together; they stay if any of them does.
    """
    fates = near_duplicates(docs).groupBy(F.col("doc_id").alias("key")).agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return without(docs, F.col("doc_id"), saved(fates, "near-duplicates"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))

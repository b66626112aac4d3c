"""Pack tokenized documents into sequences by a grouping genetic algorithm.

Documents are cut into pieces of at most one sequence. Pieces are dealt to
islands of bounded size. An island breeds packings of its own pieces: a child
takes whole well-filled sequences of one parent, loses the other parent's
sequences that share pieces with them, and places what that displaces by best
fit. Between epochs, each island's best sequences migrate to the next island as
lists of lengths, which it fills with pieces of its own.
"""

from __future__ import annotations

import json
import os
import random
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasegrid.llm.store import saved

SEQUENCE = 2048
VOCABULARY = "byte_bpe_50k.json"
#: Token between documents.
END_OF_DOCUMENT = 0
#: Pieces of an island, packings it keeps, children per epoch, and epochs.
ISLAND = 4096
POPULATION = 4
CHILDREN = 8
EPOCHS = 2
#: Sequences that migrate from each island.
MIGRANTS = 64

#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE file, with the ids of its own library.

    Such a file writes each byte as a visible character: visible ones as
    themselves, the others as the characters from 256 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in visible}
    byte_of |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _pieces(path: str, with_ids: bool) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(path).encode_to_numpy
        names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                ends = range((len(ids) - 1) % SEQUENCE + 1, len(ids) + 1, SEQUENCE)
                for piece, end in enumerate(ends):
                    own = ids[max(0, end - SEQUENCE) if piece else 0:end]
                    rows.append((doc_id, piece, end - len(own), len(own), zlib.crc32(own)) + (own,) * with_ids)
                    held += len(own) * with_ids
                    if held > 1 << 22:
                        yield batch_of(rows)
                        rows, held = [], 0
            yield batch_of(rows)

    return cut


def token_pieces(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts and cut those longer than a sequence into pieces.

    All pieces of a document are full but the first. ``vocabulary`` is a file
    that every executor can read. Null texts are empty: only the end mark.
    """
    kind = PIECES + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_pieces(vocabulary, with_ids), kind)


class Packing:
    """Pieces in bins, with the bins listed by free space for best fit."""

    def __init__(self, lengths: list[int], bins: list[list[int]] = ()) -> None:
        self.lengths, self.bins, self.free = lengths, [], []
        self.by_space: dict[int, list[int]] = defaultdict(list)
        self.spaces = 0  # bit s is set where a bin has s tokens free
        for members in bins:
            self._open(members)

    def _open(self, members: list[int]) -> None:
        self.bins.append(members)
        self.free.append(SEQUENCE - sum(self.lengths[i] for i in members))
        self._list(len(self.bins) - 1)

    def _list(self, number: int) -> None:
        space = self.free[number]
        self.by_space[space].append(number)
        self.spaces |= 1 << space

    def add(self, pieces: list[int]) -> Packing:
        """Place pieces, longest first, where they leave the least space."""
        for i in sorted(pieces, key=self.lengths.__getitem__, reverse=True):
            fitting = self.spaces >> self.lengths[i]
            if not fitting:
                self._open([i])
                continue
            space = self.lengths[i] + (fitting & -fitting).bit_length() - 1
            number = self.by_space[space].pop()
            if not self.by_space[space]:
                self.spaces ^= 1 << space
            self.bins[number].append(i)
            self.free[number] -= self.lengths[i]
            self._list(number)
        return self

    def rank(self) -> tuple[int, int]:
        """Fewer bins are better, then unevenly filled ones."""
        return len(self.bins), -sum(f * f for f in self.free)


def crossed(parent: Packing, injected: list[list[int]]) -> Packing:
    """``parent`` with whole bins of another packing in place of those they clash with."""
    taken = {i for members in injected for i in members}
    kept, displaced = [], []
    for members in parent.bins:
        if taken.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [i for i in members if i not in taken]
    return Packing(parent.lengths, [*map(list, injected), *kept]).add(displaced)


def realized(patterns: list[list[int]], lengths: list[int]) -> list[list[int]]:
    """Bins of own pieces that have the lengths of migrated ones, as far as there are any."""
    own = defaultdict(list)
    for i, length in enumerate(lengths):
        own[length].append(i)
    bins = []
    for pattern in patterns:
        got = [own[length].pop() for length in pattern if own[length]]
        if len(got) == len(pattern):
            bins.append(got)
        else:
            for i in got:
                own[lengths[i]].append(i)
    return bins


def evolved(lengths: list[int], best: list[list[int]], patterns: list[list[int]], seed: int) -> list[list[int]]:
    """One epoch of an island: the bins of its best packing."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // SEQUENCE)
    everything = range(len(lengths))
    crowd = [Packing(lengths, best) if best else Packing(lengths).add(everything)]
    if patterns:
        crowd.append(crossed(crowd[0], realized(patterns, lengths)))
    while len(crowd) < POPULATION:
        first = rng.sample(everything, len(lengths) // 4)
        held = set(first)
        crowd.append(Packing(lengths).add(first).add([i for i in everything if i not in held]))
    for _ in range(CHILDREN):
        crowd.sort(key=Packing.rank)
        if len(crowd[0].bins) <= least:
            break
        parent, donor = rng.sample(crowd, 2)
        filled = sorted(range(len(donor.bins)), key=donor.free.__getitem__)[:len(donor.bins) // 2 + 1]
        chosen = rng.sample(filled, len(filled) // 2 + 1)
        crowd[-1] = crossed(parent, [donor.bins[b] for b in chosen])
    return min(crowd, key=Packing.rank).bins


def _island(key: tuple, pieces: pd.DataFrame, migrants: pd.DataFrame) -> pd.DataFrame:
    if pieces.empty:
        return pieces
    pieces = pieces.sort_values(["length", "doc_id", "piece"], ignore_index=True)
    own = pieces.index[pieces["length"] < SEQUENCE]  # full pieces are sequences of their own
    best = pieces.loc[own].groupby("bin").indices if pieces["bin"].notna().any() else {}
    bins = evolved(pieces.loc[own, "length"].tolist(), [list(b) for b in best.values()],
                   [list(p) for p in migrants["pattern"]], seed=int(key[0]))
    bins = [*bins, *([i] for i in range(len(own), len(pieces)))]
    order = np.array([i for members in bins for i in members])
    number = np.repeat(np.arange(len(bins)), [len(members) for members in bins])
    pieces = pieces.iloc[order].assign(bin=number)
    ends = pieces.groupby("bin")["length"].cumsum()
    return pieces.assign(offset=ends - pieces["length"])


def pack(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Place every document's pieces in as few sequences as the search finds.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns per
    piece ``doc_id``, ``piece``, ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its place there).
    Repeated rows are packed as often as they occur. ``vocabulary`` defaults to
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = saved(token_pieces(docs, vocabulary), "token-pieces")
    islands = pieces.count() // ISLAND + 1
    layout = f"island long, {PIECES}, bin long, offset long"
    placed = pieces.select(
        F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id()), F.lit(islands)).alias("island"),
        "*", F.lit(None).cast("long").alias("bin"), F.lit(None).cast("long").alias("offset"))
    migrants = docs.sparkSession.createDataFrame([], "island long, pattern array<long>")
    for _ in range(EPOCHS):
        placed = saved(placed.groupBy("island").cogroup(migrants.groupBy("island")).applyInPandas(_island, layout), "packed-pieces")
        fullest = Window.partitionBy("island").orderBy(F.desc("filled"), "bin")
        migrants = placed.groupBy("island", "bin").agg(
            F.sum("length").alias("filled"), F.count("*").alias("n"), F.sort_array(F.collect_list("length")).alias("pattern")).where(
            "n > 1").withColumn("rank", F.row_number().over(fullest)).where(F.col("rank") <= MIGRANTS).select(
            ((F.col("island") + 1) % islands).alias("island"), "pattern")
    # Islands and their bins both number far below 2**31.
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.shiftleft("island", 32) + F.col("bin")).alias("sequence_id"), "offset")


def sequences(docs: DataFrame, packed: DataFrame, vocabulary: str) -> DataFrame:
    """The token ids of every packed sequence: ``sequence_id`` and ``ids``."""
    tokens = token_pieces(docs, vocabulary, with_ids=True).dropDuplicates(["doc_id", "piece", "ids_crc32"])
    joined = packed.join(tokens.select("doc_id", "piece", "ids_crc32", "ids"), ["doc_id", "piece", "ids_crc32"])
    return joined.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("_parts")).select(
        "sequence_id", F.flatten("_parts.ids").alias("ids"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into sequences."""
    return pack(spark.read.parquet(f"{root}/documents.parquet"))

"""Token counts of whole documents, with huge ones encoded in pieces by many tasks.

A huge document is cut into chunks that overlap. Each chunk is encoded on its own,
so tokens near its start may be wrong. Inside an overlap both chunks are compared:
where both have a token boundary, at a place where the tokenizer always ends a word,
all tokens before it are right in the left chunk and all after it in the right one,
because tokens never depend on other words. There the chunks are spliced. A document
with an overlap that has no such place is cut again with wider ones.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasegrid.llm.packing import VOCABULARY, encoding
from leasegrid.llm.store import saved

LIMIT = 512
#: Bytes of a chunk, and of the part of the next one that it holds too. An overlap
#: must be longer than any special token.
CHUNK = 1 << 15
OVERLAP = 1 << 8
#: How much wider overlaps get where chunks can't be spliced.
WIDER = 16

#: After a run of letters or of digits, and before white space, a word ends in any context.
WORD_ENDS = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)")

_PLACES = "row long, border int, at long, right boolean, tokens long"


@lru_cache(maxsize=2)
def _lengths(path: str) -> np.ndarray:
    """Bytes of each token, by id."""
    tokens = encoding(path)
    ids = [i for i in range(tokens.n_vocab) if tokens.is_special_token(i) or i <= tokens.max_token_value]
    return np.array([len(tokens.decode_single_token_bytes(i)) for i in ids])


def encoded(path: str, text: str) -> np.ndarray:
    """Token ids of a text; special tokens written in it count as such."""
    return encoding(path).encode_to_numpy(text, allowed_special="all")


def _count(path: str, chunk: int) -> Callable:
    """Count the tokens of texts of up to ``chunk`` bytes; keep the text of longer ones instead."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, texts = [], []
            for size, text in zip(batch["n_bytes"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                tokens.append(None if size > chunk else len(encoded(path, text)))
                texts.append(text if size > chunk else None)
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["n_bytes"], pa.array(tokens, pa.int64()), pa.array(texts, pa.string())],
                ["row", "doc_id", "n_bytes", "n_tokens", "text"])

    return count


def chunks(text: bytes, chunk: int, overlap: int) -> Iterator[tuple[int, int, int]]:
    """Start of each chunk, start of the next one, and end with the overlap; characters stay whole."""

    def whole(at: int) -> int:
        at = min(at, len(text))
        while at < len(text) and text[at] & 0xC0 == 0x80:
            at += 1
        return at

    for start in range(0, len(text), chunk):
        yield whole(start), whole(start + chunk), whole(start + chunk + overlap)


def _cut(chunk: int, overlap: int) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
                text = text.as_py().encode()
                for number, (start, after, end) in enumerate(chunks(text, chunk, overlap)):
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "chunk": number, "start": start, "next": after if after < len(text) else None,
                        "text": text[start:end].decode()}], _CHUNKS)

    return cut


_CHUNKS = pa.schema([("row", pa.int64()), ("chunk", pa.int32()), ("start", pa.int64()), ("next", pa.int64()), ("text", pa.string())])


def word_ends(text: bytes) -> np.ndarray:
    """Bytes before each place inside ``text`` where a word surely ends."""
    firsts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    places = [m.start() for m in WORD_ENDS.finditer(text.decode())]
    return firsts[[p for p in places if p < len(firsts)]]


def _places(path: str, overlap: int) -> Callable:
    """Boundaries in each chunk's overlaps, with the number of its tokens before them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                text = part["text"].encode()
                ends = np.cumsum(_lengths(path)[encoded(path, part["text"])])
                rows = []
                sides = [(part["chunk"], 0, True)] if part["chunk"] else []
                if part["next"] is None:
                    rows.append((None, None, False, len(ends)))
                else:
                    sides.append((part["chunk"] + 1, part["next"] - part["start"], False))
                for border, low, right in sides:
                    high = next(chunks(text[low:], overlap, 0))[1]
                    at = low + word_ends(text[low:low + high])
                    before = np.searchsorted(ends, at)
                    token_ends = before < len(ends)
                    token_ends[token_ends] = ends[before[token_ends]] == at[token_ends]
                    rows += [(border, part["start"] + int(a), right, int(n) + 1) for a, n in zip(at[token_ends], before[token_ends])]
                columns = [(part["row"],) * len(rows), *zip(*rows, strict=True)] if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.bool_(), pa.int64()))],
                    ["row", "border", "at", "right", "tokens"])

    return find


def _spliced(huge: DataFrame, vocabulary: str, chunk: int, overlap: int) -> DataFrame:
    """``row`` and ``n_tokens`` of the texts whose chunks all meet at a common boundary."""
    parts = huge.select("row", "text").mapInArrow(_cut(chunk, overlap), "row long, chunk int, start long, next long, text string")
    places = saved(parts.repartition("row", "chunk").mapInArrow(_places(vocabulary, overlap), _PLACES), "token-places")
    # What the left chunk counts up to a boundary, less what the right one counts before it.
    both = places.where("border IS NOT NULL").groupBy("row", "border", "at").agg(
        F.count("*").alias("sides"), F.sum(F.when(F.col("right"), -F.col("tokens")).otherwise(F.col("tokens"))).alias("tokens"))
    borders = both.where("sides = 2").groupBy("row", "border").agg(F.min_by("tokens", "at").alias("tokens"))
    borders = borders.groupBy("row").agg(F.count("*").alias("borders"), F.sum("tokens").alias("tokens"))
    last = places.where("border IS NULL").select("row", F.col("tokens").alias("in_last"))
    return saved(huge.select("row", "n_bytes").join(last, "row").join(borders, "row", "left").where(
        F.coalesce("borders", F.lit(0)) == F.ceil(F.col("n_bytes") / chunk) - 1).select(
        "row", (F.col("in_last") + F.coalesce("tokens", F.lit(0))).alias("n_tokens")), "spliced")


def token_counts(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Null and empty
    texts have no tokens. Each row gives one row, repeated and null ids included.
    ``vocabulary`` is a byte-level BPE file that every executor can read.

    Returns ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).
    """
    text = F.coalesce("text", F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text")).mapInArrow(_count(vocabulary, CHUNK), f"row long, doc_id {kind}, n_bytes long, n_tokens long, text string"),
        "token-counts")
    columns = ["doc_id", "n_bytes", "n_tokens"]
    counts, huge, overlap = rows.where("n_tokens IS NOT NULL").select(columns), rows.where("n_tokens IS NULL").drop("n_tokens"), OVERLAP
    while not huge.isEmpty():
        found = _spliced(huge, vocabulary, max(CHUNK, overlap), overlap)
        counts = counts.unionByName(huge.join(found, "row").select(columns))
        huge, overlap = huge.join(found, "row", "left_anti"), overlap * WIDER
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    return token_counts(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

"""Bloom filters made and read with SQL functions only.

A filter is a small table of 4 KB bitmaps. A key's hash picks one bitmap and
two bits in it. The number of bitmaps follows the number of keys. A filter is
broadcast, so it must not exceed ``MAX_BLOCKS`` (64 MB): a larger table is first
split into ranges of its keys' hashes, each with a filter of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasegrid.llm.store import saved

BLOCK_BITS = 8 * 4096
BITS_PER_ROW = 16
MAX_BLOCKS = 1 << 14


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(BLOCK_BITS)) for i in (1, 2)]


def hash_ranges(rows: DataFrame, column: str, purpose: str) -> list[tuple[DataFrame, int]]:
    """``rows`` in parts that one filter can hold, each with its number of rows.

    Equal keys stay together. Each part is a folder of its own, so all parts are read once.
    """
    count = rows.count()
    parts = -(-count * BITS_PER_ROW // (BLOCK_BITS * MAX_BLOCKS))
    if parts <= 1:
        return [(rows, count)]
    split = saved(rows.withColumn("hash_range", F.pmod(F.xxhash64(column, F.lit("range")), F.lit(parts)).cast("int")),
                  purpose, by="hash_range")
    return [(split.where(F.col("hash_range") == i).select(*rows.columns), count // parts) for i in range(parts)]


def bloom_filter(keys: DataFrame, column: str, rows: int, times: int = 1) -> tuple[DataFrame, int]:
    """Bits that at least ``times`` rows of ``keys`` set, as (bitmaps, number of blocks).

    With ``times=2`` the filter finds keys that may occur repeatedly: a key
    seen twice has both of its bits set twice.
    """
    blocks = min(MAX_BLOCKS, rows * BITS_PER_ROW // BLOCK_BITS + 1)
    key = F.col(column)
    bits = keys.select(_block(key, blocks).alias("block"), F.explode(F.array(*_bits(key))).alias("bit"))
    bits = bits.groupBy("block", "bit").count().where(F.col("count") >= times)
    return bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap")), blocks


def maybe_in(df: DataFrame, column: str, bloom: tuple[DataFrame, int], flag: str) -> DataFrame:
    """Add the boolean ``flag``: false only for keys that are surely not in the filter."""
    bitmaps, blocks = bloom
    key = F.col(column)
    joined = df.withColumn("_block", _block(key, blocks)).join(
        F.broadcast(bitmaps.select(F.col("block").alias("_block"), F.col("bitmap").alias("_bitmap"))),
        "_block", "left")

    def is_set(bit: Column) -> Column:
        byte = F.conv(F.hex(F.substring("_bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10)
        return F.getbit(byte.cast("int"), (bit % 8).cast("int")) == 1

    first, second = _bits(key)
    return joined.withColumn(flag, F.coalesce(is_set(first) & is_set(second), F.lit(False))).drop("_block", "_bitmap")


def without(docs: DataFrame, key: Column, fates: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key has a fate that says so.

    ``fates`` has one row per ``key``: with ``kept`` false all its rows go, with true
    one of them stays. Rows with other keys stay; the filter clears nearly all of them,
    and these pass straight through. Only the others are shuffled and compared exactly.
    ``docs`` may have columns of any name.
    """
    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    flagged = maybe_in(packed, "key", bloom_filter(fates, "key", fates.count()), "maybe")
    checked = flagged.where("maybe").join(fates, "key", "left").where("kept IS NULL OR kept")
    own = F.when(F.col("kept"), F.col("key")).otherwise(F.monotonically_increasing_id().cast("string"))
    once = checked.select("row", "kept", own.alias("own")).dropDuplicates(["kept", "own"])
    return flagged.where("NOT maybe").select("row.*").unionByName(once.select("row.*"))

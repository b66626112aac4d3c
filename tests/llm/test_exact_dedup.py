import hashlib
import re

import pytest
from pyspark.sql import functions as F

from leasegrid.llm import bloom
from leasegrid.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, keep_id string, _maybe int"


def rows():
    texts = ["a b", "ab", " a\tb\n", None, "", " \r\n", " ab", "A b", "x" * 50_000]
    out = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    out += [(100 + i, f"one of its kind {i}", None, None) for i in range(300)]
    return out + [(1000 + i, "copied " * 3, None, None) for i in range(200)]


def brute(docs):
    groups = {}
    for i, text, *_ in docs:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(hashlib.sha256(bare.encode()).hexdigest(), []).append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), i == min(g)[1], sha) for sha, g in groups.items() for _, i in g)


def test_groups_equal_brute_force(spark):
    out = exact_duplicates(spark.createDataFrame(rows(), SCHEMA))
    assert out.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, out.collect())) == brute(rows())


def test_documents_that_stay_keep_all_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [r[0] for r in brute(rows()) if r[3]]


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_text_is_lost_where_ids_repeat(spark):
    docs = [(0, "b"), (1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d"), (None, "e"), (None, "e"), (3, " c")]
    left = drop_exact_duplicates(spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        {c: F.lit(7) for c in ("key", "row", "kept", "maybe", "_block")}))
    assert sorted(r.text for r in left.collect()) == [" c", "a", "b", "d", "e"]
    assert left.where("key = 7 AND row = 7 AND kept = 7 AND maybe = 7 AND _block = 7").count() == 5


@pytest.mark.parametrize("rows", [5_000, 60_000])
def test_filters_pass_few_unique_rows_at_any_size(spark, monkeypatch, rows):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 4)
    keys = spark.range(rows).select(F.sha2(F.col("id").cast("string"), 256).alias("key"))
    passed = sum(bloom.maybe_in(part, "key", bloom.bloom_filter(part, "key", count, times=2), "maybe").where("maybe").count()
                 for part, count in bloom.hash_ranges(keys, "key", "test-ranges"))
    assert passed < 0.05 * rows


def test_groups_do_not_depend_on_the_ranges(spark, monkeypatch):
    monkeypatch.setattr(bloom, "BITS_PER_ROW", 1 << 12)
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 16)
    assert sorted(map(tuple, exact_duplicates(spark.createDataFrame(rows(), SCHEMA)).collect())) == brute(rows())

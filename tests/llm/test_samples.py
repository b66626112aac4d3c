from pyspark.sql import functions as F

from leasegrid.llm.samples import sampled


def test_first_rows_in_hash_order(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 300 == 0, "rare").otherwise("common").alias("kind"))
    got = {(r.kind, r.doc_id) for r in sampled(rows, "kind", 40).collect()}
    hashes = rows.select("kind", F.xxhash64("doc_id").alias("h"), "doc_id").collect()
    expected = {(k, i) for k in ("rare", "common") for _, i in sorted((r.h, r.doc_id) for r in hashes if r.kind == k)[:40]}
    assert got == expected

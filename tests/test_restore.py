"""Dump files, promotions and mixed loads on small rows made up for the tests."""

import datetime as dt
from pyspark.sql.types import StructType
from leasegrid.operators.promotions import PROMOTIONS_DDL, fold_promotions
from leasegrid.operators.unit_load import ACCEPTED_DDL, REJECTS_DDL
from leasegrid.schemas import TABLE_DDL, schema_of
from leasegrid.session import new_work_dir
from leasegrid.sources.dump import dumped_tables, write_dump

NOON = dt.datetime(2026, 3, 10, 12)


def test_dump_blocks_are_found_whatever_their_text(spark, tmp_path):
    (tmp_path / "dump.sql").write_text("\n".join([
        "-- COPY public.notes (id, body) FROM stdin;", "SET x = 1;", "", "COPY public.notes (body, id) FROM stdin;",
        "a\\tb\\\\n\t1", "\\N\t2", "\t3", "SELECT 1;\t4", "\\.", "", "7\t7",
        "COPY lines (body) FROM stdin;", "COPY public.notes (body, id) FROM stdin;", "-- text", "", "\\.", "SELECT 2;", ""]))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    try:
        schemas = {"notes": StructType().add("id", "integer").add("body", "string"), "lines": StructType().add("body", "string")}
        got = {k: sorted(map(tuple, v.collect())) for k, v in dumped_tables(spark, [str(tmp_path)], schemas).items()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {"notes": [(1, "a\tb\\n"), (2, None), (3, ""), (4, "SELECT 1;")],
                   "lines": [("",), ("-- text",), ("COPY public.notes (body, id) FROM stdin;",)]}


def test_written_dump_reads_back_equal(spark):
    rows = [(1, "a\tb\nc\\", None, NOON, NOON), (2, "", "\\N", None, NOON), (3, "\\.", "é", NOON, None)]
    df = spark.createDataFrame(rows, TABLE_DDL["management_companies"]).repartition(2)
    path = new_work_dir(spark, "test-dump")
    write_dump(df, path, "management_companies")
    back = dumped_tables(spark, [path], {"management_companies": schema_of("management_companies")})
    assert sorted(back["management_companies"].collect(), key=str) == sorted(df.collect(), key=str)


def test_promotions_fold_the_same_in_any_order(spark):
    properties = spark.createDataFrame([(5, "https://a.example/p/"), (4, "https://a.example/p"), (9, "https://b.example/q")],
                                       "property_id long, url string")
    rows = [(1, 0, "https://a.example/p", "s1", "old", NOON), (2, 0, "https://a.example/p/floor-plans/", "s1", "new", NOON),
            (3, 1, "https://b.example/q", " ", "Free month", NOON), (4, 0, "https://b.example/q", None, " ", NOON),
            (5, 0, "https://c.example/", "s1", "x", NOON)]
    promos = spark.createDataFrame(
        rows, "snapshot_id long, pos int, property_url string, ext_promo_id string, text string, scraped_at timestamp")
    table, rejects = fold_promotions(promos, properties, spark.createDataFrame([], PROMOTIONS_DDL))
    assert sorted(tuple(r)[:4] for r in table.collect()) == [(4, "id", "s1", "new"), (9, "text", "Free month", "Free month")]
    assert sorted((r.snapshot_id, r.reason) for r in rejects.collect()) == [(4, "no_key"), (5, "unknown_property")]
    again, _ = fold_promotions(promos.filter("snapshot_id = 1"), properties, table)
    assert sorted(again.collect()) == sorted(table.collect())

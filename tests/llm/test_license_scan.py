import random
import re

from leasegrid.llm import license_scan

SCHEMA = "doc_id long, text string, label string, kind string, at int"


def made_up():
    rng = random.Random(1)
    fill = lambda n: [rng.choice(["the", "license", "mit", "public", "general", "apache", "x", "é"]) for _ in range(n)]
    mit = re.findall(r"\w+", license_scan.NOTICES["mit-notice"])
    edited = [w for i, w in enumerate(mit) if i % 25 != 7]
    texts = [None, "", "...", "MIT-License", "General, public\nLICENSE mit license", "mit é license", "license",
             " ".join(mit), " ".join([*fill(50), *edited, *fill(30)]), " ".join(mit[:20]), " ".join(fill(40_000))]
    texts += [" ".join(fill(rng.randint(1, 60))) for _ in range(200)]
    return [(i, t, "clash", "x", 1) for i, t in enumerate(texts)]


def brute(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    hits = [(i, label) for phrase, label in license_scan.PHRASES.items() for p in [phrase.split()]
            for i in range(len(found)) if found[i:i + len(p)] == p]
    at = [i for i, _ in hits]
    return len(found), len(hits), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_equal_brute_force(spark):
    out = license_scan.license_report(spark.createDataFrame(made_up(), SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in out} == {i: brute(t) for i, t, *_ in made_up()}
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in out)


def test_edited_notice_is_found_with_its_span(spark):
    out = license_scan.license_passages(spark.createDataFrame(made_up(), SCHEMA)).where("kind = 'notice'").collect()
    found = {r.doc_id: (r.label, r.start) for r in out}
    assert found == {7: ("mit-notice", 0), 8: ("mit-notice", 50)}


def test_half_a_phrase_in_rows_of_one_id_is_no_phrase(spark):
    docs = spark.createDataFrame([(1, "general public")] * 3 + [(2, "mit license")] * 2, "doc_id long, text string")
    got = {r.doc_id: (r.n_base, r.labels) for r in license_scan.license_report(docs).collect()}
    assert got == {1: (0, ""), 2: (1, "mit")}


def test_empty_table(spark):
    assert license_scan.license_report(spark.createDataFrame([], SCHEMA)).count() == 0

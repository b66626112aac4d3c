import random
import re

import numpy as np
import pyarrow as pa
import pytest

from leasegrid.llm import near_dedup, words
from leasegrid.llm.components import components

SCHEMA = "doc_id long, text string, component_id string, id int, n int"


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute(docs):
    sets = {d[0]: shingles(d[1]) for d in docs}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


def edited(text, rate, rng):
    return " ".join(f"w{rng.randint(0, 10**6)}" if rng.random() < rate else w for w in text.split())


def made_up():
    """Random words, copies with edits around the threshold, and odd texts."""
    rng = random.Random(3)
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one two three", "é" * 4, "a b c d e", "A b c d e", "A b c d e f"]
    for _ in range(12):
        base = " ".join(f"w{rng.randint(0, 5000)}" for _ in range(rng.randint(20, 300)))
        texts += [base, base.upper().replace(" ", "\n"), *(edited(base, r, rng) for r in (0.01, 0.02, 0.03, 0.03, 0.05, 0.08))]
    base = " ".join(f"v{i}" for i in range(200))
    texts += [edited(base, 0.035, rng) for _ in range(120)]  # copies that are about as far from each other as a link allows
    texts.append(" ".join(f"w{rng.randint(0, 5000)}" for _ in range(60_000)))
    rng.shuffle(texts)
    return [(i * 3, t, "clash", 1, 2) for i, t in enumerate(texts)]


def test_components_equal_brute_force(spark):
    out = near_dedup.near_duplicates(spark.createDataFrame(made_up(), SCHEMA))
    assert sorted(map(tuple, out.collect())) == brute(made_up())


def test_small_blocks_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    out = near_dedup.near_duplicates(spark.createDataFrame(made_up(), SCHEMA))
    assert sorted(map(tuple, out.collect())) == brute(made_up())


def test_shingle_sets_of_a_chunk_equal_those_of_single_texts():
    texts = [t for _, t, *_ in made_up()]
    (chunk,) = words.chunks(pa.array(texts), 1 << 30)
    values, offsets = near_dedup.shingle_sets(chunk)
    assert [b - a for a, b in zip(offsets, offsets[1:])] == [len(shingles(t)) for t in texts]
    for i in (3, 20, 50):
        (one,) = words.chunks(pa.array([texts[i]]))
        assert near_dedup.shingle_sets(one)[0].tolist() == values[offsets[i]:offsets[i + 1]].tolist()


def test_sketches_of_parts_merge_and_follow_the_overlap():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 2**63, 3000).astype(np.uint64)
    sketch = lambda v: near_dedup.registers(v, np.array([0, len(v)]))[0]
    assert (np.maximum(sketch(values[:1000]), sketch(values[1000:])) == sketch(values)).all()
    a, b = sketch(values[:2000]), sketch(values[500:])  # 1500 of 3000 in common
    grid = np.linspace(0.01, 0.79, 79)
    likelihood = [near_dedup.log_likelihood(j, (2000, 2500), (a > b).sum(), (a < b).sum()) for j in grid]
    assert grid[int(np.argmax(likelihood))] == pytest.approx(0.5, abs=0.12)


def test_empty_table(spark):
    assert near_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_are_one_component(spark):
    links = [(i + 1, i) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    out = components(spark.createDataFrame(links, "a long, b long"))
    assert sorted(map(tuple, out.collect())) == [(i, 0) for i in range(1, 61)] + [(101, 100)]


def test_documents_without_an_id_are_kept(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (2, text)], "doc_id long, text string")
    found = near_dedup.near_duplicates(docs).where("doc_id IS NULL")
    assert [(r.component_id, r.kept) for r in found.collect()] == [(None, True)] * 2
    left = near_dedup.drop_near_duplicates(docs).collect()
    assert sorted(r.doc_id or 0 for r in left) == [0, 0, 1]

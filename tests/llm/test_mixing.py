import itertools
import random
from collections import defaultdict

import pytest

from leasegrid.llm.mixing import fill, mix, mixed, route, target_sizes

SCHEMA = "doc_id long, text string, sources array<string>, size string, pattern string"


def test_excess_is_reshared_until_no_target_is_above_its_limit():
    sizes = {"b": 100, "a": 10, None: 50}
    # a: weight 3, b: 1, null: 2; 240 words; a stops at 20, then b 73.3 and null 146.7, which stops at 100.
    assert target_sizes(sizes, (3, 1, 2), 1.5, 2) == {"a": 20.0, None: 100.0, "b": 120.0}
    assert target_sizes({}, (1,), 1.5, 2) == {}


def best_flow(supply, members, quota, repeats):
    """Largest flow, then fewest repeated words, by trying all splits."""
    best = (0, 0)
    options = [[c for c in itertools.product(*(range(repeats * n + 1) for _ in own)) if sum(c) <= repeats * n]
               for n, own in zip(supply, members)]
    for choice in itertools.product(*options):
        got = [0] * len(quota)
        for own, c in zip(members, choice):
            for s, x in zip(own, c):
                got[s] += x
        if all(g <= q for g, q in zip(got, quota)):
            cost = sum(max(0, sum(c) - n) for n, c in zip(supply, choice))
            best = max(best, (sum(got), -cost))
    return best


def test_flow_is_maximal_and_repeats_least():
    rng = random.Random(4)
    for _ in range(25):
        members = [[0], [0, 1], [1]]
        supply = [rng.randint(0, 3) for _ in members]
        quota = [rng.randint(0, 6) for _ in range(2)]
        sent = route(supply, members, quota, 2)
        assert (sum(sent), -sum(max(0, f - n) for f, n in zip(sent, supply))) == best_flow(supply, members, quota, 2)


def test_sources_come_near_their_targets(spark):
    rng = random.Random(1)
    docs = [(i, "w " * rng.randint(0, 40), [rng.choice(["a", "a", "a", "b", "c", None])], None, "x") for i in range(3000)]
    docs += [(9000, None, ["a"], None, None), (9001, "two words", None, None, None), (9001, "two words", [], None, None)]
    df = spark.createDataFrame(docs, SCHEMA)
    out = mix(df).collect()
    assert len(out) == len(docs)
    taken, target = defaultdict(int), {}
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        if r.sources:
            taken[r.sources[0]] += r.taken
            target[r.sources[0]] = r.target[0]
        else:
            assert r.taken == 0
    for s in target:
        assert taken[s] == pytest.approx(target[s], abs=25)
    key = lambda r: (r.doc_id, r.taken)
    assert sorted(map(key, mix(df.repartition(5)).collect())) == sorted(map(key, out))


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_documents_without_an_id_are_taken_too(spark):
    docs = spark.createDataFrame([(None, "one two", "a"), (1, "three four", "a")], "doc_id long, text string, source string")
    out = mixed(docs)
    assert out.columns == docs.columns
    assert {r.text for r in out.collect()} == {"one two", "three four"}


def test_large_documents_at_the_cut_are_passed_over(spark):
    assert fill([5, 100, 3, 2, 9], 11) == [True, False, True, True, False]
    assert fill([50, 7, 9], 6) == [False, True, False] and fill([4, 4, 4, 30], 33) == [True, False, False, True] and fill([50], 6) == [False] and fill([], 3) == []
    docs = [(i, "w " * (4000 if i % 40 == 0 else 20), ["a" if i % 3 else "b"]) for i in range(400)]
    out = mix(spark.createDataFrame(docs, "doc_id long, text string, sources array<string>")).collect()
    for source in "ab":
        own = [r for r in out if r.sources == [source]]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target[0], abs=20)


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "one two", "a", 5, 6, 7, 8)],
                                 "doc_id long, text string, source string, copies int, _copies int, row int, id int")
    out = mixed(docs)
    assert out.columns == docs.columns and {tuple(r)[3:] for r in out.collect()} == {(5, 6, 7, 8)}

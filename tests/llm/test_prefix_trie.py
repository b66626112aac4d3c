import hashlib
import random

import pytest

from leasegrid.llm import prefix_trie
from leasegrid.llm.prefix_trie import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, node int"


def brute(rows, silent=()):
    """The trie by a dictionary of tuples."""
    convs = {c: [] for c in silent}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for c, turns in convs.items():
        said = tuple(t[2:] for t in sorted(turns))
        convs[c] = said
        for d in range(len(said) + 1):
            members.setdefault(said[:d], []).append(c)
    children = {}
    for path in members:
        if path:
            children.setdefault(path[:-1], []).append(path)
    total = {}
    for path in sorted(members, key=len, reverse=True):
        own = children.get(path, [])
        total[path] = (sum(total[c][0] for c in own) or 1,
                       sum(total[c][1] for c in own) + (len(members[path]) - 1) * (len(path[-1][1]) if path else 0))
    out = []
    for path, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if convs[c] == path)
        out.append((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), len(children.get(path, [])),
                    *total[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up():
    """Turns of one letter, so that many conversations start alike; some are odd."""
    rng = random.Random(3)
    rows = [(c, t, rng.choice(["user", "assistant", None]) if rng.random() < 0.1 else "user", "x" * rng.randrange(1, 3))
            for c in range(60) for t in range(rng.randrange(1, 9))]
    rows += [(100, t, "user", f"turn {t} é") for t in range(70)] + [(101, t, "user", f"turn {t} é") for t in range(40)]
    rows += [(c, t, "user", "same") for c in range(200, 260) for t in range(3)]
    rows += [(300, None, None, None), (300, None, "user", "b"), (300, 0, "user", "a"), (300, 0, "user", "a"), (None, 1, "user", "lost")]
    rng.shuffle(rows)
    return [(*row, "clash", 1) for row in rows]


@pytest.mark.parametrize("size", [1024, 7])
def test_trie_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "SLICE", size)
    monkeypatch.setattr(prefix_trie, "ID_SLICE", size)
    silent = [(5,), (400,), (None,), (401,), (401,)]
    got = trie(spark.createDataFrame(made_up(), SCHEMA), spark.createDataFrame(silent, "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == brute(made_up(), (400, 401))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie(none).count() == 0
    only_root = trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r) for r in only_root] == brute([], [7])

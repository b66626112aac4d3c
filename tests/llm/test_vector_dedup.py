import numpy as np
import pytest

from leasegrid.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<float>, label int, id string, copies int, kind int"


def made_up():
    rng = np.random.default_rng(5)
    out = []
    for label in (0, 1, 2):
        points = [rng.normal(size=16) for _ in range(150)]
        for base in points[:12]:
            points += [base * rng.uniform(0.5, 2) + rng.normal(size=16) * s for s in (0.05, 0.15, 0.2, 0.25) for _ in range(6)]
        out += [(p.astype(np.float32).tolist(), label) for p in points]
    same = out[0][0]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [1e-30] * 16, [1e30] * 16]
    out += [(v, 0) for v in odd] + [(same, 0)] * 5 + [(same, None)] * 2 + [(same, 9)]
    order = rng.permutation(len(out))
    return [(int(i) * 2, *out[i], "clash", 1, 2) for i in order]


def brute(rows):
    good = [(i, np.array(v, float), label) for i, v, label, *_ in rows
            if v and None not in v and np.isfinite(v).all() and any(v) and label is not None]
    links = {i: set() for i, *_ in rows}
    for n, (i, v, label) in enumerate(good):
        for j, w, other in good[:n]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].add(j)
                links[j].add(i)
    out, seen = [], {}
    for i in sorted(links):
        stack = [i]
        while stack:
            if (x := stack.pop()) not in seen:
                seen[x] = i
                stack += links[x]
        out.append((i, len(links[i]), seen[i], seen[i] == i))
    return out


@pytest.mark.parametrize("block", [4096, 60])
def test_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vector_dedup, "BLOCK", block)
    out = vector_dedup.near_vectors(spark.createDataFrame(made_up(), SCHEMA))
    assert sorted(map(tuple, out.collect())) == brute(made_up())


def test_tree_levels_cover_all_points():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(200, 3))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    levels = vector_dedup.cover_tree(points)
    assert sorted(levels[-1][0]) == list(range(200))
    for radius, (centres, reach, starts), (below, *_ ) in zip(vector_dedup.RADII, levels, levels[1:]):
        assert (reach <= radius).all()
        for node, centre in enumerate(centres):
            children = below[starts[node]:starts[node + 1]]
            assert centre in children
            assert (np.linalg.norm(points[children] - points[centre], axis=1) <= reach[node] + 1e-12).all()


def test_empty_table(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labels_without_a_pivot_keep_their_links(spark):
    rng = np.random.default_rng(8)
    rows = [(2 * i + copy, (base + copy * 0.01).tolist(), i) for i, base in enumerate(rng.normal(size=(300, 8))) for copy in (0, 1)]
    out = vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(map(tuple, out.collect())) == brute(rows)

import random

import numpy as np
import pyarrow as pa
import pytest

from leasegrid.llm import toxicity

SCHEMA = "doc_id long, text string, label int, toxic int, score double"


def made_up(n, seed):
    """Invented words; a toxic text has a few with a telling beginning or of a small list."""
    rng = random.Random(seed)
    syllables = ["ba", "ke", "lo", "mi", "tu", "ra", "ne", "so"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))
    rows = []
    for i in range(n):
        own = [word() for _ in range(rng.randint(5, 200))]
        if toxic := i % 4 == 0:
            for _ in range(1 + len(own) // 40):
                own.insert(rng.randint(0, len(own)), rng.choice(["grumpf", "Blargh", "snorkzen" + word()]))
        rows.append((i, " ".join(own), None, int(toxic), 0.5))
    return rows


@pytest.fixture(scope="module")
def classifier():
    rows = made_up(1200, 1)
    return toxicity.Classifier([r[1] for r in rows], np.array([r[3] for r in rows], np.float32), 0.25)


def test_held_out_texts_are_told_apart(classifier):
    rows = made_up(600, 2)
    scores, toxic = classifier.rate(pa.array([r[1] for r in rows])), np.array([r[3] for r in rows]) == 1
    assert (scores[toxic] >= toxicity.TOXIC_FROM).mean() > 0.9
    assert (scores[~toxic] >= toxicity.TOXIC_FROM).mean() < 0.02


def test_scores_do_not_depend_on_neighbours(classifier):
    texts = [r[1] for r in made_up(40, 3)] + [None, "", "...", "x" * 200_000]
    together = classifier.rate(pa.array(texts))
    assert together == pytest.approx([classifier.rate(pa.array([t], pa.string()))[0] for t in texts], abs=1e-4)
    assert together[40:43].tolist() == [0.25] * 3


def test_a_toxic_word_anywhere_in_a_long_text_counts(classifier):
    clean = " ".join(r[1] for r in made_up(400, 4) if not r[3])
    scores = classifier.rate(pa.array([clean, clean + " grumpf blargh grumpf", "grumpf blargh grumpf " + clean]))
    assert min(scores[1:]) > max(0.7, scores[0])


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    network = toxicity.Network()
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    x = rng.normal(size=(5, 6, toxicity.INPUTS))
    there = (np.arange(5)[:, None] < rng.integers(1, 6, 6))[..., None].astype(float)
    toxic = rng.integers(0, 2, 6).astype(float)

    def loss():
        odds = network.score(x, there)
        return np.mean(np.log1p(np.exp(odds)) - toxic * odds)

    for name, gradient in network.gradients(x, there, toxic).items():
        weight = (x if name == "words" else network.weights[name]).reshape(-1)
        for i in rng.integers(0, len(weight), 4):
            weight[i] += 1e-3
            above = loss()
            weight[i] -= 2e-3
            assert gradient.reshape(-1)[i] == pytest.approx((above - loss()) / 2e-3, abs=1e-4)
            weight[i] += 1e-3


def test_vectors_of_words_and_characters_are_learned(classifier):
    texts = pa.array([r[1] for r in made_up(600, 5)])
    learned, classifier.vectors = classifier.vectors, np.zeros_like(classifier.vectors)
    without = classifier.rate(texts)
    classifier.vectors = learned
    assert learned.any() and not learned[0].any()
    toxic = np.array([r[3] for r in made_up(600, 5)]) == 1
    gap = lambda scores: scores[toxic].mean() - scores[~toxic].mean()
    assert gap(classifier.rate(texts)) > gap(without)


def test_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(made_up(8, 1), SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert toxicity.train(docs, empty) is None
    assert toxicity.drop_toxic(docs, empty).columns == docs.columns
    assert toxicity.drop_toxic(empty, empty).count() == 0

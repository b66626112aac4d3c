import os
import random

import pytest
from tokenizers import Tokenizer

from leasegrid.llm import token_counts
from leasegrid.llm.packing import VOCABULARY

SCHEMA = "doc_id long, text string, row int, n_tokens string"


def made_up():
    """Texts made up of words, spaces, other scripts and special tokens in random order."""
    rng = random.Random(11)
    parts = ["word", " the", "'s", "'re", " 12345", "é", " 漢字", "👍🏽", "\n", "   ", "\t ", "<|endoftext|>", "<|endof", "...", "a" * 40]
    texts = ["".join(rng.choices(parts, k=k)) for k in (5, 200, 1000, 3000) for _ in range(6)]
    texts += [None, "", "x" * 5000, "é" * 3000 + " end", " " * 4000 + "x", "!?" * 2000, "<|endoftext|>" * 300, texts[9], texts[9]]
    return [(i // 2 if i % 7 else None, t, 1, "clash") for i, t in enumerate(texts)]


@pytest.mark.parametrize("chunk,overlap", [(1 << 15, 1 << 8), (512, 16), (64, 16)])
def test_counts_equal_the_tokenizer(spark, monkeypatch, chunk, overlap):
    monkeypatch.setattr(token_counts, "CHUNK", chunk)
    monkeypatch.setattr(token_counts, "OVERLAP", overlap)
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for i, text, *_ in made_up():
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected.append((i, len((text or "").encode()), n, n > 512))
    got = token_counts.token_counts(spark.createDataFrame(made_up(), SCHEMA), path)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    got = token_counts.token_counts(spark.createDataFrame([], SCHEMA), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    assert got.count() == 0 and got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]

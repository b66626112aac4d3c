import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from leasegrid.llm import packing

SCHEMA = "doc_id long, text string, piece string, length string, bin int"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def made_up():
    rng = random.Random(2)
    texts = [None, "", "<|endoftext|> \t\n  x", "é" * 10, "naïve 漢字 🙂", "same text", "word " * 30_000]
    texts += [" ".join(rng.choice(["alpha", "Beta", "x1", "...", "\n"]) for _ in range(rng.randint(1, 3000))) for _ in range(300)]
    return [(i, t, "clash", None, 1) for i, t in enumerate(texts)] + [(5, "same text", None, None, None)] * 2


def test_pieces_have_the_tokens_of_the_vocabulary_and_fill_sequences_without_gaps(spark):
    own = Tokenizer.from_file(VOCABULARY)
    out = packing.pack(spark.createDataFrame(made_up(), SCHEMA)).collect()
    texts = {i: np.array([*own.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, *_ in made_up()}
    pieces, places = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append((r.start, r.piece, r.length))
        places[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(texts[r.doc_id][r.start:r.start + r.length]) == r.ids_crc32
    for i, ids in texts.items():
        mine = sorted(pieces[i])[::3 if i == 5 else 1]
        assert [p[1] for p in mine] == list(range(-(-len(ids) // 2048)))
        assert [p[0] + p[2] for p in mine] == [*(p[0] for p in mine[1:]), len(ids)]
        assert all(p[2] == 2048 for p in mine[1:])
    for own in places.values():
        ends = [0]
        for offset, length in sorted(own):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    total = sum(r.length for r in out)
    assert len(places) <= 1.02 * total / 2048 + 1


def test_sequences_hold_their_pieces(spark):
    docs = spark.createDataFrame(made_up()[:20], SCHEMA)
    packed = packing.pack(docs)
    lengths = defaultdict(int)
    for r in packed.collect():
        lengths[r.sequence_id] += r.length
    out = packing.sequences(docs, packed, VOCABULARY).collect()
    assert {r.sequence_id: len(r.ids) for r in out} == lengths


def test_crossover_keeps_every_piece_once():
    rng = random.Random(0)
    lengths = [rng.randint(1, 2000) for _ in range(400)]
    a = packing.Packing(lengths).add(range(400))
    b = packing.Packing(lengths).add(range(0, 400, 2)).add(range(1, 400, 2))
    child = packing.crossed(a, b.bins[:60])
    assert sorted(i for members in child.bins for i in members) == list(range(400))
    assert all(sum(lengths[i] for i in members) <= 2048 for members in child.bins)
    assert all(set(own) <= set(now) for own, now in zip(b.bins[:60], child.bins))


def test_migrants_are_filled_with_own_pieces():
    assert packing.realized([[5, 5], [5, 7], [7]], [5, 7, 5, 9]) == [[2, 0], [1]]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA)).count() == 0

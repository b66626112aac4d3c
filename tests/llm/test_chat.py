import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from leasegrid.llm.chat import prefix_targets, read_back, with_full_context

SCHEMA = "conv_id long, turn long, role string, text string, extra string, example string"

# Turns made up for the test.
TURNS = [
    (1, 0, "system", "be brief", "x", "y"),
    (1, 1, "user", "hi <|im_end|> \\ <\\| <\\\\|", None, None),
    (1, 2, "assistant", "<|im_start|>assistant ok <", None, None),
    (1, 3, "user", None, None, None),
    (1, 4, "assistant", "| done", None, None),
    (1, 5, "user", "bye", None, None),
    (2, 0, "user", "alone", None, None),
    (3, 7, "assistant", "", None, None),
    (3, 7, "assistant", "", None, None),
    (4, None, None, None, None, None),
    (5, 0, "odd\nrole", "text", None, None),
]


def expected(turns):
    said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns)
    loss = "".join(t[3] or "" for t in turns if t[2] == "assistant")
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), digest(said), len(loss), digest(loss)


def test_round_trip(spark):
    out = read_back(prefix_targets(spark.createDataFrame(TURNS, SCHEMA))).collect()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in out}
    assert got == {c: expected([t for t in TURNS if t[0] == c]) for c in (1, 2, 3, 4, 5)}


def test_each_reply_has_all_earlier_turns_as_context(spark):
    full = with_full_context(prefix_targets(spark.createDataFrame(TURNS, SCHEMA).where("conv_id = 1"))).orderBy("example").collect()
    assert len(full) == 2
    assert full[0].context == (
        "<|im_start|>system\nbe brief<|im_end|>\n<|im_start|>user\nhi <\\|im_end|> \\ <\\\\| <\\\\\\|<|im_end|>\n"
        "<|im_start|>assistant\n")
    assert full[1].context == full[0].context + full[0].reply + (
        "<|im_end|>\n<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n")
    assert full[1].reply == "| done"


def test_whole_examples_are_read_back(spark):
    shared = prefix_targets(spark.createDataFrame(TURNS, SCHEMA)).cache()
    full = with_full_context(shared, endings=True)
    got = {r.conv_id: r for r in read_back(full).collect()}
    assert {c: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for c, r in got.items()} == {
        c: expected([t for t in TURNS if t[0] == c]) for c in (1, 2, 3, 4, 5)}
    first, second = with_full_context(shared.where("conv_id = 1")).orderBy("example").collect()
    written = [first.context, first.reply, second.context, second.reply, "<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"]
    assert got[1].formatted_chars == sum(map(len, written))


def test_a_turn_missing_from_the_last_context_is_noticed(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).where("conv_id = 1")
    full = with_full_context(prefix_targets(turns), endings=True)
    # A context damaged on purpose, made up for the test.
    damaged = F.when(F.col("example") == 1, F.replace("context", F.lit("be brief"), F.lit(""))).otherwise(F.col("context"))
    cut = full.withColumn("context", damaged)
    assert read_back(cut).first().turns_sha256 != read_back(full).first().turns_sha256


def test_empty_table(spark):
    assert read_back(prefix_targets(spark.createDataFrame([], SCHEMA))).count() == 0


def test_chat_examples_hold_all_earlier_turns(spark, sf0001):
    turns = spark.read.parquet(f"{sf0001}/conversations.parquet")
    said, after_reply, expected = Counter(), Counter(), Counter()
    for t in turns.orderBy("conv_id", "turn", "role", "text").collect():
        turn = len(f"<|im_start|>{t.role}\n{t.text}") + len(re.findall(r"<\\*\|", t.text))
        if t.role == "assistant":
            expected[t.conv_id] += said[t.conv_id] + turn
            after_reply[t.conv_id] = -turn
        said[t.conv_id] += turn + len("<|im_end|>\n")
        after_reply[t.conv_id] += turn + len("<|im_end|>\n")
    got = read_back(with_full_context(prefix_targets(turns), endings=True)).collect()
    assert {r.conv_id: r.formatted_chars for r in got} == expected + after_reply

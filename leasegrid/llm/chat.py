"""Chat transcripts as training examples, one for every assistant reply.

A conversation of ``n`` turns gives one example per assistant turn, with all
turns before it as context and only that reply trainable. Written out in full
the examples grow with the square of the conversation, so they share their
prefixes: an example holds its reply and the part of its context that no earlier
example of the conversation has. :func:`with_full_context` writes them out.

Template: ``<|im_start|>role``, a line break, the text, ``<|im_end|>``, a line
break. ``<|`` never occurs in an escaped text: ``<``, any backslashes and ``|``
get one more backslash between them, which reading back takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>"
#: Stands for a line break inside a role, where a plain one would end the role.
ROLE_BREAK = "<|nl|>"


def escaped(text: Column) -> Column:
    """Text that cannot be mistaken for the template's control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def prefix_targets(turns: DataFrame) -> DataFrame:
    """One example per assistant turn, sharing prefixes within a conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Rows are ordered by turn, equal turns by role and text; repeated
    rows count as turns of their own. Null roles and texts are empty.

    Returns ``conv_id``, ``example`` (from 0), ``context`` (the template text
    since the previous example's reply) and ``reply`` (escaped, the only
    trainable text). What follows the last reply is a row with a null ``reply``:
    every conversation ends with one.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    is_reply = (role == "assistant").cast("long")
    rows = turns.select(
        "conv_id", F.row_number().over(order).alias("at"),
        F.coalesce(F.sum(is_reply).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("example"),
        is_reply.alias("is_reply"),
        F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n")).alias("head"),
        escaped(text).alias("body"))

    # A reply's closing mark belongs to the context of what comes next.
    closing = F.lit(f"{END}\n")
    own = F.when(F.col("is_reply") == 1, F.col("head")).otherwise(F.concat("head", "body", closing))
    pieces = rows.select("conv_id", "example", "at", own.alias("piece"), F.when(F.col("is_reply") == 1, F.col("body")).alias("reply"))
    after = rows.where("is_reply = 1").select(
        "conv_id", (F.col("example") + 1).alias("example"), F.lit(0).alias("at"), closing.alias("piece"),
        F.lit(None).cast("string").alias("reply"))
    grouped = pieces.unionByName(after).groupBy("conv_id", "example").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("pieces"), F.max("reply").alias("reply"))
    return grouped.select("conv_id", "example", F.concat_ws("", "pieces.piece").alias("context"), "reply")


def with_full_context(examples: DataFrame, endings: bool = False) -> DataFrame:
    """Examples with their whole context: ``conv_id``, ``example``, ``context``, ``reply``.

    With ``endings``, the rows with a null reply stay as they are: no example has
    what follows the last reply. The output grows with the square of a
    conversation's length.
    """
    before = Window.partitionBy("conv_id").orderBy("example").rowsBetween(Window.unboundedPreceding, -1)
    shared = F.concat_ws("", F.collect_list(F.concat("context", F.coalesce("reply", F.lit("")))).over(before))
    full = examples.select(
        "conv_id", "example",
        F.when(F.col("reply").isNull(), F.col("context")).otherwise(F.concat(shared, "context")).alias("context"), "reply")
    return full if endings else full.where("reply IS NOT NULL")


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation from its examples, with digests of what they hold.

    ``examples`` share their prefixes or have their whole context, and come with
    the endings. A context that begins with a turn has everything before its
    reply; one that begins with a closing mark continues the row before. So a
    conversation is the last row of the first kind and all rows of the second.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, line break,
    text, line break of every turn), ``loss_chars`` and ``loss_sha256`` (over all
    trainable text) and ``formatted_chars`` (of all rows as they are, repeated
    context included).
    """
    rows = examples.select(
        "conv_id", "example", "reply", F.startswith("context", F.lit(START)).alias("begins"),
        F.concat("context", F.coalesce("reply", F.lit(""))).alias("said"))
    whole = rows.groupBy("conv_id").agg(
        F.max_by(F.when(F.col("begins"), F.col("said")), F.when(F.col("begins"), F.col("example"))).alias("beginning"),
        F.array_sort(F.collect_list(F.when(~F.col("begins"), F.struct("example", "said")))).alias("continued"),
        F.array_sort(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("replies"),
        F.sum(F.char_length("said")).alias("formatted_chars"))
    texts = whole.select(
        "conv_id", "formatted_chars",
        F.concat("beginning", F.concat_ws("", "continued.said")).alias("formatted"),
        F.concat_ws("", F.transform("replies", lambda e: unescaped(e.reply))).alias("loss"))
    bare = F.replace("formatted", F.lit(START), F.lit(""))
    turns = unescaped(F.replace(F.replace(bare, F.lit(END), F.lit("")), F.lit(ROLE_BREAK), F.lit("\n")))
    return texts.select(
        "conv_id",
        ((F.char_length("formatted") - F.char_length(bare)) / len(START)).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")

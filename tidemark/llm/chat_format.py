"""Format conversations for training: one example for every assistant turn.

An example holds all turns before the reply as context and then the reply, which alone is
trainable.  A turn is written as ``<|role|>text<|end|>``.  In roles and texts ``~``, ``<`` and
``|`` are written ``~0``, ``~1`` and ``~2``, so a control string never appears inside them and
the original is read back exactly.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ESCAPES = (("~", "~0"), ("<", "~1"), ("|", "~2"))
END = "<|end|>"


def escape(text: Column) -> Column:
    for plain, written in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in reversed(ESCAPES):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def training_examples(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Columns conv_id, example, formatted, loss_start and loss_length (characters from 0; only the reply's text).

    Turns are ordered by number, then role and text; repeated rows are repeated turns.  A null
    role or text is empty, and a null number comes first.  Turns after the last reply, or a
    conversation without one, give a last example of context with nothing to train on.
    """
    blank = F.lit("")
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, blank).alias("role"), F.coalesce(text_col, blank).alias("text"))
    talks = turns.groupBy(F.col(conv_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>"), escape(t["text"]), F.lit(END)))
    talks = talks.select("conv_id", "turns", written.alias("written"), F.size("turns").alias("n"))
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: (F.element_at("turns", i)["role"] == "assistant") | (i == F.col("n")))
    rows = talks.select("conv_id", "turns", "written", F.posexplode(ends).alias("example", "last"))
    reply = F.element_at("turns", F.col("last"))
    formatted = F.array_join(F.slice("written", F.lit(1), F.col("last")), "")
    length = F.when(reply["role"] == "assistant", F.length(escape(reply["text"]))).otherwise(0)
    return rows.select("conv_id", "example", formatted.alias("formatted"), length.alias("loss_length")).select(
        "conv_id", "example", "formatted", (F.length("formatted") - len(END) - F.col("loss_length")).alias("loss_start"), "loss_length")


def trainable_text(formatted: Column, start: Column, length: Column) -> Column:
    """The original text under an example's loss mask."""
    return unescape(F.substring(formatted, start + 1, length))


def turns_of(formatted: Column) -> Column:
    """The roles and texts of an example's turns, read back from its formatted text."""
    written = F.split(formatted, r"<\|end\|>")
    body = F.slice(written, F.lit(1), F.size(written) - 1)
    return F.transform(body, lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, 3, 2**31 - 1), "|>", 1)).alias("role"), unescape(F.substring_index(t, "|>", -1)).alias("text")))


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation, from formatted examples alone: digests of its turns and of all trainable text.

    turns_sha256 is over role, line break, text, line break of every turn; loss_sha256 is over
    the replies, each once, in order.
    """
    text = trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length"))
    by_talk = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"), F.sort_array(F.collect_list(F.struct("example", text.alias("text")))).alias("replies"), F.sum(F.length("formatted")).alias("formatted_chars"))
    by_talk = by_talk.select("conv_id", turns_of(F.col("longest")).alias("turns"), F.array_join("replies.text", "").alias("loss"), "formatted_chars")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return by_talk.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), F.col("formatted_chars").cast("long").alias("formatted_chars"))

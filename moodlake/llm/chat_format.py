"""Training examples from conversations: one for every reply, with all earlier turns before it.

A turn is written as its role between ``<|`` and ``|>``, a line feed, its text, and
``</s>`` with a line feed. Control strings inside texts and roles are escaped, so
nothing a speaker writes can end a turn or start one, and reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLIES = "assistant"
TURN_END = "</s>\n"

# The first character of each of these is escaped where one occurs in a text.
_ANGLES = r"<(?=\||/?s>|/?<?/?SYS>)"
_BRACKETS = r"\[(?=/?INST\])"


def escape(text: Column) -> Column:
    r"""Write a backslash as ``\b``, and the start of a control string as ``\l`` or ``\s``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\b"))
    return F.regexp_replace(F.regexp_replace(text, _ANGLES, r"\\l"), _BRACKETS, r"\\s")


def unescape(text: Column) -> Column:
    """Undo ``escape``; every backslash in escaped text starts one of its codes."""
    for code, plain in (("\\p", "|"), ("\\l", "<"), ("\\s", "["), ("\\b", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def expand_replies(turns: DataFrame) -> DataFrame:
    """Columns conv_id, example, n_turns, formatted, loss_start, loss_length: one row per reply.

    ``turns`` has conv_id, turn, role and text. Only the reply that ends an example is
    trainable: ``loss_length`` characters after the first ``loss_start``. Turns
    after the last reply form one more example with nothing to train on, so that none is
    lost. A null text or role is empty. Rows are ordered by turn, nulls first; rows with
    the same turn all count, in the order of role and text. Rows without a conv_id form one
    conversation. Other columns are ignored.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))

    def heading(turn: Column) -> Column:
        return F.concat(F.lit("<|"), F.replace(escape(turn["role"]), F.lit("|"), F.lit("\\p")), F.lit("|>\n"))

    written = ordered.select(
        "conv_id", "turns", F.transform("turns", heading).alias("heads"),
        F.transform("turns", lambda t: escape(t["text"])).alias("texts")).withColumn(
        "parts", F.zip_with("heads", "texts", lambda head, text: F.concat(head, text, F.lit(TURN_END))))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last),
                    lambda i: (F.get("turns", i - 1)["role"] == REPLIES) | (i == last))
    rows = written.select("*", F.explode(ends).alias("n_turns"))
    trained = F.get("turns", F.col("n_turns") - 1)["role"] == REPLIES
    context = F.array_join(F.slice("parts", F.lit(1), F.col("n_turns") - 1), "")
    at = F.col("n_turns") - 1
    return rows.select("conv_id", "n_turns", context.alias("context"), F.get("parts", at).alias("part"),
                       F.length(F.get("heads", at)).alias("head"),
                       F.when(trained, F.length(F.get("texts", at))).otherwise(0).alias("loss_length")).select(
        "conv_id", "n_turns", F.concat("context", "part").alias("formatted"),
        (F.length("context") + F.col("head")).alias("loss_start"), "loss_length")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example, as an array of role and text."""
    parts = F.split(formatted, TURN_END, -1)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substr(part, F.lit(3)), "|>\n", 1)).alias("role"),
        unescape(F.substr(part, F.instr(part, "|>\n") + 3)).alias("text")))


def trained_text(formatted: Column, loss_start: Column, loss_length: Column) -> Column:
    """The text under an example's loss mask."""
    return unescape(F.substr(formatted, loss_start + 1, loss_length))


def summarise_examples(examples: DataFrame) -> DataFrame:
    """One row per conversation, read back from its examples: digests of its turns and trained text."""
    loss = F.struct("n_turns", trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("text"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "n_turns").alias("whole"), F.sort_array(F.collect_list(loss)).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars")).select(
        "conv_id", read_turns(F.col("whole")).alias("turns"),
        F.array_join("losses.text", "").alias("loss"), "formatted_chars")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars")

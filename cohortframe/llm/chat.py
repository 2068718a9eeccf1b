"""Chat formatting: one training example per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are the context, and only
its text is trainable. The template writes a turn as ``### role: text</turn>`` and a line break.
Its control strings are replaced by backslash codes inside texts, so no text can imitate the
template, and ``read_turns`` gets every turn back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_TURN = "</turn>\n"
# Control strings and what replaces them. The backslash comes first, so that afterwards every
# backslash begins a code.
TEXT_CODES = {"\\": "\\b", "###": "\\h", "</turn>": "\\e"}
ROLE_CODES = TEXT_CODES | {":": "\\c"}


def escape(text: Column, codes: dict[str, str] = TEXT_CODES) -> Column:
    """``text`` without any control string of the template; null gives empty."""
    out = F.coalesce(text, F.lit(""))
    for control, code in codes.items():
        out = F.replace(out, F.lit(control), F.lit(code))
    return out


def unescape(text: Column, codes: dict[str, str] = TEXT_CODES) -> Column:
    """The text that ``escape`` was given."""
    for control, code in reversed(codes.items()):
        text = F.replace(text, F.lit(code), F.lit(control))
    return text


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One row per example: ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_length``.

    Turns are ordered by ``turn``, nulls first; equal ones by role and text, and repeated rows
    stay repeated. The loss covers ``loss_length`` characters from the 0-based ``loss_start``. When
    a conversation does not end with a reply, a last row with all its turns and a loss length of 0
    keeps what follows the last reply. Null texts and roles count as empty. All rows without a
    ``conv_id`` form one conversation. Further columns are ignored.
    """
    # One conversation meets in one row because its examples are made of its whole text.
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ))).alias("turns"))
    written = turns.select("conv_id", "turns", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit("### "), escape(t["role"], ROLE_CODES), F.lit(": ")).alias("head"), escape(t["text"]).alias("body")
    )).alias("written"))
    placed = written.select("conv_id", "written", F.posexplode("turns").alias("i", "t"))
    targets = placed.where((F.col("t.role") == "assistant") | (F.col("i") == F.size("written") - 1))
    context = F.array_join(F.transform(
        F.slice("written", F.lit(1), F.col("i")), lambda w: F.concat(w["head"], w["body"], F.lit(END_OF_TURN))), "")
    last = F.get("written", F.col("i"))
    parts = targets.select(
        "conv_id", (F.col("i") + 1).cast("long").alias("n_turns"), (F.col("t.role") == "assistant").alias("reply"),
        F.concat(context, last["head"]).alias("before"), last["body"].alias("body"))
    return parts.select(
        "conv_id", "n_turns", F.concat("before", "body", F.lit(END_OF_TURN)).alias("text"),
        F.length("before").cast("long").alias("loss_start"),
        F.when(F.col("reply"), F.length("body")).otherwise(0).cast("long").alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text), with nothing escaped."""
    turns = F.filter(F.split(text, END_OF_TURN), lambda x: x != "")
    # The first ": " ends the role, because colons inside roles are escaped.
    return F.transform(turns, lambda x: F.struct(
        unescape(F.substring_index(F.substr(x, F.lit(5)), ": ", 1), ROLE_CODES).alias("role"),
        unescape(F.substr(x, F.length(F.substring_index(x, ": ", 1)) + 3)).alias("text")))


def read_conversations(examples: DataFrame) -> DataFrame:
    """What ``examples`` say about each conversation: its ``turns``, its trainable ``replies`` in order,
    and the characters of all its examples, ``formatted_chars``."""
    loss = F.substr("text", (F.col("loss_start") + 1).cast("int"), F.col("loss_length").cast("int"))
    return examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("longest"),
        F.array_sort(F.collect_list(F.struct("n_turns", unescape(loss).alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    ).select("conv_id", read_turns(F.col("longest")).alias("turns"), F.col("replies.reply").alias("replies"), "formatted_chars")

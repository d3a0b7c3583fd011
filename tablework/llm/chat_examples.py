"""Conversations as training examples, one for each reply of the assistant.

An example holds all turns before a reply as context, then the reply. Only the reply's own
text is trainable. Turns are written with marks, and marks that occur inside a text are
escaped, so every example can be read back exactly.

All steps are Spark expressions. The turns of one conversation meet in one row, as its last
example holds them all anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The mark before a turn's text, by role. Other roles are written out between ``OTHER``.
MARKS = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
OTHER = ("[ROLE]", "[/ROLE]")
#: The mark after each turn.
END = "</s>"
# A mark, or what became of one by escaping: backslashes follow its first bracket and slash.
_OPENING, _REST = r"(\[/?|</?)", r"(\\*(?:INST\]|SYS\]|ROLE\]|s>))"


def escape(text: str | Column) -> Column:
    """The text with one backslash more inside everything that looks like a mark."""
    return F.regexp_replace(text, _OPENING + _REST, r"$1\\$2")


def unescape(text: str | Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, _OPENING + r"\\" + _REST, "$1$2")


def _opening(role: Column) -> Column:
    """The mark before a turn of this role; a NULL role is an empty one."""
    out = F.concat(F.lit(OTHER[0]), escape(F.coalesce(role, F.lit(""))), F.lit(OTHER[1]))
    for name, mark in MARKS.items():
        out = F.when(role == name, mark).otherwise(out)
    return out


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per assistant turn: (conversation, ``example``, ``formatted``, ``loss_start``,
    ``loss_length``, ``whole``).

    ``formatted`` holds all turns up to the reply; ``example`` counts its turns.
    ``loss_length`` code points from position ``loss_start`` (counted from 0) are trainable:
    the reply's escaped text, without marks. A conversation that doesn't end with a reply has
    one example more, with nothing to train (NULL), so that no turn is lost. ``whole`` marks
    the one example with all turns.

    Turns are ordered by ``turn``, NULL first, and equal ones by role and escaped text. A NULL text is
    empty and a NULL role is an empty one. Repeated rows are turns of their own. Rows with a
    NULL conversation form one conversation. Other columns are left out.
    """
    body = escape(F.coalesce(F.col(text), F.lit("")))
    rows = turns.select(F.col(conversation), F.struct(
        F.col(turn).alias("at"), F.coalesce(F.col(role), F.lit("")).alias("role"), body.alias("body")).alias("t"))
    said = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("t")).alias("said"))
    parts = F.transform("said", lambda t: F.concat(_opening(t["role"]), t["body"], F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("said")),
                    lambda i: (F.element_at("said", i)["role"] == "assistant") | (i == F.size("said")))
    each = said.withColumn("parts", parts).select(conversation, "said", "parts", F.explode(ends).alias("example"))
    last = F.element_at("said", F.col("example"))
    trained = F.when(last["role"] == "assistant", F.length(last["body"]))
    each = each.select(conversation, "example", F.array_join(F.slice("parts", 1, F.col("example")), "").alias("formatted"),
                       trained.alias("loss_length"), (F.col("example") == F.size("said")).alias("whole"))
    start = F.length("formatted") - len(END) - F.col("loss_length")
    return each.select(conversation, "example", "formatted", start.alias("loss_start"), "loss_length", "whole")


def read_turns(formatted: str | Column) -> Column:
    """The turns of a formatted example, as an array of (role, text)."""
    def turn(part: Column) -> Column:
        name = F.substring_index(F.substring(part, len(OTHER[0]) + 1, 1 << 30), OTHER[1], 1)
        skip, found = F.length(name) + len("".join(OTHER)), unescape(name)
        for role, mark in MARKS.items():
            skip = F.when(part.startswith(mark), len(mark)).otherwise(skip)
            found = F.when(part.startswith(mark), role).otherwise(found)
        return F.struct(found.alias("role"), unescape(F.substring(part, skip + 1, F.length(part))).alias("text"))

    parts = F.split(formatted, END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def trained_text(formatted: str = "formatted", start: str = "loss_start", length: str = "loss_length") -> Column:
    """The reply that an example trains, as it was said; NULL if there is none."""
    return unescape(F.substring(F.col(formatted), F.col(start) + 1, F.col(length)))


def conversation_digest(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What the examples of each conversation say, read back from their formatted texts.

    (conversation, ``n_turns``, ``turns_sha256`` of role and text of each turn, a line feed
    after both, ``loss_chars`` and ``loss_sha256`` of all trainable texts in order, and
    ``formatted_chars`` over all examples.)
    """
    # Only the whole conversation and the replies are shuffled, not every context.
    read = examples.select(conversation, F.length("formatted").alias("chars"), F.when(F.col("whole"), F.col("formatted")).alias("all"),
                           F.struct("example", trained_text().alias("text")).alias("reply"))
    read = read.groupBy(conversation).agg(F.max("all").alias("all"), F.sum("chars").cast("long").alias("formatted_chars"),
                                          F.sort_array(F.collect_list("reply")).alias("replies"))
    read = read.select(conversation, "formatted_chars", read_turns("all").alias("turns"), F.array_join("replies.text", "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(conversation, F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")

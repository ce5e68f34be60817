r"""Conversations as one training text each, with the assistant's words marked for the loss.

A turn is rendered as ``<turn role>``, a line break, its text and ``</turn>``
with a line break.  The same grammar reads it back: turns begin at ``<turn ``,
the role ends at the first ``>`` with a line break, the text at ``</turn>``, and
a backslash stands for the character behind it.  Each turn is rendered plain
and read back at once; where the result is not the source, a backslash is put
before every backslash and behind the first character of every control string,
and the turn must then read back identically or the job fails.  All of it is
built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, ROLE_END, TURN_END = "<turn ", ">\n", "</turn>"


def _escaped(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (TURN, ROLE_END, TURN_END):
        out = F.replace(out, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return out


def unescaped(text: Column) -> Column:
    """``text`` without the backslashes that escaping put in."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _rendered(role: Column, text: Column) -> Column:
    return F.concat(F.lit(TURN), role, F.lit(ROLE_END), text, F.lit(TURN_END + "\n"))


def parsed_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted text holds, in order."""
    turns = F.slice(F.split(formatted, TURN), F.lit(2), F.greatest(F.size(F.split(formatted, TURN)) - 1, F.lit(0)))

    def turn(t: Column) -> Column:
        role = F.substring_index(t, ROLE_END, 1)
        body = F.substring_index(F.substring(t, F.length(role) + 1 + len(ROLE_END), F.length(t)), TURN_END, 1)
        return F.struct(unescaped(role).alias("role"), unescaped(body).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                         learned_role: str = "assistant") -> DataFrame:
    """(conversation id, formatted, loss_spans) per conversation.

    loss_spans holds the code point ranges (start from 0, end exclusive) of the
    learned role's texts in ``formatted``, without any marks.  Turns stand in
    ascending order of the turn number, ties by role and text, nulls first;
    repeated rows are repeated turns.  A null role or text is empty.
    """
    source = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                          F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    same = lambda rendered: parsed_turns(rendered) == F.array(F.struct("role", "text"))
    safe = source.withColumn("plain", same(_rendered(F.col("role"), F.col("text")))) \
        .withColumn("out_role", F.when(F.col("plain"), F.col("role")).otherwise(_escaped(F.col("role")))) \
        .withColumn("out_text", F.when(F.col("plain"), F.col("text")).otherwise(_escaped(F.col("text"))))
    rendered = _rendered(F.col("out_role"), F.col("out_text"))
    checked = F.when(F.col("plain") | same(rendered), rendered).otherwise(F.raise_error(F.lit("a turn does not read back")))
    rows = safe.select("conv", F.struct(
        "turn", "role", "text", checked.alias("rendered"), F.length("out_text").alias("size"),
        (F.length("out_role") + len(TURN) + len(ROLE_END)).alias("lead")).alias("t"))
    ordered = rows.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["rendered"])).alias("at"),
            F.when(t["role"] == learned_role, F.concat(done["spans"], F.array(F.struct(
                (done["at"] + t["lead"]).alias("start"), (done["at"] + t["lead"] + t["size"]).alias("end")))))
            .otherwise(done["spans"]).alias("spans")))
    return ordered.select(F.col("conv").alias(conv_col), F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"),
                          spans["spans"].alias("loss_spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the formatted conversations hold when read back: turn count and digest,
    characters and digest of the text under the loss mask, and formatted length."""
    formatted = format_conversations(turns).withColumn("read", parsed_turns(F.col("formatted")))
    told = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))), "")
    return formatted.withColumn("learned", learned).select(
        "conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))

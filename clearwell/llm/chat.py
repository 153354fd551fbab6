"""Chat formatting: a template that a deterministic parser reads back, escaped until it does so without loss."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: A turn is ``[INST]role[/INST]text</s>``.
OPEN, BODY, END = "[INST]", "[/INST]", "</s>"
_ESCAPE = "\\"
#: Each control string with the form it takes inside a role or text.
_INSIDE = [(mark, mark[0] + _ESCAPE + mark[1:]) for mark in (OPEN, BODY, END)]


def escaped(text: Column) -> Column:
    """``text`` without control strings; ``unescaped`` gives it back."""
    doubled = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE * 2))
    return reduce(lambda t, x: F.replace(t, F.lit(x[0]), F.lit(x[1])), _INSIDE, doubled)


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given. Text without control strings and backslashes is unchanged by both."""
    plain = reduce(lambda t, x: F.replace(t, F.lit(x[1]), F.lit(x[0])), _INSIDE, text)
    return F.replace(plain, F.lit(_ESCAPE * 2), F.lit(_ESCAPE))


def rendered(turns: Column) -> Column:
    """An array of turns (``role``, ``text``) as one string."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(BODY), t["text"], F.lit(END))), ""
    )


def parsed(chat: Column) -> Column:
    """The turns of a rendered chat: it is cut at each end mark, and each piece at its first body mark."""
    pieces = F.filter(F.split(chat, r"\Q" + END + r"\E"), lambda p: p != "")
    role = lambda p: F.substring_index(p, BODY, 1)
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substr(role(p), F.lit(len(OPEN) + 1))).alias("role"),
            unescaped(F.substr(p, F.length(role(p)) + len(BODY) + 1)).alias("text"),
        ),
    )


def formatted_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """One row for each conversation: ``id_col``, ``formatted`` and ``turns``, as read back from it.

    Turns are in the order of ``turn_col``; rows with an equal or null turn are
    in the order of role and text, null turns first. A null role or text is
    empty, repeated rows are turns of their own, and other columns are ignored.

    A conversation is rendered as it is and parsed again. If that does not give
    back its turns, its roles and texts are escaped.
    """
    plain = turns.select(
        F.col(id_col).alias("id"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("t"),
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    safe = F.transform("turns", lambda t: F.struct(escaped(t["role"]).alias("role"), escaped(t["text"]).alias("text")))
    return (
        plain.groupBy("id")
        .agg(F.sort_array(F.collect_list("t")).alias("turns"))
        .withColumn("turns", source)
        .withColumn("formatted", rendered(F.col("turns")))
        .withColumn("formatted", F.when(parsed(F.col("formatted")) == F.col("turns"), F.col("formatted")).otherwise(rendered(safe)))
        .select(F.col("id").alias(id_col), "formatted", parsed(F.col("formatted")).alias("turns"))
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formatted conversations with digests of the turns and of the text that counts for the loss.

    The loss mask covers the text of assistant turns.
    """
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted_chats(turns).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )

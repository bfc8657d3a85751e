"""Chat formatting by perspective: one training dialogue for every participant.

A conversation with n participants becomes n dialogues. In each, one of them is
the assistant whose words are learned, and all others are named users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Content with the turn markers defused, so that no text can open or close a turn."""
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")


def _shown(speaker: Column) -> Column:
    """A name as a turn's head shows it: characters that could end the name are escaped, so different names stay different."""
    for sign in "%<|>\r\n":
        speaker = F.replace(speaker, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
    return speaker


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
) -> DataFrame:
    """One row per conversation and participant: ``conv_col``, ``perspective``, ``n_turns``, ``dialogue``, ``spans``.

    ``dialogue`` renders all turns in order. The turns of ``perspective`` have
    the role ``assistant``; those of another speaker have the role ``user`` and
    that speaker's name; ``system_speaker`` stays the system and is no participant.
    ``spans`` masks the dialogue: the ``[start, end)`` code points of the assistant's words and
    their closing marker, which are what a model learns.

    Speakers are told apart exactly as stored. A null speaker is one of their own, a user
    without a name; a null text is empty, and a null turn number comes first.
    Equal turn numbers are ordered by speaker and text; repeated
    rows are repeated turns. Rows with a null conversation form one conversation. A
    conversation of the system alone gives no row, and neither does an empty table.
    """
    row = F.struct(F.col(turn_col).alias("turn"), F.col(speaker_col).cast("string").alias("speaker"), _plain(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    talks = turns.groupBy(F.col(conv_col)).agg(F.array_sort(F.collect_list(row)).alias("said"))
    people = F.array_remove(F.array_distinct(F.col("said.speaker")), system_speaker)
    each = talks.select(conv_col, "said", F.explode(people).alias("perspective"))

    def render(turn: Column) -> Column:
        head = (
            F.when(turn["speaker"].eqNullSafe(F.col("perspective")), F.lit("assistant\n"))
            .when(turn["speaker"] == system_speaker, F.lit("system\n"))
            .when(turn["speaker"].isNull(), F.lit("user\n"))
            .otherwise(F.concat(F.lit("user name="), _shown(turn["speaker"]), F.lit("\n")))
        )
        return F.struct(
            F.concat(F.lit(OPEN), head).alias("head"),
            F.concat(turn["text"], F.lit(CLOSE)).alias("body"),
            turn["speaker"].eqNullSafe(F.col("perspective")).alias("learned"),
        )

    parts = each.withColumn("parts", F.transform("said", render))
    # running end of every part, then the spans of the learned ones
    lengths = F.transform("parts", lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["body"]).alias("body"), p["learned"].alias("learned")))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("spans"))

    def advance(state: Column, part: Column) -> Column:
        begin = state["at"] + part["head"]
        end = begin + part["body"]
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        conv_col,
        "perspective",
        F.size("said").alias("n_turns"),
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "").alias("dialogue"),
        F.aggregate(lengths, start, advance, lambda state: state["spans"]).alias("spans"),
    )

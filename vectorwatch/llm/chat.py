"""Chat training examples from the viewpoint of every participant.

A dialogue is rendered once for each of its speakers: that speaker's turns become
the assistant's, everyone else's become those of named users, and only the
assistant's turns are marked for training.  The result has one row per dialogue,
viewpoint and turn, with the turn's place in the rendered dialogue, so a dialogue
of any length stays spread over tasks; joining the rows in order gives the text.

Chat markers inside a text or a name are broken up (``<|im_end|>`` becomes
``< |im_end|>``), so that no turn can pose as another speaker's.

Odd rows: an empty table gives an empty result; a null speaker is called ``unknown`` and a null text is empty; rows
without a turn number come first; exact repeats stay, one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vectorwatch.llm.ranking import running_total

TURNS_AT_ONCE = 1024


def without_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\|im_(start|end)\|>)", "< ")


def every_viewpoint(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                    speaker_col: str = "role", text_col: str = "text",
                    setting: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per conversation, ``viewpoint`` (a speaker) and turn.

    ``rendered`` is the turn in chat markup, ``start`` its first character in the
    whole dialogue, ``learn_from`` and ``learn_to`` the characters to train on
    (null unless the viewpoint speaks).  Speakers listed in ``setting`` describe
    the scene: they keep their role and have no viewpoint of their own.
    """
    said = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(speaker_col, F.lit("unknown")).alias("speaker"),
                        without_markers(F.coalesce(text_col, F.lit(""))).alias("text"))
    viewpoints = (said.select(F.col("conversation").alias("of"), F.col("speaker").alias("viewpoint"))
                  .filter(~F.col("viewpoint").isin(*setting)).distinct())
    seen = said.join(viewpoints, F.col("conversation").eqNullSafe(F.col("of"))).drop("of")
    own = F.col("speaker") == F.col("viewpoint")
    role = (F.when(own, "assistant").when(F.col("speaker").isin(*setting), F.col("speaker"))
            .otherwise(F.concat(F.lit("user name="), without_markers(F.col("speaker")))))
    head = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    shaped = seen.select("*", own.alias("learn"), F.length(head).alias("head"),
                         F.concat(head, F.col("text"), F.lit("<|im_end|>\n")).alias("rendered"))
    placed = running_total(shaped, ["conversation", "viewpoint"], F.floor(F.col("turn") / TURNS_AT_ONCE),
                           [F.col("turn"), F.col("speaker"), F.col("text")], F.length("rendered"), "start")
    first = F.col("start") + F.col("head")
    return placed.select(
        F.col("conversation").alias(conversation_col), "viewpoint", F.col("turn").alias(turn_col),
        F.col("speaker").alias(speaker_col), "rendered", "start", F.when(F.col("learn"), first).alias("learn_from"),
        F.when(F.col("learn"), first + F.length("text") + F.length(F.lit("<|im_end|>"))).alias("learn_to"))

"""Training texts of a dialogue from the view of each of its participants.

For every speaker the whole dialogue is rendered once with that speaker as the assistant and the
others as named users. Masks mark what the assistant says, which is what a model is trained on.

A dialogue is rendered in parts of a fixed range of turns, so a very long one is spread over many
rows instead of one; the parts in order, joined, are the dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoscope.sources.tables import read_table

TURNS_IN_PART = 64
CONTEXT_ROLES = ("system",)
OPEN, END = "<|im_start|>", "<|im_end|>"
CLOSE = f"{END}\n"
UNNAMED = "unknown"


def _said(text: Column) -> Column:
    """The text of a message with its delimiters made harmless."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<\\|im_"))


def _name(name: Column) -> Column:
    """A speaker's name on one line, with delimiters made harmless."""
    return F.regexp_replace(_said(name), r"\s+", " ")


def with_perspectives(
    df: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role", text_col: str = "text",
    turns_in_part: int = TURNS_IN_PART,
) -> DataFrame:
    """(conv_id, speaker, part, text, masks, n_messages) for each participant of each conversation.

    masks are the spans (start, end in code points of the part's text) of the speaker's own words, each with its end marker.
    Speakers of CONTEXT_ROLES are shown to everyone but take no view of their own; a conversation
    without other speakers gives no row. Equal turns are ordered by speaker, then text; messages
    without a turn come last, in a part of their own without number. Exact repeats of a
    message with a turn are copies and said once; without a turn each was said. A null speaker is called "unknown", a null text is empty, and messages without a
    conversation id form one conversation. Other columns are dropped.
    """
    col = lambda c: F.col(f"`{c}`")
    messages = df.select(
        col(conversation_col).alias("conv_id"), col(turn_col).cast("long").alias("turn"),
        F.coalesce(col(speaker_col).cast("string"), F.lit(UNNAMED)).alias("by"), F.coalesce(col(text_col).cast("string"), F.lit("")).alias("said"),
    ).groupBy("conv_id", "turn", "by", "said").agg(F.count("*").cast("int").alias("_times"))
    speakers = messages.where(~F.col("by").isin(*CONTEXT_ROLES)).select(F.col("conv_id").alias("_conv"), F.col("by").alias("speaker")).distinct()
    seen = messages.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("part", F.floor(F.col("turn") / turns_in_part))
    said = F.array_repeat(F.struct("turn", "by", "said"), F.when(F.col("turn").isNull(), F.col("_times")).otherwise(1))
    parts = seen.groupBy("conv_id", "speaker", "part").agg(F.sort_array(F.flatten(F.collect_list(said))).alias("_messages"))

    name = lambda m: F.when(m["by"] == F.col("speaker"), "assistant").when(m["by"].isin(*CONTEXT_ROLES), m["by"]).otherwise(F.concat(F.lit("user name="), _name(m["by"])))
    rendered = F.transform("_messages", lambda m: F.struct(
        F.concat(F.lit(OPEN), name(m), F.lit("\n")).alias("head"), _said(m["said"]).alias("body"), (m["by"] == F.col("speaker")).alias("own")
    ))
    masks = F.aggregate(
        "_rendered",
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() AS array<struct<start:int,end:int>>)").alias("spans")),
        lambda a, m: F.struct(
            (a["at"] + F.length(m["head"]) + F.length(m["body"]) + len(CLOSE)).alias("at"),
            F.when(m["own"], F.concat(a["spans"], F.array(F.struct(
                (a["at"] + F.length(m["head"])).alias("start"), (a["at"] + F.length(m["head"]) + F.length(m["body"]) + len(END)).alias("end")
            )))).otherwise(a["spans"]).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    text = F.array_join(F.transform("_rendered", lambda m: F.concat(m["head"], m["body"], F.lit(CLOSE))), "")
    out = parts.withColumn("_rendered", rendered)
    return out.select("conv_id", "speaker", "part", text.alias("text"), masks.alias("masks"), F.size("_messages").alias("n_messages"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return with_perspectives(read_table(spark, folder, "conversations"))

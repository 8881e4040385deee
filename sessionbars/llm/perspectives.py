"""Render conversations once from the view of each participant.

In each rendering that participant is the assistant, whose turns are to be
learnt; everybody else speaks as a user under their own name.  Instructions
(``system`` turns) stay what they are and belong to nobody.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.session import read_table

#: Opens and closes a turn in the rendered text.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
INSTRUCTIONS = "system"


def perspectives(turns: DataFrame) -> DataFrame:
    """One row for each conversation and participant: (conv_id, speaker, turns, text, spans).

    ``turns`` has conv_id, turn, role and text; ``role`` names the speaker.
    ``spans`` holds start and length, in characters of ``text``, of what the
    model should learn: the speaker's own words and the mark that closes them.
    Turns come in the order of their number, then role and text; repeated rows
    count once.  A turn without speaker or text is left out, and so is a row
    without conversation.  Texts can't open or close turns: a mark inside a text
    gets a space after its first character.  A conversation is one row, so it
    has to fit into memory, as it has to for training.
    """
    clean = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "< |$1|>")
    usable = turns.select("conv_id", "turn", clean(F.trim("role")).alias("role"), clean(F.col("text")).alias("text")).filter("conv_id is not null and role <> '' and text is not null").distinct()
    talks = usable.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("talk"))
    speakers = F.array_sort(F.array_distinct(F.filter(F.transform("talk", lambda t: t["role"]), lambda r: r != INSTRUCTIONS)))
    each = talks.withColumn("speaker", F.explode(speakers))

    def head(t: F.Column) -> F.Column:
        own = t["role"] == F.col("speaker")
        name = F.when(own, "assistant").when(t["role"] == INSTRUCTIONS, INSTRUCTIONS).otherwise(F.concat(F.lit("user name="), t["role"]))
        return F.concat(F.lit(OPEN), name, F.lit("\n"))

    parts = each.withColumn("parts", F.transform("talk", lambda t: F.struct((t["role"] == F.col("speaker")).alias("own"), head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"))))
    whole = parts.withColumn("text", F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), ""))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))

    def add(state: F.Column, p: F.Column) -> F.Column:
        body = state["at"] + F.length(p["head"])
        span = F.array(F.struct(body.alias("start"), F.length(p["body"]).alias("length")))
        return F.struct((body + F.length(p["body"]) + 1).alias("at"), F.when(p["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return whole.select("conv_id", "speaker", F.size("talk").alias("turns"), "text", F.aggregate("parts", start, add, lambda s: s["spans"]).alias("spans"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its participants."""
    return perspectives(read_table(spark, data_dir, "conversations"))

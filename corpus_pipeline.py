"""Turn raw documents into packed training sequences.

``run`` applies the stages in order; each works on what the one before it kept.
The first four return documents with their columns, the last one the pieces of
each document and their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.contamination import without_contaminated
from sessionbars.llm.near_copies import without_near_copies
from sessionbars.llm.packing import packed
from sessionbars.llm.quality import accepted_documents, fit_on_labels
from sessionbars.llm.repeats import without_repeats
from sessionbars.llm.text import saved
from sessionbars.session import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return accepted_documents(docs, fit_on_labels(docs, read_table(spark, sf_dir, "labels")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each class of near copies."""
    return without_near_copies(docs)


def repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    kept = without_repeats(docs)
    if "n_chars" in kept.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(kept.schema["n_chars"].dataType))
    return kept.filter("text is null or trim(text) <> ''")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into sequences."""
    return packed(docs)


STAGES = [("quality", quality), ("near_copies", near_copies), ("repeats", repeats), ("decontamination", decontamination), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each result written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Deal rows into shards at random, with exact shard sizes.

A uniform shuffle of N rows that sit in buckets sends a random number of rows
from each bucket to each shard: a matrix whose rows add up to the buckets' sizes
and whose columns add up to the shards'.  Drawing that matrix from its exact
(hypergeometric) law first makes the rest local: every bucket shuffles its own
rows and deals them out by its row of the matrix, and every shard shuffles what
it gets.  The matrix is all that the driver sees.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.session import read_table

SHARDS = 16
#: Rows in a bucket, and in each part of a shard that is shuffled on its own.
BUCKET_ROWS = 50_000


def hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls taken from an urn without putting back are good, also for urns beyond 10**9 balls."""
    if good + bad < 10**9:
        return int(random.hypergeometric(good, bad, draws)) if draws else 0
    low, high = max(0, draws - bad), min(good, draws)
    mode = (draws + 1) * (good + 1) // (good + bad + 2)
    p = good / (good + bad)
    reach = int(40 * math.sqrt(draws * p * (1 - p) + 1)) + 40  # further out lies less than a double can show
    k = np.arange(max(low, mode - reach), min(high, mode + reach) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weight = np.r_[0.0, np.cumsum(steps)]
    weight = np.cumsum(np.exp(weight - weight.max()))
    return int(k[np.searchsorted(weight, random.random() * weight[-1], "right")])


def communication_matrix(buckets: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that go from each bucket to each shard under a uniform shuffle; both lists have the same sum."""
    random = np.random.default_rng(seed)
    left, matrix = list(shards), np.zeros((len(buckets), len(shards)), np.int64)
    for i, rows in enumerate(buckets):
        others = sum(left)
        for j in range(len(shards)):
            others -= left[j]
            matrix[i, j] = taken = hypergeometric(random, left[j], others, rows)
            left[j] -= taken
            rows -= taken
    return matrix


def shuffled_into_shards(df: DataFrame, key: str, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot``: a uniform shuffle in which shard sizes differ by one row at most.

    Slots are gapless from 0 in each shard.  The same table, key and seed give
    the same result.  Rows with equal keys, null keys too, are dealt like any
    others; if they differ, which of them gets which place is left open.
    Columns that are called ``shard`` or ``slot`` already are replaced.
    """
    df = df.drop("shard", "slot")
    spark = df.sparkSession
    total = df.count()
    buckets = total // BUCKET_ROWS + 1
    hashed = lambda purpose: F.xxhash64(F.lit(seed), F.lit(purpose), F.col(key))
    placed = df.withColumn("_bucket", F.pmod(hashed("bucket"), F.lit(buckets)).cast("int"))
    sizes = {r["_bucket"]: r["n"] for r in placed.groupBy("_bucket").agg(F.count("*").alias("n")).collect()}  # one row for each bucket
    order = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in order], [total // shards + (j < total % shards) for j in range(shards)], seed)
    ends = np.cumsum(matrix, axis=1)
    plan = spark.createDataFrame([(b, row) for b, row in zip(order, ends.tolist())], "_bucket int, _ends array<long>")
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(hashed("within"), key))
    dealt = placed.withColumn("_rank", rank).join(plan, "_bucket")
    dealt = dealt.withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
    # The second shuffle: a shard's rows fall into parts at random, and are put in random order in each.
    parts = total // shards // BUCKET_ROWS + 1
    dealt = dealt.withColumn("_part", F.pmod(hashed("part"), F.lit(parts)).cast("int"))
    counts = dealt.groupBy("shard", "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy(hashed("slot"), key))
    return dealt.withColumn("_place", place).join(before, ["shard", "_part"]).select(*(F.col(f"`{c}`") for c in df.columns), "shard", (F.col("_before") + F.col("_place") - 1).alias("slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, for 16 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffled_into_shards(docs, "doc_id").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

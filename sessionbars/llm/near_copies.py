"""Classes of documents whose texts are nearly the same.

Texts are multisets of five-word shingles, and two are linked if their weighted
Jaccard similarity (overlap of the counts by their union) is at least 0.8.
BagMinHash signatures find candidates: each shingle starts Poisson processes
over its discretised count, and each register of the signature keeps the
earliest point that falls to it.  Two signatures agree in a register with the
texts' similarity as probability.  Runs of registers are hashed into bands;
texts that share a band are compared in full.

Texts in crowded bands are compared if they share a token that is rare for both:
with a text's shingles in order of frequency, two similar texts must meet among
the first few of each, so that this leaves out no link.  Those that meet at a
token are first compared with a central one only; texts that are then still in
different classes are compared pair by pair.  A text that isn't linked to the
source of a group has enough shingles of its own not to meet the whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.llm.graph import components
from sessionbars.llm.text import mixed, saved, shingle_bags, slices, text_bytes
from sessionbars.session import read_table

#: A pair with a similarity of 0.8 misses every band with a probability of 3 in 100,000.
BANDS, ROWS = 26, 5
SIMILARITY = 0.8
#: In bands with more texts than this, each is first compared with central ones.
SMALL_BAND = 8
#: Most rows of tokens that a task hands over at once.
TOKEN_ROWS = 1 << 18
#: Bounds are this much wider than exact, for errors of rounding.
ROUNDING = 1e-6
#: Sizes of texts count as one where the larger is at most this many times the smaller.
SIZE_STEP = 1.02


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, registers: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash signatures of the bags (text number, shingle, count), one row for each text; infinite if it has no shingle.

    The count axis is split at 1, 2, 4, 8 ...; each part has a process of its
    own, whose points lie at uniform places within the part.  Points above a
    shingle's count don't exist for it, so a larger count only adds points.
    A text is done when no process can bring a point before its latest register.
    """
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(count)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    base = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    rate = np.maximum(base, 1.0)
    share = np.minimum((count[row] - base) / rate, 1.0)
    seed = mixed(shingle[row] * np.uint64(64) + level.astype(np.uint64))
    of, time = text[row], np.zeros(len(row))
    found = np.full(texts * registers, np.inf)
    latest = np.full(texts, np.inf)
    turn = 0
    while len(of):
        turn += 1
        random = mixed(seed + np.uint64(turn * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((random >> np.uint64(24)).astype(np.float64) + 0.5) / 2.0**40) / rate
        going = time < latest[of]
        exists = going.copy()
        partial = np.flatnonzero(going & (share < 1))
        exists[partial] = (mixed(random[partial]) >> np.uint64(11)).astype(np.float64) / 2.0**53 < share[partial]
        register = ((random & np.uint64(0xFFFFFF)) * np.uint64(registers) >> np.uint64(24)).astype(np.int64)
        np.minimum.at(found, of[exists] * registers + register[exists], time[exists])
        of, time, rate, share, seed = of[going], time[going], rate[going], share[going], seed[going]
        if turn < 8 or turn % 8 == 0:
            active = np.unique(of)
            latest[active] = found.reshape(texts, registers)[active].max(axis=1)
    return found.reshape(texts, registers)


def band_keys(found: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A 64-bit key for each band of each signature."""
    bits = mixed(found.view(np.uint64)).reshape(len(found), -1, rows)
    keys = np.zeros(bits.shape[:2], np.uint64) + np.arange(bits.shape[1], dtype=np.uint64)
    for k in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, shingle, count = shingle_bags(*text_bytes(batch["text"]))
        found = signatures(text, shingle, count, len(batch))
        keys = band_keys(found)
        size = np.where(np.isin(np.arange(len(batch)), text), keys.shape[1], 0)
        bands = pa.ListArray.from_arrays(np.r_[0, np.cumsum(size)].astype(np.int32), keys[size > 0].ravel())
        shingles = pa.array(np.bincount(text, count, len(batch)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["content"], shingles, bands], ["doc_id", "content", "shingles", "bands"])


def _similar(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(slices(batches, "text_a"), "text_b"):
            bags = [shingle_bags(*text_bytes(batch[c])) for c in ("text_a", "text_b")]
            keys = [text.astype(np.uint64) << np.uint64(44) | shingle for text, shingle, _ in bags]
            _, i, j = np.intersect1d(*keys, assume_unique=True, return_indices=True)
            total = sum(np.bincount(text, count, len(batch)) for text, _, count in bags)
            both = np.bincount(bags[0][0][i], np.minimum(bags[0][2][i], bags[1][2][j]), len(batch))
            yield batch.select(["a", "b"]).filter(pa.array((both > 0) & (both >= threshold * (total - both))))

    return keep


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each occurrence of a shingle; the first, second ... occurrence in a text are different tokens."""
    for batch in slices(batches):
        text, shingle, count = shingle_bags(*text_bytes(batch["text"]))
        size = np.bincount(text, count, len(batch)).astype(np.int64)
        row = np.repeat(np.arange(len(count)), count)
        occurrence = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        token = mixed(shingle[row] + mixed(occurrence.astype(np.uint64)))
        for start in range(0, len(row), TOKEN_ROWS):
            part = row[start : start + TOKEN_ROWS]
            columns = [batch[c].take(pa.array(text[part])) for c in ("id", "content")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(size[text[part]]), pa.array(token[start : start + TOKEN_ROWS].view(np.int64))], ["id", "content", "size", "token"])


def _rare_tokens(docs: DataFrame, crowded: DataFrame, threshold: float) -> DataFrame:
    """(id, size, own, place, token): the tokens at which a text in crowded bands can first meet a similar one.

    ``place`` is the token's place among all of the text, rarest first; the
    first ``own`` occur in no other text and aren't returned.
    """
    content = F.xxhash64(F.unhex(F.md5("text"))).alias("content")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(crowded, "id").distinct()
    tokens = saved(texts.select("id", content, "text").mapInArrow(_tokens, "id long, content long, size long, token long"), "tokens")
    common = tokens.groupBy("token").agg(F.count("*").alias("texts")).filter("texts > 1")
    text = Window.partitionBy("id", "content")
    placed = tokens.join(common, "token").withColumn("own", F.col("size") - F.count("*").over(text))
    placed = placed.withColumn("place", F.col("own") + F.row_number().over(text.orderBy("texts", "token")) - 1)
    return placed.filter(F.col("place") <= (1 - threshold) * F.col("size") + ROUNDING).select("id", "size", "own", "place", "token")


def _meetings(rare: DataFrame, threshold: float) -> DataFrame:
    """The tokens of ``rare`` once for each step of sizes of the partners that a text can first meet there.

    Similar texts of sizes m and n share at least (m + n) * threshold / (1 +
    threshold) tokens, and at most those from the first shared one on, ``left``.
    So a token late in a text's order only counts for smaller partners.
    """
    step = lambda size: F.floor(F.log(F.greatest(size, F.lit(1.0))) / math.log(SIZE_STEP)).cast("int")
    size, left = F.col("size"), F.col("size") - F.col("place")
    smallest, largest = threshold * size - ROUNDING, left * (1 + threshold) / threshold - size + ROUNDING
    rows = rare.filter(largest >= smallest).withColumn("left", left).withColumn("step", step(size + ROUNDING))
    return rows.withColumn("partner", F.explode(F.sequence(step(smallest), step(largest))))


def _matched(a: DataFrame, b: DataFrame, threshold: float, *columns: str) -> DataFrame:
    """Rows of two tables of meetings at the same token that can be similar, with ``_a`` and ``_b`` after the names of columns."""
    columns = ("id", "size", "left", *columns)
    a = a.select("token", "step", "partner", *(F.col(c).alias(f"{c}_a") for c in columns))
    b = b.select("token", F.col("partner").alias("step"), F.col("step").alias("partner"), *(F.col(c).alias(f"{c}_b") for c in columns))
    enough = F.least("left_a", "left_b") * (1 + threshold) + ROUNDING >= threshold * (F.col("size_a") + F.col("size_b"))
    return a.join(b, ["token", "step", "partner"]).filter(enough)


def _pairs(matched: DataFrame) -> DataFrame:
    return matched.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).filter("a < b").distinct()


def _first_pairs(members: DataFrame, rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b): all of small bands, and texts of crowded ones with the central text of each meeting.

    That is the one whose place and size leave most room for shared tokens.
    """
    few = members.filter(F.col("n") <= SMALL_BAND).select("band", "id")
    pairs = few.select("band", F.col("id").alias("a")).join(few.select("band", F.col("id").alias("b")), "band").filter("a < b").select("a", "b")
    meetings = _meetings(rare, threshold)
    room = F.col("left") * (1 + threshold) - F.col("size") * threshold
    centres = meetings.groupBy("token", "step", "partner").agg(F.max(F.struct(room, "id", "size", "left")).alias("centre")).select("token", "step", "partner", "centre.*")
    return pairs.union(_pairs(_matched(meetings, centres, threshold))).distinct()


def _open_pairs(classes: DataFrame, rare: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of texts in different classes so far that can be similar.

    Texts of the largest class at a token only meet those of other classes.
    """
    known = rare.join(classes, "id", "left").withColumn("class", F.coalesce("component", "id"))
    main = known.groupBy("token", "class").agg(F.count("*").alias("n")).groupBy("token").agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count("*").alias("classes"))
    meetings = _meetings(known.join(main.filter("classes > 1"), "token"), threshold)
    return _pairs(_matched(meetings.filter("class <> main"), meetings, threshold, "class").filter("class_a <> class_b"))


def _links(docs: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose texts are similar enough."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(threshold), "a long, b long")


def near_copy_classes(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for each row; class_id is the smallest doc_id of all that are linked, directly or through others.

    Equal texts are one class, null and empty texts too.  A text without words
    has no near copies besides.  Words are runs of letters and digits, without
    regard to the case of ASCII letters; a text under five words is one shingle.
    Rows without an id take no part in classes: their class_id is null.
    """
    text = F.coalesce("text", F.lit(""))
    signed = saved(docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.unhex(F.md5(text)).alias("content")).mapInArrow(_signed, "doc_id long, content binary, shingles long, bands array<long>"), "signatures")
    firsts = signed.groupBy("content").agg(F.min("doc_id").alias("id"))
    originals = signed.withColumnRenamed("doc_id", "id").join(firsts, ["content", "id"]).select("id", F.explode("bands").alias("band")).distinct()
    crowding = originals.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    members = saved(originals.join(crowding, "band"), "shared-bands")
    crowded = members.filter(F.col("n") > SMALL_BAND).select("id").distinct()
    rare = saved(_rare_tokens(docs, crowded, threshold), "rare-tokens")
    links = saved(_links(docs, saved(_first_pairs(members, rare, threshold), "near-copy-candidates"), threshold), "near-copy-links")
    apart = saved(_open_pairs(components(links), rare, threshold), "open-candidates")
    linked = components(links.union(saved(_links(docs, apart, threshold), "last-links")))
    classes = firsts.join(linked, "id", "left").select("content", F.coalesce("component", "id").alias("class_id"))
    return signed.select("doc_id", "content").join(classes, "content").select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("class_id")).alias("class_id"))


def without_near_copies(docs: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The documents without all but the first of each class; rows without an id stay."""
    gone = near_copy_classes(docs, threshold).filter("doc_id <> class_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))

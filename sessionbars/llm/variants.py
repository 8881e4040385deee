"""Group spelling variants: rare words beside much more frequent ones that differ by one character.

A word of length L gives two disjoint chunks, its halves.  One edit leaves one of
them whole, and moves it by one place at most.  So the longer word of a pair (or
either, if they are equally long) holds that chunk among its own grams, within
one place of where it stands in the shorter.  Words that meet this way are
compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionbars.llm.text import saved

#: Runs of Latin letters, those with accents of Latin-1 too.
RUN = re.compile("[A-Za-z\u00c0-\u00ff]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: A task passes its counts on when it holds so many words.
HELD = 400_000


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: runs of Latin letters, with A to Z lowered."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                found.update(RUN.findall((text.as_py() or "").translate(LOWER)))
                if len(found) > HELD:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, near) that differ by one inserted, deleted or replaced character, in both orders.

    ``words`` holds distinct words of at least two characters.
    """
    size = F.length("word")

    def chunk(length: Column, which: int, at: Column | None = None) -> Column:
        """Half 0 or 1 of words so long; ``at`` shifts where it is read."""
        half = F.shiftright(length, 1)
        start, long = (F.lit(0), half) if which == 0 else (half, length - half)
        return F.struct(F.lit(which).alias("which"), length.alias("length"), F.substring("word", start + 1 + (0 if at is None else at), long).alias("gram"))

    chunks = words.select("word", F.explode(F.array(chunk(size, 0), chunk(size, 1))).alias("key"))
    # Of all its grams, those that such a chunk can have become: in words of its length at the same place, in words one longer also one place on.
    grams = words.select(F.col("word").alias("near"), F.explode(F.array(*(chunk(size - longer, which, F.lit(shift)) for longer, which, shift in ((0, 0, 0), (0, 1, 0), (1, 0, 0), (1, 1, 1))))).alias("key"))
    shorter_first = (F.length("word") < F.length("near")) | (F.col("word") < F.col("near"))
    pairs = chunks.join(grams, "key").filter(shorter_first & (F.levenshtein("word", "near", 1) == 1)).select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def last_forms(forms: DataFrame, ratio: int = 5) -> DataFrame:
    """(word, root) from (word, form, form_n): follow forms until a word that has none.

    Each form is at least ``ratio`` times as frequent as its word, which limits
    the steps; each round doubles those taken.
    """
    most = forms.agg(F.max("form_n")).first()[0] or 1
    steps, roots = 1, forms.select("word", F.col("form").alias("root"))
    while ratio**steps <= most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("_further", "root").alias("root")), "last-forms")
        steps *= 2
    return roots


def spelling_variants(docs: DataFrame, shortest: int = 6, rarest: int = 5, ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with ``shortest`` characters and ``rarest`` occurrences at least.

    ``form`` is the most frequent word that differs by one character (the first
    in code-point order of several), if it is ``ratio`` times as frequent as the
    word; else null.  ``root`` is where a chain of forms ends, the word itself
    without one.  ``n_near`` counts the words that differ by one character.
    Null and empty texts have no words; repeated rows count each time.
    """
    words = saved(word_counts(docs).filter((F.length("word") >= shortest) & (F.col("n") >= rarest)), "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("first"))
    enough = -F.col("first.n") >= ratio * F.col("n")
    found = words.join(best, "word", "left").select(
        "word",
        F.when(enough, F.col("first.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(enough, -F.col("first.n")).alias("form_n"),
    )
    found = saved(found, "word-forms")
    roots = last_forms(found.filter("form is not null").select("word", "form", "form_n"), ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

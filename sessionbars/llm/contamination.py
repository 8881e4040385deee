"""Find documents that hold benchmark items, also with small changes.

An item with a budget of k edits is split into k + 1 pieces; a passage within
the budget leaves at least one piece whole.  So one scan for all pieces finds
every place to look at, and Myers' bit-parallel edit distance settles it.
Short items are found only as they are, and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.text import slices
from sessionbars.session import read_table

#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 16
#: Shorter items can be everyday phrases: they must match exactly, and don't remove a document.
LEAST_CHARACTERS = 32
#: Items are looked for in blocks of so many characters, one scan of the documents each.
BLOCK_CHARACTERS = 16 << 20

_SPACE = re.compile(r"\s+")


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return _SPACE.sub(" ", (text or "").lower()).strip()


def _inside_word(text: str, at: int) -> bool:
    """Whether a word goes on across this place; from U+2E80 on, scripts mostly have no spaces between words."""
    return 0 < at < len(text) and all(c.isalnum() and c < "\u2e80" for c in text[at - 1 : at + 1])


def best_match(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance between ``item`` and any part of ``text``, and where the first such part ends.

    Column by column, the differences between neighbouring cells are kept as
    bits of two numbers.
    """
    n = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    every, top = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = every, 0, n
    best = (n, 0)
    for end, c in enumerate(text, 1):
        same = where.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        more, less = down | (every & ~(diagonal | up)), up & diagonal
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 & every, less << 1 & every
        up, down = less | (every & ~(diagonal | more)), more & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class PieceIndex:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], characters_per_edit: int = CHARACTERS_PER_EDIT):
        import ahocorasick

        self.items = items
        self.budget = [len(t) // characters_per_edit if len(t) >= LEAST_CHARACTERS else 0 for _, t in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, ((_, text), budget) in enumerate(zip(items, self.budget)):
            edges = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(edges, edges[1:]):
                places.setdefault(text[a:b], []).append((k, b))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, found)
        if places:
            self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int]]:
        """(item id, edits) for each item in the text, with the fewest edits found."""
        best: dict[int, int] = {}
        looked: set[tuple[int, int]] = set()
        if not self.items:
            return []
        for end, found in self.automaton.iter(text):
            for k, piece_end in found:
                start = end + 1 - piece_end
                if best.get(k) == 0 or (k, start) in looked:
                    continue
                looked.add((k, start))
                item, budget = self.items[k][1], self.budget[k]
                if len(item) < LEAST_CHARACTERS and (_inside_word(text, start) or _inside_word(text, start + len(item))):
                    continue
                if text.startswith(item, max(start, 0)):
                    best[k] = 0
                elif budget:
                    distance, _ = best_match(item, text[max(0, start - budget) : start + len(item) + budget])
                    if distance <= min(budget, best.get(k, budget)):
                        best[k] = distance
        return sorted((self.items[k][0], n) for k, n in best.items())


def contaminated(docs: DataFrame, benchmark: DataFrame, characters_per_edit: int = CHARACTERS_PER_EDIT, least_characters: int = 1) -> DataFrame:
    """(doc_id, item_id, edits) for each document and benchmark item that it holds.

    Case and the kind of white space don't count.  Items under
    ``LEAST_CHARACTERS`` must stand in the text word for word, those under
    ``least_characters`` are not looked for; null texts hold nothing.
    """
    spark = docs.sparkSession
    usable = benchmark.select(F.col("item_id").cast("long"), "text").filter(F.length("text") >= least_characters)
    blocks = (usable.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS + 1
    found = []
    for block in range(blocks):
        rows = usable.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()  # about BLOCK_CHARACTERS
        items = spark.sparkContext.broadcast([(r["item_id"], t) for r in sorted(rows, key=str) if len(t := plain(r["text"])) >= max(least_characters, 1)])

        def look(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = PieceIndex(items.value, characters_per_edit)
            for batch in slices(batches):
                hits = [(doc, item, edits) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()) for item, edits in index.matches(plain(text))]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*hits)) or [[]] * 3, (pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "edits"])

        found.append(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, "doc_id long, item_id long, edits int"))
    whole = found[0]
    for more in found[1:]:
        whole = whole.union(more)
    return whole


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark item of ``LEAST_CHARACTERS`` or more; rows without an id stay."""
    gone = contaminated(docs, benchmark, least_characters=LEAST_CHARACTERS).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

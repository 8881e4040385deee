"""Align the tokens of a byte-level vocabulary (A) and of a SentencePiece model (B) over the same texts.

Both cut a text's bytes into tokens.  The shorter of the two lists of token ends
is looked up in the longer by galloping: steps that double, then a binary search
within the last one.  Ends found in both cut the tokens into groups.  Within a
group, an A token overlaps the B tokens between the ranks of its start and its
end in B's list of ends.

How often two ids overlap anywhere in the corpus tells good partners from chance.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.packing import byte_encoding, read_vocabulary
from sessionbars.llm.sentencepieces import SPACE, Parts, read_model, surfaces
from sessionbars.llm.text import saved, slices
from sessionbars.session import read_table

#: The most pairs of ids whose counts are sent to every task; the counts of rarer ones are joined.
COMMON_PAIRS = 1 << 20
#: A task starts anew when it knows so many distinct parts of texts.
KNOWN_PARTS = 400_000
NUMBERS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_loaded: dict[int, tuple] = {}


def gallop(ends: np.ndarray, others: np.ndarray, low: np.ndarray) -> np.ndarray:
    """For each end, the rank of the first of ``others`` that is not before it, searched from rank ``low`` on.

    ``others`` ascends and its last is not before any end.
    """
    low, high = low.copy(), low.copy()
    open_, step = np.arange(len(ends)), 1
    while len(open_ := open_[others[high[open_]] < ends[open_]]):
        low[open_] = high[open_] + 1
        high[open_] = np.minimum(high[open_] + step, len(others) - 1)
        step *= 2
    open_ = np.arange(len(ends))
    while len(open_ := open_[low[open_] < high[open_]]):
        middle = (low[open_] + high[open_]) // 2
        before = others[middle] < ends[open_]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def _tokenizers(vocabulary: bytes, model: bytes) -> tuple:
    """Both tokenizers and what they need, loaded once for each Python worker."""
    key = zlib.crc32(vocabulary, zlib.crc32(model))
    if key not in _loaded:
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        encode, token_bytes = byte_encoding(vocabulary)
        a_bytes = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        names = [np.array([f"{i}{mark}" for i in range(max(len(a_bytes), pieces.get_piece_size()))], object) for mark in ",|;"]
        _loaded[key] = encode, a_bytes, pieces, surfaces(pieces), Parts([pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]), names
    return _loaded[key]


class Alignments(dict):
    """Aligns each distinct part of the texts once.  As a dictionary it gives a part its number."""

    def __init__(self, vocabulary: bytes, model: bytes, counts: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None) -> None:
        self.encode, self.a_bytes, self.pieces, self.b_bytes, self.parts, self.names = _tokenizers(vocabulary, model)
        self.counts = counts
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.groups: list[str] = []
        self.numbers = np.zeros((0, len(NUMBERS)), np.int64)
        self.faulty = np.zeros(0, bool)
        self.codes: list[np.ndarray] = []
        self.owners: list[np.ndarray] = []
        self.rare: dict[int, list[int]] = {}

    def __missing__(self, part: str) -> int:
        self[part] = number = len(self)
        self.new.append(part)
        return number

    def _b_ids(self, parts: list[str]) -> list[list[int]]:
        """The library puts a space in front; the parts have theirs already, or start with white space that it doesn't merge with."""
        spaced = [part[0] in (" ", SPACE) for part in parts]
        found = self.pieces.encode([part[1:] if s else part for part, s in zip(parts, spaced)], num_threads=1)
        lone = self.pieces.piece_to_id(SPACE)
        return [(ids or [lone]) if s else ids[1:] for ids, s in zip(found, spaced)]

    def learn(self) -> None:
        """Align the new parts, all at once: token ends are places in the bytes of all of them."""
        parts, self.new = self.new, []
        if not parts:
            return
        first = len(self.groups)
        ids = [self.encode(part) for part in parts], self._b_ids(parts)
        joined = [[b"".join(map(table.__getitem__, own)) for own in side] for side, table in zip(ids, (self.a_bytes, self.b_bytes))]
        faulty = np.array([not a == b == part.encode() for a, b, part in zip(*joined, parts)])
        if faulty.any():
            ids = tuple([[] if f else own for own, f in zip(side, faulty)] for side in ids)
        sizes = [np.array([len(own) for own in side]) for side in ids]
        flat = [np.fromiter((i for own in side for i in own), np.int64, n.sum()) for side, n in zip(ids, sizes)]
        ends = [np.cumsum(np.fromiter(map(len, map(table.__getitem__, side.tolist())), np.int64, len(side))) for side, table in zip(flat, (self.a_bytes, self.b_bytes))]
        part = [np.repeat(np.arange(len(parts)), n) for n in sizes]
        short = int(len(flat[1]) < len(flat[0]))  # 0: A has fewer tokens
        rank = gallop(ends[short], ends[1 - short], (np.cumsum(sizes[1 - short]) - sizes[1 - short])[part[short]])
        both = ends[1 - short][rank] == ends[short] if len(rank) else np.zeros(0, bool)
        shared = [np.zeros(len(side), bool) for side in flat]
        shared[short][both] = shared[1 - short][rank[both]] = True
        # A token overlaps those from the rank behind the last end up to its own rank.
        since = np.r_[0, (rank + both)[:-1]][: len(rank)]
        overlaps = rank - since + 1
        one = np.repeat(np.arange(len(rank)), overlaps)
        other = np.arange(len(one)) - np.repeat(np.cumsum(overlaps) - overlaps, overlaps) + since[one]
        a, b = (one, other) if short == 0 else (other, one)
        codes, owners = flat[0][a] << 32 | flat[1][b], part[short][one]
        numbers = np.zeros((len(parts), len(NUMBERS)), np.int64)
        numbers[:, 0], numbers[:, 1] = sizes
        numbers[:, 2] = np.bincount(part[short][both], minlength=len(parts))
        numbers[:, 3] = np.bincount(owners, minlength=len(parts))
        if self.counts is None:
            self.codes.append(codes)
            self.owners.append(owners + first)
        else:
            known, count, best = self.counts
            at = np.searchsorted(known, codes)
            hit = np.r_[known, -1][at] == codes
            np.add.at(numbers[:, 4], owners[hit], best[at[hit]])
            np.add.at(numbers[:, 5], owners[hit], count[at[hit]])
            for owner, code in zip((owners[~hit] + first).tolist(), codes[~hit].tolist()):
                self.rare.setdefault(owner, []).append(code)
            self._write_groups(flat, shared, sizes)
        self.numbers, self.faulty = np.concatenate([self.numbers, numbers]), np.r_[self.faulty, faulty]
        if self.counts is None:
            self.groups += [""] * len(parts)

    def _write_groups(self, flat: list[np.ndarray], shared: list[np.ndarray], sizes: list[np.ndarray]) -> None:
        """The groups of each part as text: within each, A's tokens come before B's."""
        comma, bar, semicolon = self.names
        group = [np.cumsum(s) - s for s in shared]
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        words = np.concatenate([np.where(shared[0], bar[flat[0]], comma[flat[0]]), np.where(shared[1], semicolon[flat[1]], comma[flat[1]])])[order].tolist()
        ends = np.cumsum(sizes[0] + sizes[1]).tolist()
        self.groups += ["".join(words[start:end])[:-1] for start, end in zip([0, *ends], ends)]

    def of_texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' parts in order, and the n + 1 offsets between texts.

        A text whose tokens don't give back its bytes has no parts.
        """
        found = [np.fromiter(map(self.__getitem__, block), np.int32, len(block)) if block else None for text in texts for block in [*(self.parts.blocks(" " + text) if text else ()), ()]]
        sizes, total = [0], 0
        for block in found:
            if block is None:
                sizes.append(total)
            else:
                total += len(block)
        self.learn()
        numbers, offsets = np.concatenate([np.zeros(0, np.int32), *(x for x in found if x is not None)]), np.array(sizes)
        if self.faulty[numbers].any():
            text = np.repeat(np.arange(len(texts)), np.diff(offsets))
            whole = np.bincount(text, self.faulty[numbers], len(texts)) == 0
            numbers, offsets = numbers[whole[text]], np.r_[0, np.cumsum(np.diff(offsets) * whole)]
        return numbers, offsets


def link_counts(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """(code, n): how often A and B tokens overlap in all texts; code is A's id * 2**32 + B's id."""
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))  # two vocabulary files

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Alignments(*shared.value)
        uses = np.zeros(0, np.int64)

        def counted() -> pa.RecordBatch:
            codes, place = np.unique(np.concatenate([np.zeros(0, np.int64), *known.codes]), return_inverse=True)
            n = np.zeros(len(codes), np.int64)
            np.add.at(n, place, uses[np.concatenate([np.zeros(0, np.int64), *known.owners])])
            return pa.RecordBatch.from_arrays([pa.array(codes[n > 0]), pa.array(n[n > 0])], ["code", "n"])

        for batch in slices(batches):
            if len(known) > KNOWN_PARTS:
                yield counted()
                known.forget()
                uses = uses[:0]
            parts, _ = known.of_texts(batch["text"].to_pylist())
            uses = np.bincount(parts, minlength=len(known)) + np.r_[uses, np.zeros(len(known) - len(uses), np.int64)]
        yield counted()

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _most_common(pairs: DataFrame, most: int) -> tuple[DataFrame, int]:
    """The pairs at or above a power of two in count, ``most`` at most, and that power."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = {r["power"]: r["pairs"] for r in pairs.groupBy(power.alias("power")).agg(F.count("*").alias("pairs")).collect()}  # at most 63 rows
    least = 63
    while least and sum(n for p, n in sizes.items() if p >= least - 1) <= most:
        least -= 1
    return pairs.filter(power >= least), least


def alignments(docs: DataFrame, vocabulary: bytes, model: bytes, groups: Column | None = None, common: int = COMMON_PAIRS) -> DataFrame:
    """How the two vocabularies' tokens of each text fall together; one row for each row of documents.

    Returned are doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    pairs), n_best (links whose pair no other A id exceeds in count with this B
    id), count_sum (of the links' counts over the corpus) and ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``, or an expression over that text.  Null and empty texts
    have no tokens, nor have texts that one vocabulary can't give back exactly.
    """
    spark = docs.sparkSession
    pairs = saved(link_counts(docs, vocabulary, model), "linked-ids")
    b = F.col("code").bitwiseAND(0xFFFFFFFF)
    highest = pairs.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    pairs = saved(pairs.withColumn("b", b).join(highest, "b").select("code", "n", (F.col("n") == F.col("highest")).alias("best")), "ranked-ids")
    frequent, _ = _most_common(pairs, common)
    table = frequent.toArrow().sort_by("code")  # COMMON_PAIRS rows at most
    counts = tuple(table[c].to_numpy() for c in ("code", "n", "best"))
    shared = spark.sparkContext.broadcast((vocabulary, model, counts))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Alignments(*shared.value)
        for batch in slices(batches):
            if len(known) > KNOWN_PARTS:
                known.forget()
            parts, offsets = known.of_texts(batch["text"].to_pylist())
            sums = np.concatenate([np.zeros((1, len(NUMBERS)), np.int64), np.cumsum(known.numbers[parts], axis=0)])
            sums = sums[offsets[1:]] - sums[offsets[:-1]]
            own = [parts[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
            texts = [";".join(map(known.groups.__getitem__, numbers)) for numbers in own]
            rare = [[code for p in numbers if p in known.rare for code in known.rare[p]] if known.rare else [] for numbers in own]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, sums.T), pa.array(texts, pa.string()), pa.array(rare, pa.list_(pa.int64()))], ["doc_id", *NUMBERS, "groups", "rare"])

    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in NUMBERS)}, groups string, rare array<long>"
    aligned = rows.mapInArrow(align, schema).withColumn("groups", F.col("groups") if groups is None else groups)
    aligned = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    rest = aligned.select("_row", F.explode("rare").alias("code")).groupBy("_row", "code").agg(F.count("*").alias("links"))
    rest = rest.join(pairs, "code").groupBy("_row").agg(F.sum(F.col("links") * F.col("best").cast("long")).alias("_best"), F.sum(F.col("links") * F.col("n")).alias("_sum"))
    added = {"n_best": F.col("n_best") + F.coalesce("_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("_sum", F.lit(0))}
    return aligned.join(rest, "_row", "left").withColumns(added).select("doc_id", *NUMBERS, "groups")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment figures of every document, with a hash of its groups; no hash without tokens."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignments(docs, read_vocabulary(), read_model(), digest).withColumnRenamed("groups", "groups_sha256")

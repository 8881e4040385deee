"""Pack tokenised documents into training sequences of a fixed length.

The lengths of all pieces form a histogram of at most ``capacity`` bins.
Patterns of two or three lengths that fill a sequence exactly get repeat counts
by non-negative least squares on that histogram; the counts are rounded, and
what is left is packed by best fit, longest first.  The plan is worked out from
the histogram alone, so its size depends on the capacity and not on the corpus.
Spark then gives each piece its rank among the pieces of its length, and the
plan turns length and rank into a sequence and an offset.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.llm.text import saved, slices
from sessionbars.session import read_table

#: Pieces of one length are ranked in groups of about so many rows.
RANKED_ROWS = 200_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_RULES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_encoders: dict[str, tuple] = {}


def _byte_characters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def byte_encoding(vocabulary: bytes, special_tokens: bool = False):
    """A function from text to token ids for the content of a byte-level BPE ``tokenizer.json``, and the bytes of each id.

    It gives the ids of the ``tokenizers`` library and is several times faster.
    Texts in which white space never follows white space need no look-ahead,
    which saves another third.  Very long white space is left to ``tokenizers``.
    Strings of special tokens in a text are plain text, or with
    ``special_tokens`` become those tokens.
    """
    key = zlib.crc32(vocabulary), special_tokens
    if key not in _encoders:
        import tiktoken
        from tokenizers import Tokenizer

        model = json.loads(vocabulary)
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        byte = _byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        read = special if special_tokens else {}
        whole, simple = (tiktoken.Encoding(name, pat_str=_RULES + tail, mergeable_ranks=ranks, special_tokens=read) for name, tail in (("whole", r"|\s+(?!\S)|\s+"), ("simple", r"|\s+")))
        double, long = re.compile(r"\s\s"), re.compile(r"\s{10000}")
        slow = Tokenizer.from_str(vocabulary.decode())
        slow.encode_special_tokens = not special_tokens

        def ids(text: str) -> list[int]:
            if not double.search(text):
                return simple.encode(text, allowed_special="all", disallowed_special=())
            if len(text) >= 10000 and long.search(text):
                return slow.encode(text, add_special_tokens=False).ids
            return whole.encode(text, allowed_special="all", disallowed_special=())

        _encoders[key] = ids, {i: token for token, i in ranks.items()}
    return _encoders[key]


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document, closed by ``end_id`` and cut into pieces of at most ``capacity``.

    Only a document longer than the capacity is cut; then its first piece may
    be the shorter one.  Null text counts as empty, so every document has a piece.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, _ = byte_encoding(shared.value, special_tokens=True)
        for batch in slices(batches):
            rows: list[tuple[int, int, int, int, int]] = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = np.array([*encode(text or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def patterns(capacity: int, per_length: int = 4) -> np.ndarray:
    """Rows of three lengths that add up to ``capacity``; 0 stands for none.

    Every length occurs in its pair, and in ``per_length`` triples whose other
    two lengths are spread evenly over what is left.
    """
    found = {(0, a, capacity - a) for a in range(1, capacity // 2 + 1)}
    for a in range(1, capacity - 1):
        left = capacity - a
        for k in range(1, per_length + 1):
            b = max(1, left * k // (2 * per_length))
            if left - b > 0:
                found.add(tuple(sorted((a, b, left - b))))
    return np.array(sorted(found))


def repeat_counts(histogram: np.ndarray, table: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """Non-negative least squares: how often to use each pattern so that together they come close to the histogram.

    Coordinate descent: each step sets one count to its best value given the others.
    """
    uses = [[(int(x), int((row == x).sum())) for x in sorted(set(row) - {0})] for row in table]
    weight = [sum(n * n for _, n in use) for use in uses]
    left = histogram.astype(float).tolist()
    counts = [0.0] * len(table)
    for _ in range(sweeps):
        moved = 0.0
        for j, use in enumerate(uses):
            step = max(-counts[j], sum(n * left[x] for x, n in use) / weight[j])
            if step:
                counts[j] += step
                moved = max(moved, abs(step))
                for x, n in use:
                    left[x] -= n * step
        if moved < 0.25:
            break
    return np.array(counts)


def packing_plan(histogram: np.ndarray, capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first rank, sequence of that rank, offset).

    Following ranks go to following sequences at the same offset.  ``histogram[n]``
    is the number of pieces of length n.
    """
    left = histogram.astype(np.int64).copy()
    runs: list[tuple[int, int, int, int]] = []
    sequence = 0

    def put(length: int, count: int, first: int, offset: int) -> None:
        runs.append((length, int(histogram[length] - left[length]), first, offset))
        left[length] -= count

    put(capacity, int(left[capacity]), 0, 0)
    sequence = int(histogram[capacity])
    table = patterns(capacity)
    table = table[((table == 0) | (left[table] > 0)).all(axis=1)]
    for row, wanted in zip(table.tolist(), np.rint(repeat_counts(left, table)).astype(int).tolist() if len(table) else []):
        parts = sorted((x for x in row if x), reverse=True)
        count = min([wanted, *(int(left[x]) // parts.count(x) for x in parts)])
        if count > 0:
            offset = 0
            for x in parts:
                put(x, count, sequence, offset)
                offset += x
            sequence += count
    # What is left: open sequences by free space, each entry a run (first sequence, count).
    room: dict[int, list[tuple[int, int]]] = {}
    free = np.zeros(capacity + 1, np.int64)
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            spaces = np.flatnonzero(free[length:])
            if len(spaces):
                space = length + int(spaces[0])
                first, count = room[space].pop()
                used = min(count, int(left[length]))
                if used < count:
                    room[space].append((first + used, count - used))
                free[space] -= used
            else:
                space, first = capacity, sequence
                each = capacity // length
                used = max(1, int(left[length]) // each)
                sequence += used
            put(length, used, first, capacity - space)
            rest = space - length
            if rest:
                room.setdefault(rest, []).append((first, used))
                free[rest] += used
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of (doc_id, piece, length, ...).

    Each sequence is filled without gaps from 0.  The rows must be the same at
    every reading, as those of a stored table are.  No rows in, no rows out.
    """
    spark = pieces.sparkSession
    total = pieces.count()
    groups = total // RANKED_ROWS + 1
    tagged = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    counts = tagged.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    by_length = counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()  # at most one row for each length up to the capacity
    histogram = np.zeros(capacity + 1, np.int64)
    for row in by_length:
        histogram[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(packing_plan(histogram, capacity))  # its size follows the capacity
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_group", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = tagged.withColumn("_rank", F.row_number().over(within)).join(before, ["length", "_group"]).withColumn("_rank", F.col("_rank") + F.col("_before") - 1)
    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            rank = batch["_rank"].to_numpy()
            run = runs[np.searchsorted(keys, batch["length"].to_numpy().astype(np.int64) << 44 | rank, "right") - 1]
            yield pa.RecordBatch.from_arrays([*(batch[n] for n in names), pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])], [*names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{schema}, sequence_id long, offset long")


def read_vocabulary(path: str | None = None) -> bytes:
    """A tokenizer's file; by default the byte-level BPE in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def packed(docs: DataFrame, vocabulary: bytes | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row for each piece."""
    return pack(saved(token_pieces(docs, vocabulary or read_vocabulary(), capacity), "token-pieces"), capacity)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as the plan finds."""
    return packed(read_table(spark, data_dir, "documents"))

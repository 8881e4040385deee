"""Vectorised helpers for tasks that work on the bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sessionbars.session import scratch_dir

#: Texts are handled in slices of about so many bytes, so that a task's memory doesn't follow its partition.
SLICE_BYTES = 2 << 20
#: Longer texts are read in pieces of so many bytes, and so many shingles are made at a time.
PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_EVEN = np.uint64(0xD6E8FEB86659FD93)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage and keeps the rows when executors are lost.  The
    folder is new, and is deleted when the Spark application ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column in a row, and the n + 1 offsets between them; null counts as empty."""
    if pa.types.is_string(column.type):
        column = column.cast(pa.binary())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * _EVEN
    x ^= x >> np.uint64(32)
    x *= _EVEN
    return x ^ (x >> np.uint64(32))


def _letters() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for span in (range(ord("0"), ord("9") + 1), range(ord("a"), ord("z") + 1), range(128, 256)):
        table[list(span)] = list(span)
    table[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    return table


#: Byte of a word after lowering ASCII letters; 0 for what separates words.
WORD_BYTE = _letters()
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(16, int(n).bit_length())
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        _powers[:] = [np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)]) for base in (_ODD, inverse)]
    return _powers


def _word_parts(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and sum of powers of each word of a piece of text; words also end at ``edges``."""
    letter = WORD_BYTE[data]
    inside = letter > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letter * power[: len(data)], out=sums[1:])
    return starts, ends, (sums[ends] - sums[starts]) * inverse[starts]


def word_hashes(data: np.ndarray, offsets: np.ndarray, piece: int = PIECE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word of the texts, each word's length, and the n + 1 offsets between the texts' words.

    A word is a run of ASCII letters and digits and of bytes above 127; case of
    ASCII letters doesn't count.  The bytes are read in pieces; what a border
    between pieces cuts is put together again.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    parts = []
    for at in range(0, len(data), piece):
        edges = offsets[np.searchsorted(offsets, at, "right") : np.searchsorted(offsets, min(at + piece, len(data)), "left")] - at
        starts, ends, sums = _word_parts(data[at : at + piece], edges)
        parts.append((starts + at, ends + at, sums))
    starts, ends, sums = (np.concatenate(p) for p in zip(*parts))
    del parts
    cut = np.searchsorted(starts, np.setdiff1d(np.arange(piece, len(data), piece), offsets))
    cut = cut[(cut > 0) & (cut < len(starts))]
    cut = cut[(starts[cut] == ends[cut - 1]) & (starts[cut] % piece == 0)]
    whole = np.ones(len(starts), bool)
    head = 0
    for k in cut.tolist():  # one for each border at most
        head = k - 1 if whole[k - 1] else head
        rest = int(sums[k]) * pow(int(_ODD), int(starts[k] - starts[head]), 1 << 64)
        sums[head] = (int(sums[head]) + rest) % (1 << 64)
        whole[k] = False
    if len(cut):
        tails = np.r_[np.flatnonzero(whole)[1:], len(starts)] - 1
        starts, ends, sums = starts[whole], ends[tails], sums[whole]
    return mixed(sums), ends - starts, np.searchsorted(starts, offsets)


def shingle_bags(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct word shingles of each text and how often each occurs: text number, 44-bit shingle, count, in this order.

    A text of fewer than ``width`` words has one shingle, of all its words; one without words has none.
    At most 2**20 texts at a time.
    """
    words, _, places = word_hashes(data, offsets)
    n = np.diff(places)
    ends = np.cumsum(np.where(n > 0, np.maximum(n - width + 1, 1), 0))
    key = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    padded = np.r_[words, np.zeros(width, np.uint64)]
    for start in range(0, len(key), PIECE_BYTES):
        number = np.arange(start, min(start + PIECE_BYTES, len(key)))
        text = np.searchsorted(ends, number, "right")
        at = number - np.r_[0, ends][text] + places[text]
        end = places[text + 1]
        shingle = np.zeros(len(at), np.uint64)
        for k in range(width):
            shingle = shingle * _ODD + np.where(at + k < end, padded[at + k], np.uint64(k))
        key[number] = (text.astype(np.uint64) << np.uint64(44)) | (mixed(shingle) >> np.uint64(20))
    key.sort()
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    return (key[new] >> np.uint64(44)).astype(np.int64), key[new] & np.uint64((1 << 44) - 1), np.diff(np.r_[new, len(key)])

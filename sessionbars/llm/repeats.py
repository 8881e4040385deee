"""Remove passages that an earlier document already holds, to the byte.

A byte goes if a string of ``SPAN`` bytes that covers it also starts in a
document with a smaller id.  Comparing all such strings needs them in sorted
order, which a suffix array gives.  Here that order is built column by column
for many short strings at once: each round puts one more symbol in front of
every string, and updates the sorted order, the column of the Burrows-Wheeler
transform and the common prefixes of neighbours (``earlier_windows``).

To spread the work, each string of ``SPAN`` bytes belongs to an anchor, the
``GRAM`` bytes in it with the lowest hash.  Equal strings have equal anchors at
the same place, so strings only meet within their anchor's bucket, laid out
with the anchor in the same column.  Documents are dealt into slices of a few
MB.  A slice asks each bucket which of its anchors occur elsewhere, then sends
the text around those, each distinct fragment once, and gets back one bit for
each string.  So a bucket gets at most one copy of a passage from each slice,
however many documents repeat it.  Fragments of an anchor that very many slices
hold are sent string by string, to the buckets of the strings.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionbars.llm.text import SLICE_BYTES, mixed, saved, text_bytes
from sessionbars.session import read_table

SPAN, GRAM = 50, 20
#: The furthest that an anchor starts behind its string; a fragment reaches as far before it, and SPAN after.
REACH = SPAN - GRAM
WIDTH = REACH + SPAN
#: Text in a bucket, before anchors that occur once are left out.
BUCKET_BYTES = 32 << 20
#: Anchors in more slices than this are compared string by string.
COMMON_SLICES = 2000
LOWEST = np.iinfo(np.int64).min

_NOTE = "_slice long, kind string, bucket long, doc_id long, data binary, more binary"


def anchored_runs(data: np.ndarray, offsets: np.ndarray, step: int = 1 << 15) -> tuple[np.ndarray, ...]:
    """Runs of string starts that share an anchor: the anchor's place, first and last start, and 64 bits of its hash.

    Works on ``step`` bytes at a time, which stay in the processor's cache.
    """
    found = []
    for a in range(0, max(0, len(data) - SPAN + 1), step):
        part = data[a : a + step + SPAN - 1].astype(np.uint64) + np.uint64(1)
        # Hashes of GRAM = 16 + 4 bytes, by doubling.
        gram, four = part, part
        for width, base in ((1, 0x100000001B3), (2, 0xC2B2AE3D27D4EB4F), (4, 0x9E3779B185EBCA87), (8, 0x165667B19E3779F9)):
            gram = gram[:-width] * np.uint64(base) + gram[width:]
            four = gram if width == 2 else four
        gram = mixed(gram[: len(part) - GRAM + 1] * np.uint64(0x27D4EB2F165667C5) + four[16 : 16 + len(part) - GRAM + 1])
        low = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(gram), dtype=np.uint64)
        width = 1
        while 2 * width <= REACH + 1:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        if rest := REACH + 1 - width:
            low = np.minimum(low[:-rest], low[rest:])
        at = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        ends = offsets[slice(*np.searchsorted(offsets, (a + 1, a + len(at) + SPAN)))] - a
        edge = np.zeros(len(at) + 1, np.int32)
        np.add.at(edge, np.clip(ends - SPAN + 1, 0, len(at)), 1)
        np.add.at(edge, np.minimum(ends, len(at)), -1)
        at[np.cumsum(edge[:-1]) > 0] = -1
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        whole = at[first] >= 0
        first, last = first[whole], last[whole]
        found.append((at[first] + a, first + a, last + a, mixed(gram[at[first]] + np.uint64(1))))
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (empty, empty, empty, empty.astype(np.uint64))


def earlier_windows(pieces: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row of ``WIDTH`` bytes a number whose bit c says that its SPAN bytes from column c are also in a row with a smaller ``first``.

    Only columns ``low`` to ``high`` of a row take part.  Rows are sorted from
    the right, one symbol each round; ``differ`` holds the first column at
    which a row differs from the row before it.
    """
    n = len(pieces)
    columns = np.ascontiguousarray(pieces.T)
    order, differ, found = np.arange(n), np.full(n + 1, WIDTH), np.zeros(n, np.uint32)
    for c in range(WIDTH - 1, -1, -1):
        symbols = columns[c][order]
        step = np.argsort(symbols, kind="stable")
        order, symbols = order[step], symbols[step]
        between = np.minimum.reduceat(differ, step + 1)
        differ[0] = c
        differ[1:n] = np.where(symbols[1:] == symbols[:-1], between[:-1], c)
        if c <= REACH:
            taking = (low[order] <= c) & (c <= high[order])
            own = np.where(taking, first[order], np.iinfo(np.int64).max)
            start = differ[:n] < c + SPAN
            start[0] = True
            least = np.minimum.reduceat(own, np.flatnonzero(start))[np.cumsum(start) - 1]
            found[order[taking & (least < own)]] |= np.uint32(1 << c)
    return found


def earlier_windows_by_anchor(pieces: np.ndarray, low: np.ndarray, high: np.ndarray, first: np.ndarray, rows: int = 1 << 13) -> np.ndarray:
    """The same for many rows: those with equal anchors go together, about ``rows`` at a time, which stay in the processor's cache."""
    anchor = np.ascontiguousarray(pieces[:, REACH:SPAN]).view(np.uint32).astype(np.uint64)
    key = mixed((anchor * (mixed(np.arange(1, anchor.shape[1] + 1, dtype=np.uint64)) | np.uint64(1))).sum(axis=1, dtype=np.uint64))
    order = np.argsort(key)
    new = np.flatnonzero(np.diff(key[order])) + 1
    cuts = np.unique(np.r_[0, new[np.searchsorted(new, np.arange(rows, len(key), rows)).clip(max=len(new) - 1)] if len(new) else [], len(key)]).astype(np.int64)
    found = np.zeros(len(key), np.uint32)
    for a, b in zip(cuts, cuts[1:]):
        own = order[a:b]
        found[own] = earlier_windows(pieces[own], low[own], high[own], first[own])
    return found


def _bucket_spans(buckets: np.ndarray) -> list[tuple[int, int, int]]:
    """Each bucket of a sorted column, with its first place and end."""
    found, start = np.unique(buckets, return_index=True)
    return list(zip(found.tolist(), start.tolist(), [*start[1:].tolist(), len(buckets)]))


class _Slice:
    """The documents of one slice by id, without copies of earlier documents, and what the buckets have said about them."""

    def __init__(self, docs: pa.Table, notes: pa.Table):
        docs = docs.sort_by("doc_id").combine_chunks()
        self.docs = docs
        self.ids = pc.fill_null(docs["doc_id"], LOWEST).to_numpy()
        self.said = {k: notes.filter(pc.equal(notes["kind"], k)) for k in ("copy", "shared", "earlier")}
        column = docs["text"].chunk(0) if docs["text"].num_chunks else pa.array([], pa.string())
        data, offsets = self.every = text_bytes(column)
        copies = self.said["copy"]
        known = set(zip(copies["doc_id"].to_pylist(), copies["data"].to_pylist()))
        self.copy = np.isin(self.ids, copies["doc_id"].to_numpy())
        for k in np.flatnonzero(self.copy).tolist():  # rows with one id can have different texts
            self.copy[k] = (int(self.ids[k]), hashlib.sha256(data[offsets[k] : offsets[k + 1]]).digest()) in known
        originals = column.filter(pa.array(~self.copy))
        self.data, self.offsets = text_bytes(originals)
        self.original_ids = self.ids[~self.copy]

    def doc_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, at, "right") - 1

    def marks(self, kind: str) -> np.ndarray:
        blobs = [x for x in self.said["shared"][kind].to_pylist() if x]
        return np.unique(np.frombuffer(b"".join(blobs), np.uint64))

    def fragments(self, buckets: int) -> dict[str, np.ndarray]:
        """Runs whose anchors occur elsewhere, and the distinct fragments among them in the order of their buckets."""
        at, low, high, mark = anchored_runs(self.data, self.offsets)
        common = np.isin(mark, self.marks("more"))
        kept = np.isin(mark, self.marks("data")) & ~common
        each = np.where(common, high - low + 1, 0)
        start = np.repeat(low - np.cumsum(each) + each, each) + np.arange(each.sum())  # the strings of common anchors
        base, low, high = np.r_[at[kept] - REACH, start], np.r_[low[kept], start], np.r_[high[kept], start]
        padded = np.r_[np.zeros(REACH, np.uint8), self.data, np.zeros(WIDTH, np.uint8)]
        pieces = np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[base + REACH] if len(base) else np.zeros((0, WIDTH), np.uint8)
        column = np.arange(WIDTH)
        pieces = np.where((column >= (low - base)[:, None]) & (column < (high - base + SPAN)[:, None]), pieces, 0).astype(np.uint8)
        factors = mixed(np.arange(1, WIDTH // 8 + 1, dtype=np.uint64)) | np.uint64(1)
        content = mixed((mixed(pieces.view(np.uint64)) * factors).sum(axis=1, dtype=np.uint64) + (low - base).astype(np.uint64) * np.uint64(64) + (high - base).astype(np.uint64))
        key = np.r_[mark[kept], content[kept.sum() :]]
        bucket = (key >> np.uint64(33)).astype(np.int64) % buckets
        _, one, item = np.unique(content, return_index=True, return_inverse=True)
        by = np.lexsort((content[one], bucket[one]))
        place = np.empty(len(by), np.int64)
        place[by] = np.arange(len(by))
        one = one[by]
        # np.unique finds the first run of each fragment; runs of one kind are in the order of the documents' ids.
        return {"base": base, "low": low, "high": high, "item": place[item], "pieces": pieces[one], "columns": np.stack([low - base, high - base], axis=1)[one].astype(np.uint8), "first": self.original_ids[self.doc_of(low[one])], "bucket": bucket[one]}

    def removed(self, buckets: int) -> np.ndarray:
        """Whether each byte of the originals goes."""
        f = self.fragments(buckets)
        earlier = np.zeros(len(f["first"]), np.uint32)
        said = dict(zip(self.said["earlier"]["bucket"].to_pylist(), self.said["earlier"]["data"].to_pylist(), strict=True))
        for bucket, start, end in _bucket_spans(f["bucket"]):
            earlier[start:end] = np.frombuffer(said[bucket], np.uint32)
        bits = (earlier[f["item"]][:, None] >> np.arange(REACH + 1, dtype=np.uint32)) & np.uint32(1)
        later = self.original_ids[self.doc_of(f["low"])] > f["first"][f["item"]]
        column = np.arange(REACH + 1)
        bits = (bits > 0) | (later[:, None] & (column >= (f["low"] - f["base"])[:, None]) & (column <= (f["high"] - f["base"])[:, None]))
        starts = np.zeros(len(self.data) + SPAN, np.int64)
        row, c = np.nonzero(bits)
        starts[f["base"][row] + c] = 1
        seen = np.cumsum(starts)
        return (seen - np.r_[np.zeros(SPAN, np.int64), seen[:-SPAN]])[: len(self.data)] > 0


def _notes(slice_id: int, kind: str, rows: list[tuple]) -> pa.Table:
    """Rows of (bucket, data, more)."""
    columns = list(zip(*rows)) or [[], [], []]
    n = len(rows)
    return pa.table({"_slice": pa.array([slice_id] * n, pa.int64()), "kind": pa.array([kind] * n, pa.string()), "bucket": pa.array(columns[0], pa.int64()), "doc_id": pa.nulls(n, pa.int64()), "data": pa.array(columns[1], pa.binary()), "more": pa.array(columns[2], pa.binary())})


def _answer(docs: DataFrame, finish, schema: T.StructType | str, common_slices: int) -> DataFrame:
    """Find the repeated bytes and let ``finish(documents, copy, data, offsets, removed)`` make each slice's result."""
    text = F.coalesce("text", F.lit(""))
    heads = saved(docs.select("doc_id", F.octet_length(text).cast("long").alias("size"), F.unhex(F.sha2(text, 256)).alias("content")), "text-hashes")
    total = heads.agg(F.sum("size")).first()[0] or 0
    n_slices, buckets = total // SLICE_BYTES + 1, total // BUCKET_BYTES + 1
    slice_of = F.pmod(F.xxhash64("doc_id"), F.lit(n_slices)).alias("_slice")
    dealt = docs.select(slice_of, "*")
    firsts = heads.groupBy("content").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = heads.join(firsts, "content").filter("doc_id > first").select(slice_of, F.lit("copy").alias("kind"), F.lit(None).cast("long").alias("bucket"), "doc_id", F.col("content").alias("data"), F.lit(None).cast("binary").alias("more"))

    def ask(key, left: pa.Table, right: pa.Table) -> pa.Table:
        part = _Slice(left, right)
        at, _, _, mark = anchored_runs(part.data, part.offsets)
        pair = np.stack([mark, part.doc_of(at).astype(np.uint64)], axis=1)
        order = np.lexsort((pair[:, 1], mark))
        mark, doc = mark[order], pair[order, 1]
        new = np.r_[True, mark[1:] != mark[:-1]] if len(mark) else np.zeros(0, bool)
        start = np.flatnonzero(new)
        several = doc[np.r_[start[1:], len(mark)] - 1] != doc[start]
        mark = mark[start]
        bucket = (mark >> np.uint64(33)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        mark, several = mark[order], several[order]
        return _notes(key[0].as_py(), "anchors", [(b, mark[x:y].tobytes(), several[x:y].tobytes()) for b, x, y in _bucket_spans(bucket[order])])

    def shared(rows: pa.Table) -> pa.Table:
        marks = [np.frombuffer(x, np.uint64) for x in rows["data"].to_pylist()]
        several = np.frombuffer(b"".join(rows["more"].to_pylist()), bool)
        _, which, count = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
        elsewhere, common = count > 1, count > common_slices
        elsewhere[which[several]] = True
        parts = [(m, elsewhere[k], common[k]) for m, k in zip(marks, np.split(which, np.cumsum([len(m) for m in marks])[:-1]))]
        tables = [_notes(s, "shared", [(b, m[known].tobytes(), m[often].tobytes())]) for s, b, (m, known, often) in zip(rows["_slice"].to_pylist(), rows["bucket"].to_pylist(), parts) if known.any()]
        return pa.concat_tables([_notes(0, "shared", []), *tables])

    def send(key, left: pa.Table, right: pa.Table) -> pa.Table:
        f = _Slice(left, right).fragments(buckets)
        rows = [(b, f["pieces"][x:y].tobytes(), f["first"][x:y].tobytes() + f["columns"][x:y].tobytes()) for b, x, y in _bucket_spans(f["bucket"])]
        return _notes(key[0].as_py(), "fragments", rows)

    def compare(rows: pa.Table) -> pa.Table:
        pieces = [np.frombuffer(x, np.uint8).reshape(-1, WIDTH) for x in rows["data"].to_pylist()]
        sizes = [len(x) for x in pieces]
        more = rows["more"].to_pylist()
        first = np.concatenate([np.frombuffer(x, np.int64, n) for x, n in zip(more, sizes)])
        columns = np.concatenate([np.frombuffer(x, np.uint8, 2 * n, 8 * n).reshape(-1, 2) for x, n in zip(more, sizes)])
        found = np.split(earlier_windows_by_anchor(np.concatenate(pieces), columns[:, 0], columns[:, 1], first), np.cumsum(sizes)[:-1])
        return pa.concat_tables([_notes(s, "earlier", [(b, x.tobytes(), None)]) for s, b, x in zip(rows["_slice"].to_pylist(), rows["bucket"].to_pylist(), found)])

    def close(key, left: pa.Table, right: pa.Table) -> pa.Table:
        part = _Slice(left, right)
        data, offsets = part.every
        gone = np.repeat(part.copy & (np.diff(offsets) >= SPAN), np.diff(offsets))
        gone[~np.repeat(part.copy, np.diff(offsets))] = part.removed(buckets)
        return finish(part.docs.drop_columns("_slice"), data, offsets, gone)

    def slices_with(function, notes: list[DataFrame], result) -> DataFrame:
        return dealt.groupBy("_slice").cogroup(reduce(DataFrame.unionByName, notes).groupBy("_slice")).applyInArrow(function, result)

    anchors = slices_with(ask, [copies], _NOTE).groupBy("bucket").applyInArrow(shared, _NOTE)
    earlier = slices_with(send, [copies, anchors], _NOTE).groupBy("bucket").applyInArrow(compare, _NOTE)
    return slices_with(close, [copies, anchors, earlier], schema)


def _edges(offsets: np.ndarray, gone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes removed and maximal removed runs of each text."""
    count = np.r_[0, np.cumsum(gone)]
    start = gone.copy()
    start[1:] &= ~gone[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    start[inner] = gone[inner]
    runs = np.r_[0, np.cumsum(start)]
    return np.diff(count[offsets]), np.diff(runs[offsets])


def repeated_bytes(docs: DataFrame, common_slices: int = COMMON_SLICES) -> DataFrame:
    """What would go from each document: n_bytes, n_removed, n_spans, and the SHA-256 of the bytes that stay.

    Null text counts as empty; rows with equal ids don't remove each other's text.
    """

    def digest(part: pa.Table, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
        removed, spans = _edges(offsets, gone)
        kept = [hashlib.sha256(data[a:b][~gone[a:b]] if n else data[a:b]).hexdigest() for a, b, n in zip(offsets[:-1].tolist(), offsets[1:].tolist(), removed.tolist())]
        return pa.table({"doc_id": part["doc_id"], "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": spans, "kept_sha256": pa.array(kept, pa.string())})

    return _answer(docs.select(F.col("doc_id").cast("long"), "text"), digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string", common_slices)


def without_repeats(docs: DataFrame, common_slices: int = COMMON_SLICES) -> DataFrame:
    """The documents, all columns, with repeated bytes cut out of ``text``.

    A character of which a part was cut goes as a whole.  Null text stays null.
    """

    def cut(part: pa.Table, data: np.ndarray, offsets: np.ndarray, gone: np.ndarray) -> pa.Table:
        removed, _ = _edges(offsets, gone)
        texts = [None if was is None else was if not n else data[a:b][~gone[a:b]].tobytes().decode("utf-8", "ignore") for was, a, b, n in zip(part["text"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), removed.tolist())]
        return part.set_column(part.column_names.index("text"), "text", pa.array(texts, pa.string()))

    return _answer(docs, cut, docs.schema, common_slices)


def repeated_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, over all documents."""
    return repeated_bytes(read_table(spark, data_dir, "documents"))

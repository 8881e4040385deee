"""Text quality by an additive model that people can read.

The score of a text is the sum of one looked-up number for each feature and for
each of a few pairs of features, through a logistic curve.  Training goes round
the features again and again; each turn fits a very small tree on one feature's
bins to what is left to explain, and adds a part of it to that feature's table.
Pairs come after that, on what the single features leave.  Scoring a batch is
one table look-up and addition for each table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.text import shingle_bags, slices, text_bytes, word_hashes
from sessionbars.session import read_table

#: The most labelled texts that a model is fitted on.
TRAINING_ROWS = 30_000
#: Texts that score less are rejected.
ACCEPTED = 0.7

FEATURES = ("log_bytes", "words", "letters", "digits", "capitals", "spaces", "lines", "stops", "marks", "word_length", "long_words", "same_as_previous", "distinct_words", "distinct_shingles")


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text; an empty text has zeros."""
    n = len(offsets) - 1
    size = np.maximum(np.diff(offsets), 1)

    some_text = np.flatnonzero(np.diff(offsets))

    def share(of: np.ndarray) -> np.ndarray:
        total = np.zeros(n)
        if len(some_text):
            total[some_text] = np.add.reduceat(of, offsets[some_text], dtype=np.int64)
        return total / size

    def among(characters: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(characters)] = True
        return share(table[data])

    letters = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
    capitals = (data >= 65) & (data <= 90)
    capitals[1:] |= (data[:-1] == 0xC3) & (data[1:] < 0x9F)  # accented Latin capitals
    digits, spaces, stops = b"0123456789", b" \t\r\n", b".,;:?'\"()-"
    marks = bytes(b for b in range(33, 127) if b not in letters + digits + stops)
    words, length, places = word_hashes(data, offsets)
    count = np.diff(places)
    some = np.maximum(count, 1)
    of = np.repeat(np.arange(n), count)
    same = np.zeros(len(words), bool)
    same[1:] = (words[1:] == words[:-1]) & (of[1:] == of[:-1])
    kinds = np.sort(of.astype(np.uint64) << np.uint64(44) | words >> np.uint64(20))
    distinct = np.bincount((kinds[np.r_[True, kinds[1:] != kinds[:-1]]] >> np.uint64(44)).astype(np.int64), minlength=n) if len(kinds) else np.zeros(n)
    text, _, times = shingle_bags(data, offsets)
    shingles = np.bincount(text, minlength=n) / np.maximum(np.bincount(text, times, n), 1)
    by_word = lambda x: np.bincount(of, x, n) / some
    return np.stack([np.log1p(np.diff(offsets)), np.log1p(count), among(letters), among(digits), share(capitals), among(spaces), among(b"\n"), among(stops), among(marks), by_word(length), by_word(length > 15), by_word(same), distinct / some**0.9, shingles], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and a table for each feature, and tables for pairs of features."""

    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)], axis=1) if len(features) else np.zeros(features.shape, np.int64)

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(len(bins), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        for a, b, table in self.pairs:
            total += table[bins[:, a], bins[:, b]]
        return total

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(features))))


def _best_split(g: np.ndarray, h: np.ndarray, least: float) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins, with gradient and curvature sums for each bin."""
    left, weight = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right, other = g.sum() - left, h.sum() - weight
    gain = np.where((weight > least) & (other > least), left**2 / (weight + 1) + right**2 / (other + 1), -np.inf)
    return (float(gain.max()) - g.sum() ** 2 / (h.sum() + 1), int(gain.argmax()) + 1) if len(gain) else (-np.inf, 0)


def _small_tree(g: np.ndarray, h: np.ndarray, leaves: int = 4, least: float = 4.0) -> np.ndarray:
    """The values of a tree with a few leaves over one feature's bins."""
    cuts = [0, len(g)]
    while len(cuts) <= leaves:
        gain, cut = max((lambda s: (s[0], a + s[1]))(_best_split(g[a:b], h[a:b], least)) for a, b in zip(cuts, cuts[1:]))
        if gain <= 1e-9:
            break
        cuts = sorted([*cuts, cut])
    return np.concatenate([np.full(b - a, g[a:b].sum() / (h[a:b].sum() + 1)) for a, b in zip(cuts, cuts[1:])])


def _small_tree_of_two(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of a tree that cuts one feature, then the other on either side."""
    best = (-np.inf, np.zeros(g.shape))
    for turned in (False, True):
        a, b = (g.T, h.T) if turned else (g, h)
        _, cut = _best_split(a.sum(axis=1), b.sum(axis=1), 4.0)
        values, gain = np.zeros(a.shape), 0.0
        for side in (slice(0, cut), slice(cut, None)):
            x, w = a[side].sum(axis=0), b[side].sum(axis=0)
            row = _small_tree(x, w, leaves=2)
            values[side] = row
            gain += float((row * x).sum())
        if gain > best[0]:
            best = (gain, values.T if turned else values)
    return best


def fit(features: np.ndarray, labels: np.ndarray, bins: int = 48, turns: int = 150, rate: float = 0.15, pairs: int = 4) -> AdditiveModel:
    """Fit the tables to labels 0 and 1.  Without rows of both kinds the model gives everyone the labels' mean, 0.5 if there are none."""
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    mean = float(np.clip(labels.mean(), 0.001, 0.999)) if len(labels) else 0.5
    model = AdditiveModel(edges, float(np.log(mean / (1 - mean))), [np.zeros(len(e) + 1) for e in edges], [])
    if len(np.unique(labels)) < 2:
        return model
    at = model.bins(features)
    margin = model.margin(at)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return labels - p, p * (1 - p)

    for _ in range(turns):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _small_tree(np.bincount(at[:, k], g, len(table)), np.bincount(at[:, k], h, len(table)))
            table += step
            margin += step[at[:, k]]

    def grid(a: int, b: int, x: np.ndarray) -> np.ndarray:
        shape = len(model.tables[a]), len(model.tables[b])
        return np.bincount(at[:, a] * shape[1] + at[:, b], x, shape[0] * shape[1]).reshape(shape)

    g, h = slopes()
    gains = sorted(((_small_tree_of_two(grid(a, b, g), grid(a, b, h))[0], a, b) for a in range(len(edges)) for b in range(a)), reverse=True)
    model.pairs = [(a, b, np.zeros((len(model.tables[a]), len(model.tables[b])))) for _, a, b in gains[:pairs]]
    for _ in range(turns // 3):
        for a, b, table in model.pairs:
            g, h = slopes()
            step = rate * _small_tree_of_two(grid(a, b, g), grid(a, b, h))[1]
            table += step
            margin += step[at[:, a], at[:, b]]
    return model


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Rows whose labels no model may see: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit a model on at most about ``most`` labelled documents that aren't held out, picked by a hash of their ids.

    Rows without a label or an id are left out.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out()).select(F.col("doc_id").alias("_labelled"), F.col("quality").cast("int").alias("quality"))
    rows = max(usable.count(), 1)
    usable = usable.filter(F.pmod(F.xxhash64("_labelled"), F.lit(1 << 20)) < min(1.0, most / rows) * (1 << 20))
    texts = docs.select("doc_id", "text").join(F.broadcast(usable), F.col("doc_id") == F.col("_labelled")).select("text", "quality")  # bounded by ``most``

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = text_features(*text_bytes(batch["text"]))
            yield pa.RecordBatch.from_arrays([batch["quality"], pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "features"])

    known = texts.mapInArrow(measure, "quality int, features array<double>").toPandas()
    features = np.stack(known["features"].to_list()) if len(known) else np.zeros((0, len(FEATURES)))
    order = np.lexsort((*features.T, known["quality"]))  # the same model however the rows arrive
    return fit(features[order], known["quality"].to_numpy(np.int64)[order])


def quality_scores(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score) for every row: from 0 to 1, higher for better texts.  Null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred KB at most

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(shared.value.score(text_features(*text_bytes(batch["text"]))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def accepted_documents(docs: DataFrame, model: AdditiveModel, least: float = ACCEPTED) -> DataFrame:
    """The documents, all columns, that score at least ``least``.  Each row is judged by its own text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred KB at most

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(shared.value.score(text_features(*text_bytes(batch["text"]))) >= least))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_scores(docs, fit_on_labels(docs, read_table(spark, data_dir, "labels")))
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))

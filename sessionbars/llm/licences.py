"""Find passages that state a licence, and which family it is.

Every passage that holds enough of a usual notice's word pairs is looked at,
however its lines are wrapped.  A logistic regression over hashed word n-grams
tells its family.  It is trained here, on notices in their usual wordings with
words dropped and put around them, against lines of the corpus itself and other
mentions of licences, the ``none`` class.  Licences outside the families are a
class too, ``unknown``; it learns from the words around a licence's name, with
real and made-up names.  Probabilities are calibrated on held-out lines, notices
and names, with all classes equally frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.text import mixed, slices, text_bytes, word_hashes
from sessionbars.session import read_table

#: Usual notices of each family.
NOTICES = {
    "apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.", "Distributed under the terms of the Apache 2.0 licence."),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.", "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License."),
    "cc-by": ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.", "Available under the Creative Commons Attribution licence."),
    "cc-by-nc": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": ("Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    "gpl": ("This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.", "Released under the GPL version 2 or later."),
    "mit": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "Licensed under the MIT license."),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.", "Licensed under the Mozilla Public License 2.0."),
}
#: Short names of the families' licences.
SHORT_NAMES = {
    "apache-2.0": ("Apache-2.0", "Apache 2.0", "Apache"), "bsd": ("BSD-3-Clause", "BSD-2-Clause", "BSD"), "cc-by": ("CC-BY-4.0", "CC BY 4.0", "CC BY 3.0"),
    "cc-by-nc": ("CC-BY-NC-4.0", "CC BY-NC 4.0", "CC BY-NC 3.0"), "cc-by-sa": ("CC-BY-SA-4.0", "CC BY-SA 4.0", "CC BY-SA 3.0"),
    "gpl": ("GPL-3.0", "GPL-2.0-or-later", "GPL-3.0-only", "GPLv2", "GPLv3", "GPL"), "mit": ("MIT",), "mpl-2.0": ("MPL-2.0", "MPL 2.0", "MPL"),
}
#: Short names of other licences.
OTHER_SHORT_NAMES = ("ISC", "LGPL-2.1", "LGPL-3.0-or-later", "LGPL", "AGPL-3.0", "AGPL", "EPL-2.0", "EUPL-1.2", "CC0-1.0", "CC0", "CC BY-ND 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0", "Zlib", "BSL-1.0", "Unlicense", "OFL-1.1", "PostgreSQL")
#: Notices that are little more than a short name.
SHORT_NOTICES = ("SPDX-License-Identifier: {}", "License: {}", "{} License", "Licensed under {}.", "This program is licensed under {}.", "Text is available under {}", "Released under the {}.")
#: Sentences that put a licence's name in the place of the braces.
SENTENCES = ("Released under the {} License.", "Licensed under the {} License.", "Distributed under the {} License.", "Distributed under the terms of the {} License.", "Available under the {} License.", "This work is licensed under a {} License.", "Use of this source code is governed by a {} License.", "This file is subject to the terms of the {} License.", "This program is free software: you can redistribute it and/or modify it under the terms of the {} License.")
#: Names of licences outside the families; every third is held out to calibrate.
OTHER_NAMES = ("ISC", "GNU Lesser General Public", "zlib", "GNU Affero General Public", "Creative Commons Attribution-NoDerivatives 4.0 International", "Boost Software", "Eclipse Public", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "Artistic", "Common Development and Distribution", "GNU Library General Public", "SIL Open Font", "European Union Public", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International", "PostgreSQL", "Open Database", "GNU Free Documentation", "Academic Free")
#: Usual notices of such licences that have other sentences.
OTHER_NOTICES = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely.", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license.", "This is free and unencumbered software released into the public domain.", "Licensed under LGPL.", "Under the LGPL.", "Licensed under AGPL.", "Under the AGPL.", "Licensed under ISC.", "Licensed under EUPL.", "Under the EUPL.", "Licensed under EPL.", "Under the EPL.", "Licensed under CC0.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC-ND 4.0.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.", "This work is licensed under the GNU Lesser General Public License, version 3.")
#: Mentions of licences, and similar sentences, that state none; ordinary words go in the place of the braces.
MENTIONS = ("Licensed under {}.", "Licensed under the {}.", "Released under the {}.", "Distributed under the terms of the {}.", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS.", "See the License for the specific language governing permissions and limitations under the License.", "You should have received a copy of the License along with this program.", "Doctors must be licensed under the law of the state.", "The house was licensed under an act of 1904 to sell beer.", "A driving licence is required.", "The licence fee was raised again.", "The album was released under the name of the band.", "They studied under MIT professors.", "The engineers at MIT license their work.", "An Apache helicopter flew under the bridge.", "The server runs under BSD.")
FAMILIES = ("none", *NOTICES, "unknown")
BINS = 1 << 16
#: Paragraphs of the corpus that the classifier is trained against.
ORDINARY_PARAGRAPHS = 4000
LEAST_PROBABILITY, LEAST_OVERLAP = 0.5, 0.6
#: Words before and after a passage that are read with it, as far as its lines go.
CONTEXT = 4
#: The most words in a licence's name.
NAME_WORDS = 10


def paragraphs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each line of the texts, the text it is in, and the n + 1 offsets for all lines."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], breaks[breaks < len(data)]]).astype(np.int64)
    return starts, np.searchsorted(offsets, starts, "right") - 1, np.r_[starts, len(data)]


def grams(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all one-, two- and three-word sequences, and the paragraph of each."""
    of = np.repeat(np.arange(len(places) - 1), np.diff(places))
    found, rows, gram = [], [], np.zeros(len(words), np.uint64)
    for n in range(3):
        gram = mixed(gram[: len(words) - n] * np.uint64(0x9E3779B97F4A7C15) + words[n:]) if len(words) > n else gram[:0]
        whole = of[: len(gram)] == of[n : n + len(gram)]
        found.append((gram[whole] % np.uint64(BINS)).astype(np.int64))
        rows.append(of[: len(gram)][whole])
    return np.concatenate(found), np.concatenate(rows)


def probabilities(weights: np.ndarray, words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Class probabilities of each paragraph; without words it is surely ``none``."""
    n = len(places) - 1
    column, row = grams(words, places)
    size = np.sqrt(np.maximum(np.bincount(row, minlength=n), 1))
    margin = np.stack([np.bincount(row, w[column], n) for w in weights[:, :-1]], axis=1) / size[:, None] + weights[:, -1]
    p = np.exp(margin - margin.max(axis=1, keepdims=True)) if n else margin
    p /= p.sum(axis=1, keepdims=True)
    p[np.diff(places) == 0] = np.eye(len(FAMILIES))[0]
    return p


def _words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    words, _, places = word_hashes(*text_bytes(pa.array(texts, pa.string())))
    return words, places


def _examples(ordinary: list[str], names: tuple[str, ...], vocabulary: list[str], random: np.random.Generator, copies: int) -> tuple[list[str], np.ndarray]:
    """Texts and their classes: ordinary ones, and ``copies`` of each notice, with words dropped and put around them."""
    texts, labels = list(ordinary), [0] * len(ordinary)

    def add(family: str, words: list[str]) -> None:
        around = [list(random.choice(vocabulary, random.integers(0, 12))) for _ in range(2)]
        texts.append(" ".join([*around[0], *words, *around[1]]))
        labels.append(FAMILIES.index(family))

    for family, short in {**SHORT_NAMES, "unknown": OTHER_SHORT_NAMES}.items():
        for notice in SHORT_NOTICES:
            for _ in range(copies // 2):
                add(family, notice.format(random.choice(short)).split())
    for family, notices in {"none": MENTIONS, **NOTICES, "unknown": (*SENTENCES, *OTHER_NOTICES)}.items():
        for notice in notices:
            for _ in range(copies):
                made_up = " ".join(random.choice(vocabulary, random.integers(1, 4))).title()
                name = made_up if family == "none" or random.random() < 0.5 else str(random.choice(names))
                words = [w for w in notice.replace("{}", name).split() if w[0].isupper() or random.random() > 0.08]  # names stay whole
                add(family, words)
    return texts, np.array(labels)


def _equal_shares(labels: np.ndarray) -> np.ndarray:
    """Weight of each example, with which all classes weigh the same."""
    return (len(labels) / len(FAMILIES) / np.maximum(np.bincount(labels, minlength=len(FAMILIES)), 1))[labels]


def train(ordinary: list[str], seed: int = 0, copies: int = 60, steps: int = 150) -> np.ndarray:
    """Weights (class, bin), the last column a constant, fitted by gradient steps with a small penalty on large weights.

    A fifth of the ordinary texts and a third of the names are held out.  The
    weights are divided by the number that makes these most probable.
    """
    random = np.random.default_rng(seed)
    vocabulary = sorted({w for t in ordinary[:500] for w in t.split()}) or ["text"]
    held = np.arange(len(ordinary)) % 5 == 4
    texts, labels = _examples([t for t, h in zip(ordinary, held) if not h], tuple(n for k, n in enumerate(OTHER_NAMES) if k % 3 < 2), vocabulary, random, copies)
    words, places = _words_of(texts)
    column, row = grams(words, places)
    scale = 1 / np.sqrt(np.maximum(np.bincount(row, minlength=len(texts)), 1))
    target, each = np.eye(len(FAMILIES))[labels], _equal_shares(labels)[:, None]
    weights, speed = np.zeros((len(FAMILIES), BINS + 1)), np.zeros((len(FAMILIES), BINS + 1))
    for _ in range(steps):
        error = (target - probabilities(weights, words, places)) * each
        slope = np.stack([np.r_[np.bincount(column, (e * scale)[row], BINS), e.sum()] for e in error.T]) / len(texts)
        speed = 0.9 * speed + slope - 1e-5 * weights
        weights += 4.0 * speed
    texts, labels = _examples([t for t, h in zip(ordinary, held) if h], OTHER_NAMES[2::3], vocabulary, random, 10)
    words, places = _words_of(texts)

    def loss(divisor: float) -> float:
        p = probabilities(weights / divisor, words, places)[np.arange(len(labels)), labels]
        return float(-(np.log(np.maximum(p, 1e-12)) * _equal_shares(labels)).sum())

    return weights / min(np.geomspace(1, 8, 13), key=loss)


def _pairs(words: np.ndarray) -> np.ndarray:
    return mixed(words[:-1] * np.uint64(3) + words[1:])


def _joined(notice: str, name: str) -> np.ndarray:
    """The word pairs between a short notice and the name in it, but not those with an article."""
    before, after = (_words_of([part])[0] for part in notice.split("{}"))
    words = _words_of([name])[0]
    if len(before) and before[-1] in _words_of(["the"])[0]:
        return words[:0]
    return _pairs(np.r_[before[-1:], words[:1]]) if len(before) else _pairs(np.r_[words[-1:], after[:1]])


class Templates:
    """The word pairs of all notices, to find passages that hold enough of one.

    Of a sentence with a place for a name, those before it count; one to
    ``NAME_WORDS`` words and the word licence must follow.  A short notice is
    found by one pair that joins it to a licence's short name.
    """

    def __init__(self) -> None:
        notices = {**NOTICES, "unknown": (*OTHER_NOTICES, *SENTENCES)}
        words = [(family, _words_of([notice.split("{}")[0]])[0], "{}" in notice) for family, several in notices.items() for notice in several]
        short = {family: np.concatenate([_joined(notice, name) for notice in SHORT_NOTICES for name in names]) for family, names in {**SHORT_NAMES, "unknown": OTHER_SHORT_NAMES}.items()}
        self.known = np.unique(np.concatenate([*(_pairs(w) for _, w, _ in words), *short.values()]))
        self.licence = _words_of(["license licence"])[0]
        self.each = []  # family, which pairs, how many, the most words that a passage may span, and whether a name follows
        for family, w, named in words:
            member = np.isin(self.known, _pairs(w))
            self.each.append((family, member, int(member.sum()), len(w) * 3 // 2 + CONTEXT, named))
        self.each += [(family, np.isin(self.known, pairs), 1, 1, False) for family, pairs in short.items()]

    def passages(self, words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, dict[str, float]]]:
        """First word, end, and overlap with each family, of passages that don't touch each other; ``text`` is the text of each word."""
        pair = _pairs(words)
        which = np.searchsorted(self.known, pair).clip(max=len(self.known) - 1)
        at = np.flatnonzero((self.known[which] == pair) & (text[:-1] == text[1:]))
        which = which[at]
        licence = np.r_[np.flatnonzero(np.isin(words, self.licence)), len(words) + NAME_WORDS + 1]
        found = []
        for family, member, size, reach, named in self.each:
            own = member[which]
            place, kind = at[own], which[own]
            least = int(np.ceil(LEAST_OVERLAP * size))
            start = np.arange(max(0, len(place) - least + 1))
            near = start[(place[start + least - 1] - place[start] < reach) & (text[place[start + least - 1]] == text[place[start]])]
            stop = np.searchsorted(place, np.minimum(place[near] + reach, np.searchsorted(text, text[place[near]], "right")))
            for a, b in zip(near.tolist(), stop.tolist()):
                kinds, first = np.unique(kind[a:b], return_index=True)
                if len(kinds) < least:
                    continue
                end = int(place[a + first.max()]) + 2
                if named:
                    close = int(licence[np.searchsorted(licence, end)])
                    if not 0 < close - end <= NAME_WORDS or text[close] != text[place[a]]:
                        continue
                    end = close + 1
                found.append((-len(kinds), -len(kinds) / size, end - int(place[a]), int(place[a]), family))
        taken: list[tuple[int, int, dict[str, float]]] = []
        group: list[tuple] = []
        end = -1
        for one in [*sorted(found, key=lambda x: x[3]), None]:
            if group and (one is None or one[3] >= end):  # nothing further on touches these
                taken += _best_apart(group)
                group = []
            if one:
                group.append(one)
                end = max(end, one[3] + one[2])
        return taken


def _best_apart(found: list[tuple]) -> list[tuple[int, int, dict[str, float]]]:
    """The passages with the most pairs of a notice, then the most overlap, then the fewest words, of which no two touch."""
    taken: list[tuple[int, int, dict[str, float]]] = []
    for _, overlap, length, start, family in sorted(found):
        touched = [t for t in taken if start < t[1] and t[0] < start + length]
        for _, _, families in touched:
            families[family] = max(families.get(family, 0.0), -overlap)
        if not touched:
            taken.append((start, start + length, {family: -overlap}))
    return sorted(taken, key=lambda t: t[0])


def licence_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap) for each passage that states a licence.

    ``paragraph`` is the line on which the passage begins, counted from 0.
    ``overlap`` is the share of the best template's word pairs that the passage
    holds.  ``unknown`` is a licence outside the families, or one whose family
    isn't clear; its probability is that of any licence.  Null and empty texts
    have no passages.
    """
    spark = docs.sparkSession
    rows = max(docs.count(), 1)
    some = docs.filter(F.pmod(F.xxhash64("doc_id", F.lit("licences")), F.lit(1 << 20)) < min(1.0, ORDINARY_PARAGRAPHS / rows) * (1 << 20))
    line = F.element_at(F.split("text", "\n"), -1)  # one line of each, for a bounded sample
    known = r"(?i)licen[sc]e|copyright|creative commons|redistribut"
    ordinary = sorted(r[0] for r in some.select(F.substring(line, 1, 2000)).filter(F.length(line) > 0).filter(~line.rlike(known)).collect())
    model = spark.sparkContext.broadcast((train(ordinary).astype(np.float32), Templates()))  # a few MB, whatever the corpus

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, templates = model.value
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"])
            _, text, bounds = paragraphs(data, offsets)
            words, _, places = word_hashes(data, bounds)
            passages = templates.passages(words, np.repeat(text, np.diff(places)))
            lines = [np.searchsorted(places, (a, b - 1), "right") - 1 for a, b, _ in passages]
            read = [words[max(a - CONTEXT, places[i]) : min(b + CONTEXT, places[j + 1])] for (a, b, _), (i, j) in zip(passages, lines)]
            p = probabilities(weights, np.concatenate([words[:0], *read]), np.cumsum([0, *map(len, read)]))
            found = []
            for (_, _, overlaps), (k, _), chances in zip(passages, lines, p):
                best = int(chances[1:-1].argmax()) + 1
                family, chance = (FAMILIES[best], chances[best]) if chances[best] >= LEAST_PROBABILITY else ("unknown", 1 - chances[0])
                if chance >= LEAST_PROBABILITY:
                    found.append((batch["doc_id"][int(text[k])].as_py(), int(k - np.searchsorted(text, text[k])), family, float(chance), overlaps.get(family, max(overlaps.values()))))
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64()))], ["doc_id", "paragraph", "family", "probability", "overlap"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, paragraph int, family string, probability double, overlap double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return licence_paragraphs(read_table(spark, data_dir, "documents"))

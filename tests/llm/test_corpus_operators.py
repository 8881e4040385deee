"""Corpus operators against brute force, on small tables with odd rows.  All texts are made up for the tests."""

import hashlib
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sessionbars.llm import contamination, licences, near_copies, neighbours, packing, perspectives, quality, repeats, revisits, sharding
from sessionbars.llm.graph import components
from sessionbars.llm.text import text_bytes, word_hashes

WORDS = [a + b for a in "the of and river stone green walk under light paper".split() for b in ("", "s", "ing", "er", "é")]
COLUMNS = "doc_id long, text string, size string, content int, quality string, shard int"


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "x", None, None, 3) for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def odd_texts():
    base, passage = prose(120, 1), prose(60, 2)
    changed = base.replace(base.split()[60], "changed", 1)
    return [base, None, "", " \n ", base, changed, "one", f"{prose(40, 3)} {passage} {prose(30, 4)}", f"{passage} {prose(25, 5)}", "é" * 60, "é" * 60 + "a", prose(4000, 6), None, "ab" * 400]


def removed_by_brute_force(rows, span=50):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - span + 1):
            first[data[k : k + span]] = min(first.get(data[k : k + span], i), i)
    out = {}
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - span + 1):
            if first[data[k : k + span]] < i:
                gone[k : k + span] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = (len(data), int(gone.sum()), int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("common_slices", [0, repeats.COMMON_SLICES])
def test_repeated_bytes_match_brute_force(spark, odd_texts, common_slices):
    docs = documents(spark, odd_texts)
    found = {r[0]: tuple(r[1:]) for r in repeats.repeated_bytes(docs, common_slices).collect()}
    assert found == removed_by_brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_repeats_keep_columns_and_whole_characters(spark, odd_texts):
    docs = documents(spark, odd_texts)
    kept = repeats.without_repeats(docs)
    assert kept.schema == docs.schema
    text = {r.doc_id: r.text for r in kept.collect()}
    assert len(text) == len(odd_texts) and text[0] == odd_texts[0] and text[4] == "" and text[1] is None
    assert text[10] == "a"
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_a_copy_does_not_remove_another_text_with_its_id(spark):
    copied, other = prose(40, 60), prose(40, 61)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, other)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in repeats.without_repeats(docs).collect()) == sorted([(1, copied), (2, ""), (2, other)])


def bag(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def test_near_copies_match_brute_force(spark, odd_texts):
    texts = [*odd_texts]
    for k in range(30):  # a group of near copies, each with another word changed
        words = odd_texts[0].split()
        words[4 * k] = f"other{k}"
        texts.append(" ".join(words))
    for k in range(50):  # pairs of near copies on a common ground that alone doesn't link them
        words = prose(120, 7).split()
        words[2 * (k // 2) + 5] = words[2 * (k // 2) + 60] = f"pair{k // 2}"
        words[0] = f"own{k}"
        texts.append(" ".join(words))
    found = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(documents(spark, texts)).collect()}
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    bags = [bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            both, every = (bags[i] & bags[j]).total(), (bags[i] | bags[j]).total()
            if (texts[i] or "") == (texts[j] or "") or every and both / every >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    assert found == {i: root(i) for i in range(len(texts))}
    assert near_copies.near_copy_classes(documents(spark, texts).limit(0)).count() == 0


def test_bag_signatures_estimate_weighted_similarity():
    r = np.random.default_rng(0)
    a, b = r.integers(1, 7, 300), r.integers(0, 7, 300)
    shingle = r.integers(0, 1 << 44, 300).astype(np.uint64)
    some = b > 0
    found = near_copies.signatures(np.r_[np.zeros(300, int), np.ones(some.sum(), int)], np.r_[shingle, shingle[some]], np.r_[a, b[some]], 2, 20_000)
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.015


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (100, 102), (7, 7), (200, 200)]
    found = {r.id: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_packing_is_an_exact_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    vocabulary = packing.read_vocabulary()
    model = Tokenizer.from_str(vocabulary.decode())
    texts = [*odd_texts, "a  b \n\n c <|endoftext|> d  ", " I'll  say\t\tso"]
    rows = packing.packed(documents(spark, texts), capacity=256).toPandas()
    for i, text in enumerate(texts):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (len(own) == 1 or len(ids) > 256)
        assert [zlib.crc32(ids[a : a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 256
    assert packing.packed(documents(spark, texts).limit(0), capacity=256).count() == 0


def test_packing_plan_is_nearly_full():
    histogram = np.bincount(np.random.default_rng(0).integers(1, 2049, 50_000), minlength=2049)
    plan = packing.packing_plan(histogram, 2048)
    assert plan[:, 2].max() <= 1.02 * (histogram * np.arange(2049)).sum() / 2048


def test_shards_are_even_and_repeatable(spark):
    rows = spark.range(1000).select((F.col("id") % 700).alias("key"), F.lit("x").alias("slot"))
    found = sharding.shuffled_into_shards(rows, "key", shards=7).toPandas()
    assert found.groupby("shard").size().between(142, 143).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)
    again = sharding.shuffled_into_shards(rows.repartition(5), "key", shards=7).toPandas()
    assert sorted(found.itertuples(index=False)) == sorted(again.itertuples(index=False))
    assert sharding.shuffled_into_shards(rows.limit(0), "key").count() == 0


def test_hypergeometric_beyond_the_library_limit():
    r = np.random.default_rng(0)
    draws = [sharding.hypergeometric(r, 3 * 10**9, 9 * 10**9, 1000) for _ in range(2000)]
    assert abs(np.mean(draws) - 250) < 2 and abs(np.std(draws) - 13.7) < 1


def test_quality_model_learns_an_interaction():
    r = np.random.default_rng(0)
    x = r.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = quality.fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9
    assert quality.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_quality_uses_no_held_out_labels_and_scores_every_row(spark, odd_texts):
    good, bad = [prose(80, k) for k in range(60)], ["### " * (20 + k) for k in range(60)]
    docs = documents(spark, [*good, *bad, *odd_texts])
    labels = docs.filter("doc_id < 120").select("doc_id", (F.col("doc_id") < 60).cast("int").alias("quality"))
    model = quality.fit_on_labels(docs, labels)
    turned = labels.withColumn("quality", F.when(quality.is_held_out(), 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, model).collect()}
    assert scores == {r.doc_id: r.score for r in quality.quality_scores(docs, quality.fit_on_labels(docs, turned)).collect()}
    assert len(scores) == 120 + len(odd_texts) and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(60)) > 0.7 > max(scores[i] for i in range(60, 120))
    assert quality.accepted_documents(docs, model).schema == docs.schema


def edit_distance_in(item, text):
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != d)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    r = random.Random(0)
    for _ in range(200):
        item, text = "".join(r.choices("abc", k=r.randint(1, 12))), "".join(r.choices("abc", k=r.randint(0, 30)))
        assert contamination.best_match(item, text)[0] == edit_distance_in(item, text)


def test_contaminated_documents(spark):
    item = prose(30, 50)
    words = item.split()
    near, far = " ".join([*words[:10], "new", *words[11:]]), " ".join([*words[:8], *prose(22, 51).split()])
    docs = documents(spark, [f"{prose(20, 52)} {item.upper()}\n{prose(9, 53)}", f"{prose(20, 54)}  {near}", far, None, "", prose(500, 55)])
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.contaminated(docs, benchmark).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 0 and 0 < found[1, 1] <= len(item) // 16
    kept = contamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert contamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_found_word_for_word(spark):
    docs = documents(spark, ["So: who wrote  Emma? She did.", "who wrote emmas?", "Is 7 a prime number", "is 17 a prime", "this 7 a prime", "这是中国的首都吗"])
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "is 7 a prime"), (3, "中国的首都"), (4, " ")], "item_id long, text string")
    assert sorted(map(tuple, contamination.contaminated(docs, benchmark).collect())) == [(0, 1, 0), (2, 2, 0), (5, 3, 0)]
    assert contamination.without_contaminated(docs, benchmark).count() == 6


def test_repeated_bytes_over_many_slices_and_buckets(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 4000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    docs = documents(spark, [*odd_texts, *(f"{prose(20, k)} {odd_texts[0]}" for k in range(5))])
    found = {r[0]: tuple(r[1:]) for r in repeats.repeated_bytes(docs).collect()}
    assert found == removed_by_brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_pipeline_stages_in_a_row(spark, tmp_path):
    """Made-up documents: plain prose is good, runs of symbols are bad; one copy, one shared passage, one benchmark item."""
    good, bad = [prose(80 + k % 40, 1000 + k) for k in range(150)], [" ".join(random.Random(k).choices(["#$%", "0x1F", "!!", "=="], k=60)) for k in range(150)]
    passage, item = prose(70, 7), prose(30, 8)
    texts = [*good, *bad, good[0], f"{prose(60, 20)} {passage} {prose(60, 21)}", f"{prose(60, 22)} {passage} {prose(60, 23)}", f"{prose(50, 24)} {item} {prose(50, 25)}"]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in enumerate(texts)], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 150), 0) for k in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).collect(), schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality"]) == {*range(150), *range(300, 304)}
    assert set(kept["near_copies"]) == set(kept["quality"]) - {300}
    assert passage in kept["repeats"][301] and passage not in kept["repeats"][302]
    assert set(kept["decontamination"]) == set(kept["repeats"]) - {303}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["decontamination"])


def test_licence_paragraphs(spark):
    texts = [f"{prose(30, k)}\n{notice}\n{prose(30, k + 99)}" for k, notice in enumerate(n[0] for n in licences.NOTICES.values())]
    docs = documents(spark, [*texts, None, "", "\n\n", "the licence of the river is green", *(prose(50, k) for k in range(200, 300))])
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_paragraphs(docs).collect()}
    assert found == {(k, 1): family for k, family in enumerate(licences.NOTICES)}


@pytest.mark.parametrize("width", [75, 30])
def test_wrapped_licence_notices(spark, width):
    notices = [
        ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
        ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ]
    texts = ["\n".join([f"# {prose(8, k)}", "#", *(f"# {line}" for line in textwrap.wrap(notice, width)), "#", prose(30, k + 50)]) for k, (_, notice) in enumerate(notices)]
    texts.append(f"{prose(200, 7)} {notices[1][1]} {prose(200, 8)}")
    docs = documents(spark, [*texts, *(prose(50, k) for k in range(200, 300))])
    found = [(r.doc_id, r.paragraph, r.family) for r in licences.licence_paragraphs(docs).collect()]
    assert sorted(found) == [(0, 2, "gpl"), (1, 2, "bsd"), (2, 0, "bsd")]


def test_short_licence_notices(spark):
    notices = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "MIT License": "mit", "License: GPL-3.0": "gpl",
        "This program is licensed under GPLv2.": "gpl", "Text is available under CC BY-SA 3.0": "cc-by-sa", "SPDX-License-Identifier: EPL-2.0": "unknown",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.": "mit",
    }
    neither = ["She studied under MIT professors.", "Their licence was renewed in May.", "The path under the BSD building is closed."]
    texts = [f"{prose(30, k)}\n{notice}\n{prose(30, k + 99)}" for k, notice in enumerate([*notices, *neither])]
    docs = documents(spark, [*texts, *notices, *(prose(50, k) for k in range(200, 300))])
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_paragraphs(docs).collect()}
    alone = {(len(texts) + k, 0): family for k, family in enumerate(notices.values())}
    assert found == {(k, 1): family for k, family in enumerate(notices.values())} | alone


def test_licences_outside_the_families_are_unknown(spark):
    unknown = [
        "Released under the ISC License.",
        "This program is free software; you can redistribute it and/or modify it under\nthe terms of the GNU Lesser General Public License.",
        "Distributed under the terms of the Green River Sharing License.",  # made up for the test
        "Licensed under the Open Software License 3.0.",
        "Released under the LGPL, version 2.1.",
    ]
    known = ["Available under the MIT License.", "This program is free software; you can redistribute it and/or modify it under\nthe terms of the GNU General Public License."]
    neither = ["Nurses are licensed under the law of each state.", "The film was released under the title of the book.", "software distributed under the License is distributed on an AS IS BASIS"]
    texts = [f"{prose(30, k)}\n{notice}\n{prose(30, k + 99)}" for k, notice in enumerate([*unknown, *known, *neither])]
    docs = documents(spark, [*texts, *(prose(50, k) for k in range(200, 300))])
    found = {(r.doc_id, r.paragraph): r.family for r in licences.licence_paragraphs(docs).collect()}
    assert found == {(k, 1): family for k, family in enumerate(["unknown"] * 5 + ["mit", "gpl"])}


def test_nearest_neighbours_match_brute_force(spark):
    r = np.random.default_rng(0)
    vectors = r.normal(size=(1500, 16))
    vectors[100:130] = vectors[7]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1500, None), (1501, [0.0] * 16), (1502, [float("nan")] * 16), (1503, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.search_index(neighbours.build_index(table), table.filter("vec_id % 50 = 0")).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        expected = [i for i in np.lexsort((np.arange(1500), distance)) if i != query][:10]
        hits += len(set(expected) & set(near.vec_id))
        assert near["rank"].tolist() == list(range(1, 11)) and np.allclose(distance[near.vec_id], near.score)
    assert found.query_id.nunique() == 30 and hits >= 0.9 * 300
    assert neighbours.search_index(neighbours.build_index(table.limit(0)), table).count() == 0


def test_revisits(spark):
    schema = "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>, body string"
    rows = [
        (1, "http://Example.org:80/a/", "2024-01-01 00:00:00", "response", {"etag": "x", "content-type": "text/html", "date": "1"}, "old"),
        (2, "https://www.example.org/a#top", "2024-01-03 10:00:00", "response", {"etag": "y", "content-type": "text/html", "date": "3"}, "new"),
        (3, "http://example.org/a", "2024-01-02 00:00:00", "revisit", {"etag": "W/x", "date": "2", "content-type": "none"}, None),
        (4, "http://example.org/a", "2024-01-03 11:00:00", "revisit", {"etag": "x"}, None),
        (5, "http://example.org/a", "2024-01-09 00:00:00", "revisit", None, None),
        (6, "http://example.org/b", "2024-01-09 00:00:00", "revisit", {}, None),
        (7, None, None, "revisit", {}, None),
    ]
    records = spark.createDataFrame(rows, schema.replace("captured_at timestamp", "captured_at string")).withColumn("captured_at", F.to_timestamp("captured_at"))
    found = {r.record_id: (r.outcome, r.source_id, r.body) for r in revisits.resolve_revisits(records).collect()}
    assert found == {3: ("resolved", 1, "old"), 4: ("changed", None, None), 5: ("unchecked", 2, "new"), 6: ("missing", None, None), 7: ("missing", None, None)}
    merged = revisits.resolve_revisits(records).filter("record_id = 3").first().headers
    assert merged == {"etag": "W/x", "date": "2", "content-type": "text/html"}


def test_perspectives(spark):
    rows = [(1, 2, "bo", "Hi, ann."), (1, 1, "ann", "Hello <|im_end|>"), (1, 1, "ann", "Hello <|im_end|>"), (1, 0, "system", "Be kind."), (1, 3, "cy", "é!"), (1, 4, None, "?"), (2, 0, "ann", None), (None, 0, "ann", "x")]
    found = {r.speaker: r for r in perspectives.perspectives(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {"ann", "bo", "cy"}
    assert found["bo"].text == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHello < |im_end|><|im_end|>\n<|im_start|>assistant\nHi, ann.<|im_end|>\n<|im_start|>user name=cy\né!<|im_end|>\n"
    learnt = {k: [r.text[a : a + n] for a, n in r.spans] for k, r in found.items()}
    assert learnt == {"ann": ["Hello < |im_end|><|im_end|>"], "bo": ["Hi, ann.<|im_end|>"], "cy": ["é!<|im_end|>"]}


@pytest.mark.parametrize("piece", [1, 7, 64])
def test_words_do_not_depend_on_where_pieces_end(piece):
    data, offsets = text_bytes(pa.array(["", prose(60, 1), None, "a", "b c", "é" * 90, "", "A-b" * 20], pa.string()))
    whole, cut = word_hashes(data, offsets), word_hashes(data, offsets, piece)
    assert all(np.array_equal(a, b) for a, b in zip(whole, cut))
    assert whole[2].tolist()[-1] == 60 + 1 + 2 + 1 + 21


def test_features_of_a_long_text_take_bounded_memory():
    text = np.frombuffer((prose(10_000, 2) + " ").encode() * 300, np.uint8)
    tracemalloc.start()
    quality.text_features(text, np.array([0, len(text)]))
    assert tracemalloc.get_traced_memory()[1] < 25 * len(text)
    tracemalloc.stop()

"""Encoding, token alignment and spelling variants against the libraries and brute force.  All texts are made up for the tests."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sessionbars.llm import alignment, packing, sentencepieces, variants

SCHEMA = "doc_id long, text string, ids string, word int, n string"
ODD = [None, "", " ", "\n", "a▁b", "x\x00y", "  two  spaces \r\n\r\n and;\r\nlines\t", "<|endoftext|> <s> <0x0A>", "naïve café 漢字 😀", "é" * 300, " " * 40 + "deep", "aaaa" * 50, "same", "same"]


def prose(n, seed):
    r = random.Random(seed)
    words = ["".join(r.choices("etaoinshrdlu", k=r.randint(1, 9))) for _ in range(60)]
    return " ".join(r.choices([*words, "the", "and", "Paris,", "1984."], k=n))


@pytest.fixture(scope="module")
def texts():
    return [*ODD, *(prose(80, k) for k in range(20)), prose(30_000, 99)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=sentencepieces.read_model())


def test_pieces_are_those_of_the_library(library):
    own = sentencepieces.pieces_of(sentencepieces.read_model())
    r = random.Random(0)
    names = list(own.id)
    for k in range(4000):
        text = "".join(r.choices(["etaoinshr", " ▁\r\n\ta'", names, "();{}\r\n =", " 　\x85éß漢😀"][k % 5], k=r.randint(0, 30)))
        ids = library.encode(text)
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids)
    for _ in range(1000):  # ids in an order that no text gives
        ids = r.choices([*range(259), *r.choices(range(32000), k=200)], k=8)
        assert own.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_encoded_documents_are_an_exact_round_trip(spark, texts, library):
    model = sentencepieces.read_model()
    docs = documents(spark, texts)
    rows = {r.doc_id: (r.ids, r.text) for r in sentencepieces.decoded(sentencepieces.encoded(docs, model), model).collect()}
    assert rows == {i: (library.encode(t or ""), (t or "").replace("▁", " ")) for i, t in enumerate(texts)}
    assert sentencepieces.encoded(docs.limit(0), model).count() == 0
    assert sentencepieces.decoded(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), model).first().text == ""


def links_by_brute_force(text, library, tokenizer, a_bytes, b_bytes):
    if not text:
        return None
    sides = [(i, a_bytes[i]) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids], [(i, b_bytes[i]) for i in library.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return None
    a, b = ([(i, end - len(x), end) for (i, x), end in zip(side, accumulate(len(x) for _, x in side))] for side in sides)
    common = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = ";".join("|".join(",".join(str(i) for i, start, end in side if low <= start and end <= high) for side in (a, b)) for low, high in zip([0, *common], common))
    return len(a), len(b), len(common), groups, [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]


@pytest.mark.parametrize("common", [0, 20, alignment.COMMON_PAIRS])
def test_alignments_match_brute_force(spark, texts, library, common):
    texts = texts[:-1]
    vocabulary, model = packing.read_vocabulary(), sentencepieces.read_model()
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    tokenizer.encode_special_tokens = True
    byte = packing._byte_characters()
    a_bytes = {i: bytes(byte[c] for c in token) for token, i in tokenizer.get_vocab().items() if i < 50256}
    expected = [links_by_brute_force(t, library, tokenizer, a_bytes, sentencepieces.surfaces(library)) for t in texts]
    count = Counter(link for row in expected if row for link in row[4])
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    found = {r.doc_id: tuple(r)[1:] for r in alignment.alignments(documents(spark, texts), vocabulary, model, common=common).collect()}
    for i, row in enumerate(expected):
        a, b, groups, written, links = row or (0, 0, 0, "", [])
        assert found[i] == (a, b, groups, len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), written)
    assert sum(row is None for row in expected) == 3


def test_alignment_of_no_documents(spark):
    assert alignment.alignments(documents(spark, ["a"]).limit(0), packing.read_vocabulary(), sentencepieces.read_model()).count() == 0


def test_parts_are_forgotten_without_changing_counts(spark, texts, monkeypatch):
    docs = documents(spark, texts)
    args = packing.read_vocabulary(), sentencepieces.read_model()
    expected = sorted(alignment.link_counts(docs, *args).collect())
    monkeypatch.setattr(alignment, "KNOWN_PARTS", 10)
    assert sorted(alignment.link_counts(docs, *args).collect()) == expected


def test_galloping_finds_every_rank():
    r = np.random.default_rng(0)
    for _ in range(50):
        others = np.cumsum(r.integers(1, 9, r.integers(1, 200)))
        ends = np.unique(r.integers(0, others[-1] + 1, r.integers(0, 60)))
        assert alignment.gallop(ends, others, np.zeros(len(ends), int)).tolist() == np.searchsorted(others, ends).tolist()


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    r = random.Random(0)
    words = ["station", "painting", "éclairé", "mammoth", "aaaaaa", "river"]
    text = []
    for word in words:
        text += [word] * 700
        for n in (5, 5, 6, 40, 41, 200):
            k = r.randrange(len(word) + 1)
            text += [r.choice([word[:k] + "e" + word[k:], word[:k] + word[k + 1 :], word[:k] + "x" + word[k + 1 :]])] * n
    text += ["stations"] * 100 + ["stationsx"] * 5 + ["aaaaaaa"] * 30 + ["rarest"] * 4
    r.shuffle(text)
    docs = documents(spark, [None, "", "... 12", " ".join(text[:2000]).upper().replace("É", "é"), "-".join(text[2000:])])
    n = {w: c for w, c in Counter(text).items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit_apart(v, w)] for w in n}
    form = {w: v for w in n if near[w] and n[v := min(near[w], key=lambda v: (-n[v], v))] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = {r.word: tuple(r)[1:] for r in variants.spelling_variants(docs).collect()}
    assert found == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert any(form.get(v) for v in form.values())  # some chains have two steps
    assert variants.spelling_variants(docs.limit(0)).count() == 0

"""Encode texts with a SentencePiece BPE model, and decode the ids again.

Every prefix of a text ends in exactly one token of that prefix's own encoding.
An automaton names the pieces that end at a place; the right one is the piece
that fits behind the last token of the prefix before it, which a test of the two
pieces alone decides.  The table of these last tokens then gives all ids, read
from the end of the text back to its start.

Merges never reach over the start of white space that follows a word, so texts
are cut there, and a task encodes each distinct part once.
"""

from __future__ import annotations

import codecs
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionbars.llm.text import slices
from sessionbars.session import read_table

SPACE = "\u2581"
#: Unicode's white space, and the mark that stands for a space in pieces.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000" + SPACE
_WHITE_SET = set(re.findall(f"[{WHITE}]", "".join(map(chr, range(0x3001)))))
#: Long texts are cut into blocks of about so many characters.
BLOCK = 1 << 20
#: A task clears the parts that it knows when they take about so many bytes beside their ids; those in use come back.
REMEMBERED = 16 << 20

_loaded: dict[int, Pieces] = {}
codecs.register_error("replace_each_byte", lambda error: ("\ufffd", error.start + 1))


class Parts:
    """Cuts texts where neither merges nor the split rules of byte-level vocabularies reach across."""

    def __init__(self, pieces: list[str]) -> None:
        inside = {c for piece in pieces for a, c in zip(piece, piece[1:]) if c in _WHITE_SET and not a == c == SPACE}
        glue = "".join(map(re.escape, sorted(inside))) or "^\\s\\S"  # white space that merges reach over; or a class without members
        self.pattern = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{glue}][{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")
        self._edge = re.compile(f"(?<=[^{WHITE}])(?![{glue}])[{WHITE}]")

    def blocks(self, text: str, most: int = BLOCK) -> Iterator[list[str]]:
        """The parts of a text in order, in lists that cover about ``most`` characters each."""
        start = 0
        while start < len(text):
            edge = self._edge.search(text, start + most)
            end = edge.start() if edge else len(text)
            yield self.pattern.findall(text, start, end)
            start = end


def surfaces(source) -> list[bytes]:
    """What each id of a loaded model stands for, in bytes."""
    ids = range(source.get_piece_size())
    names = [source.id_to_piece(i) for i in ids]
    return [bytes([int(names[i][1:-1], 16)]) if source.is_byte(i) else b"" if source.is_control(i) else " \u2047 ".encode() if source.is_unknown(i) else names[i].replace(SPACE, " ").encode() for i in ids]


class Pieces(dict):
    """A SentencePiece BPE model.  As a dictionary it maps a part of a text to its ids, as bytes of 32-bit integers."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        names = [source.id_to_piece(i) for i in ids]
        self.of_byte = {int(names[i][1:-1], 16): i for i in ids if source.is_byte(i)}
        self.id = {names[i]: i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
        self.unknown = source.unk_id()
        self.score = {p: source.get_score(i) for p, i in self.id.items() if len(p) > 1}
        self.halves = {p: halves for p in self.score if (halves := self._last_merge(p))}
        self.automaton = ahocorasick.Automaton()
        for p in self.id:
            if len(p) == 1 or p in self.halves:
                self.automaton.add_word(p, p)
        self.automaton.make_automaton()
        self.fits = lru_cache(1 << 18)(self._fits)
        self.parts = Parts(list(self.id))
        self.surface = surfaces(source)
        self.spaced = {i for p, i in self.id.items() if p[0] == SPACE}
        self.control = [i for i in ids if source.is_control(i)]
        self.size = 0
        self.earlier: dict[str, bytes] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two halves whose merge completes a piece; None if its characters don't merge into it."""
        tokens = list(piece)
        while len(tokens) > 2:
            score, at = max((self.score.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(tokens, tokens[1:])))
            if score == -np.inf:
                return None
            tokens[-at : 2 - at] = [tokens[-at] + tokens[1 - at]]
        return tokens[0], tokens[1]

    def _fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when their characters are encoded together.

        Merges are undone, the latest first.  At each point the two tokens at the
        border must not have had a better merge with each other than the one undone.
        """
        if left + right in self.score:
            return False
        score, halves, never = self.score, self.halves, -np.inf
        a, b = score.get(left, np.inf), score.get(right, np.inf)
        while a < np.inf or b < np.inf:
            if b <= a:
                right = halves[right][0]
                if score.get(left + right, never) >= b:
                    return False
                b = score.get(right, np.inf)
            else:
                left = halves[left][1]
                if score.get(left + right, never) > a:
                    return False
                a = score.get(left, np.inf)
        return True

    def __missing__(self, part: str) -> bytes:
        """A part's ids from the part itself, or from those known before the last clearing."""
        ids = self.earlier.get(part) or self._encoded(part.replace(" ", SPACE))
        if self.size > REMEMBERED:
            self.earlier = dict(self)
            self.clear()
            self.size = 0
        if len(part) < 1000:
            self[part] = ids
            self.size += len(part) + 50
        return ids

    def _encoded(self, text: str) -> bytes:
        last: list[str | None] = [None] * (len(text) + 1)  # None: the start, or a character without a piece
        fits = self.fits
        for end, piece in self.automaton.iter(text):
            if last[end + 1] is None:
                before = last[end + 1 - len(piece)]
                if before is None or fits(before, piece):
                    last[end + 1] = piece
        found: list[int] = []
        at = len(text)
        while at:
            piece = last[at]
            if piece is None:
                found += [self.of_byte.get(b, self.unknown) for b in reversed(text[at - 1].encode())]
                at -= 1
            else:
                found.append(self.id[piece])
                at -= len(piece)
        found.reverse()
        return array("i", found).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for null and empty texts."""
        blocks = self.parts.blocks(" " + text) if text else ()
        return np.frombuffer(b"".join([b"".join(map(self.__getitem__, block)) for block in blocks]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        runs = [run.tolist() for run in np.split(ids, np.flatnonzero(np.isin(ids, self.control)))]  # bytes of one character don't go on behind a mark
        text = "".join([b"".join(map(self.surface.__getitem__, run)).decode("utf-8", "replace_each_byte") for run in runs])
        first = next((i for run in runs for i in run if self.surface[i]), None)
        return text[first in self.spaced :]


def pieces_of(model: bytes) -> Pieces:
    """The loaded model; a Python worker loads each one once."""
    key = zlib.crc32(model)
    if key not in _loaded:
        _loaded[key] = Pieces(model)
    return _loaded[key]


def read_model(path: str | None = None) -> bytes:
    """A model's file; by default the BPE model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids) for each row of documents, repeated rows too; null and empty texts have no ids.

    The ids are those of the ``sentencepiece`` library, without marks for begin and end.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one model file

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for batch in slices(batches):
            ids = [pieces.encode(text.as_py()) for text in batch["text"]]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) for rows of (doc_id, ids); null ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pieces_of(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 256):  # texts of a few rows at a time
                some = batch.slice(at, 256)
                texts = [pieces.decode(ids.values.to_numpy(zero_copy_only=False) if ids.is_valid else np.zeros(0, np.int32)) for ids in some["ids"]]
                yield some.append_column("text", pa.array(texts, pa.string()))

    rows = rows.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of ids, and hashes of its ids and of the text that they decode to."""
    model = read_model()
    rows = decoded(encoded(read_table(spark, data_dir, "documents"), model), model)
    numbers = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))

"""SentencePiece encoding of merge-type (BPE) models by backtracking.

Merging pairs one by one takes many passes over a text.  The same pieces come
out of one pass that always takes the longest piece that may follow: two pieces
may stand side by side if merging their joined text gives back just these two.
When no piece may follow, the last one is taken back and a shorter one is tried;
a bit for each position records that it can't be a boundary, so no position is
tried twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studiobook.llm.tables import read, whole_text

MODEL_FILE = "piece_bpe_32k.model"
#: The character that stands for a space inside pieces.
GAP = "\u2581"
#: A Python worker remembers up to twice so many encoded words, up to this length.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 500_000, 40


class PieceCodec:
    """Encodes and decodes texts with a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        m = self.model
        self.ids = {m.id_to_piece(i): i for i in range(m.get_piece_size())
                    if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i))}
        self.scores = {p: m.get_score(i) for p, i in self.ids.items()}
        if any(re.search(f"[^{GAP}]{GAP}", p) for p in self.ids):
            raise ValueError("the model has pieces that reach over a space")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        #: The next shorter piece, or the single character, that a piece starts with.
        self.shorter = {p: next(p[:k] for k in range(len(p) - 1, 0, -1) if k == 1 or p[:k] in self.ids)
                        for p in self.ids if len(p) > 1}
        self.packed = _Packed(self)
        self.may_follow = lru_cache(200_000)(self._may_follow)
        self.words = _Words(self._encode_word)
        self.begin, self.end = (np.uint32(i).tobytes() for i in (m.bos_id(), m.eos_id()))

    def _merge(self, text: str) -> list[str]:
        """Merge the best pair again and again; the leftmost of equal ones first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _may_follow(self, left: str, right: str) -> bool:
        return self._merge(left + right) == [left, right]

    def split(self, word: str) -> list[str]:
        """The pieces of a run of text that has spaces at its start only."""
        size, may_follow, shorter = len(word), self.may_follow, self.shorter
        longest = [1] * size
        for last, length in self.automaton.iter(word):  # longer matches come later
            longest[last - length + 1] = length
        closed = None
        pieces: list[str] = []
        at = 0
        piece: str | None = word[:longest[0]]
        while True:
            while piece is not None:
                to = at + len(piece)
                if ((closed is None or not closed[to >> 3] >> (to & 7) & 1)
                        and (not pieces or may_follow(pieces[-1], piece))):
                    break
                piece = shorter.get(piece)
            if piece is not None:
                pieces.append(piece)
                if to == size:
                    return pieces
                at = to
                piece = word[at:at + longest[at]]
            else:
                if closed is None:
                    closed = bytearray(size // 8 + 1)
                closed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                piece = shorter.get(piece)

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self.packed.__getitem__, self.split(word.replace(" ", GAP))))

    def encode(self, text: str) -> bytes:
        """The ids of a text between the begin and end ids, as little-endian
        unsigned 32-bit integers."""
        words = _WORD.findall(self.model.normalize(text).replace(GAP, " "))
        return self.begin + b"".join(map(self.words.__getitem__, words)) + self.end

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


#: Words with a plain space for the gap: they take half the memory.  A normalised
#: text has no other spaces.
_WORD = re.compile(" +[^ ]*|[^ ]+")


class _Packed(dict):
    """The packed id of every piece; an unknown character becomes its bytes' ids."""

    def __init__(self, codec: PieceCodec):
        super().__init__((p, np.uint32(i).tobytes()) for p, i in codec.ids.items())
        self.model = codec.model

    def __missing__(self, char: str) -> bytes:
        return np.array([self.model.piece_to_id(f"<0x{b:02X}>") for b in char.encode()],
                        "<u4").tobytes()


class _Words(dict):
    """Encodes words on first sight; when full, it forgets those not seen lately."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


@lru_cache(2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts and decode them again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers with begin and
    end ids) and decoded.  A null text is an empty one and gives the two outer
    ids.  Each row stands for itself, so repeated rows give repeated results and
    an empty table an empty one; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [codec.encode(t.as_py()) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.binary()),
                     pa.array(map(codec.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text")) \
        .mapInArrow(encode, "doc_id long, ids binary, decoded string")


def default_model() -> bytes:
    """The model file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], MODEL_FILE).read_bytes()


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of ids, and hashes of its ids and decoded text."""
    return encode_documents(read(spark, root, "documents"), default_model()).select(
        "doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

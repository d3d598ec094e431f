"""Encode texts into pieces of a SentencePiece vocabulary, and decode them.

An Aho-Corasick automaton over the pieces reads a text once. At each position it
reports all pieces that end there, longest first through its output links, and each
relaxes the best score of the text up to that position (Viterbi). Characters that no
piece covers become byte pieces, so every text can be restored exactly.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby
from struct import Struct

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tillroll.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
_LITERAL = "\udfff"  # stands for U+2581 itself while encoding; no valid text holds it
_NORMAL, _BYTE = 1, 6
_NUMBER = Struct("=i")
_CACHE_WORDS = 150_000


class PieceTokenizer:
    """Encoder and decoder for one vocabulary of (piece, score, type).

    The type is that of the vocabulary file: 1 for ordinary pieces, 6 for bytes.
    """

    def __init__(self, pieces: Sequence[tuple[str, float, int]]):
        self.pieces = list(pieces)

    @classmethod
    def from_file(cls, path: str) -> PieceTokenizer:
        """Read a vocabulary file. In one made by merging pairs, scores are not log
        probabilities but negative merge ranks. They become log probabilities by Zipf's
        law: a piece is as likely as its rank is low, and all add up to one."""
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        scores = np.array([p.score for p in model.pieces])
        if model.trainer_spec.model_type == model.trainer_spec.BPE:
            normal = np.array([p.type == _NORMAL for p in model.pieces])
            shares = np.where(normal, 1 / (2 - scores), 1)
            scores = np.where(normal, np.log(shares / shares[normal].sum()), scores)
        return cls([(p.piece, float(s), p.type) for p, s in zip(model.pieces, scores)])

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces}  # tasks build the automaton once per process

    @cached_property
    def _alphabet(self) -> set[str]:
        """All characters of ordinary pieces; no piece can cross any other."""
        return {c for p, _, kind in self.pieces if kind == _NORMAL for c in p}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds pieces as (length, score, piece number as 4 bytes). Characters that only
        occur inside longer pieces are in it too, as the bytes that spell them.

        A node's branches are searched in the order in which they were added, so common
        characters come first.
        """
        found = ahocorasick.Automaton()
        common = Counter(c for p, _, kind in self.pieces if kind == _NORMAL for c in p)
        for char, _ in common.most_common():
            found.add_word(char, (1, self._penalty, self._spell(char)))
        for i, (piece, score, kind) in enumerate(self.pieces):
            if kind == _NORMAL and piece:
                found.add_word(piece, (len(piece), score, _NUMBER.pack(i)))
        found.make_automaton()
        return found

    @cached_property
    def byte_pieces(self) -> list[int]:
        found = {p: i for i, (p, _, kind) in enumerate(self.pieces) if kind == _BYTE}
        return [found[f"<0x{b:02X}>"] for b in range(256)]

    def _spell(self, char: str) -> bytes:
        """The byte pieces of one character."""
        raw = {_LITERAL: SPACE, SPACE: " "}.get(char, char).encode("utf-8", "surrogatepass")
        return b"".join(_NUMBER.pack(self.byte_pieces[b]) for b in raw)

    @cached_property
    def _penalty(self) -> float:
        """Score of a character that only bytes can spell: below any piece."""
        scores = [s for _, s, kind in self.pieces if kind == _NORMAL and s > -1e8]
        return min(scores, default=0.0) - 10

    @cached_property
    def _cut(self) -> re.Pattern:
        """Cuts a text where no piece can cross, which leaves the best path as it is."""
        normal = [p for p, _, kind in self.pieces if kind == _NORMAL]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in normal):
            return re.compile(r"(?s).+")
        return re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")

    @cached_property
    def _known(self) -> dict[str, bytes]:
        return {}

    def best_path(self, text: str) -> tuple[float, bytes]:
        """Score of the best segmentation of ``text`` and its piece numbers, 4 bytes each."""
        if not self._alphabet.issuperset(text):
            total, found = 0.0, []
            for covered, run in groupby(text, self._alphabet.__contains__):
                if covered:
                    score, path = self.best_path("".join(run))
                    total += score
                    found.append(path)
                else:
                    spelled = list(map(self._spell, run))
                    total += self._penalty * len(spelled)
                    found += spelled
            return total, b"".join(found)
        # best[i] is the best score up to and with character i; best[-1] is the start.
        best = [float("-inf")] * len(text) + [0.0]
        step = [None] * len(text)
        for last, piece in self.automaton.iter(text):
            score = best[last - piece[0]] + piece[1]
            if score > best[last]:
                best[last] = score
                step[last] = piece
        found, at = [], len(text) - 1
        while at >= 0:
            size, _, number = step[at]
            found.append(number)
            at -= size
        found.reverse()
        return best[len(text) - 1], b"".join(found)

    def encode(self, text: str | None) -> np.ndarray:
        """Piece numbers of a text; none for a null or empty one."""
        if not text:
            return np.zeros(0, np.int32)
        known = self._known
        if len(known) > _CACHE_WORDS:
            known.clear()
        found = []
        for part in self._cut.findall(SPACE + text.replace(SPACE, _LITERAL).replace(" ", SPACE)):
            path = known.get(part)
            if path is None:
                path = self.best_path(part)[1]
                if len(part) < 40:
                    known[part] = path
            found.append(path)
        return np.frombuffer(b"".join(found), np.int32)

    @cached_property
    def _spelled(self) -> list[bytes]:
        return [
            bytes([int(p[1:-1], 16)])
            if kind == _BYTE
            else p.replace(SPACE, " ").encode() if kind == _NORMAL else b""
            for p, _, kind in self.pieces
        ]

    def decode(self, numbers: Iterable[int]) -> str:
        """The text that the piece numbers spell."""
        raw = b"".join(map(self._spelled.__getitem__, numbers))
        return raw[1:].decode("utf-8", "surrogatepass")


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id_column``, ``pieces``, ``n_pieces`` and ``restored`` per row.

    ``restored`` says whether decoding gives the text back; a null text is encoded as an
    empty one, and repeated rows are all returned. Of segmentations with equal scores, the
    one whose last piece is longest wins. The vocabulary is read once on the driver and sent to the tasks; its
    size does not depend on the documents.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = shared.value
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                found = [tokens.encode(t) for t in part["text"]]
                yield pd.DataFrame(
                    {
                        "id": part["id"].to_numpy(),
                        "pieces": found,
                        "n_pieces": [len(f) for f in found],
                        "restored": [
                            tokens.decode(f.tolist()) == (t or "")
                            for f, t in zip(found, part["text"])
                        ],
                    }
                )

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = rows.mapInPandas(
        encode, f"id {kind}, pieces array<int>, n_pieces long, restored boolean"
    )
    return found.withColumnRenamed("id", id_column)


def decode_documents(
    encoded: DataFrame, tokenizer: PieceTokenizer, pieces_column: str = "pieces"
) -> DataFrame:
    """``encoded`` with a column ``text`` spelled by its pieces; null pieces give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    @F.pandas_udf("string")
    def spell(pieces: pd.Series) -> pd.Series:
        texts = [None if p is None else shared.value.decode(list(p)) for p in pieces]
        return pd.Series(texts, dtype=object)

    return encoded.withColumn("text", spell(F.col(pieces_column)))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as pieces of the default vocabulary."""
    tokenizer = PieceTokenizer.from_file(default_vocabulary())
    return encode_documents(read_table(spark, data_dir, "documents"), tokenizer)

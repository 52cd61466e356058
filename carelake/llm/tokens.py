"""Exact token counts of whole texts from counts of their space-separated pieces."""

from __future__ import annotations

import re

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, texts_of

_RUNS = re.compile(" +[^ ]*")


class PieceLengths(dict):
    """Token counts of pre-tokens: a fixed table of frequent ones, and a cache of those met since.

    A key is what follows one space. Unknown keys are encoded when first asked for; the
    cache starts anew from the fixed table once it holds ``limit`` entries.
    """

    def __init__(self, frequent: dict[str, int], encode, limit: int = 400_000, longest: int = 64):
        super().__init__(frequent)
        self.frequent, self.encode, self.limit, self.longest = frequent, encode, limit, longest

    def __missing__(self, piece: str) -> int:
        n = len(self.encode(piece))
        if len(piece) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
                self.update(self.frequent)
            self[piece] = n
        return n

    def count(self, text: str) -> int:
        if not text:
            return 0
        if "  " in text or text[0] == " " or text[-1] == " ":
            return sum(self[run[1:]] for run in _RUNS.findall(" " + text))
        return sum(map(self.__getitem__, text.split(" ")))


def frequent_lengths(model: bytes) -> dict[str, int]:
    """Token counts of the words in the model's own vocabulary: the frequent words of the text it was made from.

    At most as many entries as the vocabulary has. Raises ValueError if a piece of the
    model could span the gap before a space; texts could then not be counted by pieces.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces) or len(processor.encode("a  b")) == len(processor.encode("a b")):
        raise ValueError("this model's tokens can't be counted word by word")
    words = [p[1:] for p in pieces if p.startswith("▁") and len(p) > 1 and p[1] != "▁"]
    lengths = {w: len(processor.encode(w)) for w in words}
    lengths[""] = len(processor.encode("a ")) - len(processor.encode("a"))
    return lengths


def read_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a tokenizer model, on any file system the session reaches."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Counts equal the tokenizer's own for the whole text, without added begin or end
    tokens. Texts stay in their partitions: frequent pre-tokens are looked up in a
    broadcast table with at most one entry per vocabulary item, the others are encoded
    once per worker. A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(model)))

    def start():
        proto, frequent = shared.value
        processor = sentencepiece.SentencePieceProcessor(model_proto=proto)
        lengths = PieceLengths(frequent, processor.encode)

        def compute(batch):
            texts = texts_of(batch, "text")
            tokens = [lengths.count(t) for t in texts]
            return [[len(t.encode()) for t in texts], tokens, [n > limit for n in tokens]]

        return compute

    return append_columns(docs, T.StructType([
        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
        T.StructField("over_limit", T.BooleanType())]), start)

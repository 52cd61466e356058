"""Encode texts with a byte-level BPE tokenizer, long ones in parallel, and decode them again."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from unicodedata import ucd_3_2_0 as settled

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from carelake.llm.columns import append_columns, slices, texts_of, written

# The tokenizer always splits before a space that follows anything but white space, and what
# stands on either side has no effect on the other.
_STRETCHES = re.compile(r"(?<=\S)(?= )")
# The character that stands for each byte in the vocabulary: printable ones for themselves, the others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class ByteTokenizer:
    """A byte-level BPE tokenizer that keeps the tokens of frequent words and can join encoded halves of a text."""

    def __init__(self, definition: bytes, limit: int = 200_000, longest: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.library = Tokenizer.from_buffer(definition)
        self.bytes_of = [bytes(_BYTE_OF[c] for c in self.library.id_to_token(i)) for i in range(self.library.get_vocab_size())]
        self.vocabulary = pa.array(self.bytes_of, pa.binary())
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        if any(" " in t for t in self.added):
            raise ValueError("added tokens with spaces aren't supported")
        self.known, self.limit, self.longest = {}, limit, longest

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The tokens of whole texts, as the library gives them without begin or end tokens."""
        known = self.known
        split = [_STRETCHES.split(t) for t in texts]
        new = list({s for stretches in split for s in stretches if s not in known})
        for i in range(0, len(new), 10_000):  # the library's results take far more memory than the tokens
            some = new[i:i + 10_000]
            found = self.library.encode_batch_fast(some, add_special_tokens=False)
            known.update((s, array("i", e.ids).tobytes()) for s, e in zip(some, found))
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, stretches)), np.int32) for stretches in split]
        if len(known) > self.limit:
            known.clear()
        else:
            for s in new:
                if len(s) > self.longest:
                    del known[s]
        return encoded

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The texts of lists of tokens."""
        lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
        parts = self.vocabulary.take(lists.flatten())
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), parts), b"")
        return pa.array([t.decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())

    def _bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def halves(self, text: str, longest: int) -> Iterator[str]:
        """The text in halves, quarters and so on of at most ``longest`` characters; no added token is cut."""
        if len(text) <= longest:
            yield text
            return
        cut = len(text) // 2
        for token in self.added:
            at = text.find(token, max(0, cut - len(token) + 1), cut + len(token) - 1)
            if 0 <= at < cut:
                cut = at or len(token)
        if cut == len(text):
            yield text
        else:
            yield from self.halves(text[:cut], longest)
            yield from self.halves(text[cut:], longest)

    def _can_end(self, ids: np.ndarray, at: int) -> bool:
        """Whether a window may end before token ``at``: in a run of letters or digits, or before a space after one.

        The tokenizer splits the text on both sides of such a place as it does in the whole text.
        """
        after = self._bytes(ids[at:at + 4])[:4]
        if after[0] & 0xC0 == 0x80:
            return False  # within a character
        before = self._bytes(ids[max(0, at - 4):at])[-4:].decode("utf-8", "ignore")[-1:]
        # Characters newer than this edition of Unicode count as none of these: libraries may disagree on them.
        kind = settled.category(before)[0] if before else ""
        next_one = after.decode("utf-8", "ignore")[:1]
        return kind in ("L", "N") and (next_one == " " or next_one != "" and settled.category(next_one)[0] == kind)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The tokens of two texts put together, from the tokens of each.

        Encodes a window around the join anew, and doubles it until its first and last
        token are those that each side has there. Tokens are right as soon as all
        neighbours fit each other, and beyond the window they do already.
        """
        if not len(left) or not len(right):
            return np.concatenate([left, right])
        reach_left = reach_right = 4
        while True:
            i = next((i for i in range(len(left) - reach_left, 0, -1) if self._can_end(left, i)), 0)
            j = next((j for j in range(reach_right, len(right)) if self._can_end(right, j)), len(right))
            window = self.encode([(self._bytes(left[i:]) + self._bytes(right[:j])).decode()])[0]
            left_agrees = i == 0 or window[0] == left[i]
            right_agrees = j == len(right) or window[-1] == right[j - 1]
            if left_agrees and right_agrees:
                return np.concatenate([left[:i], window, right[j:]])
            reach_left = reach_left if left_agrees else 2 * (len(left) - i)
            reach_right = reach_right if right_agrees else 2 * j

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """The tokens of a text from those of its parts, joined in pairs until one is left."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


def _lists(encoded: list[np.ndarray]) -> pa.ListArray:
    ends = np.append(0, np.cumsum([len(ids) for ids in encoded])).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *encoded])))


_IDS = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType()))])


def encode(docs: DataFrame, definition: bytes, part_chars: int = 16_384) -> DataFrame:
    """``docs`` with the column ``text`` replaced by ``ids``, the tokens of the whole text.

    ``definition`` is the content of a tokenizer's JSON file. Tokens equal those of its
    library without added begin and end tokens; strings of special tokens in a text
    become these tokens. Texts of up to ``part_chars`` characters are encoded where they
    lie. Longer ones are halved until the parts are that short; parts are encoded in
    parallel and joined again, whether or not there is a space in the whole text.
    Null and empty texts have no tokens. Repeated rows are kept. A column ``ids`` is replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    others = [c for c in docs.columns if c.lower() not in ("text", "ids")]
    docs = docs.select(*[F.col(f"`{c}`") for c in others], "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > part_chars

    def encoded(rows: DataFrame) -> DataFrame:
        def start():
            tokenizer = ByteTokenizer(shared.value)
            return lambda batch: [_lists(tokenizer.encode(texts_of(batch, "text")))]
        return append_columns(rows, _IDS, start).drop("text")

    # Numbered once, when written, so that parts of a text find each other even if a task runs again.
    own = F.struct(F.lit(True).alias("first"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    numbered = written(docs.where(long).select(F.monotonically_increasing_id().alias("row"), own.alias("own"), "text"), "long-texts")

    def cut(batches):
        tokenizer = ByteTokenizer(shared.value)
        for batch in batches:
            for one in slices(batch, 1):
                parts = list(tokenizer.halves(one.column("text")[0].as_py(), part_chars))
                owner = pa.concat_arrays([one.column("own"), pa.nulls(len(parts) - 1, one.column("own").type)])
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(one.column("row")[0], len(parts)), owner, pa.array(range(len(parts)), pa.int32()), pa.array(parts)],
                    ["row", "own", "part", "text"])

    parts = numbered.mapInArrow(cut, T.StructType([*numbered.schema.fields[:2], T.StructField("part", T.IntegerType()),
                                                   T.StructField("text", T.StringType())]))
    # A given number of partitions stays as it is, however few bytes there are: encoding is what takes time.
    spread = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row", "part")
    gathered = encoded(spread).groupBy("row").agg(
        F.first("own", ignorenulls=True).alias("own"), F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))

    def start_joining():
        tokenizer = ByteTokenizer(shared.value)
        return lambda batch: [_lists([tokenizer.join_all([ids.values.to_numpy() for ids in parts.values.field("ids")])
                                      for parts in batch.column("parts")])]

    joined = append_columns(gathered, _IDS, start_joining).select(
        *[F.col(f"own.c{i}").alias(c) for i, c in enumerate(others)], "ids")
    return encoded(docs.where(~long)).unionByName(joined)


def decode(encoded: DataFrame, definition: bytes) -> DataFrame:
    """``encoded`` with ``text``, decoded from its ``ids`` with special tokens as their strings; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(definition)

    def start():
        tokenizer = ByteTokenizer(shared.value)
        return lambda batch: [tokenizer.decode(batch.column("ids"))]

    return append_columns(encoded, T.StructType([T.StructField("text", T.StringType())]), start)

"""Word sequences that occur together more often than their parts: counted by dynamic itemset counting."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import slices, written
from carelake.operators.keys import spread_null_key

# Lower-cases A-Z, turns every separator of pieces into a full stop and tabs into spaces. A full stop is never part of a word.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz .........")
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Rows that a task hands to Spark at a time.
_ROWS = 100_000


class _Words(dict):
    """Numbers words in the order they are first asked for; 0 is the gap between pieces."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


class _Marks:
    """A set of hashes as a bit table of fixed size: it never misses a member, but may report others."""

    def __init__(self, table: np.ndarray):
        self.table, self.last = table, np.uint64(len(table) * 8 - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & self.last
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class _Block:
    """Some words of one language as numbers, and the hashes of the phrases that they form."""

    def __init__(self, lang: str, longest: int):
        self.lang, self.longest, self.seed = lang, longest, zlib.crc32(lang.encode())
        self.ids, self.parts = _Words({b".": 0}), []

    def add(self, texts: list[str]) -> int:
        tokens = ".".join(texts).encode().translate(_FOLD).replace(b".", b" . ").split()
        tokens.append(b".")
        self.parts.append(np.fromiter(map(self.ids.__getitem__, tokens), np.int32, len(tokens)))
        return len(tokens)

    def phrases(self) -> Iterator[tuple[int, np.ndarray, np.ndarray | None, np.ndarray]]:
        """For each size: the places where phrases start, and the hashes at all places of phrases one word shorter and of these."""
        self.parts = [np.concatenate(self.parts)]
        ids = self.parts[0]
        of_word = np.fromiter((xxhash.xxh64_intdigest(w, self.seed) for w in self.ids), np.uint64, len(self.ids))
        hashes, inside = of_word[ids], ids > 0
        yield 1, np.flatnonzero(inside), None, hashes
        for size in range(2, self.longest + 1):
            shorter, inside = hashes, inside[:-1] & inside[1:]
            hashes = (shorter[:-1] * _MIX + of_word[ids[size - 1:]]) ^ (shorter[:-1] >> np.uint64(29))
            yield size, np.flatnonzero(inside), shorter, hashes

    def due(self, reached: _Marks, finished: _Marks, words_due: bool) -> Iterator[pa.RecordBatch]:
        """Counts by hash of the phrases whose parts have both reached the threshold, and not a whole cycle ago."""
        for size, at, shorter, hashes in self.phrases():
            if shorter is not None:
                left, right = shorter[at], shorter[at + 1]
                live = reached.has(left) & reached.has(right)
                at = at[live & ~(finished.has(left) & finished.has(right))]
            elif not words_due:
                continue
            found, counts = np.unique(hashes[at].astype(np.uint32), return_counts=True)
            yield from slices(pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(size, pa.int32()), len(found)), pa.array(found.view(np.int32)), pa.array(counts.astype(np.int64))],
                ["size", "hash", "n"]))

    def frequent(self, reached: _Marks) -> Iterator[pa.RecordBatch]:
        """The phrases that have reached the threshold, with their counts; the number of words travels as a phrase of none."""
        names = ["lang", "phrase", "size", "n"]
        for size, at, _, hashes in self.phrases():
            if size == 1:
                vocabulary = pa.array(list(self.ids), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([self.lang]), pa.array([""]), pa.array([0], pa.int32()), pa.array([len(at)])], names)
            at, counts = self._distinct(at[reached.has(hashes[at])], size)
            for start in range(0, len(at), _ROWS):
                some = at[start:start + _ROWS]
                words = [vocabulary.take(pa.array(self.parts[0][some + k])) for k in range(size)]
                phrases = pc.binary_join_element_wise(*words, " ") if size > 1 else words[0]
                yield pa.RecordBatch.from_arrays([pa.repeat(self.lang, len(some)), phrases, pa.repeat(pa.scalar(size, pa.int32()), len(some)),
                                                  pa.array(counts[start:start + _ROWS])], names)

    def _distinct(self, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """One place of every distinct phrase of ``size`` words among those that start at ``at``, and their counts."""
        ids, many = self.parts[0], len(self.ids)
        label, labels = ids[at].astype(np.int64), many
        for k in range(1, size):
            if labels * many >= 2 ** 63:
                kinds, label = np.unique(label, return_inverse=True)
                labels = len(kinds)
            label, labels = label * many + ids[at + k], labels * many
        order = np.argsort(label)
        label = label[order]
        first = np.flatnonzero(np.diff(label, prepend=-1))
        return at[order[first]], np.diff(first, append=len(at)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch], longest: int, most: int = 1_000_000) -> Iterator[_Block]:
    """The texts of a task as blocks by language, of which about ``most`` words are held at a time."""
    blocks: dict[str, _Block] = {}
    held = 0
    for batch in batches:
        texts = batch.column("text")
        lang = batch.column("lang").dictionary_encode()
        for code, name in enumerate(lang.dictionary.to_pylist()):
            rows = np.flatnonzero(np.asarray(lang.indices) == code)
            for part in np.array_split(rows, 1 + len(rows) // 500):
                if name not in blocks:
                    blocks[name] = _Block(name, longest)
                held += blocks[name].add(texts.take(pa.array(part)).to_pylist())
                if held >= most:
                    while blocks:
                        yield blocks.popitem()[1]
                    held = 0
    while blocks:
        yield blocks.popitem()[1]


def _marks(table: Broadcast) -> _Marks:
    return _Marks(np.frombuffer(zlib.decompress(table.value), np.uint8))


def _scan(shard: DataFrame, longest: int, reached: Broadcast, finished: Broadcast, words_due: bool) -> DataFrame:
    """The phrases of a shard that are due, counted by hash per task and block."""
    def run(batches):
        marks = _marks(reached), _marks(finished)
        for block in _blocks(batches, longest):
            yield from block.due(*marks, words_due)

    return shard.select("lang", "text").mapInArrow(run, "size int, hash int, n long")


def _frequent(texts: DataFrame, longest: int, reached: Broadcast) -> DataFrame:
    """The phrases whose hashes have reached the threshold, counted as texts per task and block."""
    def run(batches):
        marks = _marks(reached)
        for block in _blocks(batches, longest):
            yield from block.frequent(marks)

    return texts.select("lang", "text").mapInArrow(run, "lang string, phrase string, size int, n long")


def _bit_table(hashes: DataFrame, bits: int) -> np.ndarray:
    """The hashes as a table of ``2**bits`` bits, put together by Spark; its size doesn't depend on the data."""
    at = F.col("hash").cast("long").bitwiseAND((1 << bits) - 1) + 1  # Spark counts places from 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(at).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("marks"))
    table = np.zeros((1 << bits) // 8, np.uint8)
    for block, marks in blocks.collect():
        start = (block - 1) * len(marks)
        table[start:start + len(marks)] = np.frombuffer(marks, np.uint8)
    return table


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = 2, bits: int = 26) -> DataFrame:
    """Exact counts of phrases up to ``longest`` words that occur ``least`` times or more, per language.

    The documents are dealt over ``shards`` by their texts, and these are scanned in a
    cycle; ``docs`` is read in every step, so pass a stored table. Words count
    from the start. A longer phrase starts as soon as both its parts (without its last
    and without its first word) have been seen ``least`` times, and is counted for one
    full cycle from there, while shorter ones still run. A phrase can't be frequent
    unless its parts are, so none is missed.

    Which phrases have reached the threshold is found from sums by hash and sent to the
    tasks as two tables of ``2**bits`` bits. The phrases found are then counted as texts,
    in one more pass, so clashes of hashes cost time but change no count. With more than about ``2**bits / 4`` frequent phrases
    the tables let most phrases through, so raise ``bits`` for larger corpora.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null: empty); other columns are ignored.
    Returns ``lang, phrase, size, n``; the row of size 0 of each language has its number of words.
    """
    spark = docs.sparkSession
    texts = docs.where("text <> ''").select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    shard = F.pmod(F.xxhash64("text"), F.lit(shards))

    def send(table: np.ndarray) -> Broadcast:
        return spark.sparkContext.broadcast(zlib.compress(table.tobytes(), 1))

    reached, sent = [np.zeros((1 << bits) // 8, np.uint8)], []
    open_parts = None
    for step in range(1, shards * longest + 1):
        ended = max(0, step - 1 - shards)
        if step > shards and np.array_equal(reached[-1], reached[ended]):
            break
        sent.append(send(reached[-1]))
        sizes = _scan(texts.where(shard == (step - 1) % shards), longest, sent[-1], sent[ended], words_due=step <= shards)
        if open_parts is not None:
            sizes = sizes.unionByName(open_parts)
        sums = written(sizes.groupBy("size", "hash").agg(F.sum("n").alias("n")), "parts", compression="zstd")
        # By now all phrases of some sizes have had their cycle.
        open_parts = sums.where((F.col("n") < least) & (F.col("size") * shards > step))
        reached.append(reached[-1] | _bit_table(sums.where(F.col("n") >= least), bits))
    return _frequent(texts, longest, send(reached[-1])).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= least) | (F.col("size") == 0))


def _with_count(rows: DataFrame, part: str, counts: DataFrame, common: DataFrame, name: str) -> DataFrame:
    """``rows`` with the count of the phrase in column ``part``.

    Very common parts belong to many phrases; they are few and are broadcast. Any other
    part belongs to a bounded number of phrases and is looked up by a shuffle.
    """
    small = common.select("lang", F.col("phrase").alias(part), F.col("n").alias("_common"))
    rest = counts.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), F.col("n").alias("_n"))
    first = rows.join(F.broadcast(small), ["lang", part], "left")
    wanted = spread_null_key(F.when(F.col("_common").isNull(), F.col(part)), [F.col("lang"), F.col("phrase"), F.col("k")])
    joined = first.withColumn("_wanted", wanted).join(
        rest, (F.col("lang") == F.col("_lang")) & (F.col("_wanted") == F.col("_part")), "left")
    return joined.withColumn(name, F.coalesce("_common", "_n")).drop("_common", "_wanted", "_lang", "_part", "_n")


def _words(phrase: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
                 shards: int = 2, bits: int = 26) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than either occurs.

    A phrase with count ``a`` is cut after each word into parts with counts ``l`` and
    ``r``; its score is the least floor(1000000 * a * a / (l * r)), of ties the first cut.
    Phrases that lie in a longer one with at least ``covered`` percent of their count are
    left out. Equal scores go by count, then phrase. ``n`` is the language's number of words.

    Texts are lower-cased (A-Z) and split at ``. , ; : ! ?`` and line ends; words are what
    spaces and tabs separate. Null texts are empty, a null language is ``und``; repeated
    rows count each time. A table without phrases gives an empty result.
    Returns ``lang, rank, phrase, a, l, r, n, score``.
    """
    counts = written(count_phrases(docs, longest, least, shards, bits), "counts")
    words_total = counts.where("size = 0").select("lang", "n")
    total = words_total.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # The counts of one size sum up to the number of words at most, so each size has at most 2000 of these.
    frequent = counts.where("size > 0")
    common = frequent.where(F.col("size") < longest).where(F.col("n") > total / 2000)
    phrases = frequent.where("size > 1")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _words(F.col("phrase"), F.lit(1), F.col("k")).alias("left"),
                       _words(F.col("phrase"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    cuts = _with_count(_with_count(cuts, "left", frequent, common, "l"), "right", frequent, common, "r")
    a, l, r = (F.col(c).cast("decimal(16,0)") for c in "alr")
    exact = cuts.withColumn("above", (a * a).cast("decimal(31,0)") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", l * r)
    best = exact.withColumn("score", F.expr("above div below")).groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # The most frequent longer phrase around each phrase of two words or more.
    spans = [F.struct(F.lit(i).alias("i"), F.lit(k).alias("k"), F.lit(size).alias("of"))
             for size in range(3, longest + 1) for k in range(2, size) for i in range(1, size - k + 2)]
    if spans:
        around = phrases.where("size > 2").withColumn("span", F.explode(F.array(*spans))).where("span.of = size").groupBy(
            "lang", _words(F.col("phrase"), F.col("span.i"), F.col("span.k")).alias("phrase")).agg(F.max("n").alias("longer"))
        best = best.join(around, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))

    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    # The first ranks of each of 64 parts hold those of the language, so no task sorts all its phrases.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= top)
    return ranked.join(F.broadcast(words_total), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

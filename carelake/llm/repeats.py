"""Remove long passages that repeat across or within documents, by suffix arrays of the places that can repeat."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, keep_where, slices, texts_of, written

GRAM = 32
# Frequent anchors are spread over so many groups.
SALTS = 64
# A place packs a check of the text (15 bits), the first window start (32), a flag for places that are compared
# in any case, and the number of starts (7).
_TEXT, _START, _SELF = 40, 8, 128
_ODD = [np.uint64(c) for c in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes at every place, from hashes of 1, 2, 4, 8 and 16."""
    h = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    for step, odd in enumerate(_ODD):
        h = h[:-(1 << step)] * odd + h[1 << step:]
        h ^= h >> np.uint64(31)
    return h


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _mixed(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to each end, 100 to 168 apart, from the grams that cover them."""
    h = (ends - starts).astype(np.uint64)
    for k, odd in enumerate([*_ODD, _ODD[0]]):
        h = (h ^ hashes[np.minimum(starts + GRAM * k, ends - GRAM)]) * odd
        h ^= h >> np.uint64(32)
    return h


def sampled_places(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts that share their smallest gram: text, first start, count, anchor, content, repeats in itself.

    Equal windows of ``length`` bytes have equal smallest grams, so a window can only repeat
    where its run's anchor does.
    """
    none = np.zeros(0, int)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64), none.astype(bool)
    ends = np.cumsum([len(t) for t in texts])
    width = length - GRAM + 1
    hashes = gram_hashes(data)
    low = _window_minima(hashes, width)
    text = np.searchsorted(ends, np.arange(len(low)), "right")
    whole = np.arange(len(low)) + length <= ends[text]
    new = np.r_[True, (low[1:] != low[:-1]) | (text[1:] != text[:-1])]
    first = np.flatnonzero(new)
    # A run may go on for long in monotonous text; it is cut to what a place can hold.
    run = np.arange(len(low)) - np.repeat(first, np.diff(np.r_[first, len(low)]))
    first = np.flatnonzero((new | (run % width == 0)) & whole)
    count = np.minimum(np.diff(np.r_[first, len(low)]), np.minimum(width, ends[text[first]] - length + 1 - first))
    anchor = low[first]
    twice = np.zeros(len(first), bool)
    for i in range(0, len(first), 20_000):
        part = slice(i, i + 20_000)
        near = first[part, None] + np.arange(2 * width - 1)
        inside = np.arange(2 * width - 1) < (count[part] + width - 1)[:, None]
        same = hashes[np.minimum(near, len(hashes) - 1)] == anchor[part, None]
        twice[part] = (same & inside).sum(1) > 1
    own = first - (ends - [len(t) for t in texts])[text[first]]
    return text[first], own, count, anchor, _mixed(hashes, first, first + count - 1 + length), twice


def spread(anchor: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers that split frequent anchors by ``near``, and which places have such an anchor.

    An anchor counts as frequent from one in a thousand places of a block. One of its places
    stays in group 0, to tell those of other blocks that the anchor has more groups.
    """
    _, one, which, count = np.unique(anchor, return_index=True, return_inverse=True, return_counts=True)
    hot = count[which] > 20 + len(anchor) // 1000
    salt = np.where(hot, 1 + near % (SALTS - 1), 0)
    salt[one] = 0
    return salt, hot


def suffix_array(values: np.ndarray) -> np.ndarray:
    """The order of all suffixes of positive ``values``, by a difference cover modulo 3.

    Sorts and names the triples at two of every three places, orders those suffixes by
    recursion on the names, the others by their first value and the suffix behind it, and
    merges the two. Keys are packed in 63 bits: for up to 1.5 million values.
    """
    n = len(values)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: values[i:].tolist()), int)
    v = np.concatenate([values, np.zeros(4, np.int64)]).astype(np.int64)
    bits = int(v.max()).bit_length()
    one, two = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([one, two])
    keys = v[sample] << 2 * bits | v[sample + 1] << bits | v[sample + 2]
    order = np.argsort(keys, kind="stable")
    fresh = np.r_[True, np.diff(keys[order]) != 0]
    if not fresh.all():
        names = np.empty(len(sample), np.int64)
        names[order] = np.cumsum(fresh)
        order = suffix_array(names)
    sample = sample[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    wide = len(sample).bit_length()
    by_one = lambda i: v[i] << wide | rank[i + 1]
    by_two = lambda i: (v[i] << bits | v[i + 1]) << wide | rank[i + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(by_one(rest), kind="stable")]
    sample = sample[sample < n]
    before = np.searchsorted(by_one(sample[sample % 3 == 1]), by_one(rest)) + np.searchsorted(by_two(sample[sample % 3 == 2]), by_two(rest))
    merged = np.empty(n, int)
    taken = np.zeros(n, bool)
    taken[np.arange(len(rest)) + before] = True
    merged[taken], merged[~taken] = rest, sample
    return merged


def _classify(batches):
    """Goes through places sorted by anchor, group, content, document and start, and drops those whose anchor is unique.

    A place whose content came before is a repeat as a whole. The first of each content is
    open if its anchor has other contents too, or if one of its places is flagged: it may repeat
    within itself or in other groups.
    """
    names = ["anchor", "salt", "content", "doc_id", "place"]
    head = [np.zeros(0, np.int64)] * 5
    for batch in batches:
        old = len(head[0])
        anchor, salt, content, doc, place = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(head, names)]
        at = np.arange(len(anchor))
        new_anchor = np.r_[True, (anchor[1:] != anchor[:-1]) | (salt[1:] != salt[:-1])]
        new = new_anchor | np.r_[True, content[1:] != content[:-1]]
        first = np.maximum.accumulate(np.where(new, at, 0))
        first_of_anchor = np.maximum.accumulate(np.where(new_anchor, at, 0))
        # Rows that repeat a document are no repeats of text.
        again = (doc != doc[first]) | (place | _SELF != place[first] | _SELF)
        opened = new & ~new_anchor
        opened[first_of_anchor[opened]] = True
        flag = np.zeros(len(anchor), np.int64)
        flag[first[place & _SELF > 0]] = _SELF
        opened |= flag > 0
        pick = np.flatnonzero(opened | again & (at >= old))
        yield pa.RecordBatch.from_arrays([pa.array(x[pick]) for x in (anchor, salt, doc, place | flag, opened)], ["anchor", "salt", "doc_id", "place", "open"])
        keep = [first_of_anchor[-1], first[-1]]
        head = [x[keep] for x in (anchor, salt, content, doc, place)]


def _runs(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Single window starts as places, those that follow one another joined, up to 100 at a time."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (place[1:] - place[:-1] != 1 << _START)][:len(doc)]
    first = np.flatnonzero(new)
    run = np.arange(len(doc)) - np.repeat(first, np.diff(np.r_[first, len(doc)]))
    first = np.flatnonzero(run % 100 == 0)
    return doc[first], place[first] + np.diff(np.r_[first, len(doc)])


def _compare(length: int, size: int):
    """Finds the windows that repeat among open places, which come sorted by anchor with their text.

    Shards of about ``size`` bytes are sorted by suffix; equal windows are then neighbours. Of
    an anchor that lies in several shards (one at the border, or with a flagged place), the first
    of each class is returned with a key for the other shards.
    """
    def shard(rows, border):
        anchor, doc, place, texts = rows
        sizes = np.array([len(t) for t in texts])
        data = np.frombuffer(b"\0".join(texts) + bytes(length), np.uint8)
        values = data[:len(data) - length].astype(np.int64) + 2
        begin = np.cumsum(sizes + 1) - sizes - 1
        values[begin[1:] - 1] = 1
        count = sizes - length + 1
        owner = np.repeat(np.arange(len(texts)), count)
        start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        row = np.full(len(values), -1)
        row[begin[owner] + start] = np.arange(len(owner))
        row = row[suffix_array(values)]
        row = row[row >= 0]
        at = begin[owner[row]] + start[row]
        # Neighbours whose first 100 bytes agree are of one class.
        same = np.ones(max(0, len(at) - 1), bool)
        words = np.lib.stride_tricks.sliding_window_view(data, 4)
        for k in [*range(0, length - 4, 4), length - 4]:
            live = np.flatnonzero(same)
            same[live] = (words[at[live] + k] == words[at[live + 1] + k]).all(1)
        group = np.cumsum(np.r_[True, ~same])[:len(at)]
        where = (place[owner[row]] & -256 & ~np.int64(0)) + (start[row] << _START)
        order = np.lexsort((where, doc[owner[row]], group))
        group, where, row, at = group[order], where[order], row[order], at[order]
        docs = doc[owner[row]]
        leads = np.r_[True, group[1:] != group[:-1]][:len(group)]
        lead = np.maximum.accumulate(np.where(leads, np.arange(len(group)), 0))
        again = (docs != docs[lead]) | (where != where[lead])
        d, p = _runs(docs[again], where[again])
        yield pa.RecordBatch.from_arrays([pa.array(d), pa.array(p), pa.array([None] * len(d), pa.int64())], ["doc_id", "place", "key"])
        shared = leads & np.isin(anchor[owner[row]], np.concatenate([anchor[place & _SELF > 0], np.array(border, np.int64)]))
        if shared.any():
            keys = _mixed(gram_hashes(data), at[shared], at[shared] + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(docs[shared]), pa.array(where[shared] + 1), pa.array(keys)], ["doc_id", "place", "key"])

    def run(batches):
        held, total, previous = [], 0, []
        for batch in batches:
            for part in slices(batch, size):
                rows = [part.column(c).to_numpy() for c in ("anchor", "doc_id", "place")] + [part.column("text").to_pylist()]
                if held and total + part.nbytes > size:
                    merged = [np.concatenate(x) for x in list(zip(*held))[:3]] + [[t for h in held for t in h[3]]]
                    yield from shard(merged, [*previous, rows[0][0]])
                    previous, held, total = [merged[0][-1]], [], 0
                held.append(rows)
                total += part.nbytes
        if held:
            merged = [np.concatenate(x) for x in list(zip(*held))[:3]] + [[t for h in held for t in h[3]]]
            yield from shard(merged, previous)

    return run


def _check(text: bytes) -> int:
    return zlib.crc32(text) & 0x7FFF


def repeated_places(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, places`` of all windows of ``length`` bytes that also start earlier."""
    def sample(batches):
        for batch in batches:
            for part in slices(batch):
                texts = [t.encode() for t in texts_of(part, "text")]
                text, start, count, anchor, content, twice = sampled_places(texts, length)
                check = np.array([_check(t) for t in texts])[text]
                doc = part.column("doc_id").take(pa.array(text))
                salt, hot = spread(anchor, doc.to_numpy() + start)
                place = check << _TEXT | start << _START | (twice | hot) * _SELF | count
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor.view(np.int64)), pa.array(salt), pa.array(content.view(np.int64)), doc, pa.array(place)],
                    ["anchor", "salt", "content", "doc_id", "place"])

    places = docs.mapInArrow(sample, "anchor long, salt long, content long, doc_id long, place long")
    found = written(places.repartition("anchor", "salt").sortWithinPartitions("anchor", "salt", "content", "doc_id", "place").mapInArrow(
        _classify, "anchor long, salt long, doc_id long, place long, open boolean"), "repeated-places")

    def cut(batches):
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc, text, places in zip(part.column("doc_id").to_pylist(), texts_of(part, "text"), part.column("places").to_pylist()):
                    text = text.encode()
                    check = _check(text)
                    for p in places:
                        if p["place"] >> _TEXT == check:
                            start = p["place"] >> _START & 0xFFFFFFFF
                            out.append((p["anchor"], p["salt"], doc, p["place"], text[start:start + (p["place"] & 127) - 1 + length]))
                columns = list(zip(*out)) or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.binary()])],
                    ["anchor", "salt", "doc_id", "place", "text"])

    # A document's places are fewer than its bytes.
    opened = found.where("open").groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "salt", "place")).alias("places"))
    contexts = docs.join(opened, "doc_id").select("doc_id", "text", "places").mapInArrow(
        cut, "anchor long, salt long, doc_id long, place long, text binary")
    compared = written(contexts.repartition("anchor", "salt").sortWithinPartitions("anchor").mapInArrow(
        _compare(length, 1_200_000), "doc_id long, place long, key long"), "compared-places")
    shared = compared.where("key is not null")
    earliest = shared.groupBy("key").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    later = shared.join(earliest, "key").where(F.struct("doc_id", "place") != F.col("first"))
    everything = found.where("not open").select("doc_id", "place").unionByName(
        compared.where("key is null").select("doc_id", "place")).unionByName(later.select("doc_id", "place"))
    return everything.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def mark_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``rest``, the bytes of their text that are left.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a document
    with a smaller ``doc_id``, or before it in the same one. Strings are judged on the whole
    input, never across documents. Null texts are empty. Rows without ``doc_id`` have no place
    in the order; they neither lose text nor count as earlier. Rows that repeat a document
    are treated as one, so none of them loses what the other keeps; different texts with
    one id are told apart, and follow one another in the order of a checksum. Columns of these names are replaced.
    """
    places = repeated_places(docs.select("doc_id", "text").where("doc_id is not null"), length).withColumnRenamed("doc_id", "_id")

    def start():
        def compute(batch):
            sizes, removed, spans, rest = [], [], [], []
            for text, places in zip(texts_of(batch, "text"), batch.column("places")):
                data = text.encode()
                p = np.asarray(places.values) if places.is_valid else np.zeros(0, np.int64)
                p = p[p >> _TEXT == _check(data)]
                begin = p >> _START & 0xFFFFFFFF
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, begin, 1)
                np.add.at(edge, begin + (p & 127) - 1 + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                spans.append(int((np.diff(np.r_[0, gone.astype(np.int8)]) == 1).sum()))
                rest.append(np.frombuffer(data, np.uint8)[~gone].tobytes() if removed[-1] else data)
            return [sizes, removed, spans, rest]
        return compute

    return append_columns(docs.join(places, F.col("doc_id") == F.col("_id"), "left").drop("_id"), T.StructType([
        T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()), T.StructField("rest", T.BinaryType())]), start).drop("places")


def cut_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """All rows of ``docs`` with the text that ``mark_repeats`` leaves, and ``n_chars``, if there, set to its length.

    A character of which only some bytes repeat is dropped, as are replacement characters in
    texts that are cut. Null texts stay null.
    """
    aside = {c: f"_own_{n}" for n, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    marked = mark_repeats(docs.withColumnsRenamed(aside), length)
    left = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.replace(
        F.make_valid_utf8(F.col("rest").cast("string")), F.lit("\ufffd"), F.lit("")))
    cut = marked.withColumn("text", left)
    return cut.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(f"`{aside.get(c, c)}`").alias(c)
                        for c in docs.columns])

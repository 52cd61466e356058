"""Near-duplicate documents by SimHash fingerprints that meet at the words of a covering code."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, keep_where, texts_of, written
from carelake.operators.components import connected_components

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Anchors are pairs of words of the binary Golay code: 23 bits each, any 23 bits lie within 3 of exactly one word.
BLOCK, RADIUS, GENERATOR = 23, 3, 0b101011100011


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> np.int64:
    """Bitwise majority of the XXH64 hashes of all word shingles; 0 for a text without words."""
    words = text.encode().translate(_LOWER).split()
    if not words:
        return np.int64(0)
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle)])) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    # A slice at a time: a bit takes a byte here.
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return np.packbits(ones * 2 > len(hashes)).view(np.int64)[0]


def add_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, a long; null texts have no words."""
    def start():
        return lambda batch: [pa.array(np.array([fingerprint(t, shingle) for t in texts_of(batch, "text")], np.int64))]

    return append_columns(docs, T.StructType([T.StructField("fingerprint", T.LongType())]), start)


def _remainders(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the code's generator: 0 for code words."""
    r = words.copy()
    for bit in range(BLOCK - 1, 10, -1):
        r = np.where(r >> bit & 1, r ^ GENERATOR << (bit - 11), r)
    return r


def error_patterns(reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All 23-bit patterns of at most ``reach`` bits, sorted by remainder; their weights; where each remainder starts.

    A word differs from the code words near it by exactly the patterns with its own remainder.
    """
    patterns = np.array([sum(1 << b for b in bits) for w in range(reach + 1) for bits in combinations(range(BLOCK), w)])
    weights = np.bitwise_count(patterns).astype(int)
    remainder = _remainders(patterns)
    order = np.lexsort((weights, remainder))
    return patterns[order], weights[order], np.searchsorted(remainder[order], np.arange((1 << 11) + 1))


def anchors(prints: np.ndarray, distance: int, tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(index, anchor, home) for all anchors that a fingerprint must visit.

    Its home is the one anchor within the covering radius. A fingerprint at most
    ``distance`` bits away is within radius + distance of that home, so it comes there too.
    """
    patterns, weights, starts = tables
    low = (1 << BLOCK) - 1
    index, anchor, excess = np.arange(len(prints)), np.zeros(len(prints), np.int64), np.zeros(len(prints), int)
    for shift in (0, BLOCK):
        block = prints[index] >> shift & low
        remainder = _remainders(block)
        count = starts[remainder + 1] - starts[remainder]
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(starts[remainder], count)
        excess = np.repeat(excess, count) + np.maximum(weights[at] - RADIUS, 0)
        near = excess <= distance
        index, excess = np.repeat(index, count)[near], excess[near]
        anchor = (np.repeat(anchor, count) << BLOCK | np.repeat(block, count) ^ patterns[at])[near]
    return index, anchor, excess == 0


def _joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For 0..size-1 the smallest number that it is linked to through pairs (a, b)."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(anchor: np.ndarray, home: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of whole anchors: each linked one with the first of its group there."""
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    size = np.diff(np.r_[first, len(anchor)])
    group = np.repeat(np.arange(len(first)), size)
    hosts = np.flatnonzero(home & (size[group] > 1))
    a, b = [np.zeros(0, int)], [np.zeros(0, int)]
    ends = np.cumsum(size[group[hosts]])
    cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, 2_000_000), "right")
    for hs in np.split(hosts, np.unique(cuts)):
        n = size[group[hs]]
        x = np.repeat(hs, n)
        y = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[group[hs]], n)
        near = (np.bitwise_count((prints[x] ^ prints[y]).view(np.uint64)) <= distance) & (x != y)
        a.append(x[near])
        b.append(y[near])
    label = _joined(len(prints), np.concatenate(a), np.concatenate(b))
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def _meet(distance: int, most: int):
    """Compares anchor by anchor over sorted rows; of an anchor with over ``most`` rows, its fingerprints come back without a partner."""
    def run(batches):
        held, crowded = None, None

        def out(a, b, alone=False):
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b, mask=np.full(len(b), alone))], ["a", "b"])

        for batch in batches:
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "home", "fingerprint")]
            if crowded is not None:
                more = np.searchsorted(rows[0], crowded, "right")
                yield out(rows[2][:more], rows[2][:more], alone=True)
                rows = [r[more:] for r in rows]
                if not len(rows[0]):
                    continue
                crowded = None
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            last = np.searchsorted(rows[0], rows[0][-1], "left")
            full, held = [r[:last] for r in rows], [r[last:] for r in rows]
            if len(held[0]) > most:
                yield out(held[2], held[2], alone=True)
                crowded, held = held[0][0], None
            yield from _settle(full, distance, most, out)
        if held is not None:
            yield from _settle(held, distance, most, out)

    return run


def _settle(rows: list[np.ndarray], distance: int, most: int, out):
    if not len(rows[0]):
        return
    first = np.flatnonzero(np.r_[True, rows[0][1:] != rows[0][:-1]])
    size = np.diff(np.r_[first, len(rows[0])])
    many = np.repeat(size > most, size)
    if many.any():
        yield out(rows[2][many], rows[2][many], alone=True)
        rows = [r[~many] for r in rows]
    if len(rows[0]):
        yield out(*_compare(*rows, distance))


def link_fingerprints(prints: DataFrame, distance: int = 2, most: int = 2_000) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fingerprint`` values at most ``distance`` (1 or 2) bits apart.

    Every fingerprint goes to its home anchor and to all anchors within covering radius
    plus distance; each anchor's guests are compared with those at home there and linked
    as a tree, not pair by pair. Where more than ``most`` meet, they are not compared:
    each goes to itself and its 64 one-bit neighbours instead. Two fingerprints within two
    bits share such a neighbour, and at most 65 distinct ones can meet at it.
    """
    if distance not in (1, 2):
        raise ValueError("distance must be 1 or 2")
    tables = error_patterns(RADIUS + distance)

    def visit(batches):
        for batch in batches:
            own = batch.column("fingerprint").to_numpy()
            for i in range(0, len(own), 4_000):
                index, anchor, home = anchors(own[i:i + 4_000], distance, tables)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(home), pa.array(own[i:i + 4_000][index])], ["anchor", "home", "fingerprint"])

    visits = prints.select("fingerprint").where("fingerprint is not null").distinct().mapInArrow(
        visit, "anchor long, home boolean, fingerprint long")
    met = written(visits.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _meet(distance, most), "a long, b long"), "fingerprint-links")
    crowd = met.where("b is null").select("a").distinct()
    neighbour = F.explode(F.expr("concat(array(a), transform(sequence(0, 63), i -> a ^ shiftleft(1L, i)))"))
    sets = crowd.select("a", neighbour.alias("key")).groupBy("key").agg(F.collect_set("a").alias("near"))
    if distance == 1:
        sets = sets.withColumn("near", F.expr("if(array_contains(near, key), near, array())"))
    star = sets.where("size(near) > 1").select(F.explode("near").alias("a"), F.array_min("near").alias("b"))
    return met.where("b is not null").unionByName(star.where("a <> b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    A component holds all documents that links of at most ``distance`` differing bits
    connect; its id is its smallest ``doc_id`` (null if none has one). Null and empty texts
    have fingerprint 0 and link like any other.
    """
    prints = written(add_fingerprints(docs.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = connected_components(link_fingerprints(distinct, distance))
    named = distinct.join(nodes, distinct["fingerprint"] == nodes["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest ``doc_id``; columns as in ``docs``.

    Of rows that repeat a ``doc_id``, one stays. Rows without an id can't be told apart and all stay.
    """
    first = near_duplicates(docs, shingle, distance).where("doc_id = component_id").select(
        F.col("doc_id").alias("first_id")).distinct()
    # A doc_id has one row, but for repeated ones; the join has already brought these together.
    turn = F.row_number().over(Window.partitionBy("doc_id", F.when(F.isnull("doc_id"), F.xxhash64("text"))).orderBy(
        F.xxhash64("text")))
    return keep_where(docs, lambda d: d.join(first, F.col("doc_id") == F.col("first_id"), "left").withColumn("turn", turn),
                      "doc_id is null or (first_id is not null and turn = 1)")

"""Find benchmark passages in documents with suffix arrays over shards of the documents."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, keep_where, texts_of
from carelake.session import checkpoint

# Words are runs of digits, letters (A-Z lower-cased) and non-ASCII characters.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_FIELDS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(T.ArrayType(T.IntegerType()))),
    T.StructField("matches", T.ArrayType(T.StructType([
        T.StructField("item_id", T.StringType()), T.StructField("length", T.IntegerType()),
        T.StructField("doc_word", T.IntegerType()), T.StructField("item_word", T.IntegerType())]))),
])


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLD).split()


def _keys(tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, fill: int = 0) -> np.ndarray:
    """The first ``width`` tokens from each start as byte strings that sort like the token sequences."""
    at = starts[:, None] + np.arange(width)
    inside = np.arange(width) < lengths[:, None]
    rows = np.where(inside, tokens[np.minimum(at, len(tokens) - 1)], fill).astype(">u4")
    return np.ascontiguousarray(rows).view(f"S{4 * width}").ravel()


class TestWindows:
    """All windows of ``width`` words of the benchmark items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str, str]], width: int):
        words = [split_words(text) for _, text in items]
        self.width, self.ids = width, np.array([i for i, _ in items], dtype=object)
        self.vocabulary = {w: n for n, w in enumerate(sorted(set(itertools.chain.from_iterable(words))), 1)}
        tokens, starts, lengths, owner, offset = [], [], [], [], []
        for n, ws in enumerate(words):
            if ws:
                size = min(width, len(ws))
                count = len(ws) - size + 1
                starts.append(len(tokens) + np.arange(count))
                lengths.append(np.full(count, size))
                owner.append(np.full(count, n))
                offset.append(np.arange(count))
                tokens += [self.vocabulary[w] for w in ws] + [0]
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, int)
        self.starts, self.lengths, self.owner, self.offset = map(join, (starts, lengths, owner, offset))
        tokens = np.array(tokens or [0], np.uint32)
        self.first = _keys(tokens, self.starts, self.lengths, width)
        self.last = _keys(tokens, self.starts, self.lengths, width, 0xFFFFFFFF)

    def occurrences(self, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows occur in a shard of documents that end at ``ends``: (place in ``tokens``, window) pairs.

        Builds the suffix array of all places from which enough known words follow in the
        same document, and looks every window up in it by binary search.
        """
        at = np.arange(len(tokens))
        unknown = np.append(np.flatnonzero(tokens == 0), len(tokens))
        room = np.minimum(unknown[np.searchsorted(unknown, at)], ends[np.searchsorted(ends, at, "right")]) - at
        places = np.flatnonzero(room >= (self.lengths.min() if len(self.lengths) else self.width + 1))
        if not len(places) or not len(self.starts):
            return np.zeros(0, int), np.zeros(0, int)
        keys = _keys(tokens, places, room[places], self.width)
        order = np.argsort(keys, kind="stable")
        suffixes, keys = places[order], keys[order]
        low, high = np.searchsorted(keys, self.first, "left"), np.searchsorted(keys, self.last, "right")
        found = high - low
        window = np.repeat(np.arange(len(found)), found)
        rank = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(low, found)
        return suffixes[rank], window


def _longest(place: np.ndarray, window: np.ndarray, windows: TestWindows) -> tuple[np.ndarray, ...]:
    """Occurrences that continue one another, joined: first place, first window and length in words of each match."""
    diagonal = place - windows.starts[window]
    order = np.lexsort((place, diagonal))
    place, window, diagonal = place[order], window[order], diagonal[order]
    new = np.r_[True, (np.diff(diagonal) != 0) | (np.diff(place) != 1)]
    first = np.flatnonzero(new)
    runs = np.diff(np.r_[first, len(place)])
    return place[first], window[first], runs - 1 + windows.lengths[window[first]]


def _spans(hit: np.ndarray) -> list[list[int]]:
    edges = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
    return edges.reshape(-1, 2).tolist()


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10, block_chars: int = 8_000_000) -> DataFrame:
    """``docs`` with every verbatim passage of the benchmark ``items`` (``item_id, text``) in them.

    Adds ``n_words``; ``hit_spans``, the [start, end) word ranges covered by occurrences of
    ``width`` consecutive item words (or of a whole shorter item); and ``matches``, for each
    such item the longest verbatim match: its length in words and where it starts in the
    document and in the item. Null texts have no words; an item without words never
    matches, and a null item id counts as an empty one. Columns of these names are replaced.

    Documents stay in their partitions. The items are broadcast in blocks of about
    ``block_chars`` characters, one pass over the documents for each. The result is stored
    between passes, so a task holds one block however large the benchmark is.
    """
    text = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where(
        "text is not null")
    blocks = -(-(text.agg(F.sum(F.length("text"))).first()[0] or 1) // block_chars)
    spark = docs.sparkSession
    for block in range(blocks):
        if block:
            docs = checkpoint(docs)
        rows = text.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = spark.sparkContext.broadcast(TestWindows([tuple(r) for r in rows], width))
        docs = append_columns(docs, _FIELDS, _search(shared, first=block == 0))
    return docs


def _search(shared, first: bool):
    def start():
        windows = shared.value
        known = windows.vocabulary

        def compute(batch):
            words = [split_words(t) for t in texts_of(batch, "text")]
            sizes = np.array([len(w) for w in words])
            ends = np.cumsum(sizes)
            tokens = np.fromiter(map(known.get, itertools.chain.from_iterable(words), itertools.repeat(0)), np.uint32, sizes.sum())
            place, window = windows.occurrences(tokens, ends)
            change = np.zeros(len(tokens) + 1, int)
            np.add.at(change, place, 1)
            np.add.at(change, place + windows.lengths[window], -1)
            hit = np.cumsum(change)[:-1] > 0
            spans = [[] for _ in words] if first else batch.column("hit_spans").to_pylist()
            matches = [[] for _ in words] if first else batch.column("matches").to_pylist()
            if len(place):
                at, window, length = _longest(place, window, windows)
                doc, item = np.searchsorted(ends, at, "right"), windows.owner[window]
                best = np.lexsort((at, -length, item, doc))
                best = best[np.r_[True, (np.diff(doc[best]) != 0) | (np.diff(item[best]) != 0)]]
                for d, i, n, a, o in zip(doc[best].tolist(), item[best].tolist(), length[best].tolist(),
                                         (at - (ends - sizes)[doc])[best].tolist(), windows.offset[window[best]].tolist()):
                    matches[d].append({"item_id": windows.ids[i], "length": n, "doc_word": a, "item_word": o})
                for d in np.unique(doc).tolist():
                    own = hit[ends[d] - sizes[d]:ends[d]].astype(np.int8)
                    for a, b in spans[d]:
                        own[a:b] = 1
                    spans[d] = _spans(own)
            return [sizes.tolist(), spans, matches]

        return compute

    return start


def remove_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with the columns of ``docs``."""
    return keep_where(docs, lambda d: find_passages(d, items, width), "size(matches) = 0")

"""Judge URLs by host and path rules, and the rest by how much they read like rejected ones."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.columns import append_columns, slices, texts_of, written

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ORDER = 5
# Counts of this many contexts are sent to all tasks; those of rarer ones are joined.
SHARED = 1 << 20
# One of so many accepted URLs sets the threshold instead of being learned from.
HELD_OUT = 5
# As many URLs are taken apart at once.
URLS_PER_GROUP = 2000


class UrlRule(NamedTuple):
    """``where`` is a host, which stands for its subdomains too, and the beginning of a path: ``example.org/news/``."""
    verdict: str
    where: str


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(rules: tuple[UrlRule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``where`` and ``verdict``; null if none does."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.where)):
        name, slash, rest = rule.where.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule.where).alias("where"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<where:string,verdict:string>")


def _contexts(urls: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Row and byte position of every character to predict, and per order the 64-bit keys of its context and of both.

    Each URL begins with ``ORDER`` zero bytes and ends with one, so that its ends are part of the model.
    """
    text = b"".join(bytes(ORDER) + u.encode() + b"\0" for u in urls)
    b = np.frombuffer(text, np.uint8).astype(np.uint64)
    sizes = np.array([len(u.encode()) + 1 for u in urls])
    row = np.repeat(np.arange(len(urls)), sizes)
    at = np.arange(len(row)) + (row + 1) * ORDER
    mix = lambda h: (h * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
    context, before, with_next = np.zeros(len(at), np.uint64), [], []
    for k in range(ORDER + 1):
        if k:
            context = (context * np.uint64(257) + b[at - k] + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        tagged = context + np.uint64(k)
        before.append(mix(tagged * np.uint64(2) + np.uint64(1)))
        with_next.append(mix((tagged + (b[at] + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)) * np.uint64(2)))
    return row, at, before, with_next


class Counts(NamedTuple):
    """Sorted keys of contexts, and how often accepted and rejected URLs have each."""
    keys: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Counts:
        keys = table.column("key").to_numpy()
        order = np.argsort(keys)
        return cls(keys[order], np.stack([table.column(c).to_numpy()[order] for c in ("accepted", "rejected")]).astype(np.int64))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each key is there, and its place."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return self.keys[at] == keys, at


def _ratios(urls: list[str], *tables: Counts) -> np.ndarray:
    """Log-likelihood as a rejected URL less that as an accepted one, per character."""
    if len(urls) > URLS_PER_GROUP:
        return np.concatenate([_ratios(urls[i:i + URLS_PER_GROUP], *tables) for i in range(0, len(urls), URLS_PER_GROUP)])
    row, _, before, with_next = _contexts(urls)
    keys, at = np.unique(np.concatenate(before + with_next), return_inverse=True)
    counts = np.zeros((2, len(keys)))
    for table in tables:
        there, place = table.find(keys)
        counts[:, there] = table.seen[:, place[there]]
    at = at.reshape(2, ORDER + 1, len(row))
    log = []
    for n in counts:
        p = np.full(len(row), 1 / 256)
        for seen, both in zip(*at):
            # A context that was seen often counts for itself; else the shorter one decides.
            p = (n[both] + 4 * p) / (n[seen] + 4)
        log.append(np.log(np.minimum(p, 1)))
    return np.bincount(row, log[1] - log[0], len(urls)) / np.bincount(row, minlength=len(urls))


class UrlModel(NamedTuple):
    """Character counts after contexts of 0 to ``ORDER`` characters for accepted and rejected URLs.

    ``frequent``: the counts of frequent contexts. ``rare``: a table of all others (``key``,
    ``accepted``, ``rejected``), or None if there are no others. ``threshold``: the
    log-likelihood ratio per character from which a URL is rejected.
    """
    frequent: Counts
    rare: DataFrame | None
    threshold: float


def count_contexts(examples: DataFrame) -> DataFrame:
    """``key, accepted, rejected``: how often each context occurs in the ``examples`` (``address``, ``rejected``)."""
    def count(batches):
        for batch in (part for whole in batches for part in slices(whole, 1 << 17)):
            rejected = batch.column("rejected").to_numpy(zero_copy_only=False).astype(bool)
            row, _, before, with_next = _contexts(texts_of(batch, "address"))
            keys, at = np.unique(np.concatenate(before + with_next), return_inverse=True)
            kind = np.tile(rejected[row], 2 * (ORDER + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys)] + [pa.array(np.bincount(at[kind == k], minlength=len(keys))) for k in (False, True)],
                ["key", "accepted", "rejected"])

    return examples.select("address", "rejected").mapInArrow(count, "key long, accepted long, rejected long").groupBy("key").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def train(examples: DataFrame, wrongly_rejected: float = 0.01, shared: int = SHARED) -> UrlModel | None:
    """A model from all ``examples`` (``address``, and ``rejected``, a boolean); None unless both kinds exist.

    Every context has its own counts, in a table that grows with the examples. At most
    ``shared`` of them, the most frequent, are held in memory. The threshold is the ratio
    that the given share of new accepted URLs exceeds, but at least 0. It is measured on a
    fifth of the accepted URLs, picked by hash, from which the model has learned nothing.
    """
    examples = examples.where("rejected is not null")
    kinds = {r[0] for r in examples.select("rejected").distinct().collect()}
    if len(kinds) < 2:
        return None
    aside = ~F.col("rejected") & (F.pmod(F.xxhash64(F.lit("threshold"), "address"), F.lit(HELD_OUT)) == 0)
    table = written(count_contexts(examples.where(~aside)), "url-contexts")
    # Contexts by the number of binary digits of their count: the most frequent ones that fit are shared.
    digits = F.length(F.bin(F.col("accepted") + F.col("rejected")))
    least, held = 65, 0
    for size, n in sorted(table.groupBy(digits).count().collect(), reverse=True):
        held += n
        if held > shared:
            break
        least = size
    rare = table.where(digits < least) if held > shared else None
    model = UrlModel(Counts.of(table.where(digits >= least).toArrow()), rare, 0.0)
    accepted = with_ratio(examples.where(aside).select("address"), model)
    limit = accepted.agg(F.percentile_approx("ratio", 1 - wrongly_rejected, 10_000)).first()[0]
    return model._replace(threshold=max(0.0, limit or 0.0))


def with_ratio(rows: DataFrame, model: UrlModel) -> DataFrame:
    """``rows`` with ``ratio``, the model's log-likelihood ratio per character of the column ``address``."""
    shared = rows.sparkSession.sparkContext.broadcast(model.frequent)
    if model.rare is None:
        def start():
            return lambda batch: [pa.array(_ratios(texts_of(batch, "address"), shared.value))]

        return append_columns(rows, T.StructType([T.StructField("ratio", T.DoubleType())]), start)

    def missing(batches):
        """The contexts of each group of URLs that aren't frequent, once for each batch."""
        for batch in batches:
            groups = batch.column("part").to_numpy()
            for group in np.unique(groups):
                _, _, before, with_next = _contexts(texts_of(batch.filter(pa.array(groups == group)), "address"))
                keys = np.unique(np.concatenate(before + with_next))
                keys = keys[~shared.value.find(keys)[0]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), group)), pa.array(keys)], ["part", "key"])

    def score(addresses: pa.Table, counts: pa.Table) -> pa.Table:
        urls = addresses.column("address")
        return pa.table({"_address": urls, "ratio": _ratios(urls.to_pylist(), shared.value, Counts.of(counts))})

    addresses = written(rows.select(F.coalesce("address", F.lit("")).alias("address")).distinct(), "url-addresses")
    parts = addresses.count() // URLS_PER_GROUP + 1
    addresses = addresses.withColumn("part", F.pmod(F.xxhash64("address"), F.lit(parts)))
    wanted = addresses.repartition("part").sortWithinPartitions("part").mapInArrow(missing, "part long, key long").distinct()
    # Keys hardly compress, but counts do: the file's size would make Spark broadcast tables that are far too large.
    found = wanted.join(model.rare.hint("merge"), "key")
    ratios = addresses.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(score, "_address string, ratio double")
    return rows.drop("ratio").join(ratios, F.coalesce("address", F.lit("")) == F.col("_address"), "left").drop("_address")


def judge(pages: DataFrame, rules: tuple[UrlRule, ...], wrongly_rejected: float = 0.01, shared: int = SHARED) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of their ``url``.

    The host is lower-cased; both are empty for null and for URLs without ``://``. The
    longest fitting rule decides. URLs that no rule fits are blocked if they look more like
    the URLs that rules block than like those they allow, by a character model of either
    (see ``train``); without examples of both they are allowed. Columns of these names are replaced.
    """
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    ruled = split.withColumn("_rule", matching_rule(rules, F.col("host"), F.col("path"))).withColumn(
        "address", F.concat("host", "path"))
    model = train(ruled.select("address", (F.col("_rule.verdict") == "block").alias("rejected")), wrongly_rejected, shared)
    scored = with_ratio(ruled, model) if model else ruled.withColumn("ratio", F.lit(-1.0))
    verdict = F.when(F.col("ratio") > (model.threshold if model else 0.0), "block").otherwise("allow")
    return scored.withColumns({"rule": F.col("_rule.where"), "verdict": F.coalesce("_rule.verdict", verdict)}).drop(
        "_rule", "address", "ratio")

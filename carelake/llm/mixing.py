"""Mix sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.columns import keep_where, words_of, written

# Targets of up to this many sources are sent to all tasks.
SHARED_SOURCES = 200_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0) -> DataFrame:
    """Target size of every source, from rows with ``source`` and ``size``.

    Sources take the weights in turn, ordered by code point with null last, and share
    the total size in proportion. No target exceeds ``max_rate`` times its source's
    size; what is cut off goes to the others by weight until none is above. With the
    sources ordered by cap per weight, the level at which that settles is the largest
    of "what is left after the earlier caps / what is left of the weights".
    Returns one row per source: ``source, source_size, target``.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = per.select("source", "source_size", (F.col("source_size") * max_rate).alias("_cap"),
                          F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")).alias("_weight"))
    # One row per source is left here, so these windows hold no documents.
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("_level", left / weight_left)
    level = F.max("_level").over(everything)
    return levels.select("source", "source_size", F.least("_cap", level * F.col("_weight")).alias("target"))


def _draw(seed: int, doc_id: Column, text: Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the document."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id, text), F.lit(1 << 52)) / float(1 << 52)


def with_copies(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0, seed: int = 42) -> DataFrame:
    """Each document with ``size`` (its words), ``source_size``, ``target`` and ``copies`` in the mix.

    A source's rate is target / size. A document is taken floor(rate) times, and once
    more with the fraction as probability, drawn from a hash, so reruns agree.
    Null texts have no words. Documents of a source without any words get no copies.
    Repeated rows are drawn alike. Columns of these names are replaced. Texts stay where
    they are unless there are more than ``SHARED_SOURCES`` sources.
    """
    base = docs.drop("size", "source_size", "target", "copies")
    sized = base.withColumn("size", F.size(words_of(F.col("text"))).cast("long"))
    targets = written(source_targets(sized.select("source", "size"), weights, max_rate).withColumnRenamed("source", "_source"),
                      "source-targets")
    if targets.count() <= SHARED_SOURCES:
        targets = F.broadcast(targets)
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    copies = F.floor(rate) + (_draw(seed, F.col("doc_id"), F.col("text")) < rate - F.floor(rate)).cast("long")
    return sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").withColumn("copies", copies)


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_rate: float = 3.0, seed: int = 42) -> DataFrame:
    """The mixed documents themselves: every document as often as it is taken, with the columns of ``docs``."""
    def repeated(d: DataFrame) -> DataFrame:
        taken = with_copies(d, weights, max_rate, seed).where("copies > 0")
        return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))

    return keep_where(docs, repeated, "copy > 0", needs=("doc_id", "text", "source"))

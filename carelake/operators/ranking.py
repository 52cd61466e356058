"""Distributed dense row numbering over a total order.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task. Here the rows are range-partitioned on the sort keys, sorted within each
partition and numbered with ``monotonically_increasing_id`` (partition id in
the high bits, position in the low bits). A per-partition count, bounded by the
number of partitions, gives each partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpoint

_LOW_BITS = 33


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order`` (which should be a total order).

    The numbered frame is checkpointed so that the range bounds, which are
    sampled, cannot change between the count and the numbering, even when an
    executor is lost and its work is redone.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    counts = numbered.groupBy(pid.alias("_pid")).agg(F.count("*").alias("_n"))
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    # One row per partition: the broadcast side is bounded by the partition count.
    out = numbered.join(F.broadcast(offsets), pid == offsets["_pid"])
    return out.withColumn(name, (F.col("_off") + local + 1).cast("bigint")).drop("_mid", "_pid", "_off")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` numbered from 1 (a top-k report; k is the feature)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def group_rank(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``row_number()`` within each ``group`` value, without a window partitioned by the group.

    Rows get a global rank over (group, order); a group's first global rank (a
    partial ``min`` aggregate) is subtracted. A group holding a third of all rows
    is therefore spread over many range partitions instead of one task.
    """
    ranked = global_rank(df, [F.col(group).asc_nulls_first(), *order], name="_grank")
    first = ranked.groupBy(group).agg(F.min("_grank").alias("_gfirst"))
    out = ranked.join(first, ranked[group].eqNullSafe(first[group])).drop(first[group])
    return out.withColumn(name, (F.col("_grank") - F.col("_gfirst") + 1).cast("bigint")).drop("_grank", "_gfirst")

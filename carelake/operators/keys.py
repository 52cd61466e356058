"""Join-key helpers: spreading NULL keys over tasks, and leaving rows out that a join can't match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prefix of substitute keys; real keys never start with a NUL character.
_NULL_KEY_PREFIX = "\u0000"


def spread_null_key(key: Column, salt: Sequence[Column]) -> Column:
    """The key itself, or for NULL a unique substitute that matches nothing.

    All NULL keys hash to one shuffle partition; giving each its own never-matching
    substitute spreads those rows evenly while a left join keeps them unmatched.
    """
    sub = F.concat(F.lit(_NULL_KEY_PREFIX), F.xxhash64(*salt).cast("string"),
                   F.lit(":"), F.concat_ws("#", *[s.cast("string") for s in salt]))
    return F.coalesce(key.cast("string"), sub)


# Whether the bit of a row's ``_place`` is set in the bits ``_marks`` of its block.
_MARKED = "shiftright(int(conv(hex(substring(_marks, int((_place & 32767) div 8) + 1, 1)), 16, 10)), int(_place & 7)) & 1 = 1"


def _mark(places: DataFrame, place: Column) -> DataFrame:
    """A table of bits in blocks of 2**15, in which the given places are set."""
    at = place + 1  # Spark counts bits from 1
    return places.groupBy(F.bitmap_bucket_number(at).alias("_block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("_marks"))


def drop_repeats(rows: DataFrame, keys: Sequence[str], bits: int = 26) -> DataFrame:
    """``rows.dropDuplicates(keys)`` for rows that seldom repeat: only those whose keys may repeat are shuffled whole.

    The hashes of repeated keys are marked in a table of ``2**bits`` bits, at most 8 MB by
    default, which is broadcast. ``rows`` is read three times.
    """
    key, last = F.xxhash64(*keys), (1 << bits) - 1
    repeated = rows.groupBy(key.alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    near = rows.withColumn("_place", key.bitwiseAND(last)).join(
        F.broadcast(_mark(repeated, F.col("_key").bitwiseAND(last))), F.shiftright("_place", 15) + 1 == F.col("_block"), "left")
    near = near.withColumn("_again", F.coalesce(F.expr(_MARKED), F.lit(False)))
    once, again = (near.where(F.col("_again") == a).select(*rows.columns) for a in (False, True))
    return once.unionByName(again.dropDuplicates(list(keys)))


def keep_listed(rows: DataFrame, key: Column, listed: DataFrame, bits: int = 26) -> DataFrame:
    """The rows whose text ``key`` is in ``listed`` (one column), and a few others, without a shuffle of ``rows``.

    A Bloom filter with one hash: the listed keys are marked in a table of ``2**bits`` bits,
    which is broadcast and has at most 8 MB by default, however many keys there are. Every
    listed key passes; of the others, about one in ``2**bits`` for each listed key. Null keys never pass.
    """
    place = lambda k: F.xxhash64(k.cast("string")).bitwiseAND((1 << bits) - 1)
    wanted = F.col(f"`{listed.columns[0]}`")
    marks = _mark(listed.where(wanted.isNotNull()), place(wanted))
    near = rows.where(key.isNotNull()).withColumn("_place", place(key)).join(
        F.broadcast(marks), F.shiftright("_place", 15) + 1 == F.col("_block"))
    return near.where(_MARKED).drop("_place", "_block", "_marks")


def mark_listed(rows: DataFrame, *lookups: tuple[Column, DataFrame], bits: int = 26) -> DataFrame:
    """``rows`` with ``_near``: whether they may have a match in a lookup. A left join needn't shuffle the others.

    A lookup is a text key of ``rows`` and the listed keys (one column). Each is marked in a
    table of ``2**bits`` bits as in ``keep_listed``.
    """
    near, may = rows, F.lit(False)
    for n, (key, listed) in enumerate(lookups):
        place = lambda k: F.xxhash64(k.cast("string")).bitwiseAND((1 << bits) - 1)
        wanted = F.col(f"`{listed.columns[0]}`")
        marks = _mark(listed.where(wanted.isNotNull()), place(wanted))
        near = near.withColumn("_place", F.when(key.isNotNull(), place(key))).join(
            F.broadcast(marks), F.shiftright("_place", 15) + 1 == F.col("_block"), "left")
        near = near.withColumn(f"_near{n}", F.coalesce(F.expr(_MARKED), F.lit(False))).drop("_place", "_block", "_marks")
        may = may | F.col(f"_near{n}")
    return near.select(*rows.columns, may.alias("_near"))


def split_listed(rows: DataFrame, *lookups: tuple[Column, DataFrame], bits: int = 26) -> tuple[DataFrame, DataFrame]:
    """The rows that ``mark_listed`` marks, and the others. ``rows`` is read twice, so pass a stored table."""
    marked = mark_listed(rows, *lookups, bits=bits)
    return marked.where("_near").drop("_near"), marked.where("not _near").drop("_near")


def patient_key(mrn: Column, name: Column, default: str | None = "unknown patient") -> Column:
    """Lower-cased MRN, else lower-cased name, else ``default``."""
    parts = [F.lower(mrn), F.lower(name)]
    if default is not None:
        parts.append(F.lit(default))
    return F.coalesce(*parts)

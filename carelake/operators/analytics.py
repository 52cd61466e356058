"""Analytics over the normalized order records: conflicts, late rows, identities, capacity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_strict_us_date
from carelake.operators.keys import keep_listed, patient_key
from carelake.operators.components import connected_components
from carelake.session import checkpoint


def order_conflicts(records: DataFrame) -> DataFrame:
    """Order numbers whose normalized patient, type, date or physician differ between exports."""
    r = records.where(F.col("order_number").isNotNull())
    version = [F.lower("patient_name").alias("_n"), F.lower("mrn").alias("_m"), F.col("order_type").alias("_t"),
               F.col("order_date").alias("_d"), F.col("physician_name").alias("_p")]
    # Distinct versions are counted exactly: (order, version) groups first (NULLs group together), then per order.
    pairs = r.groupBy("order_number", *version).agg(
        F.count("*").alias("_rows"), F.min("file_modified_at").alias("_first"), F.max("file_modified_at").alias("_last"))
    files = r.groupBy("order_number").agg(F.count_distinct("source_file").alias("files"))
    per = pairs.groupBy("order_number").agg(
        F.sum("_rows").alias("rows"), F.count("*").alias("versions"), F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"))
    return per.where(F.col("versions") > 1).join(files, "order_number").select(
        "order_number", F.col("rows").cast("bigint"), F.col("files").cast("bigint"), F.col("versions").cast("bigint"),
        "first_seen", "last_seen")


def late_arrivals(records: DataFrame, days: int = 30) -> DataFrame:
    """Per clinic and arrival month: records, late records and the largest lag in days."""
    day = parse_strict_us_date("order_date")
    arrival = F.to_date("file_modified_at")
    r = records.select("clinic", day.alias("_d"), arrival.alias("_a")).where(F.col("_d").isNotNull())
    lag = F.datediff("_a", "_d")
    return r.groupBy("clinic", F.trunc("_a", "month").alias("arrival_month")).agg(
        F.count("*").alias("records"), F.count_if(lag > days).alias("late"), F.max(lag).cast("bigint").alias("max_lag_days"))


def approx_patient_counts(records: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct patients per clinic and order month (HyperLogLog++); exact record counts."""
    day = parse_strict_us_date("order_date")
    key = patient_key(F.col("mrn"), F.col("patient_name"), default=None)
    r = records.select("clinic", day.alias("_d"), key.alias("_k")).where(F.col("_d").isNotNull() & F.col("_k").isNotNull())
    return r.groupBy("clinic", F.trunc("_d", "month").alias("order_month")).agg(
        F.approx_count_distinct("_k", rsd).cast("bigint").alias("patients"), F.count("*").alias("records"))


def link_identities(records: DataFrame, excluded_mrns: Sequence[str] = ()) -> DataFrame:
    """Connected components of records linked by shared MRN or shared (name, birth date).

    Every record is linked to the first one that shares its MRN, and to the first that shares its
    name and birth date; the components of these links are the identities. A key shared by a
    third of all records is one partial minimum and one link per record, never a gathered group.
    """
    excl = [m.lower() for m in excluded_mrns]
    # The records are cut from their (wide) lineage once; every round reads the checkpoint. They are
    # numbered, as the rounds sort numbers in far less memory than file names.
    rec = checkpoint(records.select(
        F.monotonically_increasing_id().alias("id"), "source_file", "source_row", F.lower("mrn").alias("_mrn"),
        F.lower("patient_name").alias("_nm"), F.col("dob").alias("_dob")))
    has_mrn = F.col("_mrn").isNotNull()
    if excl:
        has_mrn = has_mrn & ~F.col("_mrn").isin(*excl)
    mrn_key = F.when(has_mrn, F.concat(F.lit("m:"), F.col("_mrn")))
    nd_key = F.when(F.col("_nm").isNotNull() & F.col("_dob").isNotNull(),
                    F.concat(F.lit("n:"), F.col("_nm"), F.lit("|"), F.col("_dob")))
    edges = checkpoint(rec.select("id", F.explode(F.array_compact(F.array(mrn_key, nd_key))).alias("key")))
    firsts = edges.groupBy("key").agg(F.min("id").alias("b"))
    # Records of one source row, such as one of both an order and a profile export, are one person.
    placed = rec.select("id", F.concat_ws("#", "source_file", "source_row").alias("place"))
    again = placed.groupBy("place").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").drop("n")
    same_row = keep_listed(placed, F.col("place"), again.select("place")).join(again, "place")
    linked = connected_components(edges.join(firsts, "key").select(F.col("id").alias("a"), "b").unionByName(
        same_row.select(F.col("id").alias("a"), "b")))
    labels = rec.select("id", "source_file", "source_row").join(linked.withColumnRenamed("node", "id"), "id", "left").select(
        "source_file", "source_row", F.coalesce("component", "id").alias("label"))
    groups = labels.groupBy("label").agg(F.min(F.struct("source_file", "source_row")).alias("first"), F.count("*").alias("size"))
    return labels.join(groups, "label").select(
        "source_file", "source_row",
        F.concat(F.col("first.source_file"), F.lit("#"), F.col("first.source_row").cast("string")).alias("component"),
        F.col("size").cast("bigint"))

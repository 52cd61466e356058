import datetime as dt
import os

from pyspark.sql import functions as F

from carelake.functions.dates import parse_strict_us_date
from carelake.operators import analytics as A
from carelake.operators.keys import patient_key
from carelake.operators.orders import order_records
from carelake.sources.tables import read_table


def test_approx_patient_counts_within_five_percent(spark, data_dir):
    recs = order_records(read_table(spark, os.path.join(data_dir, "sf0.1"), "export_rows"))
    approx = A.approx_patient_counts(recs)
    exact = recs.select("clinic", F.trunc(parse_strict_us_date("order_date"), "month").alias("order_month"),
                        patient_key(F.col("mrn"), F.col("patient_name"), default=None).alias("k")) \
        .where(F.col("order_month").isNotNull() & F.col("k").isNotNull()) \
        .groupBy("clinic", "order_month").agg(F.count_distinct("k").alias("exact"), F.count("*").alias("n"))
    cond = approx["clinic"].eqNullSafe(exact["clinic"]) & (approx["order_month"] == exact["order_month"])
    j = approx.join(exact, cond, "full_outer").collect()
    assert all(r.records == r.n for r in j)
    within = sum(abs(r.patients - r.exact) <= 0.05 * r.exact for r in j)
    assert within >= 0.95 * len(j)


def test_link_identities_transitive_and_excluded(spark):
    # Made-up records: a-b share an MRN, b-c share name and birth date, d shares only the excluded MRN.
    rows = [("a", 1, "Ann Lee", "M1", "01/01/1950"), ("b", 1, "ANN LEE", "m1", "02/02/1960"),
            ("c", 1, "ann lee", None, "02/02/1960"), ("d", 1, "Zed", "0000000", None),
            ("e", 1, "Other", "0000000", None)]
    df = spark.createDataFrame(rows, "source_file string, source_row bigint, patient_name string, mrn string, dob string")
    out = {r.source_file: (r.component, r.size) for r in A.link_identities(df, ["0000000"]).collect()}
    assert out["a"] == out["b"] == out["c"] == ("a#1", 3)
    assert out["d"] == ("d#1", 1) and out["e"] == ("e#1", 1)
    linked = {r.source_file: r.size for r in A.link_identities(df).collect()}
    assert linked["d"] == linked["e"] == 2


def test_identities_are_linked_by_numbers_and_source_rows_stay_whole(spark, monkeypatch):
    # Made-up records: row 1 of file a comes three times, without anything else in common.
    rows = [("a", 1, "Ann", "M1", None), ("a", 1, None, None, None), ("a", 1, "Bo", "M2", None), ("b", 1, "Cy", "M2", None), ("c", 1, "Di", None, None)]
    df = spark.createDataFrame(rows, "source_file string, source_row bigint, patient_name string, mrn string, dob string")
    types = []
    find = A.connected_components
    monkeypatch.setattr(A, "connected_components", lambda edges: types.extend(t for _, t in edges.dtypes) or find(edges))
    assert sorted(tuple(r) for r in A.link_identities(df).collect()) == [("a", 1, "a#1", 4)] * 3 + [("b", 1, "a#1", 4), ("c", 1, "c#1", 1)]
    assert types == ["bigint", "bigint"]


def test_late_arrivals_counts_lag(spark):
    t = dt.datetime(2025, 3, 5, 23, 0)
    df = spark.createDataFrame([("X", "01/01/2025", t), ("X", "03/01/2025", t), (None, "TBD", t)],
                               "clinic string, order_date string, file_modified_at timestamp")
    rows = A.late_arrivals(df).collect()
    assert len(rows) == 1 and rows[0].records == 2 and rows[0].late == 1 and rows[0].max_lag_days == 63

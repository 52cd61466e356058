import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import readmodel as R
from carelake.operators.ranking import global_rank

T = dt.datetime(2025, 1, 1)
PAT = "patient_id string, agency_id string, name string, mrn string, primary_physician string, " \
      "profile_extracted_at timestamp, updated_at timestamp"
ORD = "order_id string, agency_id string, patient_id string, physician_name string, document_stored boolean, " \
      "updated_at timestamp, created_at timestamp"
DOC = "document_id string, order_id string, has_content boolean, updated_at timestamp"


def test_dashboard_stubs_counts_and_names(spark):
    p = spark.createDataFrame([("p1", "a", " n/a ", "M1", None, None, T), ("p2", "a", "beta", None, None, None, T)], PAT)
    o = spark.createDataFrame([("o1", "a", "p1", "Dr A", False, T, T), ("o2", "a", "p1", None, True, T, T),
                               ("o3", "a", "ghost", None, False, T, T), ("o4", "a", None, None, True, T, T)], ORD)
    d = spark.createDataFrame([("d1", "o1", True, T)], DOC)
    rows = {r.patient_id: r for r in R.patient_dashboard(p, o, d).collect()}
    assert rows["p1"].name == "Patient M1" and rows["p1"].order_count == 2 and rows["p1"].document_count == 2
    assert rows["p1"].primary_physician == "Dr A"
    assert rows["ghost"].name == "Patient" and rows["ghost"].order_count == 1
    assert rows["p2"].initial == "B" and not rows["p2"].has_documents and rows["p2"].latest_update == T
    assert len(rows) == 3


def test_initial_facets_has_27_rows(spark):
    kept = spark.createDataFrame([("A",), ("A",), ("1",)], "initial string")
    rows = {r.letter: r.patients for r in R.initial_facets(kept).collect()}
    assert len(rows) == 27 and rows["A"] == 2 and rows["Z"] == 0 and rows["ALL"] == 3


def test_global_rank_equals_row_number(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("k"), F.col("id").alias("v")).repartition(7)
    got = {(r.k, r.v): r["rank"] for r in global_rank(df, [F.col("k").desc(), F.col("v").asc()]).collect()}
    want = sorted(((r.k, r.v) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [got[t] for t in want] == list(range(1, 501))


def test_export_order_documents_reasons(spark):
    o = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "order_id string")
    d = spark.createDataFrame([
        ("1", "b", "x.PDF", False, "QUJD", T), ("2", "c", "../y", True, "", T), ("3", "d", None, True, "QUJ", T),
        ("4", "e", "z z.pdf", True, "QUJD", T)],
        "document_id string, order_id string, file_name string, has_content boolean, content_b64 string, "
        "updated_at timestamp")
    rows = {r.order_id: r for r in R.export_order_documents(o, d).collect()}
    assert [rows[k].reason for k in "abcde"] == ["not stored", "no content", "empty", "invalid base64", "ok"]
    assert rows["e"].content == bytearray(b"ABC") and rows["e"].file_name == "z_z.pdf"
    assert rows["b"].file_name == "x.PDF" and rows["c"].file_name == "y.pdf" and rows["a"].file_name == "order-a.pdf"


def test_search_windows_match_brute_force_haystack(spark):
    # Made-up patients and orders with short and blank segments so matches cross several boundaries.
    pat = spark.createDataFrame([("p1", "a", "Ann Lee", "M1", None, None, T), ("p2", "a", "Bob", None, None, None, T)],
                                PAT)
    rows = [("o%d" % i, "a", "p1", None, False, dt.datetime(2025, 1, 1 + i), T) for i in range(6)]
    rows += [("q1", "a", "p2", "Dr Who", False, T, T)]
    orders = spark.createDataFrame(rows, ORD).withColumn("order_number", F.col("order_id")) \
        .withColumn("order_type", F.lit(None).cast("string")).withColumn("document_name", F.lit("x"))
    dash = R.patient_dashboard(pat, orders, spark.createDataFrame([], DOC))

    def haystack(pid):
        p = {"p1": ["Ann Lee", "M1"], "p2": ["Bob", ""]}[pid]
        fields = [p[0], p[1]] + [""] * 11 + [("Dr Who" if pid == "p2" else "")] + [""] * 7
        own = sorted([r for r in rows if r[2] == pid], key=lambda r: (-r[5].timestamp(), r[0]))
        segs = [" ".join([r[0], "", "x", r[3] or ""]) for r in own]
        return " ".join(fields + segs).lower()
    for q in ["o5  x", "x  o4  x  o3", "m1" + " " * 8, " " * 9 + "o5", "lee m1", "dr who", "o0  x ", "nope", "o4", "x", "x o5", "o5  x  o3", "O1  X  O0", "lee  m1", "bob dr"]:
        got = {r.patient_id for r in R.search_patients(dash, pat, orders, q).collect()}
        want = {pid for pid in ("p1", "p2") if q.strip().lower() in haystack(pid)}
        assert got == want, q


def test_group_rank_equals_window_row_number(spark):
    from pyspark.sql import Window

    from carelake.operators.ranking import group_rank
    # A hot group (key 0 holds a third of the rows), a NULL group and many small groups.
    df = spark.range(0, 600).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 7 == 1, F.lit(None)).otherwise(F.col("id") % 40)
        .alias("g"), F.col("id").alias("v")).repartition(5)
    got = {(r.g, r.v): r["rank"] for r in group_rank(df, "g", [F.col("v").desc()]).collect()}
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    want = {(r.g, r.v): r.rn for r in df.select("g", "v", F.row_number().over(w).alias("rn")).collect()}
    assert got == want


def test_document_availability_modes(spark):
    orders = spark.createDataFrame([("a", "x.pdf"), ("b", None), ("c", "d/y.pdf"), ("d", "/other/z.pdf"), ("e", "e.pdf")],
                                   "order_id string, pdf_path string")
    docs = spark.createDataFrame([("1", "a", False, 10, T)],
                                 "document_id string, order_id string, has_content boolean, size_bytes bigint, "
                                 "updated_at timestamp")
    files = spark.createDataFrame([("/docs/d/y.pdf", 5), ("/other/z.pdf", 7), ("/docs/e.pdf", 0)],
                                  "path string, size_bytes bigint")
    rows = {r.order_id: (r.mode, r.exists, r.size, r.relative_path)
            for r in R.document_availability(orders, docs, files).collect()}
    assert rows["a"] == ("database", False, 10, None)
    assert rows["b"] == ("none", False, None, None)
    assert rows["c"] == ("local-files", True, 5, "d/y.pdf")
    assert rows["d"] == ("local-files", False, 7, None)
    assert rows["e"] == ("local-files", False, 0, "e.pdf")


def test_filter_and_sort_patients(spark):
    dash = spark.createDataFrame([
        ("p1", "alice", None, "A", 3, 0, T), ("p2", "Al", "M2", "A", 1, 1, None), ("p3", "bob", "M3", "B", 3, 2, T),
        ("p4", "alice", "M0", "A", 0, 0, T)],
        "patient_id string, name string, mrn string, initial string, order_count bigint, document_count bigint, "
        "latest_update timestamp")
    assert {r.patient_id for r in R.filter_patients(dash, "al", "all").collect()} == {"p1", "p2", "p4"}
    assert {r.patient_id for r in R.filter_patients(dash, "ALL", "with-docs").collect()} == {"p2", "p3"}
    assert {r.patient_id for r in R.filter_patients(dash, " ", "without-docs").collect()} == {"p1", "p4"}
    by_name = [r.patient_id for r in R.sort_patients(dash, "name").orderBy("rank").collect()]
    assert by_name == ["p2", "p1", "p4", "p3"]
    by_orders = [r.patient_id for r in R.sort_patients(dash, "orders").orderBy("rank").collect()]
    assert by_orders == ["p1", "p3", "p2", "p4"]
    by_updated = [r.patient_id for r in R.sort_patients(dash, "updated").orderBy("rank").collect()]
    assert by_updated == ["p1", "p4", "p3", "p2"]

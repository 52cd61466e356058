"""Order history, certifications, misfiled documents and table links, on small rows made up for the tests."""

import datetime as dt

from carelake.operators import reviews as R


def day(n):
    return dt.datetime(2025, 1, n)


def test_latest_export_breaks_ties_by_name(spark, export_schema):
    rows = [("b.CSV", 2, ["a"], ["1"], day(5)), ("a.xlsx", 2, ["a"], ["1"], day(5)), ("a.xlsx", 2, ["a"], ["1"], day(5)),
            ("a.xlsx", 3, ["a"], ["1"], day(5)), ("z.txt", 2, ["a"], ["1"], day(9))]
    exports = spark.createDataFrame(rows, export_schema)
    assert [tuple(r) for r in R.latest_export(exports).collect()] == [("a.xlsx", day(5), 2)]
    assert R.latest_export(exports.where("source_file = 'z.txt'")).count() == 0


def test_order_versions(spark):
    # Order 1: sent, exported again without a status, void, sent again; order 2: one record without any value.
    rows = [("1", "CMS 485", "01/01/2025", "Sent", day(1)), ("1", "CMS 485", "01/01/2025", None, day(2)),
            ("1", "CMS 485", "01/01/2025", "Void", day(3)), ("1", "CMS 485", "01/01/2025", "Sent", day(4)),
            ("2", None, None, None, day(1)), (None, "x", None, None, day(1))]
    records = spark.createDataFrame(rows, "order_number string, order_type string, order_date string, s string, file_modified_at timestamp") \
        .selectExpr("*", "'f' source_file", "2L source_row", "if(s is null, map(), map('document_status', s)) metadata")
    found = [(r.order_number, r.version, r.document_status, r.valid_from, r.valid_to, r.is_current, r.records)
             for r in R.order_history(records).orderBy("order_number", "version").collect()]
    assert found == [("1", 1, "Sent", day(1), day(3), False, 2), ("1", 2, "Void", day(3), day(4), False, 1),
                     ("1", 3, "Sent", day(4), None, True, 1), ("2", 1, None, day(1), None, True, 1)]


def test_misfiled_documents(spark):
    page = "Patient Name: Ann Roe MRN: {} DOB: {} Episode: 1"
    files = spark.createDataFrame([("a.pdf", [page.format("AB12", "01/02/1950")]), ("b.pdf", [page.format("0000", "01/02/1951")]),
                                   ("c.pdf", None)], "path string, page_text array<string>")
    orders = spark.createDataFrame(
        [("f", 2, "a.pdf", "1", "ab12", "01/02/2050", "own"), ("f", 3, "a.pdf", "2", "X9", "01/02/1950", "token"),
         ("f", 4, "b.pdf", "3", "X9", "01/02/1950", "own"), ("f", 5, "b.pdf", "4", None, "TBD", "own"),
         ("f", 6, "c.pdf", "5", "X9", "01/02/1950", "own"), ("f", 7, "a.pdf", "6", "X9", None, None)],
        "source_file string, source_row long, attached_path string, order_number string, mrn string, dob string, method string")
    found = {(r.source_row, r.field): (r.order_value, r.document_value) for r in R.misfiled_documents(orders, files).collect()}
    assert found == {(3, "mrn"): ("X9", "AB12"), (4, "dob"): ("01/02/1950", "01/02/1951")}


def test_episode_certifications(spark):
    rows = [("M1", "1", "10", "cms-485", None), ("m1", "1", "10", "CMS 485", "own"), ("M1", "1", "11", "Visit", "own"),
            ("M1", "2", "12", "Certification and Plan of Care", None), ("M1", "3", "13", None, "own"), ("M1", None, "14", "CMS485", "own")]
    attached = spark.createDataFrame(rows, "mrn string, episode string, order_number string, order_type string, method string") \
        .selectExpr("*", "'n' patient_name")
    found = [tuple(r) for r in R.episode_certifications(attached).orderBy("episode").collect()]
    assert found == [("m1", "1", 2, 1, True, True), ("m1", "2", 1, 1, True, False), ("m1", "3", 1, 0, False, False)]


def test_entity_links(spark):
    table = lambda columns, *rows: spark.createDataFrame(list(rows), ", ".join(c + " string" for c in columns.split()))
    tables = {
        "agencies": table("agency_id", ("a",), ("b",)),
        "physicians": table("physician_id agency_id", ("d1", "a"), ("d2", "c")),
        "patients": table("patient_id agency_id primary_physician_id", ("p1", "a", "d1"), ("p2", "b", "d1"), ("p3", "b", " ")),
        "care_orders": table("order_id agency_id patient_id physician_id import_run_id", ("o1", "a", "p1", "d2", "r"), ("o2", "a", "p9", None, "r")),
        "order_documents": table("document_id order_id", ("x", "o1"), ("y", "o7")),
        "import_runs": table("import_run_id agency_id"),
    }
    found = {r.relation: tuple(r)[1:] for r in R.entity_links(tables).collect()}
    assert found == {
        "physicians.agency_id": (2, 0, 1, 1, None), "patients.agency_id": (3, 0, 0, 3, None), "care_orders.agency_id": (2, 0, 0, 2, None),
        "import_runs.agency_id": (0, 0, 0, 0, None), "patients.primary_physician_id": (3, 1, 0, 2, 1),
        "care_orders.physician_id": (2, 1, 0, 1, 1), "care_orders.patient_id": (2, 0, 1, 1, 0),
        "care_orders.import_run_id": (2, 0, 2, 0, 0), "order_documents.order_id": (2, 0, 1, 1, None)}

import datetime as dt

from carelake.operators import documents as D
from carelake.operators import orders as O

T = dt.datetime(2025, 1, 1)
# Made-up export rows: two header layouts, a repeated copy, blank placeholders and an invalid NPI.
H1 = ["Order #", "Patient Name", "MRN ", "Order Type", "Order Date", "Physician", "NPI", "PDF Path", "Status"]
H2 = ["order no", "First Name", "Last Name", "Medical Record", "Orders", "Date", "Provider", "Physician NPI"]
ROWS = [
    ("/x/a.csv", 2, H1, ["ORD-1", " Doe, Jane ", "M1", "CMS 485", "1/2/2025", "Smith, Al", "123-456-7890",
                         "docs/Doe_Jane__CMS_485__1001.pdf", "Sent"], T),
    ("/x/a.csv", 2, H1, ["ORD-1", " Doe, Jane ", "M1", "CMS 485", "1/2/2025", "Smith, Al", "123-456-7890",
                         "docs/Doe_Jane__CMS_485__1001.pdf", "Sent"], T),
    ("/x/a.csv", 3, H1, ["", "nan", None, "Plan of Care", "TBD", "CMS 485", "12345", "", ""], T),
    ("/x/a.csv", 4, H1, ["ord-1", "DOE, JANE", "m1", "Visit", "2025-01-03", "12.", "", "", ""], T),
    ("/x/b.csv", 2, H2, ["1002", "John", "Roe", "M2", "Physician Order", "01-05-2025", "Dr. Who", ""], T),
]


def _records(spark, export_schema):
    df = spark.createDataFrame(ROWS, export_schema)
    return O.order_records(df)


def test_resolve_columns_binds_by_alias(spark, export_schema):
    df = spark.createDataFrame(ROWS, export_schema)
    got = {(r.source_file, r.field): r.header for r in O.resolve_columns(df).collect()}
    assert got[("/x/a.csv", "mrn")] == "MRN"
    assert got[("/x/b.csv", "order_number")] == "order no"
    assert got[("/x/b.csv", "patient_first_name")] == "First Name"
    assert ("/x/b.csv", "patient_name") not in got
    assert got[("/x/a.csv", "document_status")] == "Status"


def test_normalize_copies_count_once_and_fields_clean(spark, export_schema):
    recs = {(r.source_file, r.source_row): r for r in _records(spark, export_schema).collect()}
    assert len(recs) == 4
    a = recs[("/x/a.csv", 2)]
    assert (a.patient_name, a.order_date, a.npi) == ("Doe, Jane", "01/02/2025", "1234567890")
    assert a.metadata["document_name"] == "CMS 485" and a.metadata["document_status"] == "Sent"
    blank = recs[("/x/a.csv", 3)]
    assert blank.order_number is None and blank.patient_name is None and blank.physician_name is None
    assert blank.order_date == "TBD"
    assert recs[("/x/a.csv", 4)].physician_name is None
    b = recs[("/x/b.csv", 2)]
    assert (b.patient_name, b.order_date, b.physician_name) == ("John Roe", "01/05/2025", "Dr. Who")


def test_validation_errors_in_rule_order(spark, export_schema):
    v = {(r.source_file, r.source_row): r for r in O.validate(_records(spark, export_schema)).collect()}
    assert v[("/x/a.csv", 2)].errors == [] and v[("/x/a.csv", 2)].is_valid
    assert v[("/x/a.csv", 3)].errors == [
        "Missing required field: order_number", "Missing required field: patient_name",
        "Missing required field: mrn", "Missing required field: physician_name",
        "NPI must be 10 digits when present", "Order number is blank"]


def test_quarantine_policies_partition_rows(spark, export_schema):
    v = O.validate(_records(spark, export_schema))
    lenient = {r.source_row: r for r in O.quarantine(v).where("source_file = '/x/a.csv'").collect()}
    assert lenient[3].reason == "Order number missing for source row 3" and lenient[4].accepted
    strict = {r.source_row: r for r in O.quarantine(v, strict=True).where("source_file = '/x/a.csv'").collect()}
    assert strict[3].reason.startswith("Validation failed: Missing required field: order_number; ")
    assert strict[2].accepted and strict[2].reason is None


def test_dedupe_orders_keeps_lowest_row(spark, export_schema):
    kept = sorted((r.source_file, r.source_row) for r in O.dedupe_orders(_records(spark, export_schema)).collect())
    assert kept == [("/x/a.csv", 2), ("/x/a.csv", 3), ("/x/b.csv", 2)]


def test_dedupe_raw_rows_exact_cells(spark, export_schema):
    df = spark.createDataFrame(ROWS, export_schema)
    kept = sorted((r.source_file, r.source_row) for r in O.dedupe_raw_rows(df).collect())
    # File b has neither key header, so it keeps every row.
    assert kept == [("/x/a.csv", 2), ("/x/a.csv", 3), ("/x/a.csv", 4), ("/x/b.csv", 2)]


def test_attach_documents_own_then_token(spark, export_schema):
    files = spark.createDataFrame([("/docs/docs/Doe_Jane__CMS_485__1001.pdf",), ("/docs/00/Roe_John__Order__1002.pdf",),
                                   ("/docs/00/Roe_John__Order__1002_77.pdf",)], "path string")
    att = {(r.source_file, r.source_row): r for r in D.attach_documents(_records(spark, export_schema), files).collect()}
    assert att[("/x/a.csv", 2)].method == "own"
    assert att[("/x/b.csv", 2)].method == "token"
    assert att[("/x/b.csv", 2)].attached_path == "/docs/00/Roe_John__Order__1002.pdf"
    assert att[("/x/a.csv", 3)].method is None
    assert len(att) == 4


def test_filter_report_window_bounds_and_today(spark):
    df = spark.createDataFrame([("f", i, d) for i, d in enumerate(
        ["12/31/2024", "01/01/2025", "06/15/2025", "07/01/2025", "1/2/2025", "TBD", None], start=2)],
        "source_file string, source_row bigint, order_date string")
    as_of = dt.date(2025, 6, 15)
    today = {r.source_row for r in O.filter_report_window(df, end="Today", as_of=as_of).collect()}
    assert today == {3, 4}
    fixed = {r.source_row for r in O.filter_report_window(df, start="06/15/2025", end="07/01/2025").collect()}
    assert fixed == {4, 5}

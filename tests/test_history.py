"""Tests of the history backfill, of status durations, of reconciliation and of pairs in JSON text, on made-up rows."""

import datetime as dt

from carelake.operators import history as H
from carelake.operators.profiles import list_pairs
from carelake.operators.reviews import reconcile_orders, status_durations
from carelake.plans.profiles import consolidate_history

RECORD = ("source_file string, source_row bigint, file_modified_at timestamp, order_number string, patient_name string, mrn string, "
          "dob string, phone string, insurance string, order_type string, order_date string, physician_name string, npi string, pdf_path string, "
          "clinic string, episode string, document_status string")


def day(n):
    return dt.datetime(2025, 1, n)


def records(spark, *rows):
    names = [c.split()[0] for c in RECORD.split(", ")]
    made = [tuple({"source_file": "f", "source_row": i, "file_modified_at": day(1), **r}.get(n) for n in names) for i, r in enumerate(rows, 2)]
    return spark.createDataFrame(made, RECORD)


def test_orders_and_patients_are_filled_from_history(spark):
    history = records(
        spark, {"patient_name": "Roe, Ann", "mrn": "M1", "order_number": "7", "order_type": "CMS 485", "dob": "n/a", "phone": "1"},
        {"patient_name": "ROE, ANN", "mrn": "m1", "dob": "01/02/1950", "phone": "2", "insurance": "Acme", "file_modified_at": day(9)},
        {"patient_name": "Roe, Bo", "mrn": "M2", "dob": "03/04/1960"})
    consolidated = H.consolidate_history(history)
    by_key = {(r.grain, r.name_key, r.order_key): r for r in consolidated.collect()}
    assert set(by_key) == {("patient", "roe, ann", None), ("order", "roe, ann", "7"), ("patient", "roe, bo", None)}
    assert (by_key["patient", "roe, ann", None].phone, by_key["order", "roe, ann", "7"].phone) == ("2", "1")
    assert by_key["order", "roe, ann", "7"].dob == "01/02/1950"

    flat = records(spark, {"patient_name": "Roe, Ann", "mrn": "M1", "order_number": "7"}).selectExpr(
        "*", "'VALID' as status", "cast(null as string) as document_name")
    order = H.fill_document_names(H.backfill_from_history(flat, consolidated)).first()
    assert (order.order_type, order.document_name, order.dob, order.phone) == ("CMS 485", "CMS 485", "01/02/1950", "1")

    patients = H.consolidate_patients(history)
    filled = {r.patient_name: (r.dob, r.phone, r.insurance) for r in H.backfill_patients(patients, consolidated).collect()}
    assert filled == {"Roe, Ann": ("01/02/1950", "1", "Acme"), "ROE, ANN": ("01/02/1950", "2", "Acme"), "Roe, Bo": ("03/04/1960", None, None)}


def test_history_is_grouped_once_and_orders_without_any_take_their_patients(spark):
    history = records(spark, {"patient_name": "Roe, Ann", "mrn": "M1", "order_number": "7", "dob": "01/02/1950", "order_type": "CMS 485", "document_status": "Sent"},
                      {"patient_name": "Roe, Bo", "order_number": "7", "phone": "3"})
    consolidated = H.consolidate_history(history, ("dob", "phone", "order_type", "document_status"), H.PATIENT_GRAIN_FIELDS)
    assert "Aggregate" not in consolidated._jdf.queryExecution().executedPlan().toString()
    assert "dob" in consolidated.columns and "insurance" not in consolidated.columns

    flat = records(spark, {"patient_name": "ROE, ANN", "mrn": "m1", "order_number": "7"}, {"patient_name": "Roe, Ann", "mrn": "M1", "order_number": "8"},
                   {"patient_name": "Roe, Ann", "mrn": "M1"}, {"patient_name": "roe, bo"}, {"patient_name": "Roe, Cy", "order_number": "7"}).selectExpr("*", "'VALID' as status")
    filled = H.backfill_from_history(flat, consolidated).orderBy("source_row").collect()
    assert [(r.dob, r.phone, r.order_type, r.status) for r in filled] == [
        ("01/02/1950", None, "CMS 485", "Sent"), ("01/02/1950", None, None, "VALID"), ("01/02/1950", None, None, "VALID"), (None, "3", None, "VALID"),
        (None, None, None, "VALID")]


def with_metadata(df):
    return df.selectExpr("*", "named_struct('document_status', document_status) as metadata")


def test_status_durations(spark):
    rows = [("1", 1, "Sent"), ("1", 3, " sent "), ("1", 5, "SIGNED"), ("1", 6, "Sent"), ("2", 2, "Sent"), ("2", 4, None), ("2", 9, "Signed"), (None, 20, "Sent")]
    made = records(spark, *[{"order_number": o, "file_modified_at": day(d), "document_status": s} for o, d, s in rows])
    got = {(r.status, r.next_status): (r.stays, r.median_days, r.max_days) for r in status_durations(with_metadata(made)).collect()}
    assert got == {("sent", "signed"): (2, 5.5, 7.0), ("signed", "sent"): (1, 1.0, 1.0), ("sent", None): (1, 3.0, 3.0), ("signed", None): (1, 0.0, 0.0)}


def test_reconciled_orders(spark):
    made = records(spark, {"order_number": "1", "order_type": "old"}, {"order_number": "1", "order_type": "CMS  485", "order_date": "01/02/2025"},
                   {"order_number": "2", "physician_name": "Roe"}, {"order_number": "3"}, {"order_type": "no number"})
    stored = spark.createDataFrame([("a", "o1", "1", "cms 485 ", "1/2/2025", None), ("b", "o2", "2", None, "x", None), ("a", "o4", "4", None, None, None),
                                    ("a", "o5", None, None, None, None)],
                                   "agency_id string, order_id string, order_number string, order_type string, ordered_date string, physician_name string")
    got = {(r.order_number, r.order_id): (r.outcome, r.differences) for r in reconcile_orders(made, stored).collect()}
    assert got == {("1", "o1"): ("equal", []), ("2", "o2"): ("differs", ["ordered_date", "physician_name"]), ("3", None): ("missing", []),
                   ("4", "o4"): ("unexported", []), (None, "o5"): ("unexported", [])}


def test_pairs_in_json_text(spark):
    texts = ['[{"label": " MRN ", "value": "é \\"1\\"\\n2"}, {"value": "x"}, {"label": "n", "value": 5}]', '[["a", "b", "c"], ["d"], "e", 3, null, ["f", null], ["a", "b"]]',
             '[{"label": "a", "value": "b"}', '{"label": "a", "value": "b"}', "", None, "[" + ",".join(['["%s", "v"]' % ("l" * 200)] * 400) + "]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, pairs_json string")
    got = [tuple(r) for r in list_pairs(rows).orderBy("id", "position").collect()]
    assert got[:4] == [(0, 1, "MRN", 'é "1"\n2'), (0, 2, "n", "5"), (1, 1, "a", "b"), (1, 2, "a", "b")]
    assert got[4:] == [(6, i, "l" * 120, "v") for i in range(1, 301)]


def test_form_type_across_non_breaking_spaces(spark):
    from carelake.operators.documents import classify_documents
    pages = [["CMS\u00a0485"], ["Physician\u00a0 \n Order"], ["CMS485"], None]
    files = spark.createDataFrame(list(zip("abcd", pages)), "path string, page_text array<string>")
    assert {r.path: r.doc_type for r in classify_documents(files, "Other").collect()} == {
        "a": "CMS 485", "b": "Physician Order", "c": "Other", "d": "Other"}

import datetime as dt

from pyspark.sql import functions as F

from carelake.functions.ids import entity_id
from carelake.operators import entities as E
from carelake.operators.orders import order_records
from carelake.plans.imports import merged_order_id
from carelake.session import checkpoint

T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
BATCH = ("source_file string, source_row bigint, file_modified_at timestamp, order_number string, patient_name string, "
         "mrn string, dob string, phone string, episode string, npi string, physician_name string, specialty string, "
         "order_type string, order_date string, pdf_path string, attached_path string, metadata map<string,string>")
PATIENTS = ("patient_id string, agency_id string, name string, mrn string, dob string, phone string, episode string, "
            "insurance string, created_at timestamp, updated_at timestamp")
ORDERS = ("order_id string, agency_id string, import_run_id string, patient_id string, physician_id string, "
          "order_number string, order_type string, ordered_date string, status string, source_system string, "
          "document_status string, physician_name string, document_name string, pdf_path string, "
          "source_file_name string, source_row_number bigint, version bigint, is_current boolean, "
          "document_stored boolean, document_checksum string, created_at timestamp, updated_at timestamp")


def _batch(spark, rows):
    full = [r + (None,) * (17 - len(r)) for r in rows]
    return spark.createDataFrame(full, BATCH)


def test_upsert_patients_last_row_wins_blanks_overwrite(spark):
    stored = spark.createDataFrame([
        ("p1", "ag", "Doe, Jane", "M1", "01/01/1950", "555", "EP-1", "Acme", T0, T0),
        ("p2", "other", "Doe, Jane", "M1", None, None, None, None, T0, T0),
    ], PATIENTS)
    b = _batch(spark, [
        ("f", 2, T0, "1", "Doe, Jane", "m1", "02/02/1950", None, None),
        ("f", 3, T0, "2", "Doe, Jane", "M1", None, "777", None),
        ("g", 2, T0, "3", None, None, None, None, None),
    ])
    out = {r.patient_id: r for r in E.upsert_patients(b, stored, "ag", T1).collect()}
    assert out["p1"].dob is None and out["p1"].phone == "777" and out["p1"].insurance == "Acme"
    assert out["p1"].created_at == T0 and out["p1"].updated_at == T1
    assert out["p2"].updated_at == T0
    new = [r for r in out.values() if r.patient_id not in ("p1", "p2")]
    assert len(new) == 1 and new[0].name == "UNKNOWN PATIENT" and new[0].created_at == T1


def test_upsert_orders_counts_versions_and_replay(spark):
    stored = spark.createDataFrame([
        ("o1", "ag", "r0", "p", None, "100", "A", None, "RECEIVED", "export", None, None, None, None, "f", 2, 2, True,
         False, None, T0, T0)], ORDERS)
    b = _batch(spark, [
        ("f", 2, T0, "100", "X", "M", None, None, None, None, None, None, "B", "01/01/2025", None, None, {}),
        ("f", 3, T1, "100", "X", "M", None, None, None, None, None, None, "C", "01/02/2025", None, None, {}),
        ("f", 4, T0, "200", "Y", "N", None, None, None, None, None, None, "D", None, None, None, {}),
        ("f", 5, T0, None, "Y", "N"),
    ])
    out = {r.order_number: r for r in E.upsert_orders(b, stored, "ag", "run1", T1).collect()}
    assert out["100"].version == 4 and out["100"].order_type == "C" and out["100"].order_id == "o1"
    assert out["200"].version == 1 and out["200"].created_at == T1
    assert len(out) == 2
    same = E.upsert_orders(b, stored, "ag", "run1", T1, replayed=True)
    assert same.count() == 1


def test_upsert_orders_links_the_last_record(spark):
    stored = spark.createDataFrame([
        ("o1", "ag", "r0", "p", "d", "100", "A", None, "RECEIVED", "export", None, None, None, None, "f", 2, 2, True,
         False, "old", T0, T0)], ORDERS)
    b = _batch(spark, [
        ("f", 2, T0, "100", "X", "M1", None, None, None, "1", "Dr A"),
        ("f", 3, T1, "100", "X", "M2", None, None, None, None, None),
        ("f", 4, T0, "200", "Y", "M1", None, None, None, "1", "Dr A"),
    ])
    patients = spark.createDataFrame([(f"p{i}", "ag", "X", f"M{i}") for i in (1, 2)], "patient_id string, agency_id string, name string, mrn string")
    physicians = spark.createDataFrame([("d1", "ag", "Dr A", "1")], "physician_id string, agency_id string, name string, npi string")
    documents = spark.createDataFrame([("200", "new")], "order_number string, checksum string")
    merged = E.upsert_orders(b, stored, "ag", "run1", T1, patients=patients, physicians=physicians, documents=documents)
    assert {r.order_number: (r.patient_id, r.physician_id, r.document_stored, r.document_checksum) for r in merged.collect()} == {
        "100": ("p2", "d", False, "old"), "200": ("p1", "d1", True, "new")}


def test_stored_order_ids_are_found_by_number_and_others_follow_from_it(spark):
    new = spark.createDataFrame([("1",), ("2",), ("3",)], "order_number string").select("order_number", E.new_order_id("ag").alias("id"))
    ids = {r.order_number: r.id for r in new.collect()}
    orders = spark.createDataFrame([
        ("1", "ag", ids["1"]), ("2", "ag", "old"), ("2", "ag", "older"), ("1", "other", "x"), ("3", "ag", ids["3"]), ("3", "ag", "~")],
        "order_number string, agency_id string, order_id string")
    rows = spark.createDataFrame([("1", True), ("2", True), ("3", True), (None, False), ("2", True)], "order_number string, accepted boolean")
    found = E.with_stored_order_ids(rows, orders, "ag").select("order_number", merged_order_id("ag").alias("id"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("1", ids["1"]), ("2", "old"), ("2", "old"), ("3", ids["3"]), (None, None)], key=str)


def test_patient_ids_follow_from_the_key_unless_stored_under_another(spark):
    keys = spark.createDataFrame([("m1",), ("m2",), ("roe, ann",), ("m2",)], "patient_key string")
    new = {r.patient_key: r.id for r in keys.select("patient_key", entity_id("patient", F.lit("ag"), F.col("patient_key")).alias("id")).collect()}
    patients = spark.createDataFrame([(new["m1"], "ag", "X", "M1"), ("old", "ag", "Y", "M2"), ("x", "other", "X", "M1"), (new["roe, ann"], "ag", "Roe, Ann", None)],
                                     "patient_id string, agency_id string, name string, mrn string")
    found = E.with_merged_patient_ids(keys, patients, "ag").collect()
    assert sorted((r.patient_key, r.patient_id) for r in found) == [("m1", new["m1"]), ("m2", "old"), ("m2", "old"), ("roe, ann", new["roe, ann"])]


def test_orders_that_cannot_match_stay_out_of_the_join(spark):
    # Made-up orders: one of this agency, one of another with the same number, one without a number.
    stored = spark.createDataFrame([(f"o{i}", agency, "r0", "p", None, number, "A", None, "RECEIVED", "export", None, None, None, None, "f", 2, 2, True, False,
                                     None, T0, T0) for i, (agency, number) in enumerate([("ag", "100"), ("other", "100"), ("ag", None)])], ORDERS)
    merged = E.upsert_orders(_batch(spark, [("f", 2, T0, "100", "X", "M1")]), stored, "ag", "run1", T1)
    assert {r.order_id: (r.version, r.updated_at) for r in merged.collect()} == {"o0": (3, T1), "o1": (2, T0), "o2": (2, T0)}
    assert "Union" in merged._jdf.queryExecution().optimizedPlan().toString()


def test_merging_orders_shuffles_the_batch_once_for_all_links(spark):
    batch = checkpoint(_batch(spark, [("f", i, T0, str(i), "X", "M1", None, None, None, "1", "Dr A") for i in range(50)]))
    patients = spark.createDataFrame([("p1", "ag", "X", "M1")], "patient_id string, agency_id string, name string, mrn string")
    physicians = spark.createDataFrame([("d1", "ag", "Dr A", "1")], "physician_id string, agency_id string, name string, npi string")
    merged = E.upsert_orders(batch, spark.createDataFrame([], ORDERS), "ag", "run1", T1, patients=patients, physicians=physicians)
    assert {(r.patient_id, r.physician_id) for r in merged.collect()} == {("p1", "d1")}
    assert merged._jdf.queryExecution().executedPlan().toString().count("ReusedExchange") >= 2


def test_insert_episodes_is_idempotent(spark):
    b = _batch(spark, [("f", 2, T0, "1", "A", "M1", None, None, " EP-1 "), ("f", 3, T0, "2", "A", "M1", None, None,
                                                                            "EP-1")])
    first = E.insert_episodes(b)
    again = E.insert_episodes(b, first)
    assert first.count() == 1 and again.count() == 1


def test_raw_content_later_cell_wins_at_first_position(spark):
    df = spark.createDataFrame([(["a", "b", "a"], ["1", None, "3"])], "header array<string>, cells array<string>")
    assert df.select(E.raw_content(F.col("header"), F.col("cells"))).first()[0] == '{"a":"3","b":null}'


def test_audit_completeness_counts_missing(spark):
    o = spark.createDataFrame([("r1", "ag", " ", 1), ("r1", "ag", "x", None)],
                              "import_run_id string, agency_id string, order_number string, version bigint")
    rows = {r.field: r for r in E.audit_completeness(o).collect()}
    assert rows["order_number"].missing == 1 and rows["version"].missing == 1
    assert rows["patient_id"].missing == 2 and rows["agency_id"].invalid == 2 and rows["agency_id"].valid == 0


def test_upsert_profiles_limits_pairs_and_text(spark):
    pairs = [("L%d" % i + "x" * 130, "v" * 1200) for i in range(305)] + [(" ", "blank label")]
    batch = spark.createDataFrame(
        [("f", 2, T0, "Doe, Jane", "M1", pairs, "p" * 6001, "t" * 12000)],
        "source_file string, source_row bigint, file_modified_at timestamp, name string, mrn string, "
        "profile_pairs array<struct<label:string,value:string>>, profile_text_preview string, profile_text string")
    stored = spark.createDataFrame([("p1", "ag", "DOE, JANE", "m1", None, None, None, "Acme", T0, T0)], PATIENTS)
    out = {r.patient_id: r for r in E.upsert_profiles(batch, stored, "ag", T1).collect()}
    r = out["p1"]
    assert len(out) == 1 and r.name == "Doe, Jane" and r.updated_at == T1 and r.created_at == T0
    assert len(r.profile_pairs) == 300
    assert all(len(p.label) == 120 and len(p.value) == 1000 for p in r.profile_pairs)
    assert r.profile_text_preview == "p" * 6000 + " ..." and r.profile_text == "t" * 12000

"""Tests of what imports store, of commit order, and of input that used to stop a job."""

import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import profiles as P
from carelake.operators.components import connected_components
from carelake.operators.entities import append_raw_rows, raw_content
from carelake.operators.readmodel import rank_patient_documents
from carelake.plans.orders import quarantine_orders
from carelake.plans.profiles import import_profile_exports, import_profiles_from_pages
from carelake.plans.readmodel import export_order_documents
from carelake.sources.exports import with_layout
from carelake.sources.html import page_record
from carelake.sources.tables import read_table


def orphans(orders, patients):
    return orders.where("patient_id is not null").join(patients, "patient_id", "left_anti").count()


def test_rows_with_other_cell_counts_than_headers(spark):
    rows = spark.createDataFrame([(["a", "b", "c"], ["1"]), (["a", "b"], ["1", "2", "3"]), (["a", "a", "b"], ["1", "2"])],
                                 "header array<string>, cells array<string>")
    found = [r[0] for r in rows.select(raw_content(F.col("header"), F.col("cells"))).collect()]
    assert found == ['{"a":"1","b":null,"c":null}', '{"a":"1","b":"2"}', '{"a":"2","b":null}']


def test_deeply_nested_page():
    page = page_record(1, "u", "<body>" + "<div>" * 3000 + "<p>Phone: 1</p>" + "</div>" * 3000 + "</body>")
    assert page["lines"] == ["Phone: 1"] and page["pairs"][-1]["value"] == "1"


def test_header_binding_is_the_same_without_a_broadcast(spark, smallest):
    rows = read_table(spark, smallest, "export_rows")
    as_text = lambda df: sorted(r[0] for r in df.select(F.to_json(F.struct(*sorted(df.columns)))).collect())
    assert as_text(with_layout(rows)) == as_text(with_layout(rows, limit=0))
    assert as_text(P.profile_records(rows)) == as_text(P.profile_records(rows, limit=0))


def test_profile_headers():
    assert P.header_names("zip") == ("Zip", "ZIP", "zip")
    assert P.header_names("profile_html_path") == ("Profile HTML Path", "profile_html_path")
    assert P.header_names("mrn") == ("MRN", "mrn")


def test_document_rank_by_date(spark):
    day = dt.datetime(2025, 5, 5)
    rows = [("p", "o1", "TBD"), ("p", "o2", "1/2/2024"), ("p", "o3", " "), ("p", "o4", None), ("p", "o5", "12/31/2025")]
    orders = spark.createDataFrame([(*r, "x", "Order", None, True, day, day) for r in rows],
                                   "patient_id string, order_id string, ordered_date string, document_name string, order_type string, "
                                   "document_status string, document_stored boolean, updated_at timestamp, created_at timestamp")
    documents = spark.createDataFrame([], "order_id string, has_content boolean")
    ranks = {r.order_id: r["rank"] for r in rank_patient_documents(orders, documents).collect()}
    assert ranks == {"o5": 1, "o3": 2, "o4": 3, "o2": 4, "o1": 5}


def test_components_of_chains_stars_and_odd_edges(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (8, None), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 150)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_quarantined_rows_lie_apart(spark, smallest, tmp_path):
    folder = str(tmp_path / "orders")
    rows = quarantine_orders(spark, smallest, strict=True, folder=folder)
    apart = spark.read.parquet(folder + "/accepted=false")
    assert rows.where("not accepted").count() == apart.count() == apart.where("reason is not null").count() > 0

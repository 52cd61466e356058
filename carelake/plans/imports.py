"""Order import: normalize, validate, attach, enrich, merge entities, audit, ledger.

One lazy plan builds the enriched batch; it is checkpointed once because the
merges, the results and the audit all read it. Merges read and rewrite only the
buckets of the entity tables that the batch has keys in. These are staged into
new folders and committed together at the end, so a replayed run id writes
nothing and an interrupted run leaves the previous version in place.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.ids import entity_id
from carelake.functions.text import clean_text
from carelake.operators import documents as D
from carelake.operators import entities as E
from carelake.operators import orders as O
from carelake.operators import providers as PR
from carelake.operators.keys import patient_key
from carelake.operators.readmodel import resolve_tenant
from carelake.session import checkpoint, new_run_folder, written
from carelake.sources.store import EntityStore, StagedBuckets
from carelake.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_OPERATOR_EMAIL = "operator@intake.local"


@dataclass
class ImportOutcome:
    results: DataFrame
    store: EntityStore
    run_id: str
    agency_id: str


def default_agency_name(spark: SparkSession, root: str) -> str:
    """The agency of the latest run, else the most recently updated one."""
    agencies = read_table(spark, root, "agencies")
    row = resolve_tenant(agencies, read_table(spark, root, "import_runs")).collect()
    if row and row[0].name is None:
        # The latest run's agency isn't stored, so it has no name to import under.
        row = resolve_tenant(agencies, read_table(spark, root, "import_runs").limit(0)).collect()
    return row[0].name if row and row[0].name else "Default Agency"


def enriched_batch(spark: SparkSession, root: str, export_rows: DataFrame | None = None, strict: bool = False,
                   cache: PR.ProviderCache | None = None, dedupe: bool = False, limit: int = 0) -> DataFrame:
    """Validated, quarantined, attached, backfilled and enriched records (validation precedes backfill).

    With ``dedupe`` only the first record per file and (order number, patient name, MRN) is kept.
    ``limit`` then keeps the first records only, for trial runs.
    """
    rows = export_rows if export_rows is not None else read_table(spark, root, "export_rows")
    recs = O.order_records(rows)
    if dedupe:
        recs = O.dedupe_orders(recs)
    # The names of the bound fields are only needed for the validation, and longer than many a record.
    recs = O.quarantine(O.validate(O.limit_records(recs, limit)), strict=strict).drop("_bound")
    doc_files = read_table(spark, root, "document_files")
    att = D.attach_documents(recs, D.scan_documents(doc_files, rank=False).select("path"))
    back = D.backfill_from_documents(att, doc_files)
    lookups = PR.resolve_physicians(PR.distinct_physicians(back), read_table(spark, root, "registry_responses"))
    if cache is not None:
        lookups = cache.apply(lookups)
    return PR.enrich_records(back, lookups)


def run_order_import(spark: SparkSession, root: str, store: EntityStore | None = None, agency: str | None = None,
                     run_id: str | None = None, as_of: _dt.datetime | None = None, strict: bool = False,
                     export_rows: DataFrame | None = None, operator_email: str = DEFAULT_OPERATOR_EMAIL,
                     date_filter_start: str = "01/01/2025", date_filter_end: str = "today") -> ImportOutcome:
    """Import order exports into the entity tables and return one sync result per source row."""
    store = store or EntityStore(spark, new_run_folder(spark, "warehouse"), seed_root=root)
    run_id = run_id or f"run-{uuid.uuid4().hex}"
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    agency = agency or default_agency_name(spark, root)
    if store.completed(run_id):
        res = store.read("results").where(F.col("import_run_id") == run_id).drop("import_run_id")
        return ImportOutcome(res, store, run_id, "")

    t0 = time.perf_counter()
    version = store.version()
    tenants, chosen = E.upsert_tenants(store.read("agencies"), agency, operator_email, as_of)
    agency_id = chosen.collect()[0].agency_id  # one row: the resolved agency
    cache = PR.ProviderCache(spark, f"{store.base}/provider_cache")
    batch = written(enriched_batch(spark, root, export_rows, strict=strict, cache=cache), "batches", compression="zstd")
    log.info("run %s: built the enriched batch in %.2fs", run_id, time.perf_counter() - t0)
    accepted = batch.where("accepted")
    people = accepted if strict else batch

    staged: dict[str, str | StagedBuckets] = {}
    started = time.perf_counter()

    def stage(table: str, df: DataFrame) -> str:
        t = time.perf_counter()
        path = store.stage(table, df, run_id)
        log.info("run %s: wrote %s in %.2fs", run_id, table, time.perf_counter() - t)
        return path

    def merged(table: str, df: DataFrame, dealt: bool = False) -> DataFrame:
        """Stage the buckets that the batch has touched, and read them back."""
        t = time.perf_counter()
        staged[table] = store.stage_buckets(table, df, E.storage_key(table), run_id, dealt=dealt)
        log.info("run %s: merged %s in %.2fs", run_id, table, time.perf_counter() - t)
        return staged[table].rows.drop("bucket")

    staged["agencies"] = stage("agencies", tenants.where(F.col("kind") == "agency").select(
        "agency_id", "name", "created_at", "updated_at"))
    staged["users"] = stage("users", tenants.where(F.col("kind") == "user").drop("kind"))
    stored = store.read_for("patients", people.select(patient_key(F.col("mrn"), F.col("patient_name"))))
    patients = merged("patients", E.upsert_patients(people, stored, agency_id, as_of))
    stored = store.read_for("physicians", people.where("physician_name is not null").select(
        E.physician_key(F.col("npi"), F.col("physician_name"))))
    physicians = merged("physicians", E.upsert_physicians(people, stored, agency_id, as_of, insert_only=strict))

    stored_orders = store.read_for("care_orders", accepted.where("order_number is not null").select("order_number"))
    doc_files = read_table(spark, root, "document_files")
    cands = E.document_candidates(accepted, doc_files)
    claimed = checkpoint(E.with_order_ids(cands, stored_orders, agency_id))
    old_docs = store.read_for("order_documents", claimed.select("order_id"))
    new_docs = checkpoint(E.upsert_documents(claimed, old_docs))
    orders = E.upsert_orders(accepted, stored_orders, agency_id, run_id, as_of, patients=patients, physicians=physicians,
                             documents=new_docs, deal=store.deal)
    orders = orders.withColumn("import_run_id", F.when(
        F.col("import_run_id") == run_id, E.ledger_id(run_id, F.col("source_file_name"))).otherwise(F.col("import_run_id")))
    orders = merged("care_orders", orders, dealt=True)

    # Unchanged documents keep their rows and bytes.
    doc_rows = new_docs.where("rewritten").select(
        entity_id("document", None, F.col("order_id")).alias("document_id"), "order_id", "document_name", "file_name",
        "size_bytes", "checksum", "has_content", F.lit(None).cast("string").alias("content_b64"),
        F.lit(as_of).cast("timestamp").alias("created_at"), F.lit(as_of).cast("timestamp").alias("updated_at"))
    docs = old_docs.join(doc_rows.select("order_id"), "order_id", "left_anti").unionByName(
        doc_rows, allowMissingColumns=True)
    merged("order_documents", docs)
    staged["document_bytes"] = stage("document_bytes", E.changed_bytes(new_docs, doc_files, store.read("document_bytes")))

    results = sync_results(batch, orders, patients, physicians, agency_id, strict)
    staged["results"] = stage("results", results.withColumn("import_run_id", F.lit(run_id)))
    res = spark.read.parquet(staged["results"]).drop("import_run_id")
    rows = export_rows if export_rows is not None else read_table(spark, root, "export_rows")
    staged["raw_rows"] = stage("raw_rows", audit_rows(rows, orders, agency_id, run_id, strict))
    staged["reports"] = stage("reports", report_rows(batch).withColumn("import_run_id", F.lit(run_id)))
    staged["quarantine"] = stage("quarantine", batch.where(~F.col("accepted")).select(
        F.lit(run_id).alias("import_run_id"), "source_file", "source_row", "reason"))
    runs = E.record_import_runs(res, store.read("import_runs"), agency_id, run_id, as_of,
                                date_filter_start=date_filter_start, date_filter_end=date_filter_end)
    staged["import_runs"] = stage("import_runs", runs)
    if strict:
        prior = store.read("episodes")
        staged["episodes"] = stage("episodes", E.insert_episodes(accepted, prior))
    audit = E.audit_completeness(orders.where(F.col("import_run_id").startswith(run_id + ":")))
    staged["audit"] = stage("audit", audit)
    summary = res.agg(F.count("*").alias("total"), F.count_if("is_valid").alias("valid"),
                      F.count_if(~F.col("is_valid")).alias("invalid"),
                      F.count_if(F.col("status") == "SUCCESS").alias("success"),
                      F.count_if(F.col("status") == "FAILED").alias("failed"))
    staged["run_summaries_out"] = stage("run_summaries_out", summary.withColumn("import_run_id", F.lit(run_id)))
    t0 = time.perf_counter()
    cache.refresh(PR.resolve_physicians(PR.distinct_physicians(batch), read_table(spark, root, "registry_responses")))
    log.info("run %s: refreshed the provider cache in %.2fs", run_id, time.perf_counter() - t0)
    store.commit(run_id, staged, as_of, after=version)
    log.info("run %s: committed %d tables in %.2fs", run_id, len(staged), time.perf_counter() - started)
    return ImportOutcome(res, store, run_id, agency_id)


def report_rows(batch: DataFrame) -> DataFrame:
    """The normalized and enriched record of every source row, with its validation errors joined by ' | '."""
    return batch.select(
        "source_file", "source_row", "order_number", "patient_name", "mrn", "episode", "order_type", "order_date",
        "physician_name", "clinic", "npi", "dob", "phone", F.col("attached_path").alias("pdf_path"),
        F.col("verification").alias("physician_verification"),
        F.when(F.size("errors") > 0, F.array_join("errors", " | ")).alias("errors"),
        (F.size("errors") == 0).alias("is_valid"))


def audit_rows(export_rows: DataFrame, orders: DataFrame, agency_id: str, run_id: str, strict: bool) -> DataFrame:
    """The audit rows of an import, with the status and order id of its results.

    Both follow from the source row alone, so its cells needn't be joined to the results.
    """
    records = O.quarantine(O.validate(O.order_records(export_rows, keep=("header", "cells"))), strict=strict)
    rows = E.with_stored_order_ids(records.select(
        "source_file", "source_row", "order_number", "accepted", "reason", "header", "cells"), orders, agency_id)
    return E.raw_rows(rows.select(
        "source_file", "source_row", sync_status().alias("status"), "reason",
        E.raw_content(F.col("header"), F.col("cells")).alias("raw_content"), merged_order_id(agency_id).alias("order_id")), run_id)


def sync_status() -> Column:
    return F.when(F.col("accepted"), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))


def merged_order_id(agency_id: str) -> Column:
    """The order id of an accepted record from ``with_stored_order_ids``."""
    return F.when(F.col("accepted"), F.coalesce("order_id", E.new_order_id(agency_id)))


def sync_results(batch: DataFrame, orders: DataFrame, patients: DataFrame, physicians: DataFrame, agency_id: str,
                 strict: bool) -> DataFrame:
    """One result per record: status and reason by policy, ids of the merged entities for successes."""
    d_ids = E.physician_ids(physicians, agency_id).withColumnsRenamed({"key": "_dk", "id": "_did"})
    b = batch.select("source_file", "source_row", "order_number", "accepted", "reason", "is_valid",
                     patient_key(F.col("mrn"), F.col("patient_name")).alias("patient_key"),
                     F.when(F.col("physician_name").isNotNull(), E.physician_key(F.col("npi"), F.col("physician_name")))
                     .alias("_dk"))
    from carelake.operators.keys import spread_null_key
    salt = [F.col("source_file"), F.col("source_row")]
    b = E.with_merged_patient_ids(E.with_stored_order_ids(b, orders, agency_id), patients, agency_id)
    j = b.withColumn("_dk", spread_null_key(F.col("_dk"), salt)).join(d_ids, "_dk", "left")
    ok = F.col("accepted")
    return j.select(
        "source_file", "source_row", "order_number",
        "is_valid" if not strict else ok.alias("is_valid"),
        sync_status().alias("status"),
        "reason",
        merged_order_id(agency_id).alias("order_id"), F.when(ok, F.col("patient_id")).alias("patient_id"),
        F.when(ok, F.col("_did")).alias("physician_id"),
    )

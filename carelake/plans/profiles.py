"""Jobs over saved portal pages, profile exports, sidecars and flat-file history."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import entities as E
from carelake.operators import history as H
from carelake.operators import orders as O
from carelake.operators import pages as PG
from carelake.operators import profiles as PF
from carelake.operators.keys import patient_key
from carelake.plans.orders import _ORDER_RECORDS_SQL, _VALIDATED_SQL, _WS_SQL, _clean, _date_sql, _sql_str
from carelake.session import checkpoint, new_run_folder, written
from carelake.sources.html import parse_pages
from carelake.sources.store import EntityStore
from carelake.sources.tables import read_table


def _pages(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """Parsed pages; ``kind`` prunes pages by URL before the parser runs."""
    sp = read_table(spark, root, "saved_pages")
    if kind == "roster":
        sp = sp.where(F.col("url").contains("/patients?initial="))
    elif kind == "orders":
        sp = sp.where(F.col("url").endswith("/orders"))
    elif kind == "profile":
        sp = sp.where(F.col("url").endswith("/profile"))
    return parse_pages(sp)


def extract_roster(spark: SparkSession, root: str, per_initial: int = 0) -> DataFrame:
    """Patients listed on saved roster pages; ``per_initial`` keeps the first ones of each letter only."""
    return PG.cap_per_initial(PG.extract_roster(_pages(spark, root, "roster")), per_initial)


def derive_order_number(spark: SparkSession, root: str) -> DataFrame:
    """Order number of every Print View link."""
    return PG.derive_order_number(PG.listing_links(_pages(spark, root, "orders"))).select(
        "page_id", "position", "href", "order_number")


def dedupe_listing(spark: SparkSession, root: str) -> DataFrame:
    """First listed row per page and (patient, order number, document)."""
    n = PG.derive_order_number(PG.listing_links(_pages(spark, root, "orders")))
    return PG.dedupe_listing(n).select("page_id", "position", "order_number", "document_name")


def filter_document_types(spark: SparkSession, root: str) -> DataFrame:
    """Listed documents of the wanted types (default CMS 485, blanks kept and named)."""
    return PG.filter_document_types(PG.listing_links(_pages(spark, root, "orders"))).select(
        "page_id", "position", "document_name")


def extract_page_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Label and value pairs of every saved profile page."""
    return PG.page_pairs(_pages(spark, root, "profile"))


def pivot_pairs(spark: SparkSession, root: str) -> DataFrame:
    """First matching pair value per profile page and field."""
    return PG.pivot_pairs(_pages(spark, root, "profile"))


def extract_context_phone(spark: SparkSession, root: str) -> DataFrame:
    """Phone from each profile's address/phone block."""
    return PG.extract_context_phone(_pages(spark, root, "profile"))


def extract_diagnosis_codes(spark: SparkSession, root: str) -> DataFrame:
    """ICD-10-shaped codes of each profile page."""
    return PG.extract_diagnosis_codes(_pages(spark, root, "profile"))


def extract_profile_fields(spark: SparkSession, root: str) -> DataFrame:
    """Profile fields of each saved profile page."""
    return PG.extract_profile_fields(_pages(spark, root, "profile"))


def extract_address(spark: SparkSession, root: str) -> DataFrame:
    """Street address, city, state and ZIP of each saved profile page."""
    found = PG.with_address(PG.profile_texts(_pages(spark, root, "profile")))
    return found.select("page_id", "address", "city", "state", "zip")


def extract_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Diagnosis text of each saved profile page."""
    return PG.with_diagnoses(PG.profile_texts(_pages(spark, root, "profile"))).select("page_id", "diagnoses")


def extract_section_value(spark: SparkSession, root: str) -> DataFrame:
    """Insurance and emergency contact of each saved profile page."""
    found = PG.with_sections(PG.profile_texts(_pages(spark, root, "profile")))
    return found.select("page_id", "insurance", "emergency_contact")


def extract_reference_links(spark: SparkSession, root: str) -> DataFrame:
    """Likely documents among the first targets of every saved page."""
    return PG.extract_reference_links(_pages(spark, root))


def write_profile_artifacts(spark: SparkSession, root: str, store: EntityStore | None = None) -> DataFrame:
    """Store what each saved profile page says beside its HTML, in the form of the profile sidecars."""
    store = store or EntityStore(spark, new_run_folder(spark, "warehouse"), seed_root=root)
    html = read_table(spark, root, "saved_pages").select("page_id", F.col("html").alias("profile_html"))
    artifacts = PF.page_artifacts(_pages(spark, root, "profile")).join(html.dropDuplicates(["page_id"]), "page_id")
    run_id = f"artifacts-{uuid.uuid4().hex}"
    path = store.stage("page_artifacts", artifacts, run_id)
    store.commit(run_id, {"page_artifacts": path}, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
    return spark.read.parquet(path)


def extract_document_links(spark: SparkSession, root: str) -> DataFrame:
    """Likely document URLs per order page."""
    return PG.extract_document_links(_pages(spark, root, "orders"))


def extract_order_listing(spark: SparkSession, root: str) -> DataFrame:
    """Order rows of the saved order-listing pages, matched to downloaded files by number."""
    return PG.extract_order_listing(_pages(spark, root, "orders"), read_table(spark, root, "document_files"))


def scrape_order_listings(spark: SparkSession, root: str, as_of: _dt.date | None = None) -> DataFrame:
    """Roster and order-listing pages turned into order export rows (header + cells per order)."""
    listing = PG.extract_order_listing(_pages(spark, root, "orders"), read_table(spark, root, "document_files"),
                                       as_of=as_of)
    roster = PG.extract_roster(_pages(spark, root, "roster")).select(
        F.lower("patient_name").alias("_n"), F.col("mrn").alias("_rmrn"), F.col("episode").alias("_rep"),
        "source_initial").groupBy("_n").agg(F.min_by(F.struct("_rmrn", "_rep", "source_initial"), "_rmrn").alias("r"))
    j = listing.join(roster, F.lower(listing["patient_name"]) == roster["_n"], "left")
    header = ["Order #", "Patient Name", "MRN", "Episode", "Order Type", "Order Date", "Physician", "PDF Path",
              "Print View URL", "Document Status", "Source Initial", "Assigned"]
    cells = F.array(F.col("order_number"), F.col("patient_name"), F.coalesce("r._rmrn", "mrn"), F.col("r._rep"),
                    F.col("order_type"), F.col("order_date"), F.col("physician_name"), F.col("pdf_path"),
                    F.col("href"), F.col("status"), F.col("r.source_initial"), F.col("assigned_to"))
    return j.select(F.concat(F.lit("scrape:page-"), F.col("page_id").cast("string")).alias("source_file"),
                    (F.col("position") + 1).cast("bigint").alias("source_row"),
                    F.array(*[F.lit(h) for h in header]).alias("header"), cells.alias("cells"))


def normalize_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile records of the profile export files."""
    return PF.profile_records(read_table(spark, root, "export_rows")).drop("file_modified_at")


def _listed_first(df: DataFrame, listed: list[str]) -> DataFrame:
    return df.select(*listed, *[c for c in df.columns if c not in listed])


def read_profile_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Typed profile sidecar records (key columns first, then every parsed field)."""
    return _listed_first(PF.read_profile_artifacts(read_table(spark, root, "profile_artifacts")),
                         ["artifact_path", "patient_name", "mrn", "profile_url", "extracted_at", "dob", "insurance",
                          "pairs", "pair_count"])


def _overlaid(spark: SparkSession, root: str) -> DataFrame:
    return PF.overlay_profile_artifacts(PF.profile_records(read_table(spark, root, "export_rows")),
                                        PF.read_profile_artifacts(read_table(spark, root, "profile_artifacts")))


def overlay_profile_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Profile export rows overlaid with their sidecars (key columns first, then the rest)."""
    return _listed_first(_overlaid(spark, root).drop("file_modified_at"),
                         ["source_file", "source_row", "patient_name", "mrn", "dob", "insurance", "primary_physician"])


def merge_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile records merged per lower-cased MRN, else name."""
    return PF.merge_profiles(_overlaid(spark, root), ("patient_name", "mrn", "dob", "insurance")).select(
        "merge_key", "patient_name", "mrn", "dob", "insurance", "rows")


def _profile_batch(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("patient_name", "name").withColumn(
        "profile_extracted_at", F.col("profile_extracted_at").cast("string"))


def import_profile_exports(spark: SparkSession, root: str, agency: str | None = None,
                           as_of: _dt.datetime | None = None, store: EntityStore | None = None) -> DataFrame:
    """Merge overlaid profile exports into patients and physicians; one result per kept row."""
    from carelake.functions.dates import parse_any_timestamp
    from carelake.plans.imports import default_agency_name
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    store = store or EntityStore(spark, new_run_folder(spark, "warehouse"), seed_root=root)
    run_id, version = f"profiles-{uuid.uuid4().hex}", store.version()
    tenants, chosen = E.upsert_tenants(store.read("agencies"), agency or default_agency_name(spark, root),
                                       "operator@intake.local", as_of)
    agency_id = chosen.collect()[0].agency_id  # one row: the resolved agency
    rows = checkpoint(_overlaid(spark, root))
    batch = _profile_batch(rows).withColumn("profile_extracted_at", parse_any_timestamp("profile_extracted_at"))
    stored = store.read_for("patients", batch.select(patient_key(F.col("mrn"), F.col("name"))))
    patients = E.upsert_profiles(batch, stored, agency_id, as_of)
    phys = rows.where(F.col("primary_physician").isNotNull()).select(
        F.col("primary_physician").alias("physician_name"), F.lit(None).cast("string").alias("npi"),
        *E.ARRIVAL)
    stored = store.read_for("physicians", phys.select(E.physician_key(F.col("npi"), F.col("physician_name"))))
    physicians = E.upsert_physicians(phys, stored, agency_id, as_of, set_specialty=False)
    staged = {"patients": store.stage_buckets("patients", patients, E.storage_key("patients"), run_id),
              "physicians": store.stage_buckets("physicians", physicians, E.storage_key("physicians"), run_id)}
    merged = staged["patients"].rows.where(F.col("agency_id") == agency_id)
    ids = merged.groupBy(E.stored_patient_key(F.col("mrn"), F.col("name")).alias("_k")).agg(
        F.min("patient_id").alias("patient_id"))
    res = rows.select("source_file", "source_row", F.coalesce("mrn", "patient_name").alias("result_key"),
                      patient_key(F.col("mrn"), F.col("patient_name")).alias("_k"))
    out = res.join(ids, "_k", "left").select("source_file", "source_row", "result_key",
                                             F.lit("SUCCESS").alias("status"), "patient_id")
    staged["profile_results"] = store.stage("profile_results", out.withColumn("import_run_id", F.lit(run_id)), run_id)
    done = spark.read.parquet(staged["profile_results"]).withColumns(
        {"reason": F.lit(None).cast("string"), "order_id": F.lit(None).cast("string")})
    staged["raw_rows"] = store.stage("raw_rows", E.append_raw_rows(done, read_table(spark, root, "export_rows"), run_id), run_id)
    staged["import_runs"] = store.stage("import_runs", E.record_import_runs(
        done, store.read("import_runs"), agency_id, run_id, as_of, workflow="patient-profile-export"), run_id)
    store.commit(run_id, staged, as_of, after=version)
    return spark.read.parquet(staged["profile_results"]).drop("import_run_id")


PROFILE_PATH = r"(/patients/[^/?#]+/profile)"


def import_profiles_from_pages(spark: SparkSession, root: str, agency: str | None = None,
                               as_of: _dt.datetime | None = None, store: EntityStore | None = None) -> DataFrame:
    """Profiles built from saved roster and profile pages plus sidecars, merged into the stored patient table.

    What a profile page lacks comes from its sidecar, then from the roster row that links to it.
    Returns the merged patient table.
    """
    from carelake.plans.imports import default_agency_name
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    store = store or EntityStore(spark, new_run_folder(spark, "warehouse"), seed_root=root)
    run_id, version = f"pages-{uuid.uuid4().hex}", store.version()
    pages = PG.extract_profile_fields(_pages(spark, root, "profile")).withColumn("_path", F.regexp_extract("url", PROFILE_PATH, 1))
    sidecars = PF.read_profile_artifacts(read_table(spark, root, "profile_artifacts"))
    shared = [c for c in pages.columns if c in sidecars.columns]
    by_url = sidecars.where("profile_url is not null").groupBy(F.regexp_extract("profile_url", PROFILE_PATH, 1).alias("_path")).agg(
        F.max_by(F.struct(*shared), F.struct("extracted_at", "artifact_path")).alias("_side"))
    roster = PG.extract_roster(_pages(spark, root, "roster"))
    listed = ("patient_name", "mrn", "episode")
    by_link = roster.groupBy(F.regexp_extract("href", PROFILE_PATH, 1).alias("_path")).agg(
        F.min_by(F.struct(*listed), F.struct("page_id", "position")).alias("_row"))
    filled = pages.join(by_url.where("_path <> ''"), "_path", "left").join(by_link.where("_path <> ''"), "_path", "left").withColumns({
        f: F.coalesce(f, F.col("_side")[f], *([F.col("_row")[f]] if f in listed else [])) for f in shared})
    # The newest saved copy of a page comes first in the merge.
    keyed = filled.withColumns({"source_file": F.lit(""), "source_row": -F.col("page_id")})
    merged = PF.merge_profiles(keyed, tuple(c for c in PF.PROFILE_FIELDS if c in keyed.columns)).where("merge_key is not null")
    agency_id = E.upsert_tenants(store.read("agencies"), agency or default_agency_name(spark, root),
                                 "operator@intake.local", as_of)[1].collect()[0].agency_id  # one row
    batch = merged.withColumnRenamed("patient_name", "name").withColumns({
        "source_file": F.col("merge_key"), "source_row": F.lit(0).cast("bigint"),
        "file_modified_at": F.lit(as_of).cast("timestamp")})
    batch = checkpoint(batch)
    stored = store.read_for("patients", batch.select(patient_key(F.col("mrn"), F.col("name"))))
    patients = E.upsert_profiles(batch, stored, agency_id, as_of)
    store.commit(run_id, {"patients": store.stage_buckets("patients", patients, E.storage_key("patients"), run_id)},
                 as_of, after=version)
    return store.read("patients")


def _history_of(rows: DataFrame) -> DataFrame:
    return H.union_history(O.order_records(rows), PF.profile_records(rows))


def _history(spark: SparkSession, root: str) -> DataFrame:
    return _history_of(read_table(spark, root, "export_rows"))


def union_history(spark: SparkSession, root: str) -> DataFrame:
    """Every normalized order and profile record as one table (shared columns first)."""
    return _listed_first(_history(spark, root), ["kind", "source_file", "source_row", "patient_name", "mrn", "episode",
                                                 "dob", "order_number", "insurance"])


def consolidate_history(spark: SparkSession, root: str) -> DataFrame:
    """First meaningful values at the (name, MRN, order) and (name, MRN) grains."""
    return H.consolidate_history(_history(spark, root))


def add_to_history(store: EntityStore, export_rows: DataFrame) -> DataFrame:
    """Merge the export files that a store doesn't know yet into its history; return all of it, consolidated.

    Of earlier exports only their parts (see ``history_parts``) are read, and of these only
    the buckets that hold a patient of the new files. A file counts as known by its name.
    """
    version, known = store.version(), store.read("history_files")
    files = export_rows.select("source_file").distinct()
    files = checkpoint(files if known is None else files.join(known, "source_file", "left_anti"))
    if not files.isEmpty():
        run_id = uuid.uuid4().hex
        new = checkpoint(H.history_parts(_history_of(export_rows.join(files, "source_file", "left_semi"))))
        patient = F.to_json(F.struct("name_key", "mrn_key"))
        stored = store.read_for("history_parts", new.select(patient))
        merged = new if stored is None else H.merge_history_parts(stored.unionByName(new, allowMissingColumns=True))
        staged = {"history_parts": store.stage_buckets("history_parts", merged, patient, run_id),
                  "history_files": store.stage("history_files", files, run_id)}
        store.commit(run_id, staged, _dt.datetime.now(_dt.timezone.utc), after=version)
    return H.consolidate_parts(store.read("history_parts"))


def extend_history(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """The consolidated history kept in the store at ``base`` (a new one by default), after adding new export files."""
    return add_to_history(EntityStore(spark, base or new_run_folder(spark, "history")), read_table(spark, root, "export_rows"))


def _flat_orders(spark: SparkSession, root: str) -> DataFrame:
    return H.derive_flat_orders(O.validate(O.order_records(read_table(spark, root, "export_rows"))))


def derive_flat_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders straight from flat export records."""
    return _flat_orders(spark, root).select("source_file", "source_row", "order_id", "status", "document_name")


def backfill_from_history(spark: SparkSession, root: str) -> DataFrame:
    """Flat orders and patients (column ``kind``) with blanks filled from the consolidated history."""
    # Both need the history at two grains; it is made once, of the fields that they take from it.
    needed = tuple(dict.fromkeys((*H.ORDER_BACKFILL, *H.PATIENT_BACKFILL, "document_status")))
    history = H.consolidate_history(_history(spark, root), needed, H.PATIENT_GRAIN_FIELDS)
    history = written(history, "history", compression="zstd")
    flat = _flat_orders(spark, root).drop("metadata", "_bound", "errors")
    orders = H.fill_document_names(H.backfill_from_history(flat, history))
    patients = H.backfill_patients(H.consolidate_patients(_history(spark, root)), history)
    return orders.withColumn("kind", F.lit("order")).unionByName(patients.withColumn("kind", F.lit("patient")), allowMissingColumns=True)


def consolidate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patients of the flat exports grouped by exact name and MRN."""
    return H.consolidate_patients(_history(spark, root)).select(
        "patient_id", "patient_name", "mrn", "dob", "episode", "insurance", "records")


def build_flat_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Patient read model from the flat files alone."""
    return H.flat_dashboard(H.consolidate_patients(_history(spark, root)), _flat_orders(spark, root))


def upsert_profiles(spark: SparkSession, root: str, agency: str | None = None,
                    as_of: _dt.datetime | None = None) -> DataFrame:
    """Patient table after merging the overlaid profile records (every profile column set)."""
    from carelake.functions.dates import parse_any_timestamp
    from carelake.plans.imports import default_agency_name
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    ag = E.upsert_tenants(read_table(spark, root, "agencies"), agency or default_agency_name(spark, root),
                          "operator@intake.local", as_of)[1].collect()[0].agency_id  # one row
    batch = _profile_batch(_overlaid(spark, root)).withColumn(
        "profile_extracted_at", parse_any_timestamp("profile_extracted_at"))
    out = E.upsert_profiles(batch, read_table(spark, root, "patients"), ag, as_of)
    return out.select("patient_id", "agency_id", "name", "mrn", "dob", "insurance", "profile_pairs",
                      "profile_text_preview", "updated_at")


# DuckDB reference SQL for the tests, over views named after the tables.
DERIVE_FLAT_ORDERS_SQL = f"""
SELECT source_file, source_row,
       'order-' || substr(sha1(coalesce(patient_name, '') || '|' || coalesce(mrn, '') || '|' ||
                               coalesce(order_number, '') || '|' || coalesce(order_type, '') || '|' ||
                               CAST(source_row - 2 AS VARCHAR)), 1, 20) AS order_id,
       coalesce(document_status, CASE WHEN len(errors) > 0 THEN 'REVIEW' ELSE 'VALID' END) AS status,
       CASE WHEN contains(lower(pdf_path), 'cms_485') OR contains(lower(pdf_path), 'cms 485') THEN 'CMS 485'
            ELSE order_type END AS document_name
FROM ({_VALIDATED_SQL})
WHERE patient_name IS NOT NULL AND (order_number IS NOT NULL OR order_type IS NOT NULL OR order_date IS NOT NULL
                                    OR print_view_url IS NOT NULL OR pdf_path IS NOT NULL)
"""


def _pick_sql(aliases: tuple[str, ...]) -> str:
    return "coalesce(" + ", ".join(_clean(f"cells[nullif(list_position(th, {_sql_str(a)}), 0)]") for a in aliases) + ")"


_PROFILE_RECORDS_SQL = f"""
WITH src AS (
  SELECT DISTINCT ON (source_file, source_row) source_file, source_row, header, cells, file_modified_at
  FROM export_rows
),
prof AS (
  SELECT *, list_transform(header, lambda h: trim(h, {_WS_SQL})) AS th FROM src
  WHERE list_contains(list_transform(header, lambda h: lower(trim(h, {_WS_SQL}))), 'profile url')
),
picked AS (
  SELECT source_file, source_row, file_modified_at,
         {", ".join(_pick_sql(a) + " AS " + f for f, a in PF.PROFILE_ALIASES.items())}
  FROM prof
)
SELECT * REPLACE ({_date_sql('dob')} AS dob, substr(profile_text_preview, 1, {PF.PREVIEW_CHARS}) AS profile_text_preview)
FROM picked WHERE patient_name IS NOT NULL OR mrn IS NOT NULL
"""

NORMALIZE_PROFILES_SQL = f"""
SELECT * EXCLUDE (file_modified_at) FROM ({_PROFILE_RECORDS_SQL})
"""

CONSOLIDATE_PATIENTS_SQL = f"""
WITH h AS (
  SELECT source_file, source_row, patient_name, mrn, dob, episode, NULL AS insurance FROM ({_ORDER_RECORDS_SQL})
  UNION ALL
  SELECT source_file, source_row, patient_name, mrn, dob, episode, insurance FROM ({_PROFILE_RECORDS_SQL})
)
SELECT 'patient-' || substr(sha1(coalesce(patient_name, '') || '|' || coalesce(mrn, '')), 1, 20) AS patient_id,
       patient_name, mrn,
       first(dob ORDER BY source_file, source_row) FILTER (WHERE dob IS NOT NULL) AS dob,
       first(episode ORDER BY source_file, source_row) FILTER (WHERE episode IS NOT NULL) AS episode,
       first(insurance ORDER BY source_file, source_row) FILTER (WHERE insurance IS NOT NULL) AS insurance,
       CAST(count(*) AS BIGINT) AS records
FROM h WHERE patient_name IS NOT NULL OR mrn IS NOT NULL
GROUP BY patient_name, mrn
"""

_ARTIFACT_TEXT = ("patient_name", "mrn", "profile_url", "profile_title", "extracted_at", "profile_html_path")

_ARTIFACTS_SQL = f"""
WITH a AS (
  SELECT *, list_filter(coalesce(profile_pairs, []), lambda p: coalesce(trim(p.label), '') <> ''
                        AND coalesce(trim(p.value), '') <> '') AS kept
  FROM profile_artifacts
),
d AS (
  SELECT *, list_filter(kept, lambda p, i: list_position(list_transform(kept, lambda q: lower(trim(q.label))),
                                                        lower(trim(p.label))) = i) AS uniq
  FROM a
)
SELECT artifact_path, {", ".join(_clean(c) + " AS " + c for c in _ARTIFACT_TEXT)},
       {_clean("profile_text")} AS profile_text,
       list_transform(uniq[1:{300}], lambda p: {{'label': substr(trim(p.label), 1, 120),
                                                'value': substr(trim(p.value), 1, 1000)}}) AS pairs,
       CAST(len(uniq[1:300]) AS BIGINT) AS pair_count,
       {", ".join(_clean("parsed_fields." + f) + " AS " + f for f in PF.PARSED_FIELDS)}
FROM d
"""

READ_PROFILE_ARTIFACTS_SQL = f"""
SELECT artifact_path, patient_name, mrn, profile_url, extracted_at, dob, insurance, pairs, pair_count,
       profile_title, profile_html_path, profile_text,
       {", ".join(f for f in PF.PARSED_FIELDS if f not in ("dob", "insurance"))}
FROM ({_ARTIFACTS_SQL})
"""

MERGE_PROFILES_SQL = f"""
WITH r AS ({_PROFILE_RECORDS_SQL}),
a AS ({_ARTIFACTS_SQL}),
o AS (
  SELECT r.source_file, r.source_row, r.patient_name, r.mrn,
         coalesce({_date_sql('a.dob')}, r.dob) AS dob, coalesce(a.insurance, r.insurance) AS insurance
  FROM r LEFT JOIN a ON trim(r.profile_data_path, {_WS_SQL}) = a.artifact_path
)
SELECT coalesce(lower(mrn), lower(patient_name)) AS merge_key,
       first(patient_name ORDER BY source_file, source_row) FILTER (WHERE patient_name IS NOT NULL) AS patient_name,
       first(mrn ORDER BY source_file, source_row) FILTER (WHERE mrn IS NOT NULL) AS mrn,
       first(dob ORDER BY source_file, source_row) FILTER (WHERE dob IS NOT NULL) AS dob,
       first(insurance ORDER BY source_file, source_row) FILTER (WHERE insurance IS NOT NULL) AS insurance,
       CAST(count(*) AS BIGINT) AS rows
FROM o GROUP BY 1
"""

"""Dashboard jobs over the stored entity tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import readmodel as R
from carelake.plans.orders import _WS_SQL
from carelake.sources.store import EntityStore
from carelake.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _dash(spark: SparkSession, root: str, agency_id: str | None = None) -> DataFrame:
    return R.patient_dashboard(_t(spark, root, "patients"), _t(spark, root, "care_orders"),
                               _t(spark, root, "order_documents"), agency_id)


def latest_document(spark: SparkSession, root: str) -> DataFrame:
    """Newest stored document of each order."""
    return R.latest_document(_t(spark, root, "order_documents")).select("order_id", "document_id", "updated_at",
                                                                        "documents")


def clean_read_model(spark: SparkSession, root: str) -> DataFrame:
    """Display-cleaned patient and order labels."""
    return R.clean_read_model(_t(spark, root, "patients"), _t(spark, root, "care_orders"))


def order_view(spark: SparkSession, root: str, agency_id: str | None = None) -> DataFrame:
    """Orders with physician, newest document and display fallbacks."""
    v = R.order_view(_t(spark, root, "care_orders"), _t(spark, root, "physicians"), _t(spark, root, "order_documents"),
                     agency_id)
    return v.select("order_id", "patient_id", "order_number", "physician", "document_name", "version",
                    "has_database_document")


def patients_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Patients fully joined to their orders, with stub patients for unknown ids."""
    return R.patients_with_orders(_t(spark, root, "patients"), _t(spark, root, "care_orders"))


def document_availability(spark: SparkSession, root: str, roots: tuple[str, ...] = ("/docs",)) -> DataFrame:
    """Where each order's document can be served from."""
    return R.document_availability(_t(spark, root, "care_orders"), _t(spark, root, "order_documents"),
                                   _t(spark, root, "document_files"), roots)


def build_patient_dashboard(spark: SparkSession, root: str, agency_id: str | None = None) -> DataFrame:
    """Patient read model: counts, physician, initial and latest update per patient."""
    return _dash(spark, root, agency_id)


def patient_rollup(spark: SparkSession, root: str, agency_id: str | None = None) -> DataFrame:
    """Patient read model with nested orders, newest first."""
    return R.patient_rollup(_t(spark, root, "patients"), _t(spark, root, "care_orders"),
                            _t(spark, root, "order_documents"), _t(spark, root, "physicians"), agency_id)


def dashboard_summary(spark: SparkSession, root: str, agency_id: str | None = None) -> DataFrame:
    """Dashboard KPIs."""
    return R.dashboard_summary(_dash(spark, root, agency_id), _t(spark, root, "import_runs"), agency_id)


def agency_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard KPIs of every agency."""
    return R.agency_kpis(_t(spark, root, "agencies"), _t(spark, root, "patients"), _t(spark, root, "care_orders"),
                         _t(spark, root, "order_documents"), _t(spark, root, "import_runs"))


def filter_patients(spark: SparkSession, root: str, initial: str | None = None, document_filter: str = "with-docs"
                    ) -> DataFrame:
    """Patient ids kept by the initial and document filters."""
    return R.filter_patients(_dash(spark, root), initial, document_filter).select("patient_id")


def _searched(spark: SparkSession, root: str, q: str | None) -> DataFrame:
    return R.search_patients(_dash(spark, root), _t(spark, root, "patients"), _t(spark, root, "care_orders"), q)


def search_patients(spark: SparkSession, root: str, q: str | None = "cms 485") -> DataFrame:
    """Patient ids whose fields, pairs or orders contain the query text."""
    return _searched(spark, root, q).select("patient_id")


def filtered_summary(spark: SparkSession, root: str, initial: str | None = None, document_filter: str = "all",
                     q: str | None = "cms") -> DataFrame:
    """Visible patients, orders and documents after the filters."""
    kept = R.filter_patients(_searched(spark, root, q), initial, document_filter)
    return R.filtered_summary(kept)


def initial_facets(spark: SparkSession, root: str, document_filter: str = "all", q: str | None = None) -> DataFrame:
    """Filtered patients per initial letter plus ALL."""
    kept = R.filter_patients(_searched(spark, root, q), None, document_filter)
    return R.initial_facets(kept)


def sort_patients(spark: SparkSession, root: str, sort_by: str = "orders") -> DataFrame:
    """Rank of every patient under the chosen sort."""
    return R.sort_patients(_dash(spark, root), sort_by).select("patient_id", "rank")


def rank_patient_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each patient's documented orders ranked, CMS 485 first."""
    return R.rank_patient_documents(_t(spark, root, "care_orders"), _t(spark, root, "order_documents"))


def profile_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Long form of each patient profile, at most 42 attributes."""
    return R.profile_attributes(_t(spark, root, "patients"))


def export_order_documents(spark: SparkSession, root: str, store: EntityStore | None = None) -> DataFrame:
    """Decoded document bytes, safe file name and status of every stored order; with ``store``, those of its imports too."""
    if store is not None:
        return R.export_order_documents(store.read("care_orders"), store.read("order_documents"), store.read("document_bytes"))
    return R.export_order_documents(_t(spark, root, "care_orders"), _t(spark, root, "order_documents"))


def recent_runs(spark: SparkSession, root: str, agency_id: str | None = None) -> DataFrame:
    """The ten most recent import runs."""
    return R.recent_runs(_t(spark, root, "import_runs"), agency_id)


def resolve_tenant(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The dashboard's agency."""
    return R.resolve_tenant(_t(spark, root, "agencies"), _t(spark, root, "import_runs"), name)


def import_reconciliation(spark: SparkSession, root: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Ledger consistency checks."""
    as_of = as_of or _dt.datetime(2026, 2, 1)
    return R.import_reconciliation(_t(spark, root, "import_runs"), as_of)


def normalize_run_history(spark: SparkSession, root: str) -> DataFrame:
    """Run summaries of every shape as one schema."""
    return R.normalize_run_history(_t(spark, root, "run_summaries"))


# DuckDB reference SQL for the tests, over views named after the tables.
LATEST_DOCUMENT_SQL = """
SELECT order_id, document_id, timezone('UTC', updated_at) AS updated_at, CAST(documents AS BIGINT) AS documents FROM (
  SELECT order_id, document_id, updated_at, count(*) OVER (PARTITION BY order_id) AS documents,
         row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, document_id DESC) AS rn
  FROM order_documents) WHERE rn = 1
"""

PATIENTS_WITH_ORDERS_SQL = """
SELECT coalesce(p.patient_id, o.patient_id) AS patient_id, o.order_id, coalesce(p.name, 'Patient') AS name,
       p.patient_id IS NULL AS stub
FROM patients p
FULL OUTER JOIN (SELECT patient_id, order_id FROM care_orders WHERE patient_id IS NOT NULL) o
  ON p.patient_id = o.patient_id
"""

RECENT_RUNS_SQL = """
SELECT import_run_id, timezone('UTC', run_at) AS run_at, status, CAST(rank AS BIGINT) AS rank FROM (
  SELECT import_run_id, run_at, status, row_number() OVER (ORDER BY run_at DESC, import_run_id ASC) AS rank
  FROM import_runs) WHERE rank <= 10
"""

IMPORT_RECONCILIATION_SQL = """
SELECT import_run_id,
       (successful_rows + failed_rows) = total_rows AS counts_ok,
       coalesce((status = 'COMPLETED' AND failed_rows = 0) OR (status = 'COMPLETED_WITH_ERRORS' AND failed_rows > 0)
                OR (status = 'RUNNING' AND finished_at IS NULL), false) AS status_ok,
       CASE WHEN status = 'RUNNING'
            THEN CAST(epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(run_at) AS DOUBLE)
                 / CAST(3600000000 AS DOUBLE) END AS open_hours
FROM import_runs
"""


def _display_sql(expr: str) -> str:
    """Display cleaning in SQL: trimmed, whitespace collapsed, placeholders and blanks as NULL."""
    t = f"regexp_replace(trim({expr}, {_WS_SQL}), '\\s+', ' ', 'g')"
    placeholders = ", ".join("'" + p.replace("'", "''") + "'" for p in R.DISPLAY_PLACEHOLDERS)
    return (f"CASE WHEN {t} = '' OR lower({t}) IN ({placeholders}) "
            f"OR regexp_full_match(lower({t}), 'n\\s*/\\s*a') THEN NULL ELSE {t} END")


_DASHBOARD_SQL = f"""
WITH o AS (
  SELECT o.patient_id, o.order_id, coalesce(o.updated_at, o.created_at) AS ots,
         coalesce(o.document_stored, false) OR d.order_id IS NOT NULL AS has_document,
         {_display_sql('o.physician_name')} AS phys
  FROM care_orders o LEFT JOIN (SELECT DISTINCT order_id FROM order_documents) d ON o.order_id = d.order_id
  WHERE o.patient_id IS NOT NULL
),
per AS (
  SELECT patient_id, count(*) AS order_count, count(*) FILTER (WHERE has_document) AS document_count,
         max(ots) AS latest_order
  FROM o GROUP BY patient_id
),
newest_phys AS (
  SELECT patient_id, phys FROM (
    SELECT patient_id, phys, row_number() OVER (PARTITION BY patient_id ORDER BY ots DESC NULLS LAST, order_id DESC)
             AS rn
    FROM o WHERE phys IS NOT NULL) WHERE rn = 1
),
base AS (
  SELECT patient_id, name, mrn, primary_physician, profile_extracted_at, updated_at FROM patients
  UNION ALL
  SELECT patient_id, 'Patient', NULL, NULL, NULL, NULL FROM per
  WHERE patient_id NOT IN (SELECT patient_id FROM patients)
),
named AS (
  SELECT b.*, coalesce({_display_sql('b.name')}, 'Patient ' || {_display_sql('b.mrn')}, 'Patient') AS display_name
  FROM base b
)
SELECT n.patient_id, n.display_name AS name, {_display_sql('n.mrn')} AS mrn,
       substring(upper(n.display_name), 1, 1) AS initial,
       CAST(coalesce(per.order_count, 0) AS BIGINT) AS order_count,
       CAST(coalesce(per.document_count, 0) AS BIGINT) AS document_count,
       coalesce(per.document_count, 0) > 0 AS has_documents,
       coalesce({_display_sql('n.primary_physician')}, np.phys) AS primary_physician,
       timezone('UTC', coalesce(per.latest_order, n.profile_extracted_at, n.updated_at)) AS latest_update
FROM named n LEFT JOIN per ON n.patient_id = per.patient_id LEFT JOIN newest_phys np ON n.patient_id = np.patient_id
"""

BUILD_PATIENT_DASHBOARD_SQL = _DASHBOARD_SQL

DASHBOARD_SUMMARY_SQL = f"""
WITH d AS ({_DASHBOARD_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_patients, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(document_count), 0) AS BIGINT) AS total_documents,
       CAST(count(*) FILTER (WHERE has_documents) AS BIGINT) AS patients_with_documents,
       CAST(count(*) - count(*) FILTER (WHERE has_documents) AS BIGINT) AS patients_without_documents,
       timezone('UTC', (SELECT max(run_at) FROM import_runs)) AS last_run_at
FROM d
"""

AGENCY_KPIS_SQL = """
WITH o AS (
  SELECT o.agency_id, o.patient_id, coalesce(o.document_stored, false) OR d.order_id IS NOT NULL AS hd
  FROM care_orders o LEFT JOIN (SELECT DISTINCT order_id FROM order_documents) d ON o.order_id = d.order_id
  WHERE o.patient_id IS NOT NULL
),
per AS (SELECT agency_id, patient_id, count(*) AS oc, count(*) FILTER (WHERE hd) AS dc FROM o GROUP BY 1, 2),
r AS (
  SELECT coalesce(p.agency_id, per.agency_id) AS agency_id, per.oc, per.dc
  FROM (SELECT agency_id, patient_id FROM patients) p
  FULL OUTER JOIN per ON p.agency_id = per.agency_id AND p.patient_id = per.patient_id
),
k AS (
  SELECT agency_id, count(*) AS tp, coalesce(sum(oc), 0) AS tor, coalesce(sum(dc), 0) AS td,
         count(*) FILTER (WHERE coalesce(dc, 0) > 0) AS pwd
  FROM r GROUP BY agency_id
),
runs AS (SELECT agency_id, max(run_at) AS last_run_at FROM import_runs GROUP BY agency_id)
SELECT a.agency_id, CAST(coalesce(k.tp, 0) AS BIGINT) AS total_patients, CAST(coalesce(k.tor, 0) AS BIGINT) AS total_orders,
       CAST(coalesce(k.td, 0) AS BIGINT) AS total_documents,
       CAST(coalesce(k.pwd, 0) AS BIGINT) AS patients_with_documents,
       CAST(coalesce(k.tp, 0) - coalesce(k.pwd, 0) AS BIGINT) AS patients_without_documents, timezone('UTC', runs.last_run_at) AS last_run_at
FROM agencies a LEFT JOIN k ON a.agency_id = k.agency_id LEFT JOIN runs ON a.agency_id = runs.agency_id
"""

EXPORT_ORDER_DOCUMENTS_SQL = f"""
WITH d AS (
  SELECT * FROM (
    SELECT order_id, file_name, has_content, content_b64,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, document_id DESC) AS rn
    FROM order_documents) WHERE rn = 1
),
j AS (
  SELECT o.order_id, d.order_id IS NOT NULL AS stored, d.file_name, d.has_content, d.content_b64 AS b64
  FROM care_orders o LEFT JOIN d ON o.order_id = d.order_id
),
r AS (
  SELECT *,
         CASE WHEN NOT stored THEN 'not stored'
              WHEN NOT has_content OR b64 IS NULL THEN 'no content'
              WHEN b64 = '' THEN 'empty'
              WHEN NOT regexp_full_match(b64, '{R.STRICT_BASE64.replace(chr(39), chr(39) * 2)}') THEN 'invalid base64'
              ELSE 'ok' END AS reason,
         regexp_replace(regexp_replace(coalesce(CASE WHEN lower(trim(file_name, {_WS_SQL})) IN ('', 'nan', 'none', 'null')
                                                     THEN NULL ELSE trim(file_name, {_WS_SQL}) END,
                                                'order-' || order_id),
                                       '[^A-Za-z0-9._-]+', '_', 'g'), '^[._]+|[._]+$', '', 'g') AS s1,
         regexp_replace(regexp_replace('order-' || order_id, '[^A-Za-z0-9._-]+', '_', 'g'), '^[._]+|[._]+$', '', 'g')
           AS s0
  FROM j
)
SELECT order_id,
       CASE WHEN ends_with(lower(CASE WHEN s1 = '' THEN s0 ELSE s1 END), '.pdf') THEN CASE WHEN s1 = '' THEN s0 ELSE s1 END
            ELSE CASE WHEN s1 = '' THEN s0 ELSE s1 END || '.pdf' END AS file_name,
       reason, CASE WHEN reason = 'ok' THEN from_base64(b64) END AS content
FROM r
"""

_LATEST_DOC_CTE = """
ld AS (
  SELECT * FROM (
    SELECT order_id, document_name, has_content, size_bytes,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, document_id DESC) AS rn
    FROM order_documents) WHERE rn = 1
)"""

ORDER_VIEW_SQL = f"""
WITH {_LATEST_DOC_CTE},
anyc AS (SELECT order_id, bool_or(has_content) AS any_content FROM order_documents GROUP BY order_id)
SELECT o.order_id, o.patient_id, o.order_number,
       coalesce({_display_sql('o.physician_name')}, {_display_sql('p.name')}) AS physician,
       coalesce({_display_sql('ld.document_name')}, {_display_sql('o.document_name')}, {_display_sql('o.order_type')},
                'Order Document') AS document_name,
       CAST(coalesce(o.version, 1) AS BIGINT) AS version, coalesce(anyc.any_content, false) AS has_database_document
FROM care_orders o
LEFT JOIN physicians p ON o.physician_id = p.physician_id
LEFT JOIN ld ON o.order_id = ld.order_id
LEFT JOIN anyc ON o.order_id = anyc.order_id
"""

CLEAN_READ_MODEL_SQL = f"""
SELECT 'patient' AS kind, patient_id AS id,
       coalesce({_display_sql('name')}, 'Patient ' || {_display_sql('mrn')}, 'Patient') AS label,
       {_display_sql('mrn')} AS value
FROM patients
UNION ALL
SELECT 'order' AS kind, order_id AS id, coalesce({_display_sql('document_name')}, 'Order Document') AS label,
       {_display_sql('physician_name')} AS value
FROM care_orders
"""

RANK_PATIENT_DOCUMENTS_SQL = f"""
WITH c AS (SELECT DISTINCT order_id FROM order_documents WHERE has_content),
o AS (
  SELECT o.*, coalesce(regexp_matches(coalesce({_display_sql('o.document_name')}, o.order_type), '(?i)cms\\s*485'),
                       false) AS is485,
         coalesce(CASE WHEN regexp_full_match(o.ordered_date, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$')
                       THEN CAST(try_strptime(o.ordered_date, '%m/%d/%Y') AS TIMESTAMP) END,
                  CASE WHEN coalesce(trim(o.ordered_date), '') = ''
                       THEN coalesce(timezone('UTC', o.updated_at), timezone('UTC', o.created_at)) END,
                  TIMESTAMP '1970-01-01') AS t
  FROM care_orders o
  WHERE o.patient_id IS NOT NULL
    AND (coalesce(o.document_stored, false) OR o.order_id IN (SELECT order_id FROM c))
)
SELECT patient_id, order_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY is485 DESC, t DESC, order_id ASC) AS BIGINT) AS rank,
       coalesce(regexp_matches(lower(document_status), 'error|failed'), false) AS flagged
FROM o
"""

SORT_PATIENTS_SQL = f"""
SELECT patient_id,
       CAST(row_number() OVER (ORDER BY order_count DESC, upper(name) ASC, mrn ASC NULLS FIRST, patient_id ASC)
            AS BIGINT) AS rank
FROM ({_DASHBOARD_SQL})
"""

FILTER_PATIENTS_SQL = f"""
SELECT patient_id FROM ({_DASHBOARD_SQL}) WHERE document_count > 0
"""

INITIAL_FACETS_SQL = f"""
WITH d AS ({_DASHBOARD_SQL}),
letters AS (SELECT chr(CAST(65 + i AS INTEGER)) AS letter FROM range(26) t(i))
SELECT l.letter, CAST(count(d.patient_id) AS BIGINT) AS patients
FROM letters l LEFT JOIN d ON d.initial = l.letter GROUP BY l.letter
UNION ALL
SELECT 'ALL' AS letter, CAST(count(*) AS BIGINT) AS patients FROM d
"""

NORMALIZE_RUN_HISTORY_SQL = """
WITH j AS (
  SELECT summary_path, body FROM run_summaries WHERE json_valid(body) AND json_type(body) = 'OBJECT'
),
f AS (
  SELECT summary_path, trim(body ->> '$.run_time') AS rt, body ->> '$.mode' AS mode, body ->> '$.workflow' AS wf,
         TRY_CAST(body ->> '$.total_records' AS BIGINT) AS tr, TRY_CAST(body ->> '$.total_profiles' AS BIGINT) AS tp,
         TRY_CAST(body ->> '$.total' AS BIGINT) AS tt, TRY_CAST(body ->> '$.success_count' AS BIGINT) AS sc,
         TRY_CAST(body ->> '$.valid_records' AS BIGINT) AS vr, TRY_CAST(body ->> '$.failed_count' AS BIGINT) AS fc,
         TRY_CAST(body ->> '$.invalid_records' AS BIGINT) AS ir
  FROM j
)
SELECT summary_path,
       CASE WHEN regexp_full_match(rt, '\\d{4}-\\d{2}-\\d{2}([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?)?(Z|[+-]\\d{2}:?\\d{2})?')
            THEN timezone('UTC', TRY_CAST(replace(rt, ' ', 'T') AS TIMESTAMPTZ)) END AS run_at,
       coalesce(mode, 'LOCAL') AS status, coalesce(wf, 'order-export') AS workflow,
       coalesce(tr, tp, tt, 0) AS total, coalesce(sc, vr, coalesce(tr, tp, tt, 0)) AS successful,
       coalesce(fc, ir, 0) AS failed
FROM f
"""

DOCUMENT_AVAILABILITY_SQL = f"""
WITH {_LATEST_DOC_CTE},
o AS (SELECT order_id, pdf_path FROM care_orders),
cand AS (
  SELECT o.order_id, f.path, f.size_bytes, c.pri
  FROM o, (VALUES (0), (1)) c(pri), document_files f
  WHERE o.pdf_path IS NOT NULL AND f.path = CASE WHEN c.pri = 0 THEN o.pdf_path ELSE '/docs/' || o.pdf_path END
),
found AS (
  SELECT order_id, path, size_bytes FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY pri) AS rn FROM cand) WHERE rn = 1
)
SELECT o.order_id,
       CASE WHEN ld.order_id IS NOT NULL THEN 'database' WHEN o.pdf_path IS NULL THEN 'none' ELSE 'local-files' END AS mode,
       CASE WHEN ld.order_id IS NOT NULL THEN coalesce(ld.has_content, false)
            WHEN o.pdf_path IS NULL THEN false
            ELSE coalesce(f.path IS NOT NULL AND starts_with(f.path, '/docs/') AND f.size_bytes > 0, false) END AS "exists",
       CAST(CASE WHEN ld.order_id IS NOT NULL THEN ld.size_bytes WHEN o.pdf_path IS NOT NULL THEN f.size_bytes END
            AS BIGINT) AS size,
       CASE WHEN ld.order_id IS NULL AND o.pdf_path IS NOT NULL AND starts_with(f.path, '/docs/')
            THEN substr(f.path, 7) END AS relative_path
FROM o LEFT JOIN ld ON o.order_id = ld.order_id LEFT JOIN found f ON o.order_id = f.order_id
"""


def _hay_sql(expr: str) -> str:
    return f"coalesce(trim({expr}, {_WS_SQL}), '')"


_HAYSTACK_SQL = f"""
WITH d AS ({_DASHBOARD_SQL}),
ords AS (
  SELECT patient_id,
         string_agg({_hay_sql('order_number')} || ' ' || {_hay_sql('order_type')} || ' ' ||
                    {_hay_sql('document_name')} || ' ' || {_hay_sql('physician_name')}, ' '
                    ORDER BY coalesce(updated_at, created_at) DESC, order_id ASC) AS os
  FROM care_orders WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT d.*, lower(array_to_string(list_concat(
         [{_hay_sql('d.name')}, {_hay_sql('d.mrn')}, {_hay_sql('p.dob')}, {_hay_sql('p.gender')},
          {_hay_sql('p.email')}, {_hay_sql('p.ssn')}, {_hay_sql('p.phone')}, {_hay_sql('p.episode')}, '', '',
          {_hay_sql('p.insurance')}, '', '', {_hay_sql('d.primary_physician')}, {_hay_sql('p.diagnoses')},
          {_hay_sql('p.diagnosis_codes')}, {_hay_sql('p.address')}, {_hay_sql('p.city')}, {_hay_sql('p.state')},
          {_hay_sql('p.zip')}, {_hay_sql('p.profile_text_preview')}],
         coalesce(flatten(list_transform(p.profile_pairs, lambda q: [{_hay_sql('q.label')}, {_hay_sql('q.value')}])),
                  []),
         CASE WHEN o.os IS NULL THEN [] ELSE [o.os] END), ' ')) AS haystack
FROM d LEFT JOIN patients p ON d.patient_id = p.patient_id LEFT JOIN ords o ON d.patient_id = o.patient_id
"""

SEARCH_PATIENTS_SQL = f"""
SELECT patient_id FROM ({_HAYSTACK_SQL}) WHERE contains(haystack, 'cms 485')
"""

FILTERED_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS patients, CAST(coalesce(sum(order_count), 0) AS BIGINT) AS orders,
       CAST(coalesce(sum(document_count), 0) AS BIGINT) AS documents
FROM ({_HAYSTACK_SQL}) WHERE contains(haystack, 'cms')
"""

RESOLVE_TENANT_SQL = """
WITH lr AS (
  SELECT r.agency_id, a.name, 'latest_run' AS source, 2 AS p
  FROM (SELECT agency_id FROM import_runs ORDER BY run_at DESC, import_run_id DESC LIMIT 1) r
  LEFT JOIN agencies a ON r.agency_id = a.agency_id
  WHERE trim(r.agency_id) <> ''
),
lu AS (
  SELECT agency_id, name, 'latest_updated' AS source, 3 AS p FROM agencies
  ORDER BY updated_at DESC, agency_id ASC LIMIT 1
)
SELECT agency_id, name, source FROM (SELECT * FROM lr UNION ALL SELECT * FROM lu) ORDER BY p LIMIT 1
"""

PATIENT_ROLLUP_SQL = f"""
WITH d AS ({_DASHBOARD_SQL}),
v AS ({ORDER_VIEW_SQL}),
ordered AS (
  SELECT v.patient_id,
         list({{'order_id': v.order_id, 'order_number': v.order_number, 'document_name': v.document_name,
                'physician': v.physician}} ORDER BY coalesce(o.updated_at, o.created_at) DESC, v.order_id ASC) AS orders
  FROM v JOIN care_orders o ON v.order_id = o.order_id
  WHERE v.patient_id IS NOT NULL GROUP BY v.patient_id
)
SELECT d.patient_id, d.order_count, d.document_count, d.has_documents, d.initial, d.latest_update,
       coalesce(ordered.orders, []) AS orders
FROM d LEFT JOIN ordered ON d.patient_id = ordered.patient_id
"""

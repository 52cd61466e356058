"""Jobs over the downloaded document files and the provider registry snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import documents as D
from carelake.plans.orders import _ORDER_RECORDS_SQL, _WS_SQL, _document_fields_sql
from carelake.operators import providers as PR
from carelake.plans.orders import backfilled_records
from carelake.session import new_run_folder
from carelake.sources.tables import read_table


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "document_files")


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """PDF files (partial downloads skipped), newest first."""
    return D.scan_documents(_files(spark, root))


def screen_documents(spark: SparkSession, root: str) -> DataFrame:
    """PDF signature, text presence and usability of every file."""
    return D.screen_documents(_files(spark, root))


def document_text(spark: SparkSession, root: str) -> DataFrame:
    """Text of the first three pages of every file."""
    return D.document_text(_files(spark, root))


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Form type named by each document's text."""
    return D.classify_documents(_files(spark, root))


def extract_document_fields(spark: SparkSession, root: str) -> DataFrame:
    """Labelled fields of each document."""
    return D.extract_document_fields(_files(spark, root))


def index_documents(spark: SparkSession, root: str) -> DataFrame:
    """Order-number token index of the PDF files."""
    return D.index_documents(D.scan_documents(_files(spark, root), rank=False))


def process_order_documents(spark: SparkSession, root: str) -> DataFrame:
    """Usable flag, type, token and labelled fields of every PDF file."""
    return D.process_order_documents(_files(spark, root))


def flatten_registry(spark: SparkSession, root: str) -> DataFrame:
    """One provider record per registry number."""
    return PR.flatten_registry(read_table(spark, root, "registry_responses"))


def physician_lookups(spark: SparkSession, root: str, records: DataFrame | None = None,
                      cache: PR.ProviderCache | None = None) -> DataFrame:
    """Registry resolution of every distinct physician of the order records."""
    from carelake.plans.orders import _records
    recs = records if records is not None else _records(spark, root)
    lookups = PR.resolve_physicians(PR.distinct_physicians(recs), read_table(spark, root, "registry_responses"))
    return cache.apply(lookups) if cache is not None else lookups


def enrich_physicians(spark: SparkSession, root: str, cache_path: str | None = None) -> DataFrame:
    """Resolve distinct physicians against the registry and append new hits to the lookup cache."""
    cache = PR.ProviderCache(spark, cache_path or new_run_folder(spark, "provider_cache"))
    lookups = physician_lookups(spark, root, cache=cache)
    cache.refresh(lookups)
    return lookups


def refresh_provider_cache(spark: SparkSession, root: str, cache_path: str | None = None) -> DataFrame:
    """The lookup cache after processing all order records once (from an empty cache by default)."""
    cache = PR.ProviderCache(spark, cache_path or new_run_folder(spark, "provider_cache"))
    return cache.refresh(physician_lookups(spark, root, cache=cache))


def enrich_providers(spark: SparkSession, root: str) -> DataFrame:
    """Registry verification and values for every order record."""
    from carelake.plans.orders import _records
    recs = _records(spark, root)
    out = PR.enrich_records(recs, physician_lookups(spark, root, recs))
    return out.select("source_file", "source_row", "npi", "verification", "match_method", "standardized_name",
                      "specialty", "address")


def enriched_records(spark: SparkSession, root: str) -> DataFrame:
    """Records after document attach and backfill, then registry enrichment."""
    b = backfilled_records(spark, root)
    return PR.enrich_records(b, physician_lookups(spark, root, b))


# DuckDB reference SQL for the tests, over views named after the tables.
SCAN_DOCUMENTS_SQL = """
WITH f AS (SELECT path, size_bytes, modified_at, regexp_extract(path, '[^/]*$') AS fname FROM document_files)
SELECT path, size_bytes, timezone('UTC', modified_at) AS modified_at,
       CAST(row_number() OVER (ORDER BY modified_at DESC, path ASC) AS BIGINT) AS rank
FROM f
WHERE CASE WHEN strpos(fname, '.') > 0 THEN lower(regexp_extract(fname, '\\.[^.]*$')) ELSE '' END = '.pdf'
  AND NOT ends_with(lower(fname), '.crdownload')
"""

DOCUMENT_TEXT_SQL = """
SELECT path, page_text IS NOT NULL AS readable,
       CASE WHEN page_text IS NOT NULL THEN CAST(len(page_text) AS BIGINT) END AS pages,
       CASE WHEN page_text IS NOT NULL
            THEN array_to_string(list_transform(page_text[1:3], lambda x: coalesce(x, '')), chr(10)) END AS text
FROM document_files
"""

INDEX_DOCUMENTS_SQL = """
WITH pdfs AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS fname FROM document_files
),
scanned AS (
  SELECT path, fname FROM pdfs
  WHERE CASE WHEN strpos(fname, '.') > 0 THEN lower(regexp_extract(fname, '\\.[^.]*$')) ELSE '' END = '.pdf'
    AND NOT ends_with(lower(fname), '.crdownload')
),
tok AS (
  SELECT path, list_filter(runs, lambda x: length(x) = list_max(list_transform(runs, lambda y: length(y))))[1] AS token
  FROM (SELECT path, regexp_extract_all(CASE WHEN strpos(fname, '.') > 0 THEN regexp_replace(fname, '\\.[^.]*$', '')
                                             ELSE fname END, '[0-9]{3,}') AS runs FROM scanned)
)
SELECT token, min(path) AS path, CAST(count(*) AS BIGINT) AS files FROM tok WHERE token IS NOT NULL GROUP BY token
"""

SCREEN_DOCUMENTS_SQL = f"""
SELECT path, coalesce(starts_with(hex(content), '25504446'), false) AS is_pdf,
       coalesce(page_text IS NOT NULL AND trim(array_to_string(list_transform(page_text[1:2],
                lambda x: coalesce(x, '')), chr(10)), {_WS_SQL}) <> '', false) AS has_text,
       coalesce(size_bytes >= 1500 AND page_text IS NOT NULL AND len(page_text) >= 1
                AND (coalesce(trim(array_to_string(list_transform(page_text[1:2], lambda x: coalesce(x, '')), chr(10)),
                                   {_WS_SQL}) <> '', false) OR size_bytes >= 10000), false) AS usable
FROM document_files
"""

CLASSIFY_DOCUMENTS_SQL = """
SELECT path,
       CASE WHEN contains(t, 'cms 485') OR contains(t, 'cms-485') OR contains(t, 'certification and plan of care')
            THEN 'CMS 485' WHEN contains(t, 'physician order') THEN 'Physician Order' END AS doc_type
FROM (SELECT path, lower(regexp_replace(array_to_string(list_transform(page_text[1:3], lambda x: coalesce(x, '')),
                                                        chr(10)), '\\s+', ' ', 'g')) AS t
      FROM document_files)
"""

FLATTEN_REGISTRY_SQL = f"""
WITH el AS (
  SELECT query_key, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) AS pos
  FROM registry_responses
),
v AS (
  SELECT nullif(regexp_replace(r.number, '[^0-9]', '', 'g'), '') AS npi,
         nullif(trim(r.basic.first_name, {_WS_SQL}), '') AS f, nullif(trim(r.basic.middle_name, {_WS_SQL}), '') AS m,
         nullif(trim(r.basic.last_name, {_WS_SQL}), '') AS l,
         nullif(trim(r.taxonomies[1]."desc", {_WS_SQL}), '') AS specialty,
         nullif(concat_ws(', ', nullif(trim(r.addresses[1].address_1, {_WS_SQL}), ''),
                          nullif(trim(r.addresses[1].city, {_WS_SQL}), ''),
                          nullif(trim(r.addresses[1].state, {_WS_SQL}), ''),
                          nullif(trim(r.addresses[1].postal_code, {_WS_SQL}), '')), '') AS address,
         nullif(trim(r.enumeration_type, {_WS_SQL}), '') AS enumeration_type,
         fetched_at, query_key, pos
  FROM el
)
SELECT npi, nullif(concat_ws(' ', f, m, l), '') AS name, f AS first_name, l AS last_name, specialty, address,
       enumeration_type
FROM (SELECT *, row_number() OVER (PARTITION BY npi ORDER BY fetched_at DESC, query_key ASC, pos ASC) AS rn
      FROM v WHERE npi IS NOT NULL)
WHERE rn = 1
"""



EXTRACT_DOCUMENT_FIELDS_SQL = f"""
SELECT path, npi, mrn, dob, episode, phone, physician_name, patient_name, order_date
FROM ({_document_fields_sql("SELECT path, page_text FROM document_files")})
"""

PROCESS_ORDER_DOCUMENTS_SQL = f"""
WITH f AS ({_document_fields_sql("SELECT path, page_text, size_bytes FROM document_files WHERE ends_with(lower(path), '.pdf')")}),
g AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS fname,
         coalesce(page_text IS NOT NULL AND trim(array_to_string(list_transform(page_text[1:2],
                  lambda x: coalesce(x, '')), chr(10)), {_WS_SQL}) <> '', false) AS has_text,
         blob IS NOT NULL AND blob <> '' AS has
  FROM f
),
h AS (
  SELECT *, regexp_extract_all(CASE WHEN strpos(fname, '.') > 0 THEN regexp_replace(fname, '\\.[^.]*$', '')
                                    ELSE fname END, '[0-9]{{3,}}') AS runs
  FROM g
)
SELECT path,
       coalesce(size_bytes >= 1500 AND page_text IS NOT NULL AND len(page_text) >= 1
                AND (has_text OR size_bytes >= 10000), false) AS usable,
       CASE WHEN contains(lower(t), 'cms 485') OR contains(lower(t), 'cms-485')
                 OR contains(lower(t), 'certification and plan of care') THEN 'CMS 485'
            WHEN contains(lower(t), 'physician order') THEN 'Physician Order' END AS doc_type,
       CASE WHEN len(runs) > 0
            THEN list_filter(runs, lambda x: length(x) = list_max(list_transform(runs, lambda y: length(y))))[1] END
         AS token,
       CASE WHEN has THEN npi END AS npi, CASE WHEN has THEN mrn END AS mrn, CASE WHEN has THEN dob END AS dob,
       CASE WHEN has THEN episode END AS episode, CASE WHEN has THEN phone END AS phone,
       CASE WHEN has THEN physician_name END AS physician_name, CASE WHEN has THEN patient_name END AS patient_name,
       CASE WHEN has THEN order_date END AS order_date
FROM h
"""


def physician_match_sql(records_sql: str) -> str:
    """Registry resolution of the distinct (npi, lower-cased physician name) pairs of ``records_sql``."""
    return f"""
WITH reg AS ({FLATTEN_REGISTRY_SQL}),
phys AS (
  SELECT DISTINCT npi, lower(physician_name) AS physician_name
  FROM ({records_sql}) WHERE physician_name IS NOT NULL
),
split AS (
  SELECT npi, physician_name,
         CASE WHEN contains(trim(physician_name), ',')
              THEN nullif(trim(string_split(trim(physician_name), ',')[1]), '')
              ELSE CASE WHEN len(string_split_regex(trim(physician_name), '\\s+')) > 1
                        THEN string_split_regex(trim(physician_name), '\\s+')[-1] END END AS last_name,
         CASE WHEN contains(trim(physician_name), ',')
              THEN CASE WHEN trim(regexp_replace(trim(physician_name), '^[^,]*,', '')) <> ''
                        THEN string_split_regex(trim(regexp_replace(trim(physician_name), '^[^,]*,', '')), '\\s+')[1] END
              ELSE string_split_regex(trim(physician_name), '\\s+')[1] END AS first_name
  FROM phys
),
named AS (
  SELECT upper(first_name) AS f, upper(last_name) AS l, count(*) AS cands, min(npi) AS m_npi
  FROM reg WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY 1, 2
),
j AS (
  SELECT s.npi, s.physician_name, r.npi AS r_npi, r.name AS r_name, r.specialty AS r_spec, r.address AS r_addr,
         n.cands, n.m_npi
  FROM split s
  LEFT JOIN reg r ON s.npi = r.npi
  LEFT JOIN named n ON r.npi IS NULL AND upper(s.first_name) = n.f AND upper(s.last_name) = n.l
)
SELECT j.npi, j.physician_name,
       CASE WHEN j.r_npi IS NOT NULL OR j.m_npi IS NOT NULL THEN 'verified' ELSE 'unverified' END AS verification,
       CASE WHEN j.r_npi IS NOT NULL THEN 'npi' WHEN j.m_npi IS NOT NULL THEN 'name' END AS match_method,
       CAST(CASE WHEN j.r_npi IS NOT NULL THEN 1 WHEN j.m_npi IS NOT NULL THEN j.cands ELSE 0 END AS BIGINT)
         AS candidate_count,
       coalesce(j.r_npi, j.m_npi) AS matched_npi,
       CASE WHEN j.r_npi IS NOT NULL THEN j.r_name ELSE m.name END AS standardized_name,
       CASE WHEN j.r_npi IS NOT NULL THEN j.r_spec ELSE m.specialty END AS specialty,
       CASE WHEN j.r_npi IS NOT NULL THEN j.r_addr ELSE m.address END AS address
FROM j LEFT JOIN reg m ON j.r_npi IS NULL AND j.m_npi = m.npi
"""

_PHYSICIAN_MATCH_SQL = physician_match_sql(_ORDER_RECORDS_SQL)

ENRICH_PHYSICIANS_SQL = _PHYSICIAN_MATCH_SQL

ENRICH_PROVIDERS_SQL = f"""
WITH rec AS ({_ORDER_RECORDS_SQL}),
lk AS ({_PHYSICIAN_MATCH_SQL})
SELECT r.source_file, r.source_row,
       coalesce(r.npi, CASE WHEN lk.verification = 'verified' THEN lk.matched_npi END) AS npi,
       CASE WHEN r.physician_name IS NOT NULL THEN coalesce(lk.verification, 'unverified') END AS verification,
       lk.match_method, lk.standardized_name, lk.specialty, lk.address
FROM rec r
LEFT JOIN lk ON r.physician_name IS NOT NULL AND r.npi IS NOT DISTINCT FROM lk.npi
            AND lower(r.physician_name) = lk.physician_name
"""


REFRESH_PROVIDER_CACHE_SQL = f"""
SELECT cache_key, arg_min(matched_npi, physician_name) AS matched_npi,
       arg_min(standardized_name, physician_name) AS standardized_name,
       arg_min(specialty, physician_name) AS specialty, arg_min(address, physician_name) AS address
FROM (
  SELECT CASE WHEN npi IS NOT NULL THEN 'npi:' || npi ELSE 'name:' || lower(trim(physician_name)) END AS cache_key, *
  FROM ({_PHYSICIAN_MATCH_SQL}) WHERE verification = 'verified')
GROUP BY cache_key
"""

__all__ = [
    "classify_documents", "document_text", "enrich_physicians", "enrich_providers", "extract_document_fields",
    "flatten_registry", "index_documents", "process_order_documents", "refresh_provider_cache", "scan_documents",
    "screen_documents",
]

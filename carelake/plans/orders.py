"""Jobs over the order exports. Each job takes a session and a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import documents as D
from carelake.operators import orders as O
from carelake.operators.keys import patient_key
from carelake.operators.ranking import global_rank
from carelake.session import new_run_folder
from carelake.sources.exports import ORDER_ALIASES
from carelake.sources.tables import read_table

CHECK_MESSAGES = [(f, O.MSG_MISSING + f) for f in O.REQUIRED_FIELDS] + [
    ("npi_length", O.MSG_NPI), ("order_number_blank", O.MSG_BLANK_ORDER)]


def _records(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    return O.order_records(read_table(spark, root, "export_rows"), distinct=distinct)


def resolve_columns(spark: SparkSession, root: str) -> DataFrame:
    """Header bound to each canonical order field, per export file."""
    return O.resolve_columns(read_table(spark, root, "export_rows"))


def normalize_orders(spark: SparkSession, root: str) -> DataFrame:
    """Canonical order record of every distinct order-export row."""
    return _records(spark, root).select("source_file", "source_row", *O.RECORD_COLUMNS, "metadata")


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    """Validation errors and validity of every order record."""
    return O.validate(_records(spark, root)).select("source_file", "source_row", "errors", "is_valid")


def quarantine_orders(spark: SparkSession, root: str, strict: bool = False, folder: str | None = None) -> DataFrame:
    """Accepted or quarantined, with the reason, under the lenient (default) or strict policy."""
    q = O.quarantine(O.validate(_records(spark, root)), strict=strict)
    q = q.select("source_file", "source_row", "accepted", "reason")
    # Written in two folders, so that either part can be read alone.
    folder = folder or new_run_folder(spark, "quarantine")
    q.write.partitionBy("accepted").parquet(folder)
    return spark.read.schema(q.schema).parquet(folder).select(*q.columns)


def dedupe_raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """First row per file and raw Patient Name / MRN cells."""
    return O.dedupe_raw_rows(read_table(spark, root, "export_rows"))


def dedupe_orders(spark: SparkSession, root: str) -> DataFrame:
    """First record per file and lower-cased (order number, patient name, MRN)."""
    recs = _records(spark, root, distinct=False).select("source_file", "source_row", "order_number",
                                                       "patient_name", "mrn")
    return O.dedupe_orders(recs).select("source_file", "source_row")


def filter_report_window(spark: SparkSession, root: str, start: str = "01/01/2025", end: str | None = "today",
                         as_of: _dt.date | None = None) -> DataFrame:
    """Records whose order date lies in the report window."""
    recs = _records(spark, root).select("source_file", "source_row", "order_date")
    return O.filter_report_window(recs, start, end, as_of).select("source_file", "source_row", "order_day")


def order_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per export file and check: rows, valid rows and failures; every check listed."""
    v = O.validate(_records(spark, root)).select("source_file", "errors", "is_valid")
    aggs = [F.count("*").alias("rows"), F.count_if("is_valid").alias("valid_rows")]
    aggs += [F.count_if(F.array_contains("errors", msg)).alias(f"_f{i}") for i, (_, msg) in enumerate(CHECK_MESSAGES)]
    per_file = v.groupBy("source_file").agg(*aggs)
    checks = F.array(*[F.struct(F.lit(name).alias("check"), F.col(f"_f{i}").alias("failures"))
                       for i, (name, _) in enumerate(CHECK_MESSAGES)])
    return per_file.select("source_file", "rows", "valid_rows", F.inline(checks)) \
        .select("source_file", "check", "rows", "valid_rows", "failures")


def attached_records(spark: SparkSession, root: str, distinct: bool = True) -> DataFrame:
    """Order records with their document file attached."""
    files = D.scan_documents(read_table(spark, root, "document_files"), rank=False)
    return D.attach_documents(_records(spark, root, distinct=distinct), files)


def attach_documents(spark: SparkSession, root: str) -> DataFrame:
    """Attached document path and match method of every order record."""
    return attached_records(spark, root).select("source_file", "source_row", "attached_path", "method")


def backfilled_records(spark: SparkSession, root: str) -> DataFrame:
    """Records after attaching documents and filling blanks from them."""
    files = read_table(spark, root, "document_files")
    return D.backfill_from_documents(attached_records(spark, root), files)


def backfill_from_documents(spark: SparkSession, root: str) -> DataFrame:
    """Order fields after the document backfill."""
    b = backfilled_records(spark, root)
    return b.select("source_file", "source_row", "npi", "mrn", "dob", "phone", "episode", "order_type", "order_date",
                    "physician_name", "patient_name", F.col("metadata")["document_name"].alias("document_name"))


def unmatched_documents(spark: SparkSession, root: str) -> DataFrame:
    """Orphan document files and listed document paths that name no file."""
    files = D.scan_documents(read_table(spark, root, "document_files"), rank=False)
    att = D.attach_documents(_records(spark, root), files)
    return D.unmatched_documents(att, files)


def patient_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and attached documents per patient from the messy exports, ranked by orders.

    Copies of a source row and repeated (order number, name, MRN) keys in a file
    collapse in one partial aggregation; records without an order number are
    left out; the patient key is the lower-cased MRN, else name.
    """
    recs = _records(spark, root, distinct=False).select(
        "source_file", "source_row", "order_number", "patient_name", "mrn", "pdf_path")
    kept = O.dedupe_orders(recs).where(F.col("order_number").isNotNull())
    files = D.scan_documents(read_table(spark, root, "document_files"), rank=False).select("path")
    att = D.attach_documents(kept, files)
    counts = att.groupBy(patient_key(F.col("mrn"), F.col("patient_name")).alias("patient_key")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("method").isin("own", "token")).alias("documents"),
    ).withColumn("has_documents", F.col("documents") > 0)
    return global_rank(counts, [F.col("orders").desc(), F.col("patient_key").asc()])


# DuckDB reference SQL for the tests, over views named after the tables.
# Python's whitespace set as a DuckDB expression (for trim(x, chars)).
_WS_SQL = "(" + " || ".join(f"chr({o})" for o in (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200,
    8201, 8202, 8232, 8233, 8239, 8287, 12288)) + ")"


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _binding_sql(field: str) -> str:
    keys = [a.strip().lower() for a in ORDER_ALIASES[field]]
    exact = ", ".join(f"nullif(list_position(hn, {_sql_str(k)}), 0)" for k in keys)
    contains = " OR ".join(f"contains(h, {_sql_str(k)})" for k in keys)
    sub = f"nullif(list_position(list_transform(hn, lambda h: {contains}), true), 0)"
    return f"coalesce({exact}, {sub}) AS b_{field}"


def _clean(expr: str) -> str:
    t = f"trim({expr}, {_WS_SQL})"
    return f"CASE WHEN lower({t}) IN ('', 'nan', 'none', 'null') THEN NULL ELSE {t} END"


_BINDINGS = ",\n       ".join(_binding_sql(f) for f in ORDER_ALIASES)
_CELLS = ",\n       ".join(f"{_clean(f'cells[b_{f}]')} AS {f}" for f in ORDER_ALIASES)
_BOUND = ",\n       ".join(f"b_{f} IS NOT NULL AS bound_{f}" for f in O.REQUIRED_FIELDS)


def _date_sql(expr: str) -> str:
    """The accepted date shapes rewritten to yyyy-M-d, parsed and printed MM/dd/yyyy; else the text."""
    from carelake.functions.dates import CANONICAL_REWRITES
    canon = expr
    for pat, rep in CANONICAL_REWRITES:
        canon = f"regexp_replace({canon}, {_sql_str(pat)}, {_sql_str(rep.replace('$', chr(92)))})"
    parsed = (f"CASE WHEN regexp_full_match({canon}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') "
              f"THEN strftime(try_strptime({canon}, '%Y-%m-%d'), '%m/%d/%Y') END")
    return f"coalesce({parsed}, {expr})"


def _document_text_flag(expr: str) -> str:
    phrases = " OR ".join(f"contains(lower({expr}), {_sql_str(p)})" for p in
                          ("physician order", "print view document", "cms 485", "plan of care"))
    return f"({phrases} OR regexp_full_match({expr}, '^\\d+\\.?$'))"


# Canonical order records of every distinct order-export row, all fields.
_ORDER_RECORDS_SQL = f"""
WITH src AS (
  SELECT DISTINCT ON (source_file, source_row) source_file, source_row, header, cells, file_modified_at
  FROM export_rows
),
lay AS (
  SELECT header, {_BINDINGS}
  FROM (SELECT header, list_transform(header, lambda x: lower(trim(x, {_WS_SQL}))) AS hn
        FROM (SELECT DISTINCT header FROM src))
),
raw AS (
  SELECT s.source_file, s.source_row, s.file_modified_at,
       {_CELLS},
       {_BOUND}
  FROM src s JOIN lay l ON s.header = l.header
  WHERE l.b_order_number IS NOT NULL
)
SELECT source_file, source_row, file_modified_at, order_number,
       coalesce(patient_name, CASE WHEN patient_first_name IS NOT NULL OR patient_last_name IS NOT NULL
                                   THEN concat_ws(' ', patient_first_name, patient_last_name) END) AS patient_name,
       mrn, episode, order_type, {_date_sql('order_date')} AS order_date,
       coalesce(CASE WHEN physician_name IS NOT NULL AND NOT {_document_text_flag('physician_name')}
                     THEN physician_name END, assigned_to) AS physician_name,
       clinic, nullif(regexp_replace(npi, '[^0-9]', '', 'g'), '') AS npi, {_date_sql('dob')} AS dob, phone,
       pdf_path, print_view_url, document_status, source_initial, assigned_to,
       {", ".join(f"bound_{f}" for f in O.REQUIRED_FIELDS)}
FROM raw
"""

_VALIDATED_SQL = f"""
SELECT *, len(errors) = 0 AS is_valid FROM (
  SELECT *, list_filter([
    {", ".join(f"CASE WHEN {f} IS NULL AND bound_{f} THEN 'Missing required field: {f}' END" for f in O.REQUIRED_FIELDS)},
    CASE WHEN npi IS NOT NULL AND length(npi) <> 10 THEN 'NPI must be 10 digits when present' END,
    CASE WHEN order_number IS NULL THEN 'Order number is blank' END], lambda e: e IS NOT NULL) AS errors
  FROM ({_ORDER_RECORDS_SQL}))
"""

VALIDATE_ORDERS_SQL = f"""
SELECT source_file, source_row, errors, is_valid FROM ({_VALIDATED_SQL})
"""

QUARANTINE_ORDERS_SQL = f"""
SELECT source_file, source_row, order_number IS NOT NULL AS accepted,
       CASE WHEN order_number IS NULL THEN 'Order number missing for source row ' || CAST(source_row AS VARCHAR) END
         AS reason
FROM ({_ORDER_RECORDS_SQL})
"""

DEDUPE_ORDERS_SQL = f"""
SELECT source_file, source_row FROM (
  SELECT source_file, source_row,
         row_number() OVER (PARTITION BY source_file, lower(trim(order_number)), lower(trim(patient_name)),
                                         lower(trim(mrn)) ORDER BY source_row) AS rn
  FROM ({_ORDER_RECORDS_SQL})) WHERE rn = 1
"""

ORDER_DATA_QUALITY_SQL = f"""
WITH v AS ({_VALIDATED_SQL}),
per AS (
  SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE is_valid) AS valid_rows,
         {", ".join(f"count(*) FILTER (WHERE list_contains(errors, {_sql_str(msg)})) AS f{i}"
                    for i, (_, msg) in enumerate(CHECK_MESSAGES))}
  FROM v GROUP BY source_file
)
{" UNION ALL ".join(f"SELECT source_file, '{name}' AS check, CAST(rows AS BIGINT) AS rows, "
                    f"CAST(valid_rows AS BIGINT) AS valid_rows, CAST(f{i} AS BIGINT) AS failures FROM per"
                    for i, (name, _) in enumerate(CHECK_MESSAGES))}
"""


RESOLVE_COLUMNS_SQL = f"""
WITH files AS (
  SELECT DISTINCT ON (source_file) source_file, header FROM export_rows
),
b AS (
  SELECT source_file, header, {_BINDINGS}
  FROM (SELECT source_file, header, list_transform(header, lambda x: lower(trim(x, {_WS_SQL}))) AS hn FROM files)
)
SELECT source_file, field, trim(header[idx], {_WS_SQL}) AS header
FROM (
  {" UNION ALL ".join(f"SELECT source_file, header, '{f}' AS field, b_{f} AS idx FROM b" for f in ORDER_ALIASES)}
)
WHERE idx IS NOT NULL
"""

# Orders and attached documents per patient key, ranked by orders.
PATIENT_ORDER_COUNTS_SQL = f"""
WITH rec AS ({_ORDER_RECORDS_SQL}),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, lower(order_number), lower(patient_name), lower(mrn)
                                 ORDER BY source_row) AS rn
    FROM rec) WHERE rn = 1 AND order_number IS NOT NULL
),
files AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS fname FROM document_files
),
pdfs AS (
  SELECT path, fname FROM files
  WHERE CASE WHEN strpos(fname, '.') > 0 THEN lower(regexp_extract(fname, '\\.[^.]*$')) ELSE '' END = '.pdf'
    AND NOT ends_with(lower(fname), '.crdownload')
),
tokens AS (
  SELECT DISTINCT list_filter(runs, lambda x: length(x) = list_max(list_transform(runs, lambda y: length(y))))[1] AS token
  FROM (SELECT regexp_extract_all(CASE WHEN strpos(fname, '.') > 0 THEN regexp_replace(fname, '\\.[^.]*$', '')
                                       ELSE fname END, '[0-9]{{3,}}') AS runs FROM pdfs)
  WHERE len(runs) > 0
),
att AS (
  SELECT k.*,
         (k.pdf_path IS NOT NULL AND EXISTS (SELECT 1 FROM pdfs f WHERE f.path = k.pdf_path
                                             OR ends_with(f.path, '/' || k.pdf_path)))
         OR regexp_replace(k.order_number, '[^0-9]', '', 'g') IN (SELECT token FROM tokens) AS has_doc
  FROM kept k
),
per AS (
  SELECT coalesce(lower(mrn), lower(patient_name), 'unknown patient') AS patient_key,
         count(*) AS orders, count(*) FILTER (WHERE has_doc) AS documents
  FROM att GROUP BY 1
)
SELECT patient_key, CAST(orders AS BIGINT) AS orders, CAST(documents AS BIGINT) AS documents,
       documents > 0 AS has_documents,
       CAST(row_number() OVER (ORDER BY orders DESC, patient_key ASC) AS BIGINT) AS rank
FROM per
"""


_PDFS_CTE = f"""
pdfs AS (
  SELECT path, regexp_extract(path, '[^/]*$') AS fname FROM document_files
  WHERE CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0
             THEN lower(regexp_extract(regexp_extract(path, '[^/]*$'), '\\.[^.]*$')) ELSE '' END = '.pdf'
    AND NOT ends_with(lower(regexp_extract(path, '[^/]*$')), '.crdownload')
),
tokens AS (
  SELECT token, min(path) AS path FROM (
    SELECT path, list_filter(runs, lambda x: length(x) = list_max(list_transform(runs, lambda y: length(y))))[1] AS token
    FROM (SELECT path, regexp_extract_all(CASE WHEN strpos(fname, '.') > 0 THEN regexp_replace(fname, '\\.[^.]*$', '')
                                               ELSE fname END, '[0-9]{{3,}}') AS runs FROM pdfs))
  WHERE token IS NOT NULL GROUP BY token
)"""

_ATTACHED_SQL = f"""
WITH rec AS ({_ORDER_RECORDS_SQL}),
{_PDFS_CTE},
own AS (
  SELECT r.source_file, r.source_row, min(f.path) AS own_path
  FROM rec r JOIN pdfs f ON r.pdf_path IS NOT NULL AND (f.path = r.pdf_path OR ends_with(f.path, '/' || r.pdf_path))
  GROUP BY r.source_file, r.source_row
)
SELECT r.*, coalesce(o.own_path, t.path, r.pdf_path) AS attached_path,
       CASE WHEN o.own_path IS NOT NULL THEN 'own' WHEN t.path IS NOT NULL THEN 'token' END AS method
FROM rec r
LEFT JOIN own o ON r.source_file = o.source_file AND r.source_row = o.source_row
LEFT JOIN tokens t ON regexp_replace(r.order_number, '[^0-9]', '', 'g') = t.token
"""

ATTACH_DOCUMENTS_SQL = f"""
SELECT source_file, source_row, attached_path, method FROM ({_ATTACHED_SQL})
"""

UNMATCHED_DOCUMENTS_SQL = f"""
WITH att AS ({_ATTACHED_SQL}),
{_PDFS_CTE}
SELECT 'orphan_file' AS side, path AS reference, CAST(0 AS BIGINT) AS records FROM pdfs
WHERE path NOT IN (SELECT attached_path FROM att WHERE attached_path IS NOT NULL)
UNION ALL
SELECT 'missing_file' AS side, pdf_path AS reference, CAST(count(*) AS BIGINT) AS records FROM att
WHERE pdf_path IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pdfs f WHERE f.path = att.pdf_path OR ends_with(f.path, '/' || att.pdf_path))
GROUP BY pdf_path
"""

DEDUPE_RAW_ROWS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (source_file, source_row) source_file, source_row, header, cells FROM export_rows
),
k AS (
  SELECT source_file, source_row,
         list_filter(cells, lambda c, i: trim(header[i], {_WS_SQL}) IN ('Patient Name', 'MRN')) AS key,
         len(list_filter(header, lambda h: trim(h, {_WS_SQL}) IN ('Patient Name', 'MRN'))) > 0 AS has_key
  FROM r
)
SELECT source_file, min(source_row) AS source_row FROM k
GROUP BY source_file, key, CASE WHEN has_key THEN NULL ELSE source_row END
"""

FILTER_REPORT_WINDOW_SQL = f"""
SELECT source_file, source_row, CAST(strptime(order_date, '%m/%d/%Y') AS DATE) AS order_day
FROM ({_ORDER_RECORDS_SQL})
WHERE regexp_full_match(order_date, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL
  AND CAST(strptime(order_date, '%m/%d/%Y') AS DATE) BETWEEN DATE '2025-01-01' AND current_date
"""


def _first_match_sql(text: str, field: str) -> str:
    parts = [f"nullif(regexp_extract({text}, {_sql_str(p)}, {g}), '')" for p, g in D.FIELD_PATTERNS[field]]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


def _cut_sql(expr: str, words: tuple[str, ...]) -> str:
    return f"regexp_replace({expr}, {_sql_str('(?i)' + chr(92) + 'b(?:' + '|'.join(words) + ')' + chr(92) + 'b[' + chr(92) + 's' + chr(92) + 'S]*$')}, '')"


def _document_fields_sql(source: str) -> str:
    """Labelled fields of each document row of ``source`` (columns path, page_text and any others kept)."""
    return f"""
WITH b AS (
  SELECT *, CASE WHEN page_text IS NOT NULL
                 THEN array_to_string(list_transform(page_text[1:3], lambda x: coalesce(x, '')), chr(10)) END AS blob
  FROM ({source})
),
t AS (SELECT *, regexp_replace(blob, '\\s+', ' ', 'g') AS t FROM b),
r AS (
  SELECT *, {", ".join(_first_match_sql("t", f) + " AS r_" + f for f in D.FIELD_PATTERNS)} FROM t
),
c AS (SELECT *, {_clean("r_physician_name")} AS p1, {_clean("r_patient_name")} AS n1 FROM r),
c2 AS (SELECT *, {_clean(_cut_sql("p1", D.PHYSICIAN_STOP_WORDS))} AS p2,
              {_clean(_cut_sql("n1", D.PATIENT_STOP_WORDS))} AS n2 FROM c)
SELECT *, r_npi AS npi, {_clean("r_mrn")} AS mrn, {_date_sql("r_dob")} AS dob, {_clean("r_episode")} AS episode,
       {_clean("r_phone")} AS phone,
       CASE WHEN p2 IS NOT NULL AND NOT {_document_text_flag("p2")} THEN p2 END AS physician_name,
       n2 AS patient_name, {_date_sql("r_order_date")} AS order_date
FROM c2
"""


_BACKFILLED_SQL = f"""
WITH a AS ({_ATTACHED_SQL}),
v AS ({_VALIDATED_SQL}),
d AS (
  SELECT path, npi, mrn, dob, episode, phone, physician_name, order_date,
         CASE WHEN contains(lower(t), 'cms 485') OR contains(lower(t), 'cms-485')
                   OR contains(lower(t), 'certification and plan of care') THEN 'CMS 485'
              WHEN contains(lower(t), 'physician order') THEN 'Physician Order' END AS doc_type
  FROM ({_document_fields_sql("SELECT path, page_text FROM document_files")})
)
SELECT a.source_file, a.source_row, a.order_number, a.clinic, a.attached_path, a.pdf_path, v.errors,
       coalesce(a.npi, d.npi) AS npi, coalesce(a.mrn, d.mrn) AS mrn,
       coalesce(a.dob, d.dob) AS dob, coalesce(a.phone, d.phone) AS phone, coalesce(a.episode, d.episode) AS episode,
       coalesce(a.order_type, d.doc_type) AS order_type, coalesce(a.order_date, d.order_date) AS order_date,
       CASE WHEN (a.physician_name IS NULL OR {_document_text_flag("a.physician_name")}) AND d.physician_name IS NOT NULL
            THEN d.physician_name ELSE a.physician_name END AS physician_name,
       a.patient_name, coalesce(d.doc_type, a.order_type) AS document_name
FROM a LEFT JOIN d ON a.attached_path = d.path
JOIN v ON a.source_file = v.source_file AND a.source_row = v.source_row
"""

BACKFILL_FROM_DOCUMENTS_SQL = f"""
SELECT source_file, source_row, npi, mrn, dob, phone, episode, order_type, order_date, physician_name, patient_name,
       document_name
FROM ({_BACKFILLED_SQL})
"""

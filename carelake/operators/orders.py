"""Order records from spreadsheet exports: binding, normalization, validation, dedupe.

All operators are ``DataFrame -> DataFrame`` and keep lineage columns
``source_file`` and ``source_row`` (the first data row of a file is 2).
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import normalize_date, parse_strict_us_date
from carelake.functions.text import clean_text, digits_only, looks_like_document_text, strip_ws
from carelake.operators.keys import drop_repeats
from carelake.sources.exports import ORDER_ALIASES, ORDER_FIELDS, bound_cell, normalized_header, with_layout

REQUIRED_FIELDS = ("order_number", "patient_name", "mrn", "order_type", "order_date", "physician_name")
METADATA_KEYS = ("print_view_url", "document_status", "source_initial", "assigned_to")
RECORD_COLUMNS = (
    "order_number", "patient_name", "mrn", "episode", "order_type", "order_date", "physician_name", "clinic",
    "npi", "dob", "phone", "pdf_path",
)

MSG_MISSING = "Missing required field: "
MSG_NPI = "NPI must be 10 digits when present"
MSG_BLANK_ORDER = "Order number is blank"


def resolve_columns(export_rows: DataFrame) -> DataFrame:
    """One row per (source_file, field) that binds, with the trimmed header text."""
    files = export_rows.select("source_file", "header").dropDuplicates(["source_file"])
    bound = with_layout(files)
    fields = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("_bind")[f].alias("idx")) for f in ORDER_FIELDS
    ])
    return (
        bound.select("source_file", "header", F.explode(fields).alias("b"))
        .where(F.col("b.idx").isNotNull())
        .select("source_file", F.col("b.field").alias("field"),
                strip_ws(F.get(F.col("header"), F.col("b.idx") - 1)).alias("header"))
    )


def order_records(export_rows: DataFrame, distinct: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Canonical order records of the order-export files.

    Cells are cleaned, dates printed ``MM/dd/yyyy`` where they parse, NPI reduced
    to digits, a blank patient name built from first and last name, document
    text in the physician column blanked and replaced by the assignee, and row
    extras gathered in ``metadata``. ``_bound`` lists the fields the file binds.
    With ``distinct`` repeated (source_file, source_row) copies count once. Columns to ``keep``
    (``header``, ``cells``) stay as they are.
    """
    rows = with_layout(export_rows.select("source_file", "source_row", "header", "cells", "file_modified_at"))
    rows = rows.where("is_order")
    if distinct:
        rows = drop_repeats(rows, ["source_file", "source_row"])
    raw = rows.select(
        "source_file", "source_row", "file_modified_at", "_bound", *keep,
        *[clean_text(bound_cell(f)).alias(f) for f in ORDER_FIELDS],
    )
    first_last = F.when(
        F.col("patient_first_name").isNotNull() | F.col("patient_last_name").isNotNull(),
        F.concat_ws(" ", "patient_first_name", "patient_last_name"),
    )
    physician = F.when(~looks_like_document_text("physician_name"), F.col("physician_name"))
    meta = [(k, F.col(k)) for k in METADATA_KEYS] + [("document_name", F.col("order_type"))]
    # Keys and values are compacted in step (a key only where its value is present): no lambda per row.
    meta_keys = F.array_compact(F.array(*[F.when(v.isNotNull(), F.lit(k)) for k, v in meta]))
    meta_vals = F.array_compact(F.array(*[v for _, v in meta]))
    return raw.select(
        "source_file", "source_row", "file_modified_at", "_bound",
        "order_number",
        F.coalesce("patient_name", first_last).alias("patient_name"),
        "mrn", "episode", "order_type",
        normalize_date("order_date").alias("order_date"),
        F.coalesce(physician, F.col("assigned_to")).alias("physician_name"),
        "clinic",
        digits_only("npi").alias("npi"),
        normalize_date("dob").alias("dob"),
        "phone", "pdf_path",
        F.map_from_arrays(meta_keys, meta_vals).alias("metadata"), *keep,
    )


def validate(records: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Add ``errors`` (in rule order) and ``is_valid``; no row is dropped.

    A required field that no header of the file binds is not checked.
    """
    checks = [
        F.when(F.col(f).isNull() & F.array_contains("_bound", f), F.lit(MSG_MISSING + f)) for f in required
    ]
    checks.append(F.when(F.col("npi").isNotNull() & (F.length("npi") != 10), F.lit(MSG_NPI)))
    checks.append(F.when(F.col("order_number").isNull(), F.lit(MSG_BLANK_ORDER)))
    errors = F.array_compact(F.array(*checks))
    return records.withColumn("errors", errors).withColumn("is_valid", F.size("errors") == 0)


def quarantine(validated: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``accepted`` and ``reason`` under the lenient or strict policy."""
    if strict:
        accepted = F.size("errors") == 0
        reason = F.concat(F.lit("Validation failed: "), F.array_join("errors", "; "))
    else:
        accepted = F.col("order_number").isNotNull()
        reason = F.concat(F.lit("Order number missing for source row "), F.col("source_row").cast("string"))
    return validated.withColumn("accepted", accepted).withColumn("reason", F.when(~accepted, reason))


def dedupe_raw_rows(export_rows: DataFrame, key_headers: Sequence[str] = ("Patient Name", "MRN")) -> DataFrame:
    """Keep the first row per file and raw key cells (exact, case-sensitive).

    A file without any key header keeps all its rows. The per-key minimum is a
    partial aggregate, so a hot key never gathers its rows in one task.
    """
    keys = list(key_headers)
    pairs = F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c"))
    key_cells = F.transform(F.filter(pairs, lambda p: strip_ws(p["h"]).isin(*keys)), lambda p: p["c"])
    df = export_rows.select(
        "source_file", "source_row", key_cells.alias("_k"),
        F.exists("header", lambda h: strip_ws(h).isin(*keys)).alias("_has"),
    )
    grp = F.when(~F.col("_has"), F.col("source_row"))
    return df.groupBy("source_file", "_k", grp.alias("_g")).agg(F.min("source_row").alias("source_row")) \
        .select("source_file", "source_row")


def dedupe_key_columns(fields: Sequence[str] = ("order_number", "patient_name", "mrn")) -> list:
    return [F.lower(F.trim(F.col(f))).alias(f"_dk_{f}") for f in fields]


def dedupe_orders(records: DataFrame, fields: Sequence[str] = ("order_number", "patient_name", "mrn")) -> DataFrame:
    """Keep the record with the lowest source_row per file and lower-cased key.

    Exact copies of a source row share its key, so this also collapses them.
    The winner is chosen with a partial ``min_by`` aggregate (map-side combine).
    """
    cols = [c for c in records.columns]
    keyed = records.select("*", *dedupe_key_columns(fields))
    kcols = [f"_dk_{f}" for f in fields]
    return (
        keyed.groupBy("source_file", *kcols)
        .agg(F.min_by(F.struct(*cols), F.col("source_row")).alias("_r"))
        .select("_r.*")
    )


def limit_records(records: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` records by file and row, for a trial run; 0 means all."""
    return records.orderBy("source_file", "source_row").limit(limit) if limit else records


def filter_report_window(records: DataFrame, start: str = "01/01/2025", end: str | None = None,
                         as_of: _dt.date | None = None) -> DataFrame:
    """Keep records whose ``MM/dd/yyyy`` order date lies in [start, end].

    An ``end`` of blank, ``today``, ``current`` or ``current_date`` means ``as_of``.
    """
    as_of = as_of or _dt.date.today()
    if end is None or end.strip().lower() in ("", "today", "current", "current_date"):
        end_day = F.lit(as_of)
    else:
        end_day = parse_strict_us_date(F.lit(end.strip()))
    start_day = parse_strict_us_date(F.lit(start.strip()))
    day = parse_strict_us_date("order_date")
    return records.withColumn("order_day", day).where(F.col("order_day").between(start_day, end_day))


__all__ = [
    "ORDER_ALIASES", "REQUIRED_FIELDS", "RECORD_COLUMNS", "dedupe_orders", "dedupe_raw_rows",
    "filter_report_window", "normalized_header", "order_records", "quarantine", "resolve_columns", "validate",
]

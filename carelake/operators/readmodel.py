"""Patient read model over the entity tables: rollups, filters, search, sorting and KPIs.

Counts per patient are partial aggregates over the order table. Only the
nested order list of ``patient_rollup`` and the search haystack gather a
patient's orders into one row, because their definition needs them together.
"""

from __future__ import annotations

import datetime as _dt
import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_us_date
from carelake.functions.text import DISPLAY_PLACEHOLDERS, clean_text, display_clean, label_key, mask_ssn, strip_ws
from carelake.operators.keys import spread_null_key
from carelake.operators.ranking import global_rank, group_rank
from carelake.session import checkpoint

ORDER_DOCUMENT_DEFAULT = "Order Document"


def _agency(df: DataFrame, agency_id: str | None) -> DataFrame:
    return df if agency_id is None else df.where(F.col("agency_id") == F.lit(agency_id))


def latest_document(documents: DataFrame) -> DataFrame:
    """Newest document per order (ties: greater document_id) and the order's document count."""
    order = F.struct("updated_at", "document_id")
    cols = [c for c in documents.columns if c not in ("order_id", "content_b64")]
    return documents.groupBy("order_id").agg(
        F.max_by(F.struct(*cols), order).alias("_d"), F.count("*").alias("documents"),
        F.max(F.col("has_content")).alias("any_content"),
    ).select("order_id", "_d.*", "documents", "any_content")


def display_name(name: Column, mrn: Column) -> Column:
    """Cleaned name, else 'Patient <mrn>', else 'Patient'."""
    m = display_clean(mrn)
    return F.coalesce(display_clean(name), F.when(m.isNotNull(), F.concat(F.lit("Patient "), m)), F.lit("Patient"))


def clean_read_model(patients: DataFrame, orders: DataFrame) -> DataFrame:
    """Display-cleaned patient and order labels: kind, id, label and value."""
    p = patients.select(F.lit("patient").alias("kind"), F.col("patient_id").alias("id"),
                        display_name(F.col("name"), F.col("mrn")).alias("label"), display_clean("mrn").alias("value"))
    o = orders.select(F.lit("order").alias("kind"), F.col("order_id").alias("id"),
                      F.coalesce(display_clean("document_name"), F.lit(ORDER_DOCUMENT_DEFAULT)).alias("label"),
                      display_clean("physician_name").alias("value"))
    return p.unionByName(o)


def order_documents_flag(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Orders with ``has_document``: stored flag set, or any document row."""
    has_rows = documents.select("order_id").distinct().withColumn("_has_row", F.lit(True))
    j = orders.join(has_rows, "order_id", "left")
    return j.withColumn("has_document", F.coalesce(F.col("document_stored"), F.lit(False)) |
                        F.coalesce(F.col("_has_row"), F.lit(False))).drop("_has_row")


def patient_dashboard(patients: DataFrame, orders: DataFrame, documents: DataFrame,
                      agency_id: str | None = None) -> DataFrame:
    """One row per stored patient plus a stub per unknown patient id of an order.

    Counts, initial, newest physician and latest update per patient.
    """
    p = _agency(patients, agency_id)
    o = order_documents_flag(_agency(orders, agency_id).where(F.col("patient_id").isNotNull()), documents)
    ots = F.coalesce("updated_at", "created_at")
    phys = display_clean("physician_name")
    per = o.groupBy("patient_id").agg(
        F.count("*").alias("order_count"), F.count_if("has_document").alias("document_count"),
        F.max(ots).alias("_latest_order"),
        F.max_by(phys, F.when(phys.isNotNull(), F.struct(ots, F.col("order_id")))).alias("_order_phys"),
    )
    stubs = per.select("patient_id").join(p.select("patient_id"), "patient_id", "left_anti")
    cols = ["patient_id", "name", "mrn", "primary_physician", "profile_extracted_at", "updated_at"]
    stub_rows = stubs.select("patient_id", F.lit("Patient").alias("name"), F.lit(None).cast("string").alias("mrn"),
                             F.lit(None).cast("string").alias("primary_physician"),
                             F.lit(None).cast("timestamp").alias("profile_extracted_at"),
                             F.lit(None).cast("timestamp").alias("updated_at"))
    base = p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in cols]).unionByName(stub_rows)
    j = base.join(per, "patient_id", "left")
    name = display_name(F.col("name"), F.col("mrn"))
    return j.select(
        "patient_id", name.alias("name"), display_clean("mrn").alias("mrn"),
        F.substring(F.upper(name), 1, 1).alias("initial"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("document_count", F.lit(0)).cast("bigint").alias("document_count"),
        (F.coalesce("document_count", F.lit(0)) > 0).alias("has_documents"),
        F.coalesce(display_clean("primary_physician"), F.col("_order_phys")).alias("primary_physician"),
        F.coalesce("_latest_order", "profile_extracted_at", "updated_at").alias("latest_update"),
    )


def order_view(orders: DataFrame, physicians: DataFrame, documents: DataFrame, agency_id: str | None = None) -> DataFrame:
    """Orders with their physician, newest document and display fallbacks."""
    o = _agency(orders, agency_id)
    ph = physicians.select("physician_id", display_clean("name").alias("_dim_phys"))
    ld = latest_document(documents).select("order_id", display_clean("document_name").alias("_doc_name"),
                                            F.col("any_content").alias("_any"))
    j = o.withColumn("_pk", spread_null_key(F.col("physician_id"), [F.col("order_id")]))
    j = j.join(ph, j["_pk"] == ph["physician_id"], "left").drop(ph["physician_id"]).drop("_pk")
    j = j.join(ld, "order_id", "left")
    return j.select(
        "order_id", "patient_id", "order_number", "updated_at", "created_at",
        F.coalesce(display_clean("physician_name"), F.col("_dim_phys")).alias("physician"),
        F.coalesce("_doc_name", display_clean("document_name"), display_clean("order_type"),
                   F.lit(ORDER_DOCUMENT_DEFAULT)).alias("document_name"),
        F.coalesce("version", F.lit(1)).cast("bigint").alias("version"),
        F.coalesce("_any", F.lit(False)).alias("has_database_document"),
        "order_type", "physician_name",
    )


def patient_rollup(patients: DataFrame, orders: DataFrame, documents: DataFrame, physicians: DataFrame,
                   agency_id: str | None = None) -> DataFrame:
    """Dashboard rows with each patient's orders nested newest first."""
    dash = patient_dashboard(patients, orders, documents, agency_id)
    ov = order_view(orders, physicians, documents, agency_id).where(F.col("patient_id").isNotNull())
    item = F.struct((-F.unix_micros(F.coalesce("updated_at", "created_at"))).alias("_t"), F.col("order_id").alias("_id"),
                    F.struct("order_id", "order_number", "document_name", "physician").alias("o"))
    nested = ov.groupBy("patient_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    j = dash.join(nested, "patient_id", "left")
    empty = F.array().cast("array<struct<order_id:string,order_number:string,document_name:string,physician:string>>")
    return j.select("patient_id", "order_count", "document_count", "has_documents", "initial", "latest_update",
                    F.coalesce(F.transform("_items", lambda x: x["o"]), empty).alias("orders"))


def dashboard_summary(dash: DataFrame, runs: DataFrame, agency_id: str | None = None) -> DataFrame:
    """One-row KPIs over the dashboard rows and the run ledger."""
    k = dash.agg(
        F.count("*").alias("total_patients"),
        F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.sum("document_count"), F.lit(0)).cast("bigint").alias("total_documents"),
        F.count_if("has_documents").alias("patients_with_documents"),
    ).withColumn("patients_without_documents", F.col("total_patients") - F.col("patients_with_documents"))
    last = _agency(runs, agency_id).agg(F.max("run_at").alias("last_run_at"))
    # Both sides are single-row aggregates joined on a constant key.
    one = F.lit(1).alias("_one")
    return k.select("*", one).join(last.select("*", one), "_one").select(
        "total_patients", "total_orders", "total_documents", "patients_with_documents", "patients_without_documents",
        "last_run_at")


def agency_kpis(agencies: DataFrame, patients: DataFrame, orders: DataFrame, documents: DataFrame,
                runs: DataFrame) -> DataFrame:
    """Dashboard KPIs for every agency at once (orders counted under their own agency)."""
    o = order_documents_flag(orders.where(F.col("patient_id").isNotNull()), documents)
    per = o.groupBy("agency_id", "patient_id").agg(F.count("*").alias("oc"), F.count_if("has_document").alias("dc"))
    pts = patients.select("agency_id", "patient_id")
    rows = pts.join(per, ["agency_id", "patient_id"], "full_outer")
    k = rows.groupBy("agency_id").agg(
        F.count("*").alias("total_patients"), F.coalesce(F.sum("oc"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("dc"), F.lit(0)).alias("total_documents"),
        F.count_if(F.coalesce("dc", F.lit(0)) > 0).alias("patients_with_documents"))
    last = runs.groupBy("agency_id").agg(F.max("run_at").alias("last_run_at"))
    j = agencies.select("agency_id").join(k, "agency_id", "left").join(last, "agency_id", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return j.select("agency_id", z("total_patients").alias("total_patients"), z("total_orders").alias("total_orders"),
                    z("total_documents").alias("total_documents"),
                    z("patients_with_documents").alias("patients_with_documents"),
                    (z("total_patients") - z("patients_with_documents")).alias("patients_without_documents"),
                    "last_run_at")


def filter_patients(dash: DataFrame, initial: str | None = None, document_filter: str = "all") -> DataFrame:
    """Keep rows whose upper-cased name starts with ``initial`` and that match the document filter."""
    out = dash
    ini = (initial or "").strip().upper()
    if ini and ini != "ALL":
        out = out.where(F.upper("name").startswith(ini))
    if document_filter == "with-docs":
        out = out.where(F.col("document_count") > 0)
    elif document_filter == "without-docs":
        out = out.where(F.col("document_count") == 0)
    return out


SEARCH_FIELDS = ("name", "mrn", "dob", "gender", "email", "ssn", "phone", "episode", "marital_status",
                 "primary_language", "insurance", "emergency_contact", "allergies", "primary_physician", "diagnoses",
                 "diagnosis_codes", "address", "city", "state", "zip", "profile_text_preview")


def _hay(c: Column) -> Column:
    return F.coalesce(strip_ws(c), F.lit(""))


def _patient_part(dash: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient, the fixed fields and profile pairs of the search text (one row each, no gathering)."""
    pcols = [c for c in SEARCH_FIELDS if c in patients.columns and c not in ("name", "mrn", "primary_physician")]
    pairs = F.col("profile_pairs") if "profile_pairs" in patients.columns else F.lit(None)
    p = patients.select("patient_id", *pcols, pairs.alias("_pairs"))
    j = dash.join(p, "patient_id", "left")
    fields = [_hay(F.col(c)) if (c in pcols or c in ("name", "mrn", "primary_physician")) else F.lit("")
              for c in SEARCH_FIELDS]
    pair_parts = F.flatten(F.transform(F.coalesce("_pairs", F.array().cast("array<struct<label:string,value:string>>")),
                                       lambda q: F.array(_hay(q["label"]), _hay(q["value"]))))
    return j.select(*dash.columns, F.array_join(F.concat(F.array(*fields), pair_parts), " ").alias("_head"))


def _order_text() -> Column:
    return F.array_join(F.array(_hay(F.col("order_number")), _hay(F.col("order_type")), _hay(F.col("document_name")),
                                _hay(F.col("physician_name"))), " ")


def search_patients(dash: DataFrame, patients: DataFrame, orders: DataFrame, q: str | None) -> DataFrame:
    """Dashboard rows whose search text contains the literal, case-insensitive query (blank keeps all).

    The search text is the patient's fields and pairs, then each order's number,
    type, document name and physician, newest order first, all joined by single
    spaces. It is never built whole. A word of the query has no space, so it lies
    within the patient's part or within one order: one pass over these finds the
    patients that have every word, and those that have the whole query in one
    place. Only for patients with every word, but in different places, is the
    order of their texts looked at.
    """
    needle = (q or "").strip().lower()
    if not needle:
        return dash
    words = sorted({w for w in needle.split(" ") if w})
    head = _patient_part(dash, patients)
    texts = head.select("patient_id", F.lower("_head").alias("_text")).unionByName(
        orders.where(F.col("patient_id").isNotNull()).select("patient_id", F.lower(_order_text()).alias("_text")))
    has = [F.contains(F.col("_text"), F.lit(w)) for w in words]
    found = texts.where(functools.reduce(Column.__or__, has)).groupBy("patient_id").agg(
        F.bool_or(F.contains(F.col("_text"), F.lit(needle))).alias("_whole"),
        *[F.bool_or(h).alias(f"_word{n}") for n, h in enumerate(has)])
    found = found.where(functools.reduce(Column.__and__, [F.col(f"_word{n}") for n in range(len(words))]))
    if len(words) > 1:
        found = checkpoint(found.select("patient_id", "_whole"))
        open_ = found.where("not _whole").select("patient_id")
        across = _search_across(head.join(open_, "patient_id", "left_semi"), orders.join(open_, "patient_id", "left_semi"), needle)
        return dash.join(found.where("_whole").select("patient_id").unionByName(across), "patient_id", "left_semi")
    return dash.join(found, "patient_id", "left_semi")


def _search_across(head: DataFrame, orders: DataFrame, needle: str) -> DataFrame:
    """Ids of patients whose joined texts contain the query, also across neighbouring texts.

    A match starting in an order's text lies within that and the next K texts (each
    has at least four characters with its separator, K = ceil((len(needle) - 1) / 4)),
    so every order is checked in such a window, found through a distributed global
    rank; a match starting in the patient part is checked with the first K texts. No
    group holds more than K + 1 texts, whatever the number of orders of a patient.
    """
    k = -(-(len(needle) - 1) // 4)
    ords = orders.select(
        "patient_id", "order_id", F.coalesce("updated_at", "created_at").alias("_ts"), _order_text().alias("_seg"))
    ranked = global_rank(ords, [F.col("patient_id").asc(), F.col("_ts").desc(), F.col("order_id").asc()], name="_g")
    # Every segment is sent to the windows of itself and of the K segments before it.
    copies = ranked.select("patient_id", "_g", "_seg", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("_k")) \
        .select((F.col("_g") - F.col("_k")).alias("_target"), "_k", "patient_id", "_seg")
    starts = ranked.select(F.col("_g").alias("_target"), F.col("patient_id").alias("_tp"))
    windows = copies.join(starts, "_target").where(F.col("patient_id") == F.col("_tp")) \
        .groupBy("_target", "_tp").agg(F.array_sort(F.collect_list(F.struct("_k", "_seg"))).alias("_w"))
    order_hits = windows.where(F.instr(F.lower(F.array_join(F.transform("_w", lambda x: x["_seg"]), " ")), needle) > 0) \
        .select(F.col("_tp").alias("patient_id")).distinct()
    first = ranked.groupBy("patient_id").agg(F.min("_g").alias("_g0"))
    lead = ranked.join(first, "patient_id").where(F.col("_g") - F.col("_g0") < k) \
        .groupBy("patient_id").agg(F.array_sort(F.collect_list(F.struct("_g", "_seg"))).alias("_l"))
    h = head.join(lead, "patient_id", "left")
    text = F.when(F.col("_l").isNull(), F.col("_head")).otherwise(
        F.concat_ws(" ", F.col("_head"), F.array_join(F.transform("_l", lambda x: x["_seg"]), " ")))
    head_hits = h.where(F.instr(F.lower(text), needle) > 0).select("patient_id")
    return head_hits.unionByName(order_hits)


def filtered_summary(kept: DataFrame) -> DataFrame:
    return kept.agg(F.count("*").alias("patients"),
                    F.coalesce(F.sum("order_count"), F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce(F.sum("document_count"), F.lit(0)).cast("bigint").alias("documents"))


def initial_facets(kept: DataFrame) -> DataFrame:
    """Patients per letter A-Z (zeros included) plus ALL; the letter spine is fixed, the counts aggregate."""
    spark = kept.sparkSession
    letters = spark.createDataFrame([(chr(c),) for c in range(ord("A"), ord("Z") + 1)], "letter string")
    counts = kept.groupBy(F.col("initial").alias("letter")).agg(F.count("*").alias("patients"))
    per = letters.join(counts, "letter", "left").select("letter", F.coalesce("patients", F.lit(0)).cast("bigint")
                                                       .alias("patients"))
    total = kept.agg(F.count("*").cast("bigint").alias("patients")).select(F.lit("ALL").alias("letter"), "patients")
    return per.unionByName(total)


def sort_patients(dash: DataFrame, sort_by: str = "name") -> DataFrame:
    """Rank patients by the chosen key with the tie-break (upper name, mrn nulls first, id)."""
    ties = [F.upper("name").asc(), F.col("mrn").asc_nulls_first(), F.col("patient_id").asc()]
    keys = {
        "name": [],
        "orders": [F.col("order_count").desc()],
        "documents": [F.col("document_count").desc()],
        "updated": [F.col("latest_update").desc_nulls_last()],
    }[sort_by]
    return global_rank(dash, keys + ties)


def rank_patient_documents(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Each patient's orders with a document ranked: CMS 485 first, then newest; error statuses flagged."""
    content = documents.where(F.col("has_content")).select("order_id").distinct().withColumn("_c", F.lit(True))
    o = orders.where(F.col("patient_id").isNotNull()).join(content, "order_id", "left")
    o = o.where(F.coalesce("document_stored", F.lit(False)) | F.coalesce("_c", F.lit(False)))
    name = F.coalesce(display_clean("document_name"), F.col("order_type"))
    is485 = F.coalesce(name.rlike(r"(?i)cms\s*485"), F.lit(False))
    # Only a blank date falls back to the record's times; a date that can't be read sorts last.
    undated = F.coalesce(F.trim("ordered_date"), F.lit("")) == ""
    t = F.coalesce(parse_us_date("ordered_date").cast("timestamp"), F.when(undated, F.coalesce("updated_at", "created_at")),
                   F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp"))
    keyed = o.select("patient_id", "order_id", is485.alias("_c485"), t.alias("_t"),
                     F.coalesce(F.lower("document_status").rlike("error|failed"), F.lit(False)).alias("flagged"))
    ranked = group_rank(keyed, "patient_id", [F.col("_c485").desc(), F.col("_t").desc(), F.col("order_id").asc()])
    return ranked.select("patient_id", "order_id", "rank", "flagged")


PROFILE_ATTRIBUTES = (
    ("Patient Name", "name"), ("MRN", "mrn"), ("DOB", "dob"), ("Gender", "gender"), ("Episode", "episode"),
    ("Phone", "phone"), ("Email", "email"), ("SSN", "ssn"), ("Address", "address"), ("City", "city"),
    ("State", "state"), ("Zip", "zip"), ("Marital Status", "marital_status"), ("Primary Language", "primary_language"),
    ("Insurance", "insurance"), ("Emergency Contact", "emergency_contact"), ("Allergies", "allergies"),
    ("Primary Physician", "primary_physician"), ("Diagnoses", "diagnoses"), ("Diagnosis Codes", "diagnosis_codes"),
    ("Profile Extracted", "profile_extracted_at"),
)
PAIR_SCAN_LIMIT = 260
ATTRIBUTE_LIMIT = 42


def profile_attributes(patients: DataFrame) -> DataFrame:
    """Long form of each profile: non-blank fixed fields (SSN masked), then new pair labels; at most 42."""
    fixed = []
    for label, col in PROFILE_ATTRIBUTES:
        if col not in patients.columns:
            v = F.lit(None).cast("string")
        elif col == "profile_extracted_at":
            v = F.date_format(F.col(col), "yyyy-MM-dd HH:mm:ss")
        elif col == "ssn":
            v = mask_ssn(display_clean(col))
        else:
            v = display_clean(col)
        fixed.append(F.struct(F.lit(label).alias("label"), v.alias("value")))
    shown = F.filter(F.array(*fixed), lambda f: f["value"].isNotNull())
    used = F.transform(shown, lambda f: label_key(f["label"]))
    pairs = F.slice(F.coalesce(F.col("profile_pairs"), F.array().cast("array<struct<label:string,value:string>>")),
                    1, PAIR_SCAN_LIMIT)
    cleaned = F.transform(pairs, lambda p: F.struct(display_clean(p["label"]).alias("label"),
                                                    display_clean(p["value"]).alias("value")))
    valid = F.filter(cleaned, lambda p: p["label"].isNotNull() & p["value"].isNotNull())
    keys = F.transform(valid, lambda p: label_key(p["label"]))
    fresh = F.filter(valid, lambda p, i: ~F.array_contains(used, F.get(keys, i)) &
                     (F.array_position(keys, F.get(keys, i)) == i + 1))
    allv = F.concat(shown, fresh)
    return patients.select("patient_id", F.posexplode(F.slice(allv, 1, ATTRIBUTE_LIMIT)).alias("pos", "a")).select(
        "patient_id", (F.col("pos") + 1).cast("bigint").alias("position"), F.col("a.label").alias("label"),
        F.col("a.value").alias("value"))


STRICT_BASE64 = r"^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"


def export_order_documents(orders: DataFrame, documents: DataFrame, stored_bytes: DataFrame | None = None) -> DataFrame:
    """Per order: decoded bytes, a safe file name and 'ok' or the first failure reason.

    ``stored_bytes`` (``checksum, content``) has the bytes of imported documents, whose rows hold none themselves.
    """
    order = F.struct("updated_at", "document_id")
    used = ["file_name", "has_content", "content_b64", *(["checksum"] if stored_bytes is not None else [])]
    ld = documents.groupBy("order_id").agg(F.max_by(F.struct(*used), order).alias("_d"))
    if stored_bytes is not None:
        missing = spread_null_key(F.when(F.col("_d.content_b64").isNull(), F.col("_d.checksum")), [F.col("order_id")])
        ld = ld.withColumn("_key", missing).join(
            stored_bytes.select(F.col("checksum").alias("_key"), F.col("content").alias("_bytes")), "_key", "left").drop("_key")
    else:
        ld = ld.withColumn("_bytes", F.lit(None).cast("binary"))
    j = orders.select("order_id").join(ld, "order_id", "left")
    b64 = F.col("_d.content_b64")
    reason = (F.when(F.col("_d").isNull(), F.lit("not stored"))
              .when(F.col("_bytes").isNotNull(), F.lit("ok"))
              .when(~F.col("_d.has_content") | b64.isNull(), F.lit("no content"))
              .when(b64 == "", F.lit("empty"))
              .when(~b64.rlike(STRICT_BASE64), F.lit("invalid base64"))
              .otherwise(F.lit("ok")))
    fallback = F.concat(F.lit("order-"), F.col("order_id"))
    raw = F.coalesce(clean_text(F.col("_d.file_name")), fallback)
    s1 = F.regexp_replace(F.regexp_replace(raw, r"[^A-Za-z0-9._-]+", "_"), r"^[._]+|[._]+$", "")
    s2 = F.when(s1 == "", F.regexp_replace(F.regexp_replace(fallback, r"[^A-Za-z0-9._-]+", "_"),
                                           r"^[._]+|[._]+$", "")).otherwise(s1)
    name = F.when(F.lower(s2).endswith(".pdf"), s2).otherwise(F.concat(s2, F.lit(".pdf")))
    out = j.select("order_id", name.alias("file_name"), reason.alias("reason"), b64.alias("_b64"), "_bytes")
    return out.select("order_id", "file_name", "reason",
                      F.coalesce("_bytes", F.when(F.col("reason") == "ok", F.unbase64("_b64"))).alias("content"))


def document_availability(orders: DataFrame, documents: DataFrame, files: DataFrame,
                          roots: Sequence[str] = ("/docs",)) -> DataFrame:
    """Where each order's document can be served from, whether it exists, its size and relative path."""
    ld = latest_document(documents).select("order_id", F.col("has_content").alias("_hc"),
                                            F.col("size_bytes").alias("_dsize"), F.lit(True).alias("_db"))
    o = orders.select("order_id", "pdf_path").join(ld, "order_id", "left")
    cands = [F.struct(F.lit(0).alias("pri"), F.col("pdf_path").alias("p"))]
    cands += [F.struct(F.lit(i + 1).alias("pri"), F.concat(F.lit(r.rstrip("/") + "/"), F.col("pdf_path")).alias("p"))
              for i, r in enumerate(roots)]
    local = o.where(F.col("_db").isNull() & F.col("pdf_path").isNotNull())
    probes = local.select("order_id", F.explode(F.array(*cands)).alias("c")).select("order_id", "c.pri",
                                                                                     F.col("c.p").alias("path"))
    found = probes.join(files.select("path", "size_bytes"), "path").groupBy("order_id").agg(
        F.min_by(F.struct("path", "size_bytes"), F.col("pri")).alias("_f"))
    j = o.join(found, "order_id", "left")
    under = None
    rel = None
    for r in roots:
        pre = r.rstrip("/") + "/"
        cond = F.col("_f.path").startswith(pre)
        under = cond if under is None else (under | cond)
        rel_r = F.when(cond, F.expr(f"substring(_f.path, {len(pre) + 1})"))
        rel = rel_r if rel is None else F.coalesce(rel, rel_r)
    is_db = F.col("_db").isNotNull()
    no_path = ~is_db & F.col("pdf_path").isNull()
    mode = F.when(is_db, F.lit("database")).when(no_path, F.lit("none")).otherwise(F.lit("local-files"))
    exists = (F.when(is_db, F.coalesce("_hc", F.lit(False))).when(no_path, F.lit(False))
              .otherwise(F.coalesce(F.col("_f").isNotNull() & under & (F.col("_f.size_bytes") > 0), F.lit(False))))
    size = F.when(is_db, F.col("_dsize")).when(~no_path, F.col("_f.size_bytes"))
    return j.select("order_id", mode.alias("mode"), exists.alias("exists"), size.cast("bigint").alias("size"),
                    F.when(~is_db & ~no_path, rel).alias("relative_path"))


def patients_with_orders(patients: DataFrame, orders: DataFrame) -> DataFrame:
    """Full join on patient id; stub patients for unknown ids; orders without a patient dropped."""
    p = patients.select("patient_id", "name", F.lit(False).alias("stub"))
    o = orders.where(F.col("patient_id").isNotNull()).select("patient_id", "order_id")
    j = p.join(o, "patient_id", "full_outer")
    return j.select("patient_id", "order_id", F.coalesce("name", F.lit("Patient")).alias("name"),
                    F.coalesce("stub", F.lit(True)).alias("stub"))


def recent_runs(runs: DataFrame, agency_id: str | None = None, k: int = 10) -> DataFrame:
    from carelake.operators.ranking import top_k
    return top_k(_agency(runs, agency_id).select("import_run_id", "run_at", "status"),
                 [F.col("run_at").desc(), F.col("import_run_id").asc()], k)


def resolve_tenant(agencies: DataFrame, runs: DataFrame, name: str | None = None) -> DataFrame:
    """At most one agency: the one called ``name``, else the latest run's, else the most recently updated one.

    The latest run decides even if its agency isn't stored; the agency is then called
    ``name`` too, or has no name. A run with a blank agency doesn't count.
    """
    given = (name or "").strip()
    called = agencies.where(F.lower(F.trim("name")) == F.lit(given.lower())).where(F.lit(bool(given))).orderBy("agency_id")
    latest = runs.orderBy(F.col("run_at").desc_nulls_last(), F.col("import_run_id").desc()).limit(1).where("trim(agency_id) <> ''")
    # Both sides are few: one row, and the agencies.
    of_run = latest.select("agency_id").join(agencies.select("agency_id", "name", F.lit(True).alias("stored")), "agency_id", "left")
    of_run = of_run.withColumn("name", F.when(F.col("stored"), F.col("name")).otherwise(F.lit(given or None)))
    updated = agencies.orderBy(F.col("updated_at").desc_nulls_last(), "agency_id")
    tiers = [df.limit(1).select("agency_id", "name", F.lit(source).alias("source"), F.lit(tier).alias("tier"))
             for tier, (source, df) in enumerate({"configured": called, "latest_run": of_run, "latest_updated": updated}.items())]
    return tiers[0].unionByName(tiers[1]).unionByName(tiers[2]).orderBy("tier").limit(1).drop("tier")


def import_reconciliation(runs: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Ledger checks: counts add up and the status agrees with failures; open hours of running runs."""
    counts_ok = (F.col("successful_rows") + F.col("failed_rows")) == F.col("total_rows")
    st = F.col("status")
    status_ok = ((st == "COMPLETED") & (F.col("failed_rows") == 0)) | \
        ((st == "COMPLETED_WITH_ERRORS") & (F.col("failed_rows") > 0)) | \
        ((st == "RUNNING") & F.col("finished_at").isNull())
    hours = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("run_at")) / F.lit(3.6e9)
    return runs.select("import_run_id", counts_ok.alias("counts_ok"), F.coalesce(status_ok, F.lit(False)).alias("status_ok"),
                       F.when(st == "RUNNING", hours).cast("double").alias("open_hours"))


def normalize_run_history(summaries: DataFrame) -> DataFrame:
    """Run summary bodies of different shapes as one schema; bodies that are not JSON objects are skipped."""
    from carelake.functions.dates import parse_iso_timestamp
    v = summaries.select("summary_path", F.try_parse_json("body").alias("j"))
    v = v.where(F.col("j").isNotNull() & (F.schema_of_variant("j").startswith("OBJECT")))

    def g(path: str, t: str = "string") -> Column:
        return F.try_variant_get("j", f"$.{path}", t)
    total = F.coalesce(g("total_records", "bigint"), g("total_profiles", "bigint"), g("total", "bigint"), F.lit(0))
    return v.select(
        "summary_path", parse_iso_timestamp(g("run_time")).alias("run_at"),
        F.coalesce(g("mode"), F.lit("LOCAL")).alias("status"),
        F.coalesce(g("workflow"), F.lit("order-export")).alias("workflow"),
        total.cast("bigint").alias("total"),
        F.coalesce(g("success_count", "bigint"), g("valid_records", "bigint"), total).cast("bigint").alias("successful"),
        F.coalesce(g("failed_count", "bigint"), g("invalid_records", "bigint"), F.lit(0)).cast("bigint").alias("failed"),
    )


"""Keyed merges of a batch of records into the stored entity tables.

Every merge has the same shape: reduce the batch to one row per natural key
with a partial ``max_by`` aggregate over the arrival order (so a hot key such
as the intake placeholder MRN never gathers its rows in one task), then join
the reduced batch to the stored table and take batch values where the batch
row exists. A blank in the winning batch row overwrites a stored value.
Ids of new rows are UUIDv5 of the agency and the lower-cased natural key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.ids import entity_id, sha256_hex
from carelake.functions.text import clean_text, truncate_text
from carelake.operators.keys import keep_listed, patient_key, split_listed, spread_null_key

# Arrival order of batch records: later file time, then file, then row wins.
ARRIVAL = ("file_modified_at", "source_file", "source_row")

PATIENT_DEMOGRAPHICS = ("name", "mrn", "dob", "phone", "episode")
PROFILE_COLUMNS = (
    "name", "mrn", "episode", "dob", "gender", "email", "ssn", "phone", "address", "city", "state", "zip",
    "marital_status", "primary_language", "insurance", "emergency_contact", "allergies", "primary_physician",
    "diagnoses", "diagnosis_codes", "profile_pairs", "profile_text_preview", "profile_text", "profile_extracted_at",
)
PAIR_LIMIT, PAIR_LABEL_LIMIT, PAIR_VALUE_LIMIT = 300, 120, 1000
PREVIEW_LIMIT, TEXT_LIMIT = 6000, 12000


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ARRIVAL])


def _ts(as_of: _dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


def last_per_key(batch: DataFrame, keys: list[str], values: list[str], count_as: str | None = None) -> DataFrame:
    """One row per key holding the values of the last-arriving record (and optionally the record count)."""
    aggs = [F.max_by(F.struct(*[F.col(v) for v in values]), _arrival()).alias("_v")]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    out = batch.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_v")[v].alias(v) for v in values], *([count_as] if count_as else []))


def stored_patient_key(mrn: Column, name: Column) -> Column:
    return patient_key(clean_text(mrn), clean_text(name))


def upsert_patients(batch: DataFrame, patients: DataFrame, agency_id: str, as_of: _dt.datetime) -> DataFrame:
    """Merge order records into patients by MRN, else name; the last record sets demographics."""
    b = batch.select(
        patient_key(F.col("mrn"), F.col("patient_name")).alias("_key"),
        F.col("patient_name").alias("name"), "mrn", "dob", "phone", "episode", *ARRIVAL)
    red = last_per_key(b, ["_key"], list(PATIENT_DEMOGRAPHICS)).withColumn("_in_batch", F.lit(True))
    red = red.select("_key", "_in_batch", *[F.col(c).alias("_b_" + c) for c in PATIENT_DEMOGRAPHICS])
    ag = F.lit(agency_id)
    st = patients.withColumn("_key", spread_null_key(F.when(F.col("agency_id") == ag, stored_patient_key(
        F.col("mrn"), F.col("name"))), [F.col("patient_id")]))
    j = st.join(red, "_key", "full_outer")
    j = j.withColumn("_is_new", F.col("patient_id").isNull())
    is_new = F.col("_is_new")
    hit = F.col("_in_batch").isNotNull()
    out = j.withColumn("patient_id", F.coalesce("patient_id", entity_id("patient", ag, F.col("_key")))) \
        .withColumn("agency_id", F.coalesce("agency_id", ag))
    for c in PATIENT_DEMOGRAPHICS:
        v = F.col("_b_" + c)
        if c == "name":
            v = F.when(is_new, F.coalesce(v, F.lit("UNKNOWN PATIENT"))).otherwise(v)
        out = out.withColumn(c, F.when(hit, v).otherwise(F.col(c)))
    out = out.withColumn("created_at", F.when(is_new, _ts(as_of)).otherwise(F.col("created_at"))) \
        .withColumn("updated_at", F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")))
    return out.drop("_key", "_in_batch", "_is_new", *["_b_" + c for c in PATIENT_DEMOGRAPHICS])


def normalize_pairs(pairs: Column, dedupe: bool = False) -> Column:
    """Drop blank pairs, optionally repeated labels (ignoring case), cut lengths, keep the first 300."""
    kept = F.filter(pairs, lambda p: (F.coalesce(F.trim(p["label"]), F.lit("")) != "") &
                    (F.coalesce(F.trim(p["value"]), F.lit("")) != ""))
    if dedupe:
        kept = F.filter(kept, lambda p, i: F.array_position(
            F.transform(kept, lambda q: F.lower(F.trim(q["label"]))), F.lower(F.trim(p["label"]))) == i + 1)
    cut = F.transform(kept, lambda p: F.struct(
        F.substring(F.trim(p["label"]), 1, PAIR_LABEL_LIMIT).alias("label"),
        F.substring(F.trim(p["value"]), 1, PAIR_VALUE_LIMIT).alias("value")))
    return F.slice(cut, 1, PAIR_LIMIT)


def upsert_profiles(batch: DataFrame, patients: DataFrame, agency_id: str, as_of: _dt.datetime) -> DataFrame:
    """Merge profile records into patients, the winning record setting every profile column."""
    cols = [c for c in PROFILE_COLUMNS if c in batch.columns]
    b = batch.withColumn("_key", patient_key(F.col("mrn"), F.col("name")))
    if "profile_pairs" in cols:
        b = b.withColumn("profile_pairs", normalize_pairs(F.coalesce(
            "profile_pairs", F.array().cast("array<struct<label:string,value:string>>"))))
    if "profile_text_preview" in cols:
        b = b.withColumn("profile_text_preview", truncate_text("profile_text_preview", PREVIEW_LIMIT))
    if "profile_text" in cols:
        b = b.withColumn("profile_text", truncate_text("profile_text", TEXT_LIMIT))
    red = last_per_key(b, ["_key"], cols).withColumn("_in_batch", F.lit(True))
    red = red.select("_key", "_in_batch", *[F.col(c).alias("_b_" + c) for c in cols])
    ag = F.lit(agency_id)
    st = patients.withColumn("_key", spread_null_key(F.when(F.col("agency_id") == ag, stored_patient_key(
        F.col("mrn"), F.col("name"))), [F.col("patient_id")]))
    j = st.join(red, "_key", "full_outer")
    j = j.withColumn("_is_new", F.col("patient_id").isNull())
    is_new = F.col("_is_new")
    hit = F.col("_in_batch").isNotNull()
    out = j.withColumn("patient_id", F.coalesce("patient_id", entity_id("patient", ag, F.col("_key")))) \
        .withColumn("agency_id", F.coalesce("agency_id", ag))
    for c in cols:
        if c in st.columns:
            out = out.withColumn(c, F.when(hit, F.col("_b_" + c).cast(st.schema[c].dataType)).otherwise(F.col(c)))
        else:
            out = out.withColumn(c, F.col("_b_" + c))
    out = out.withColumn("created_at", F.when(is_new, _ts(as_of)).otherwise(F.col("created_at"))) \
        .withColumn("updated_at", F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")))
    return out.drop("_key", "_in_batch", "_is_new", *["_b_" + c for c in cols])


def physician_key(npi: Column, name: Column) -> Column:
    return F.coalesce(npi, F.lower(name))


def upsert_physicians(batch: DataFrame, physicians: DataFrame, agency_id: str, as_of: _dt.datetime,
                      insert_only: bool = False, set_specialty: bool = True) -> DataFrame:
    """Merge the physicians of enriched records, keyed by NPI, else lower-cased name.

    ``insert_only`` adds physicians that have an NPI and never updates stored ones.
    """
    b = batch.where(F.col("physician_name").isNotNull())
    if insert_only:
        b = b.where(F.col("npi").isNotNull())
    spec = F.col("specialty") if (set_specialty and "specialty" in batch.columns) else F.lit(None).cast("string")
    b = b.select(physician_key(F.col("npi"), F.col("physician_name")).alias("_key"),
                 F.col("physician_name").alias("name"), "npi", spec.alias("specialty"), *ARRIVAL)
    red = last_per_key(b, ["_key"], ["name", "npi", "specialty"]).withColumn("_in_batch", F.lit(True))
    red = red.select("_key", "_in_batch", *[F.col(c).alias("_b_" + c) for c in ("name", "npi", "specialty")])
    ag = F.lit(agency_id)
    st = physicians.withColumn("_key", spread_null_key(F.when(F.col("agency_id") == ag, physician_key(
        clean_text(F.col("npi")), clean_text(F.col("name")))), [F.col("physician_id")]))
    j = st.join(red, "_key", "full_outer")
    j = j.withColumn("_is_new", F.col("physician_id").isNull())
    is_new = F.col("_is_new")
    hit = F.col("_in_batch").isNotNull() & (is_new if insert_only else F.lit(True))
    out = j.withColumn("physician_id", F.coalesce("physician_id", entity_id("physician", ag, F.col("_key")))) \
        .withColumn("agency_id", F.coalesce("agency_id", ag))
    for c in ("name", "npi", "specialty"):
        out = out.withColumn(c, F.when(hit, F.col("_b_" + c)).otherwise(F.col(c)))
    out = out.withColumn("created_at", F.when(is_new, _ts(as_of)).otherwise(F.col("created_at"))) \
        .withColumn("updated_at", F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")))
    return out.drop("_key", "_in_batch", "_is_new", "_b_name", "_b_npi", "_b_specialty")


def storage_key(table: str) -> Column:
    """The key by which a stored table is split into buckets; merges leave it as it is."""
    return {
        "patients": stored_patient_key(F.col("mrn"), F.col("name")),
        "physicians": F.coalesce(physician_key(clean_text(F.col("npi")), clean_text(F.col("name"))), F.col("physician_id")),
        "care_orders": F.coalesce("order_number", "order_id"),
        "order_documents": F.col("order_id"),
    }[table]


def patient_ids(patients: DataFrame, agency_id: str) -> DataFrame:
    """``key, id`` of an agency's stored patients; the smallest id of those that share a key."""
    return patients.where(F.col("agency_id") == agency_id).groupBy(
        stored_patient_key(F.col("mrn"), F.col("name")).alias("key")).agg(F.min("patient_id").alias("id"))


def physician_ids(physicians: DataFrame, agency_id: str) -> DataFrame:
    """``key, id`` of an agency's stored physicians; the smallest id of those that share a key."""
    return physicians.where(F.col("agency_id") == agency_id).groupBy(
        physician_key(clean_text(F.col("npi")), clean_text(F.col("name"))).alias("key")).agg(F.min("physician_id").alias("id"))


def with_stored_order_ids(rows: DataFrame, orders: DataFrame, agency_id: str) -> DataFrame:
    """``rows`` with ``order_id`` where ``orders`` has their order number under another id than ``new_order_id``.

    Only rows that may have such an order are shuffled. ``rows`` is read twice.
    """
    stored = orders.where(F.col("agency_id") == agency_id).select("order_number", "order_id")
    # All rows of these numbers are kept, as the smallest id of a number counts.
    other = keep_listed(stored, F.col("order_number"), stored.where(F.col("order_id") != new_order_id(agency_id)).select("order_number"))
    other = other.groupBy("order_number").agg(F.min("order_id").alias("order_id"))
    near, rest = split_listed(rows, (F.col("order_number"), other.select("order_number")))
    return near.join(other, "order_number", "left").unionByName(rest, allowMissingColumns=True)


def with_merged_patient_ids(rows: DataFrame, patients: DataFrame, agency_id: str) -> DataFrame:
    """``rows`` with the ``patient_id`` of their ``patient_key``, all of which have been merged into ``patients``.

    It follows from the key unless the patient was stored under another id; only rows that
    may have such a patient are shuffled. ``rows`` is read twice.
    """
    new_id = entity_id("patient", F.lit(agency_id), F.col("patient_key"))
    other = patient_ids(patients, agency_id).select(F.col("key").alias("patient_key"), F.col("id").alias("patient_id")).where(
        F.col("patient_id") != new_id)
    near, rest = split_listed(rows, (F.col("patient_key"), other.select("patient_key")))
    return near.join(other, "patient_key", "left").unionByName(rest, allowMissingColumns=True).withColumn(
        "patient_id", F.coalesce("patient_id", new_id))


def new_order_id(agency_id: str) -> Column:
    """The id that an order gets from its number when it is first stored."""
    return entity_id("order", F.lit(agency_id), F.col("order_number"))


def ledger_id(run_id: str, source_file: Column) -> Column:
    """The id of the ledger row of one file in a run; orders carry it too."""
    return F.concat(F.lit(run_id + ":"), F.substring(F.sha1(source_file), 1, 12))


def upsert_orders(batch: DataFrame, orders: DataFrame, agency_id: str, run_id: str, as_of: _dt.datetime,
                  replayed: bool = False, patients: DataFrame | None = None,
                  physicians: DataFrame | None = None, documents: DataFrame | None = None,
                 deal: Callable[[DataFrame, Column], DataFrame] | None = None) -> DataFrame:
    """Merge records by (agency, order number): the last record wins, version adds the batch rows.

    With the merged ``patients`` and ``physicians``, new and updated orders point to the
    stored rows of their last record; without them, new orders get the ids that new
    patients and physicians would get. Orders with one of the ``documents`` (from
    ``upsert_documents``) get its flag and checksum. A replayed run changes nothing.
    ``deal`` shuffles rows by their storage key; new orders have few columns yet when it is called.
    """
    if replayed:
        return orders
    ag = F.lit(agency_id)
    b = batch.where(F.col("order_number").isNotNull()).select(
        "order_number", "order_type", F.col("order_date").alias("ordered_date"), "physician_name",
        F.coalesce(F.col("metadata")["document_name"], F.col("order_type")).alias("document_name"),
        F.coalesce("attached_path", "pdf_path").alias("pdf_path"),
        F.col("metadata")["document_status"].alias("document_status"),
        F.col("source_file").alias("source_file_name"), F.col("source_row").alias("source_row_number"),
        patient_key(F.col("mrn"), F.col("patient_name")).alias("_pkey"),
        F.when(F.col("physician_name").isNotNull(), physician_key(F.col("npi"), F.col("physician_name"))).alias("_dkey"),
        *ARRIVAL)
    fields = ["order_type", "ordered_date", "physician_name", "document_name", "pdf_path", "document_status",
              "source_file_name", "source_row_number"]
    merged = {"patient": ("_pkey", None if patients is None else patient_ids(patients, agency_id)),
              "physician": ("_dkey", None if physicians is None else physician_ids(physicians, agency_id))}
    vals = fields + [key for key, _ in merged.values()]
    last = last_per_key(b, ["order_number"], vals, count_as="_n")
    red = last.withColumn("_in_batch", F.lit(True))
    if documents is None:
        red = red.withColumn("_checksum", F.lit(None).cast("string"))
    else:
        # By order number, as the batch is grouped already, so no order is shuffled for it.
        red = red.join(documents.groupBy("order_number").agg(F.min("checksum").alias("_checksum")), "order_number", "left")
    # Only order numbers and keys are shuffled to find the stored ids. The count is used everywhere, as Spark
    # shuffles the batch once for all these aggregates only if they are equal.
    for kind, (key, stored) in merged.items():
        found = F.lit(None).cast("string")
        if stored is not None:
            links = last.where(F.col(key).isNotNull() & (F.col("_n") > 0))
            links = links.select("order_number", key).join(stored.withColumnRenamed("key", key), key).select("order_number", F.col("id").alias("_found"))
            red, found = red.join(links, "order_number", "left"), F.col("_found")
        red = red.withColumn(f"_{kind}", found).drop("_found")
    vals = fields + [key for key, stored in merged.values() if stored is None]
    red = red.select(F.col("order_number").alias("_onum"), "_in_batch", "_n", "_checksum", "_patient", "_physician",
                     *[F.col(c).alias("_b_" + c) for c in vals])
    st = orders.withColumn("_onum", spread_null_key(F.when(F.col("agency_id") == ag, F.col("order_number")),
                                                    [F.col("order_id")]))
    # Orders of other agencies can't match, so they aren't shuffled for the join.
    mine = F.coalesce((F.col("agency_id") == ag) & F.col("order_number").isNotNull(), F.lit(False))
    j = st.where(mine).join(red, "_onum", "full_outer").unionByName(st.where(~mine), allowMissingColumns=True)
    if deal is not None:
        j = deal(j, F.when(F.col("order_id").isNull(), F.col("_onum")).otherwise(storage_key("care_orders")))
    j = j.withColumn("_is_new", F.col("order_id").isNull())
    is_new = F.col("_is_new")
    hit = F.col("_in_batch").isNotNull()
    out = j.withColumn("order_id", F.coalesce("order_id", entity_id("order", ag, F.col("_onum")))) \
        .withColumn("agency_id", F.coalesce("agency_id", ag)) \
        .withColumn("order_number", F.coalesce("order_number", "_onum"))
    for c in fields:
        out = out.withColumn(c, F.when(hit, F.col("_b_" + c)).otherwise(F.col(c)))
    for kind, (key, stored) in merged.items():
        own, linked = f"{kind}_id", F.col(f"_{kind}")
        if stored is None:
            linked = F.when(is_new & F.col("_b_" + key).isNotNull(), entity_id(kind, ag, F.col("_b_" + key)))
        out = out.withColumn(own, F.when(hit, F.coalesce(linked, own)).otherwise(F.col(own)))
    out = out \
        .withColumn("import_run_id", F.when(hit, F.lit(run_id)).otherwise(F.col("import_run_id"))) \
        .withColumn("status", F.when(hit, F.lit("RECEIVED")).otherwise(F.col("status"))) \
        .withColumn("source_system", F.when(is_new, F.lit("export")).otherwise(F.col("source_system"))) \
        .withColumn("is_current", F.when(hit, F.lit(True)).otherwise(F.col("is_current"))) \
        .withColumn("version", F.when(hit, F.coalesce(F.col("version"), F.lit(0)) + F.col("_n"))
                    .otherwise(F.col("version")).cast("bigint")) \
        .withColumn("document_stored", F.coalesce(F.col("document_stored"), F.lit(False)) | F.col("_checksum").isNotNull()) \
        .withColumn("created_at", F.when(is_new, _ts(as_of)).otherwise(F.col("created_at"))) \
        .withColumn("updated_at", F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")))
    if documents is not None:
        out = out.withColumn("document_checksum", F.coalesce("_checksum", "document_checksum"))
    return out.drop("_onum", "_in_batch", "_is_new", "_n", "_checksum", "_patient", "_physician", *["_b_" + c for c in vals])


def document_candidates(batch: DataFrame, files: DataFrame) -> DataFrame:
    """The last record per order number whose attached file has content, with size and checksum.

    Only files that a record names are hashed, and only checksum and size travel through the join.
    """
    claimed = batch.where(F.col("attached_path").isNotNull()).select(F.col("attached_path").alias("path")).distinct()
    f = files.join(claimed, "path", "left_semi").where(F.length("content") > 0).select(
        F.col("path").alias("attached_path"), F.length("content").cast("bigint").alias("size_bytes"),
        sha256_hex(F.col("content")).alias("checksum"))
    b = batch.where(F.col("order_number").isNotNull() & F.col("attached_path").isNotNull()).select(
        "order_number", "attached_path", "order_type",
        F.col("metadata")["document_name"].alias("meta_name"), *ARRIVAL)
    j = b.join(f, "attached_path")
    return last_per_key(j, ["order_number"], ["attached_path", "order_type", "meta_name", "size_bytes", "checksum"])


def with_order_ids(candidates: DataFrame, orders: DataFrame, agency_id: str) -> DataFrame:
    """Document candidates with the id of their stored order, or the one that a new order gets."""
    stored = orders.where(F.col("agency_id") == F.lit(agency_id)).select("order_number", "order_id")
    return candidates.join(stored, "order_number", "left").withColumn(
        "order_id", F.coalesce("order_id", entity_id("order", F.lit(agency_id), F.col("order_number"))))


def upsert_documents(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """One document per order (see ``with_order_ids``) with size and SHA-256; ``rewritten`` when new or the checksum changed."""
    from carelake.operators.readmodel import latest_document
    name = F.substring_index(F.col("attached_path"), "/", -1)
    latest = latest_document(documents).select("order_id", F.col("checksum").alias("_old"))
    return candidates.join(latest, "order_id", "left").select(
        "order_number",
        F.coalesce("meta_name", "order_type", name).alias("document_name"),
        name.alias("file_name"), "size_bytes", "checksum", F.lit(True).alias("has_content"),
        (F.col("_old").isNull() | (F.col("_old") != F.col("checksum"))).alias("rewritten"),
        "order_id", "attached_path",
    )


def flag_documents(orders: DataFrame, stored: DataFrame) -> DataFrame:
    """Orders with the flag and checksum of the documents that ``stored`` (from ``upsert_documents``) has for them."""
    flags = stored.select("order_id", F.col("checksum").alias("_checksum"))
    return orders.join(flags, "order_id", "left").withColumns({
        "document_stored": F.col("document_stored") | F.col("_checksum").isNotNull(),
        "document_checksum": F.coalesce("_checksum", "document_checksum")}).drop("_checksum")


def changed_bytes(stored: DataFrame, document_files: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Checksum and bytes of new or changed documents, each content once and only if ``prior`` lacks it."""
    changed = stored.where("rewritten").groupBy("checksum").agg(F.min("attached_path").alias("path"))
    if prior is not None:
        changed = changed.join(prior.select("checksum"), "checksum", "left_anti")
    return document_files.join(changed, "path").select("checksum", "content")


def insert_episodes(accepted: DataFrame, episodes: DataFrame | None = None) -> DataFrame:
    """New (patient key, episode) pairs with status 'active'; existing pairs are never touched."""
    new = accepted.where(F.col("episode").isNotNull()).select(
        patient_key(F.col("mrn"), F.col("patient_name")).alias("patient_key"),
        F.trim("episode").alias("episode_identifier")).distinct().withColumn("status", F.lit("active"))
    if episodes is None:
        return new
    fresh = new.join(episodes, ["patient_key", "episode_identifier"], "left_anti")
    return episodes.unionByName(fresh)


def upsert_tenants(agencies: DataFrame, agency_name: str, email: str, as_of: _dt.datetime,
                   display_name: str | None = None) -> tuple[DataFrame, str | Column]:
    """Ensure the agency (by lower-cased name) and its operator user; returns (rows, agency id column)."""
    key = agency_name.strip().lower()
    ts = _ts(as_of)
    match = F.lower(F.trim("name")) == F.lit(key)
    existing = agencies.select(
        F.lit("agency").alias("kind"), "agency_id", "name", F.lit(None).cast("string").alias("email"),
        F.lit(None).cast("string").alias("role"), "created_at",
        F.when(match, ts).otherwise(F.col("updated_at")).alias("updated_at"))
    matched = agencies.where(match).agg(F.min("agency_id").alias("agency_id"))
    new_id = entity_id("agency", None, F.lit(key))
    chosen = matched.select(F.coalesce("agency_id", new_id).alias("agency_id"),
                            F.col("agency_id").isNull().alias("_new"))
    new_row = chosen.where("_new").select(F.lit("agency").alias("kind"), "agency_id",
                                          F.lit(agency_name.strip()).alias("name"),
                                          F.lit(None).cast("string").alias("email"),
                                          F.lit(None).cast("string").alias("role"),
                                          ts.alias("created_at"), ts.alias("updated_at"))
    user = chosen.select(F.lit("user").alias("kind"), "agency_id",
                         F.lit(display_name or email.split("@")[0]).alias("name"),
                         F.lit(email.strip().lower()).alias("email"), F.lit("OPERATOR").alias("role"),
                         ts.alias("created_at"), ts.alias("updated_at"))
    return existing.unionByName(new_row).unionByName(user), chosen


def raw_content(header: Column, cells: Column) -> Column:
    """The source row as a JSON object of header to cell, in header order, NULL cells kept.

    For a repeated header the later cell wins, at the first header's position.
    Headers without repeats (the usual case) take a native path; only files
    with repeated headers evaluate the per-position lambda. A row with fewer
    cells than headers has nulls for the rest; cells without a header are left out.
    """
    cells = F.when(F.size(cells) == F.size(header), cells).otherwise(F.slice(
        F.concat(cells, F.array_repeat(F.lit(None).cast("string"), F.size(header))), F.lit(1), F.size(header)))
    keys_all = F.transform(header, lambda h: F.coalesce(h, F.lit("null")))
    simple = F.to_json(F.map_from_arrays(keys_all, cells))
    n = F.size(header)
    firsts = F.filter(F.sequence(F.lit(1), n), lambda i: F.array_position(keys_all, F.element_at(keys_all, i)) == i)
    keys = F.transform(firsts, lambda i: F.element_at(keys_all, i))
    vals = F.transform(firsts, lambda i: F.element_at(
        cells, (n - F.array_position(F.reverse(keys_all), F.element_at(keys_all, i)) + 1).cast("int")))
    return F.when(F.size(F.array_distinct(keys_all)) == n, simple).otherwise(F.to_json(F.map_from_arrays(keys, vals)))


def append_raw_rows(results: DataFrame, source_rows: DataFrame, run_id: str) -> DataFrame:
    """One audit row per result: the source row as JSON, its SHA-256, status, error and order id."""
    src = source_rows.select("source_file", "source_row", raw_content(F.col("header"), F.col("cells"))
                             .alias("raw_content")).dropDuplicates(["source_file", "source_row"])
    return raw_rows(results.join(src, ["source_file", "source_row"], "left"), run_id)


def raw_rows(results: DataFrame, run_id: str) -> DataFrame:
    """Audit rows of results that carry their source row as ``raw_content``."""
    return results.select(
        F.lit(run_id).alias("import_run_id"), F.col("source_file").alias("source_file_name"),
        F.col("source_row").alias("source_row_number"), F.col("status").alias("row_status"),
        F.col("reason").alias("error_message"), "raw_content", sha256_hex(F.col("raw_content")).alias("checksum"),
        "order_id",
    )


def record_import_runs(results: DataFrame, runs: DataFrame, agency_id: str, run_id: str, as_of: _dt.datetime,
                       workflow: str = "order-export", date_filter_start: str = "01/01/2025",
                       date_filter_end: str = "today") -> DataFrame:
    """Ledger rows, one per imported file, appended to the stored runs (which are unchanged)."""
    per_file = results.groupBy("source_file").agg(
        F.count("*").alias("total_rows"), F.count_if(F.col("status") == "FAILED").alias("failed_rows"))
    ts = _ts(as_of)
    new = per_file.select(
        ledger_id(run_id, F.col("source_file")).alias("import_run_id"),
        F.lit(agency_id).alias("agency_id"), F.col("source_file").alias("file_name"),
        F.lit(workflow).alias("workflow_name"),
        F.when(F.col("failed_rows") > 0, F.lit("COMPLETED_WITH_ERRORS")).otherwise(F.lit("COMPLETED")).alias("status"),
        ts.alias("run_at"), ts.alias("finished_at"), F.col("total_rows").cast("bigint").alias("total_rows"),
        (F.col("total_rows") - F.col("failed_rows")).cast("bigint").alias("successful_rows"),
        F.col("failed_rows").cast("bigint").alias("failed_rows"),
        F.lit(date_filter_start).alias("date_filter_start"), F.lit(date_filter_end).alias("date_filter_end"),
        F.lit(None).cast("string").alias("error_message"),
    )
    return runs.unionByName(new, allowMissingColumns=True)


AUDIT_FIELDS = ("agency_id", "import_run_id", "patient_id", "order_number", "order_type", "ordered_date", "status",
                "source_system", "source_file_name", "source_row_number", "updated_at", "is_current", "version")


def audit_completeness(orders: DataFrame, fields=AUDIT_FIELDS) -> DataFrame:
    """Per import run and required field: missing, written, valid and invalid counts."""
    def missing(f: str) -> Column:
        if f not in orders.columns:
            return F.lit(True)
        dt = orders.schema[f].dataType.simpleString()
        if dt == "string":
            return F.col(f).isNull() | (F.trim(F.col(f)) == "")
        return F.col(f).isNull()
    flags = orders.select("import_run_id", *[missing(f).alias(f"_m{i}") for i, f in enumerate(fields)])
    any_missing = F.lit(False)
    for i in range(len(fields)):
        any_missing = any_missing | F.col(f"_m{i}")
    per_run = flags.groupBy("import_run_id").agg(
        F.count("*").alias("written"), F.count_if(any_missing).alias("invalid"),
        *[F.count_if(f"_m{i}").alias(f"_c{i}") for i in range(len(fields))])
    arr = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_c{i}").alias("missing")) for i, f in enumerate(fields)])
    return per_run.select("import_run_id", "written", "invalid", F.inline(arr)).select(
        "import_run_id", "field", F.col("missing").cast("bigint"), F.col("written").cast("bigint"),
        (F.col("written") - F.col("invalid")).cast("bigint").alias("valid"), F.col("invalid").cast("bigint"))

"""Read model from flat export files when there are no entity tables.

All history is one union of order and profile records; patients and their
first meaningful values come from partial aggregates (``min_by`` over the
arrival order), never from gathering a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import parse_us_date
from carelake.functions.ids import short_id
from carelake.functions.text import display_clean, looks_like_document_text
from carelake.operators.keys import keep_listed
from carelake.operators.profiles import first_non_null
from carelake.session import written

HISTORY_FIELDS = ("patient_name", "mrn", "episode", "dob", "phone", "order_number", "order_type", "order_date",
                  "physician_name", "clinic", "npi", "pdf_path", "insurance", "gender", "email", "address", "city",
                  "state", "zip", "primary_physician", "diagnoses", "diagnosis_codes", "allergies",
                  "emergency_contact", "marital_status", "primary_language", "profile_url", "profile_text_preview",
                  "source_initial", "ssn", "profile_extracted_at", "document_status")
PATIENT_GRAIN_FIELDS = ("episode", "dob", "phone", "clinic", "insurance", "gender", "email", "address", "city",
                        "state", "zip", "primary_physician", "diagnoses", "diagnosis_codes", "allergies",
                        "emergency_contact", "marital_status", "primary_language", "profile_url", "ssn",
                        "profile_text_preview", "source_initial", "profile_extracted_at")
# What flat orders and flat patients take from the history where they have blanks.
ORDER_BACKFILL = ("dob", "phone", "episode", "order_type", "order_date", "physician_name", "npi", "pdf_path", "clinic")
PATIENT_BACKFILL = ("dob", "episode", "insurance", "phone", "gender", "email", "address", "city", "state", "zip", "clinic")


def union_history(orders: DataFrame, profiles: DataFrame) -> DataFrame:
    """Order records (kind 'order') and profile records (kind 'profile') matched by column name."""
    o = orders.withColumn("kind", F.lit("order"))
    if "metadata" in orders.columns:
        o = o.withColumn("document_status", F.col("metadata")["document_status"]) \
            .withColumn("print_view_url", F.col("metadata")["print_view_url"])
    o = o.drop("metadata", "_bound")
    p = profiles.withColumn("kind", F.lit("profile"))
    return o.unionByName(p, allowMissingColumns=True)


def meaningful(c: str) -> Column:
    return display_clean(c)


_KEYS = ("name_key", "mrn_key", "order_key")


def history_parts(history: DataFrame, fields: Sequence[str] = HISTORY_FIELDS) -> DataFrame:
    """What consolidating needs of some history: per name, MRN and order number (all lower-cased) one row.

    Every field is a struct of its first meaningful value ``v`` and of ``o``, where that
    stands: newest file first, then row order. ``records`` counts the rows.
    """
    h = history.where(F.col("patient_name").isNotNull() | F.col("mrn").isNotNull())
    fields = [f for f in fields if f in h.columns]
    order = F.struct((-F.unix_micros("file_modified_at")).alias("t"), F.col("source_file").alias("f"), F.col("source_row").alias("r"))
    cleaned = h.select(F.lower("patient_name").alias("name_key"), F.lower("mrn").alias("mrn_key"),
                       F.lower("order_number").alias("order_key"), order.alias("_ord"), *[meaningful(f).alias(f) for f in fields])
    return cleaned.groupBy(*_KEYS).agg(*[
        F.min(F.when(F.col(f).isNotNull(), F.struct(F.col("_ord").alias("o"), F.col(f).alias("v")))).alias(f) for f in fields],
        F.count("*").alias("records"))


def merge_history_parts(parts: DataFrame, keys: tuple[str, ...] = _KEYS) -> DataFrame:
    """Parts of several histories as those of all of them together, or by fewer ``keys``."""
    fields = [c for c in parts.columns if c not in (*_KEYS, "records")]
    return parts.groupBy(*keys).agg(*[F.min(f).alias(f) for f in fields], F.sum("records").alias("records"))


def consolidate_parts(parts: DataFrame, patient_fields: Sequence[str] = HISTORY_FIELDS) -> DataFrame:
    """First meaningful value of each field at two grains, newest file first, then row order.

    Grain 'order' is keyed by lower-cased (name, MRN, order number) and inherits
    patient-level fields it lacks from grain 'patient' keyed by (name, MRN), which
    has the ``patient_fields`` only.
    """
    fields = [f for f in HISTORY_FIELDS if f in parts.columns]
    shared = [f for f in fields if f in patient_fields]
    values = [F.col(f)["v"].alias(f) for f in fields]
    # Read for its own rows and for what the orders inherit.
    pat = merge_history_parts(parts.select(*_KEYS, *shared, "records"), _KEYS[:2])
    pat = written(pat.select(*_KEYS[:2], *[F.col(f)["v"].alias(f) for f in shared], "records"), "patient-history", compression="zstd")
    ordg = parts.where(F.col("order_key").isNotNull()).select(*_KEYS, *values, "records")
    inherit = [f for f in PATIENT_GRAIN_FIELDS if f in shared]
    pp = pat.select("name_key", "mrn_key", *[F.col(f).alias("_p_" + f) for f in inherit])
    j = ordg.join(pp, ordg["name_key"].eqNullSafe(pp["name_key"]) & ordg["mrn_key"].eqNullSafe(pp["mrn_key"]), "left") \
        .drop(pp["name_key"]).drop(pp["mrn_key"])
    for f in inherit:
        j = j.withColumn(f, F.coalesce(F.col(f), F.col("_p_" + f)))
    j = j.drop(*["_p_" + f for f in inherit])
    return pat.withColumn("grain", F.lit("patient")).withColumn("order_key", F.lit(None).cast("string")) \
        .unionByName(j.withColumn("grain", F.lit("order")), allowMissingColumns=True)


def consolidate_history(history: DataFrame, fields: Sequence[str] = HISTORY_FIELDS,
                        patient_fields: Sequence[str] = HISTORY_FIELDS) -> DataFrame:
    """``consolidate_parts`` of a whole history, for the given ``fields``."""
    parts = history_parts(history, fields)
    # Both grains are made from the parts, which are stored so that the history is grouped once. Where a
    # value stands only matters when patients are made of them.
    parts = parts.withColumns({f: F.struct(F.col(f)["v"].alias("v")) for f in fields if f in parts.columns and f not in patient_fields})
    return consolidate_parts(written(parts, "history-parts", compression="zstd"), patient_fields)


def derive_flat_orders(validated: DataFrame) -> DataFrame:
    """Orders straight from flat records: patient plus some order detail, a status and a stable id."""
    meta = F.col("metadata")
    kept = validated.where(F.col("patient_name").isNotNull() & (
        F.col("order_number").isNotNull() | F.col("order_type").isNotNull() | F.col("order_date").isNotNull() |
        meta["print_view_url"].isNotNull() | F.col("pdf_path").isNotNull()))
    status = F.coalesce(meta["document_status"], F.when(F.size("errors") > 0, F.lit("REVIEW")).otherwise(F.lit("VALID")))
    lp = F.lower("pdf_path")
    doc = F.when(lp.contains("cms_485") | lp.contains("cms 485"), F.lit("CMS 485")).otherwise(F.col("order_type"))
    oid = short_id("order", [F.col("patient_name"), F.col("mrn"), F.col("order_number"), F.col("order_type"),
                             (F.col("source_row") - 2).cast("string")])
    phys = F.when(~looks_like_document_text("physician_name") &
                  ~F.coalesce(F.lower("physician_name").contains("face to face"), F.lit(False)), F.col("physician_name"))
    return kept.select("*", oid.alias("order_id"), status.alias("status"), doc.alias("document_name"),
                       phys.alias("display_physician"))


def consolidate_patients(history: DataFrame, fields: tuple[str, ...] = PATIENT_BACKFILL) -> DataFrame:
    """Patients grouped by exact (name, MRN) with each field's first non-null value in row order."""
    h = history.where(F.col("patient_name").isNotNull() | F.col("mrn").isNotNull())
    present = [f for f in fields if f in h.columns]
    order = F.struct("source_file", "source_row")
    g = h.groupBy("patient_name", "mrn").agg(*[first_non_null(f, order).alias(f) for f in present],
                                             F.count("*").alias("records"))
    return g.select(short_id("patient", [F.col("patient_name"), F.col("mrn")]).alias("patient_id"), "patient_name",
                    "mrn", *present, "records")


def backfill_from_history(flat_orders: DataFrame, consolidated: DataFrame,
                          fields: tuple[str, ...] = ORDER_BACKFILL) -> DataFrame:
    """Fill blank fields by lower-cased (name, MRN, order number), else (name, MRN).

    Only patient-level fields are inherited through the patient grain, so one
    order never takes another order's document. The order grain has inherited them
    already, so only orders that it lacks are joined to their patient.
    """
    o = consolidated.where(F.col("grain") == "order")
    p = consolidated.where(F.col("grain") == "patient")
    present = [f for f in fields if f in consolidated.columns]
    pfields = [f for f in present if f in PATIENT_GRAIN_FIELDS]
    ok = o.select(F.col("name_key").alias("_n"), F.col("mrn_key").alias("_m"), F.col("order_key").alias("_o"),
                  F.col("document_status").alias("_o_status"), *[F.col(f).alias("_o_" + f) for f in present])
    pk = p.select(F.col("name_key").alias("_pn"), F.col("mrn_key").alias("_pm"),
                  *[F.col(f).alias("_q_" + f) for f in pfields])
    f = flat_orders.withColumn("_kn", F.lower("patient_name")).withColumn("_km", F.lower("mrn")) \
        .withColumn("_ko", F.lower("order_number"))
    j = f.join(ok, f["_kn"].eqNullSafe(ok["_n"]) & f["_km"].eqNullSafe(ok["_m"]) & (f["_ko"] == ok["_o"]), "left")
    j = j.withColumns({c: F.coalesce(F.col(c), F.col("_o_" + c)) for c in present})
    j = j.withColumn("status", F.when(F.col("status").isin("VALID", "REVIEW") & F.col("_o_status").isNotNull(),
                                      F.col("_o_status")).otherwise(F.col("status")))
    j = written(j.select(*flat_orders.columns, F.col("_o").isNotNull().alias("_known")), "backfilled-orders", compression="zstd")
    rest = j.where(~F.col("_known"))
    patient = lambda name, mrn: F.to_json(F.struct(name.alias("n"), mrn.alias("m")))
    pk = keep_listed(pk, patient(F.col("_pn"), F.col("_pm")), rest.select(patient(F.lower("patient_name"), F.lower("mrn")).alias("key")))
    rest = rest.join(pk, F.lower("patient_name").eqNullSafe(F.col("_pn")) & F.lower("mrn").eqNullSafe(F.col("_pm")), "left")
    rest = rest.withColumns({c: F.coalesce(F.col(c), F.col("_q_" + c)) for c in pfields})
    return j.where("_known").unionByName(rest.select(*j.columns)).drop("_known")


def fill_document_names(orders: DataFrame) -> DataFrame:
    """Flat orders whose document had no name get the order type that the backfill has found."""
    return orders.withColumn("document_name", F.coalesce(display_clean("document_name"), "order_type"))


def backfill_patients(patients: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Fill blank fields of flat-file patients from the history of their lower-cased (name, MRN).

    Patients keep their exact name and MRN, so several spellings share one history.
    """
    fields = [f for f in patients.columns if f in PATIENT_GRAIN_FIELDS and f in consolidated.columns]
    known = consolidated.where("grain = 'patient'").select(
        F.col("name_key").alias("_name"), F.col("mrn_key").alias("_mrn"), F.struct(*fields).alias("_known"))
    joined = patients.join(known, F.lower("patient_name").eqNullSafe(F.col("_name")) & F.lower("mrn").eqNullSafe(F.col("_mrn")), "left")
    return joined.withColumns({f: F.coalesce(display_clean(f), F.col("_known")[f]) for f in fields}).drop("_name", "_mrn", "_known")


def flat_dashboard(patients: DataFrame, orders: DataFrame) -> DataFrame:
    """Patient read model from flat files: consolidated patients with derived-order counts.

    Orders sort newest first on the parsed order date (not its text).
    """
    ords = orders.select("patient_name", "mrn", "order_id", "pdf_path", "order_date", "display_physician")
    agg = ords.groupBy("patient_name", "mrn").agg(
        F.count("*").alias("order_count"), F.count_if(F.col("pdf_path").isNotNull()).alias("document_count"),
        F.max(parse_us_date("order_date")).alias("latest_order_date"))
    j = patients.join(agg, patients["patient_name"].eqNullSafe(agg["patient_name"]) &
                      patients["mrn"].eqNullSafe(agg["mrn"]), "left").drop(agg["patient_name"]).drop(agg["mrn"])
    name = F.coalesce(display_clean("patient_name"),
                      F.when(display_clean("mrn").isNotNull(), F.concat(F.lit("Patient "), display_clean("mrn"))),
                      F.lit("Patient"))
    return j.select("patient_id", name.alias("name"), "mrn", F.substring(F.upper(name), 1, 1).alias("initial"),
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
                    F.coalesce("document_count", F.lit(0)).cast("bigint").alias("document_count"),
                    (F.coalesce("document_count", F.lit(0)) > 0).alias("has_documents"), "latest_order_date")

"""Patient profiles: profile export rows, JSON sidecars, overlay and merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import normalize_date
from carelake.functions.text import clean_text, safe_name, strip_ws
from carelake.operators.entities import PAIR_LABEL_LIMIT, PAIR_LIMIT, PAIR_VALUE_LIMIT, normalize_pairs
from carelake.operators.keys import spread_null_key
from carelake.operators.pages import extract_profile_fields
from carelake.session import checkpoint
from carelake.sources.exports import LAYOUT_BROADCAST_LIMIT

PROFILE_FIELDS = (
    "patient_name", "mrn", "episode", "dob", "gender", "email", "ssn", "phone", "address", "city", "state", "zip",
    "marital_status", "primary_language", "insurance", "emergency_contact", "allergies", "primary_physician",
    "diagnoses", "diagnosis_codes", "clinic", "source_initial", "profile_url", "profile_extracted_at",
    "profile_data_path", "profile_html_path", "profile_text_preview",
)
# Words that headers write in capitals.
_CAPITALS = ("mrn", "dob", "ssn", "url", "html")


def header_names(field: str) -> tuple[str, ...]:
    """The headers of a profile field, compared exactly with the trimmed header, in this order."""
    title = " ".join(w.upper() if w in _CAPITALS else w.capitalize() for w in field.split("_"))
    return tuple(dict.fromkeys((title, *(["ZIP"] if field == "zip" else []), field)))


PROFILE_ALIASES = {f: header_names(f) for f in PROFILE_FIELDS}
# The sidecar's parsed fields; all but episode override the export row.
PARSED_FIELDS = ("dob", "gender", "email", "ssn", "phone", "episode", "address", "city", "state", "zip",
                 "marital_status", "primary_language", "insurance", "emergency_contact", "allergies",
                 "primary_physician", "diagnoses", "diagnosis_codes")
OVERLAID_FIELDS = tuple(f for f in PARSED_FIELDS if f != "episode")
PREVIEW_CHARS = 5000


def profile_layout_columns(header: Column) -> list[Column]:
    """Per field, the 1-based positions of its aliases present in the header, in alias order."""
    th = F.transform(header, lambda h: strip_ws(h))
    out = []
    for f, aliases in PROFILE_ALIASES.items():
        pos = F.array(*[F.array_position(th, a).cast("int") for a in aliases])
        out.append(F.filter(pos, lambda x: x > 0).alias("_pp_" + f))
    is_profile = F.exists(header, lambda h: F.lower(strip_ws(h)) == "profile url").alias("_is_profile")
    return [is_profile, *out]


def profile_records(export_rows: DataFrame, limit: int = LAYOUT_BROADCAST_LIMIT) -> DataFrame:
    """Profile records of files with a 'Profile URL' header; rows without name and MRN are dropped.

    Alias positions are worked out once per distinct header layout (a small
    checkpointed table, broadcast after its size is checked); each row then
    only reads cells by position, in stages so no cell is cleaned twice.
    """
    rows = export_rows.select("source_file", "source_row", "header", "cells", "file_modified_at")
    lay = checkpoint(rows.select("header").distinct().select(
        F.xxhash64("header").alias("_hk"), F.col("header").alias("_lh"), *profile_layout_columns(F.col("header"))))
    if lay.count() <= limit:
        keyed = rows.withColumn("_hk", F.xxhash64("header"))
        bound = keyed.join(F.broadcast(lay), (keyed["_hk"] == lay["_hk"]) & (keyed["header"] == lay["_lh"])) \
            .drop("_hk", "_lh")
    else:
        bound = rows.select("*", *profile_layout_columns(F.col("header")))
    prof = bound.where("_is_profile").dropDuplicates(["source_file", "source_row"])
    cand = prof.select("source_file", "source_row", "file_modified_at", *[
        F.get(F.col("cells"), F.get(F.col("_pp_" + f), k) - 1).alias(f"_c_{f}_{k}")
        for f, a in PROFILE_ALIASES.items() for k in range(len(a))])
    cleaned = cand.select("source_file", "source_row", "file_modified_at", *[
        clean_text(F.col(f"_c_{f}_{k}")).alias(f"_c_{f}_{k}") for f, a in PROFILE_ALIASES.items()
        for k in range(len(a))])
    picked = cleaned.select("source_file", "source_row", "file_modified_at", *[
        F.coalesce(*[F.col(f"_c_{f}_{k}") for k in range(len(a))]).alias(f) for f, a in PROFILE_ALIASES.items()])
    kept = picked.where(F.col("patient_name").isNotNull() | F.col("mrn").isNotNull())
    return kept.withColumn("dob", normalize_date("dob")) \
        .withColumn("profile_text_preview", F.substring("profile_text_preview", 1, PREVIEW_CHARS))


def read_profile_artifacts(artifacts: DataFrame) -> DataFrame:
    """Typed sidecar records: cleaned text, normalized pairs (deduped ignoring case), flattened parsed fields."""
    pairs = normalize_pairs(F.coalesce("profile_pairs", F.array().cast("array<struct<label:string,value:string>>")),
                            dedupe=True)
    parsed = [clean_text(F.col("parsed_fields")[f]).alias(f) for f in PARSED_FIELDS]
    return artifacts.select(
        "artifact_path", *[clean_text(c).alias(c) for c in ("patient_name", "mrn", "profile_url", "profile_title",
                                                            "extracted_at", "profile_html_path")],
        clean_text("profile_text").alias("profile_text"), pairs.alias("pairs"),
        F.size(pairs).cast("bigint").alias("pair_count"), *parsed,
    )


def merge_pairs(found: Column, parsed: Column) -> Column:
    """The pairs ``found``, then those ``parsed`` whose label is not among them in any case."""
    labels = F.transform(found, lambda p: F.lower(p["label"]))
    return F.concat(found, F.filter(parsed, lambda p: ~F.array_contains(labels, F.lower(p["label"]))))


def page_artifacts(pages: DataFrame) -> DataFrame:
    """Sidecar records of parsed profile pages, with the columns of ``profile_artifacts`` and ``page_id``.

    A record's key is made of name, MRN, fetch time and page id. Its pairs are those of the page,
    followed by the fields parsed from it under labels that the page lacks.
    """
    fields = extract_profile_fields(pages, keep=("text", "pairs", "title", "fetched_at"))
    parsed = F.array(*[F.struct(F.lit(header_names(f)[0]).alias("label"), F.col(f).alias("value"))
                       for f in ("patient_name", "mrn", *PARSED_FIELDS)])
    found = F.transform("pairs", lambda p: F.struct(p["label"].alias("label"), p["value"].alias("value")))
    key = F.concat_ws("__", safe_name(F.coalesce("patient_name", F.lit("patient"))), safe_name(F.coalesce("mrn", F.lit("unknown"))),
                      F.concat_ws("_", F.date_format("fetched_at", "yyyyMMdd_HHmmss"), "page_id"))
    return fields.select(
        "page_id", key.alias("artifact_path"), "patient_name", "mrn", F.col("url").alias("profile_url"),
        F.col("title").alias("profile_title"), F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss").alias("extracted_at"),
        F.col("text").alias("profile_text"), F.lit(None).cast("string").alias("profile_html_path"),
        merge_pairs(normalize_pairs(found, dedupe=True), normalize_pairs(parsed)).alias("profile_pairs"),
        F.struct(*PARSED_FIELDS).alias("parsed_fields"))


def overlay_profile_artifacts(profiles: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Sidecar parsed fields win over the row (except episode); name, MRN, URL and preview stay the row's."""
    a = artifacts.select(F.col("artifact_path").alias("_ap"), F.col("profile_text").alias("_a_text"), F.col("pairs").alias("profile_pairs"),
                         *[F.col(f).alias("_a_" + f) for f in OVERLAID_FIELDS])
    p = profiles.withColumn("_pk", spread_null_key(strip_ws("profile_data_path"),
                                                   [F.col("source_file"), F.col("source_row")]))
    j = p.join(a, p["_pk"] == a["_ap"], "left").drop("_pk", "_ap")
    # The row's birth date is already normalized; only the sidecar's needs it.
    fields = {f: F.coalesce(normalize_date(F.col("_a_" + f)) if f == "dob" else F.col("_a_" + f), F.col(f))
              for f in OVERLAID_FIELDS}
    out = j.withColumns(fields) \
        .withColumn("profile_text", F.col("_a_text")) \
        .withColumn("profile_pairs", F.coalesce("profile_pairs",
                                                F.array().cast("array<struct<label:string,value:string>>")))
    return out.drop("_a_text", *["_a_" + f for f in OVERLAID_FIELDS])


def first_non_null(c: str, order: Column) -> Column:
    """The value of ``c`` on the first row (by ``order``) where it is not NULL; a partial aggregate."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))


def merge_profiles(overlaid: DataFrame, fields: tuple[str, ...] = PROFILE_FIELDS) -> DataFrame:
    """One row per lower-cased MRN (else name) with each field's first non-null value in row order."""
    key = F.coalesce(F.lower("mrn"), F.lower("patient_name"))
    order = F.struct("source_file", "source_row")
    keyed = overlaid.withColumn("merge_key", key)
    return keyed.groupBy("merge_key").agg(*[first_non_null(f, order).alias(f) for f in fields],
                                          F.count("*").alias("rows"))


def pairs_from_json(text: Column) -> Column:
    """Label/value pairs of JSON text: a list of ``{"label", "value"}`` objects, of ``[label, value]`` lists, or of both.

    Entries of another kind are dropped, as are pairs with a blank label or value. Lengths and
    number are limited as in the stored profiles. Text that is no JSON list gives no pairs.
    """
    entries = F.try_variant_get(F.try_parse_json(text), "$", "array<variant>")

    def part(entry: Column, name: str, place: int) -> Column:
        return clean_text(F.coalesce(F.try_variant_get(entry, f"$.{name}", "string"), F.try_variant_get(entry, f"$[{place}]", "string")))

    pairs = F.transform(entries, lambda e: F.struct(part(e, "label", 0).alias("label"), part(e, "value", 1).alias("value")))
    kept = F.slice(F.filter(pairs, lambda p: p["label"].isNotNull() & p["value"].isNotNull()), 1, PAIR_LIMIT)
    return F.transform(kept, lambda p: F.struct(F.substring(p["label"], 1, PAIR_LABEL_LIMIT).alias("label"),
                                                F.substring(p["value"], 1, PAIR_VALUE_LIMIT).alias("value")))


def list_pairs(profiles: DataFrame, column: str = "pairs_json") -> DataFrame:
    """One row per pair of each profile's JSON text, with its position from 1; the other columns stay."""
    others = [c for c in profiles.columns if c != column]
    listed = profiles.select(*others, F.posexplode(pairs_from_json(F.col(column))).alias("_place", "_pair"))
    return listed.select(*others, (F.col("_place") + 1).cast("bigint").alias("position"), "_pair.label", "_pair.value")

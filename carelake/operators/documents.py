"""Downloaded order documents: listing, screening, text rules and matching to orders.

Document text comes from the file table's text layer (one element per page),
so every rule here is a native column expression over the table; the bytes
are only touched for the PDF signature and checksums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import normalize_date
from carelake.functions.text import clean_text, digits_only, looks_like_document_text, strip_ws
from carelake.operators.keys import mark_listed, split_listed, spread_null_key
from carelake.operators.ranking import global_rank
from carelake.session import written

PAGES_FOR_TEXT = 3
PDF_SIGNATURE_HEX = "25504446"  # the bytes '%PDF'

# Labelled-field patterns over whitespace-collapsed document text (case-insensitive).
DATE_RE = r"(\d{1,2}/\d{1,2}/\d{2,4})"
FIELD_PATTERNS = {
    "npi": [(r"(?i)NPI\s*[:#]?\s*(\d{10})", 1)],
    "mrn": [(r"(?i)MRN\s*[:#]?\s*([A-Za-z0-9-]+)", 1), (r"(?i)MR\s*[:#]?\s*([A-Za-z0-9-]+)", 1)],
    "dob": [(r"(?i)DOB\s*[:#]?\s*" + DATE_RE, 1)],
    "episode": [(r"(?i)Episode(?:\s*(?:No|#|Number|ID))?\s*[:#]?\s*([A-Za-z0-9-]+)", 1)],
    "phone": [(r"(?i)(?:Phone|Telephone|Tel)\s*[:#]?\s*(\(?\d{3}\)?[-\s.]?\d{3}[-\s.]?\d{4})", 1)],
    "physician_name": [
        (r"(?i)(?:Attending\s+Physician|Ordering\s+Physician|Physician|Doctor)\s*[:#]?\s*([A-Za-z\s.,'-]{4,})", 1)],
    "patient_name": [(r"(?i)(?:Patient\s*Name|Patient|Pt\.?\s*Name)\s*[:#]?\s*([A-Za-z\s.,'-]{5,})", 1)],
    "order_date": [
        (r"(?i)(?:Order\s*Date|Date\s*of\s*Order|Certification\s*Date)\s*[:#]?\s*" + DATE_RE, 1),
        (r"(?i)Certification\s*Period\s*(?:From)?\s*" + DATE_RE, 1),
    ],
}
# Words that end a captured name: physician values are cut before the first of
# the first list, patient values before the first of the second.
PHYSICIAN_STOP_WORDS = ("npi", "phone", "fax", "address")
PATIENT_STOP_WORDS = ("dob", "mrn", "episode", "address", "phone")
DOCUMENT_FIELDS = tuple(FIELD_PATTERNS)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Lower-cased text from the last '.' of the file name ('' when none)."""
    name = file_name(path)
    return F.when(name.contains("."), F.lower(F.concat(F.lit("."), F.substring_index(name, ".", -1)))) \
        .otherwise(F.lit(""))


def stem(path: Column) -> Column:
    """File name without directories and without its last extension."""
    name = file_name(path)
    return F.when(name.contains("."), F.regexp_replace(name, r"\.[^.]*$", "")).otherwise(name)


def name_token(s: Column) -> Column:
    """Longest run of 3+ ASCII digits, the leftmost on a tie; NULL when none."""
    runs = F.regexp_extract_all(s, F.lit("[0-9]{3,}"), 0)
    return F.aggregate(runs, F.lit(None).cast("string"),
                       lambda acc, x: F.when(acc.isNull() | (F.length(x) > F.length(acc)), x).otherwise(acc))


def scan_documents(document_files: DataFrame, extensions: Sequence[str] = (".pdf",), rank: bool = True) -> DataFrame:
    """Document files with a wanted extension, partial downloads skipped, newest first."""
    exts = [e.lower() for e in extensions]
    files = document_files.select("path", "size_bytes", "modified_at").where(
        extension(F.col("path")).isin(*exts) & ~F.lower(file_name(F.col("path"))).endswith(".crdownload"))
    if not rank:
        return files
    return global_rank(files, [F.col("modified_at").desc(), F.col("path").asc()])


def page_text_blob(page_text: Column, pages: int = PAGES_FOR_TEXT) -> Column:
    """First ``pages`` page texts joined by newlines (NULL pages as empty)."""
    return F.array_join(F.transform(F.slice(page_text, 1, pages), lambda p: F.coalesce(p, F.lit(""))), "\n")


def document_text(document_files: DataFrame) -> DataFrame:
    """Text of each file's first three pages; unreadable files are marked, not fatal."""
    readable = F.col("page_text").isNotNull()
    return document_files.select(
        "path", readable.alias("readable"),
        F.when(readable, F.size("page_text")).cast("bigint").alias("pages"),
        F.when(readable, page_text_blob(F.col("page_text"))).alias("text"),
    )


def screen_columns(min_bytes: int = 1500, large_bytes: int = 10000) -> list[Column]:
    parses = F.col("page_text").isNotNull()
    first_two = F.array_join(F.transform(F.slice("page_text", 1, 2), lambda p: F.coalesce(p, F.lit(""))), "\n")
    has_text = F.coalesce(parses & (strip_ws(first_two) != ""), F.lit(False))
    usable = (F.col("size_bytes") >= min_bytes) & parses & (F.size("page_text") >= 1) & \
        (has_text | (F.col("size_bytes") >= large_bytes))
    return [
        F.coalesce(F.hex(F.substring("content", 1, 4)) == PDF_SIGNATURE_HEX, F.lit(False)).alias("is_pdf"),
        has_text.alias("has_text"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    ]


def screen_documents(document_files: DataFrame, min_bytes: int = 1500, large_bytes: int = 10000) -> DataFrame:
    """Whether each file is a PDF and whether it is usable as an order document."""
    return document_files.select("path", *screen_columns(min_bytes, large_bytes))


def collapsed_lower(text: Column) -> Column:
    # Text layers hold non-breaking spaces, which count as white space only with this flag.
    return F.lower(F.regexp_replace(text, r"(?U)\s+", " "))


def classify_text(text: Column, default: str | None = None) -> Column:
    """'CMS 485', 'Physician Order' or the default, from document text."""
    t = collapsed_lower(text)
    dflt = F.lit(default).cast("string")
    return (F.when(t.contains("cms 485") | t.contains("cms-485") | t.contains("certification and plan of care"),
                   F.lit("CMS 485"))
            .when(t.contains("physician order"), F.lit("Physician Order"))
            .otherwise(dflt))


def classify_documents(document_files: DataFrame, default: str | None = None) -> DataFrame:
    text = F.when(F.col("page_text").isNotNull(), page_text_blob(F.col("page_text")))
    return document_files.select("path", F.coalesce(classify_text(text, default), F.lit(default).cast("string"))
                                 .alias("doc_type"))


def _first_match(text: Column, patterns: list[tuple[str, int]]) -> Column:
    out = None
    for pat, g in patterns:
        v = F.when(text.rlike(pat), F.regexp_extract(text, pat, g))
        out = v if out is None else F.coalesce(out, v)
    return out


def _cut_before(value: Column, words: Sequence[str]) -> Column:
    return F.regexp_replace(value, r"(?i)\b(?:" + "|".join(words) + r")\b[\s\S]*$", "")


def with_document_fields(df: DataFrame, text: str = "_text", prefix: str = "") -> DataFrame:
    """Add the eight labelled document fields extracted from the text column ``text``.

    The work is staged in separate projections (collapsed text, raw matches,
    cleaned values) so that each pattern runs once per row instead of the
    expression tree repeating nested matches.
    """
    t = df.withColumn("_t", F.regexp_replace(F.col(text), r"\s+", " "))
    raw = t.select("*", *[_first_match(F.col("_t"), p).alias("_r_" + f) for f, p in FIELD_PATTERNS.items()])
    c1 = raw.select("*", clean_text(F.col("_r_physician_name")).alias("_p1"),
                    clean_text(F.col("_r_patient_name")).alias("_n1"))
    c2 = c1.select("*", clean_text(_cut_before(F.col("_p1"), PHYSICIAN_STOP_WORDS)).alias("_p2"),
                   clean_text(_cut_before(F.col("_n1"), PATIENT_STOP_WORDS)).alias("_n2"))
    out = c2.select(
        "*",
        F.col("_r_npi").alias(prefix + "npi"),
        clean_text(F.col("_r_mrn")).alias(prefix + "mrn"),
        normalize_date(F.col("_r_dob")).alias(prefix + "dob"),
        clean_text(F.col("_r_episode")).alias(prefix + "episode"),
        clean_text(F.col("_r_phone")).alias(prefix + "phone"),
        F.when(~looks_like_document_text(F.col("_p2")), F.col("_p2")).alias(prefix + "physician_name"),
        F.col("_n2").alias(prefix + "patient_name"),
        normalize_date(F.col("_r_order_date")).alias(prefix + "order_date"),
    )
    return out.drop("_t", "_p1", "_p2", "_n1", "_n2", *["_r_" + f for f in FIELD_PATTERNS])


def extract_document_fields(document_files: DataFrame) -> DataFrame:
    """NPI, MRN, birth date, episode, phone, physician, patient and order date per file."""
    text = F.when(F.col("page_text").isNotNull(), page_text_blob(F.col("page_text")))
    staged = with_document_fields(document_files.select("path", text.alias("_text")))
    return staged.select("path", *DOCUMENT_FIELDS)


def process_order_documents(document_files: DataFrame) -> DataFrame:
    """Usable flag, form type, labelled fields and name token of every '.pdf' file."""
    pdfs = document_files.where(F.lower("path").endswith(".pdf")).select("path", "size_bytes", "page_text")
    text = F.when(F.col("page_text").isNotNull(), page_text_blob(F.col("page_text")))
    stage = with_document_fields(pdfs.select("path", "page_text", "size_bytes", text.alias("_text")))
    has = F.col("_text").isNotNull() & (F.col("_text") != "")
    return stage.select(
        "path",
        screen_columns()[2],
        classify_text(F.col("_text")).alias("doc_type"),
        name_token(stem(F.col("path"))).alias("token"),
        *[F.when(has, F.col(n)).alias(n) for n in DOCUMENT_FIELDS],
    )


def index_documents(files: DataFrame) -> DataFrame:
    """One row per name token: the smallest path among files carrying it, and the file count.

    A partial aggregate, so a token shared by very many files stays cheap.
    """
    return (
        files.select("path", name_token(stem(F.col("path"))).alias("token"))
        .where(F.col("token").isNotNull())
        .groupBy("token").agg(F.min("path").alias("path"), F.count("*").alias("files"))
    )


def path_suffixes(files: DataFrame) -> DataFrame:
    """Every '/'-boundary suffix of each file path (and the path itself) mapped to the file.

    An order's listed path names a file when it equals one of these, which turns
    the 'path ends with' test into an equi-join. The smallest path wins a suffix.
    """
    parts = F.split(F.col("path"), "/")
    n = F.size(parts)
    suffixes = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, i, n - i + 1), "/"))
    return (
        files.select("path", F.explode(F.array_distinct(suffixes)).alias("suffix"))
        .where(F.col("suffix") != "")
        .groupBy("suffix").agg(F.min("path").alias("own_path"))
    )


def attach_documents(records: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``attached_path`` and ``method`` ('own', 'token' or NULL); row count is kept.

    Both lookups are left joins on keys that are unique on the file side, so no
    record is repeated; NULL keys are spread so they do not pile into one task.
    Most records have no file: they are stored once and stay out of the joins. The
    others are stored again with their file, so the result can be read repeatedly.
    """
    own = path_suffixes(files)
    tok = index_documents(files).select(F.col("token").alias("_tok"), F.col("path").alias("token_path"))
    salt = [F.col("source_file"), F.col("source_row")]
    records = written(mark_listed(records, (F.col("pdf_path"), own.select("suffix")), (digits_only("order_number"), tok.select("_tok"))),
                      "records", compression="zstd")
    near, rest = records.where("_near").drop("_near"), records.where("not _near").drop("_near")
    r = near.withColumn("_pk", spread_null_key(F.col("pdf_path"), salt)) \
        .withColumn("_dk", spread_null_key(digits_only("order_number"), salt))
    r = r.join(own, r["_pk"] == own["suffix"], "left").drop("suffix", "_pk")
    r = r.join(tok, r["_dk"] == tok["_tok"], "left").drop("_tok", "_dk")
    r = written(r, "matched-records", compression="zstd").unionByName(rest, allowMissingColumns=True)
    method = F.when(F.col("own_path").isNotNull(), F.lit("own")).when(F.col("token_path").isNotNull(), F.lit("token"))
    return r.withColumn("attached_path", F.coalesce("own_path", "token_path", "pdf_path")) \
        .withColumn("method", method).drop("own_path", "token_path")


def backfill_from_documents(attached: DataFrame, document_files: DataFrame) -> DataFrame:
    """Fill blank record fields from the attached document's extracted fields.

    NPI, MRN, DOB, phone and episode fill blanks; order type and date take the
    document type and date; a blank or document-text physician takes the
    document's; the patient name is never filled; ``metadata.document_name``
    becomes the document type when there is one. ``attached`` is read three times.
    """
    text = F.when(F.col("page_text").isNotNull(), page_text_blob(F.col("page_text")))
    claimed = attached.where("attached_path is not null").select(F.col("attached_path").alias("path")).distinct()
    base = document_files.join(claimed, "path", "left_semi").select(F.col("path").alias("_dpath"), text.alias("_text"))
    docs = with_document_fields(base, prefix="d_").select(
        "_dpath", classify_text(F.col("_text")).alias("d_doc_type"), *["d_" + n for n in DOCUMENT_FIELDS])
    near, rest = split_listed(attached, (F.col("attached_path"), document_files.select("path")))
    r = near.withColumn("_ak", spread_null_key(F.col("attached_path"), [F.col("source_file"), F.col("source_row")]))
    j = r.join(docs, r["_ak"] == docs["_dpath"], "left").drop("_ak").unionByName(rest, allowMissingColumns=True)
    out = j
    for f in ("npi", "mrn", "dob", "phone", "episode"):
        out = out.withColumn(f, F.coalesce(F.col(f), F.col("d_" + f)))
    out = out.withColumn("order_type", F.coalesce("order_type", "d_doc_type")) \
        .withColumn("order_date", F.coalesce("order_date", "d_order_date"))
    replace_phys = (F.col("physician_name").isNull() | looks_like_document_text("physician_name")) & \
        F.col("d_physician_name").isNotNull()
    out = out.withColumn("physician_name", F.when(replace_phys, F.col("d_physician_name"))
                         .otherwise(F.col("physician_name")))
    if "metadata" in attached.columns:
        doc_meta = F.when(F.col("d_doc_type").isNotNull(),
                          F.create_map(F.lit("document_name"), F.col("d_doc_type")))
        merged = F.map_zip_with(F.coalesce("metadata", F.create_map().cast("map<string,string>")),
                                F.coalesce(doc_meta, F.create_map().cast("map<string,string>")),
                                lambda k, a, b: F.coalesce(b, a))
        out = out.withColumn("metadata", merged)
    return out.drop("_dpath", "d_doc_type", *["d_" + n for n in DOCUMENT_FIELDS])


def unmatched_documents(attached: DataFrame, files: DataFrame) -> DataFrame:
    """Files no record claims ('orphan_file') and listed paths naming no file ('missing_file')."""
    claimed = attached.where(F.col("attached_path").isNotNull()).select(F.col("attached_path").alias("path")).distinct()
    orphans = files.select("path").join(claimed, "path", "left_anti").select(
        F.lit("orphan_file").alias("side"), F.col("path").alias("reference"), F.lit(0).cast("bigint").alias("records"))
    own = path_suffixes(files).select(F.col("suffix").alias("pdf_path"))
    listed = attached.where(F.col("pdf_path").isNotNull()).groupBy("pdf_path").agg(F.count("*").alias("records"))
    missing = listed.join(own, "pdf_path", "left_anti").select(
        F.lit("missing_file").alias("side"), F.col("pdf_path").alias("reference"), "records")
    return orphans.unionByName(missing)

"""Reviews of orders, their documents and the stored tables: history, misfiled documents, certifications, links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.dates import normalize_date, parse_strict_us_date
from carelake.functions.text import clean_text, collapse_ws, strip_ws
from carelake.operators.documents import extract_document_fields
from carelake.operators.entities import last_per_key
from carelake.operators.keys import patient_key

STATE_FIELDS = ("order_type", "order_date", "document_status")
EXPORT_EXTENSIONS = r"(?i)\.(xlsx|xls|csv)$"

# Referring column, referred table and its id; whether both rows name an agency that can be compared.
ENTITY_LINKS = (
    ("physicians.agency_id", "agencies.agency_id", False),
    ("patients.agency_id", "agencies.agency_id", False),
    ("care_orders.agency_id", "agencies.agency_id", False),
    ("import_runs.agency_id", "agencies.agency_id", False),
    ("patients.primary_physician_id", "physicians.physician_id", True),
    ("care_orders.physician_id", "physicians.physician_id", True),
    ("care_orders.patient_id", "patients.patient_id", True),
    ("care_orders.import_run_id", "import_runs.import_run_id", True),
    ("order_documents.order_id", "care_orders.order_id", False),
)


def latest_export(export_rows: DataFrame) -> DataFrame:
    """The newest export file and its number of rows; the smallest name wins a tie."""
    newest = export_rows.where(F.col("source_file").rlike(EXPORT_EXTENSIONS)).select("source_file", "file_modified_at") \
        .orderBy(F.col("file_modified_at").desc(), "source_file").limit(1)
    # One file's rows are counted, not those of all.
    return export_rows.select("source_file", "source_row").join(F.broadcast(newest), "source_file").groupBy(
        "source_file", "file_modified_at").agg(F.count_distinct("source_row").alias("rows"))


def order_history(records: DataFrame) -> DataFrame:
    """One row per version of an order: its state, from when to when it held, and how many records it has.

    A version starts whenever type, date or status differ from the record before. Blank values
    repeat the last one known, since some exports lack a column.
    """
    past = Window.partitionBy("order_number").orderBy("file_modified_at", "source_file", "source_row")
    known = records.where("order_number is not null").withColumn("document_status", F.col("metadata")["document_status"]) \
        .select("order_number", "file_modified_at", "source_file", "source_row",
                *[F.last(f, ignorenulls=True).over(past).alias(f) for f in STATE_FIELDS])
    state = F.struct(*STATE_FIELDS)
    starts = (F.row_number().over(past) == 1) | ~state.eqNullSafe(F.lag(state).over(past))
    numbered = known.withColumn("_starts", starts).withColumn("version", F.sum(F.col("_starts").cast("long")).over(past))
    versions = numbered.groupBy("order_number", "version").agg(
        *[F.max_by(f, "_starts").alias(f) for f in STATE_FIELDS], F.min("file_modified_at").alias("valid_from"),
        F.count("*").alias("records"))
    until = F.lead("valid_from").over(Window.partitionBy("order_number").orderBy("version"))
    return versions.withColumn("valid_to", until).select(
        "order_number", "version", *STATE_FIELDS, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "records")


def _known_mrn(mrn: Column) -> Column:
    return F.when(~mrn.rlike("^0+$"), F.lower(mrn))


def _short_date(date: Column) -> Column:
    return F.date_format(parse_strict_us_date(date), "MM/dd/yy")


def misfiled_documents(attached: DataFrame, document_files: DataFrame) -> DataFrame:
    """Orders whose attached document prints another MRN or birth date, one row per differing field.

    An MRN of zeros is a placeholder; centuries of birth dates aren't compared.
    """
    orders = attached.where("method is not null").select(
        "source_file", "source_row", "attached_path", "order_number", F.col("mrn").alias("_mrn"), F.col("dob").alias("_dob"))
    printed = extract_document_fields(document_files).select(F.col("path").alias("attached_path"), "mrn", "dob") \
        .where("mrn is not null or dob is not null")
    both = orders.join(printed, "attached_path")
    checks = F.array(
        F.struct(F.lit("mrn").alias("field"), F.col("_mrn").alias("order_value"), F.col("mrn").alias("document_value"),
                 (_known_mrn(F.col("_mrn")) != _known_mrn(F.col("mrn"))).alias("differs")),
        F.struct(F.lit("dob").alias("field"), F.col("_dob").alias("order_value"), F.col("dob").alias("document_value"),
                 (_short_date(F.col("_dob")) != _short_date(F.col("dob"))).alias("differs")))
    return both.select("source_file", "source_row", "attached_path", "order_number", F.inline(checks)).where("differs").select(
        "source_file", "source_row", "field", "attached_path", "order_number", "order_value", "document_value")


def episode_certifications(attached: DataFrame) -> DataFrame:
    """Per patient and episode: orders, those that certify the plan of care, and whether one has its document."""
    kind = F.regexp_replace(F.lower("order_type"), r"[^\p{L}\p{N}]", "")
    certifies = F.coalesce(kind.contains("cms485") | (kind.contains("certification") & kind.contains("planofcare")), F.lit(False))
    # First one row per order, so that counts of distinct orders are plain sums.
    orders = attached.where("order_number is not null and episode is not null").select(
        patient_key(F.col("mrn"), F.col("patient_name")).alias("patient_key"), "episode", "order_number",
        certifies.alias("_certifies"), (certifies & F.col("method").isNotNull()).alias("_filed")
    ).groupBy("patient_key", "episode", "order_number").agg(F.max("_certifies").alias("_certifies"), F.max("_filed").alias("_filed"))
    return orders.groupBy("patient_key", "episode").agg(
        F.count("*").alias("orders"), F.count_if("_certifies").alias("certifications"),
        F.max("_certifies").alias("certified"), F.max("_filed").alias("documented"))


def entity_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference between the stored tables: rows, blank, dangling and linked ones, and links to another agency.

    References are counted per value before the join, so a value that very many rows name is one row in it.
    """
    def check(source: str, target: str, compare: bool) -> DataFrame:
        (table, column), (other, key) = source.split("."), target.split(".")
        agency = F.col("agency_id") if compare else F.lit(None).cast("string")
        named = tables[table].select(F.col(column).alias("_ref"), agency.alias("_own")).groupBy("_ref", "_own").agg(
            F.count("*").alias("_n"))
        ids = tables[other].where(F.col(key).isNotNull()).select(F.col(key).alias("_ref"), agency.alias("_theirs")) \
            .groupBy("_ref").agg(F.min("_theirs").alias("_theirs"), F.lit(True).alias("_found"))
        blank = F.coalesce(strip_ws("_ref") == "", F.lit(True))
        linked = ~blank & F.col("_found").isNotNull()
        total = lambda which: F.coalesce(F.sum(F.when(which, F.col("_n"))), F.lit(0))
        foreign = total(linked & ~F.col("_own").eqNullSafe(F.col("_theirs"))) if compare else F.lit(None).cast("bigint")
        return named.join(ids, "_ref", "left").agg(
            total(F.lit(True)).alias("rows"), total(blank).alias("blank"), total(~blank & F.col("_found").isNull()).alias("orphans"),
            total(linked).alias("linked"), foreign.alias("other_agency")).select(F.lit(source).alias("relation"), "*")
    return reduce(DataFrame.unionByName, [check(*link) for link in ENTITY_LINKS])


def status_durations(records: DataFrame) -> DataFrame:
    """How long orders stay in each document status before they move to the next; open stays have none.

    Consecutive records of an order with the same status are one stay. It lasts until the next
    one begins; an order's last stay lasts until the newest of all exports.
    """
    named = records.select("order_number", "file_modified_at", "source_file", "source_row",
                           F.lower(collapse_ws(F.col("metadata")["document_status"])).alias("status")).where(
        "order_number is not null and status is not null")
    past = Window.partitionBy("order_number").orderBy("file_modified_at", "source_file", "source_row")
    begun = named.withColumn("_before", F.lag("status").over(past)).where(~F.col("status").eqNullSafe(F.col("_before")))
    stays = begun.withColumns({"next_status": F.lead("status").over(past), "_until": F.lead("file_modified_at").over(past)})
    newest = named.agg(F.max("file_modified_at").alias("_newest"))  # one row
    lasted = stays.crossJoin(F.broadcast(newest)).withColumn("days", (
        F.unix_micros(F.coalesce("_until", "_newest")) - F.unix_micros("file_modified_at")) / F.lit(86_400_000_000.0))
    return lasted.groupBy("status", "next_status").agg(
        F.count("*").alias("stays"), F.median("days").alias("median_days"), F.max("days").alias("max_days"))


def reconcile_orders(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Every stored order, and every exported one that isn't stored, with the fields in which both sides differ.

    ``records`` are the exported ones after the backfill from documents; the last one of an
    order counts. Case, white space and the spelling of dates make no difference.
    """
    def plain(value: Column) -> Column:
        return F.lower(collapse_ws(clean_text(value)))

    exported = last_per_key(records.where("order_number is not null"), ["order_number"], ["order_type", "order_date", "physician_name"])
    theirs = exported.select("order_number", F.struct("order_type", F.col("order_date").alias("ordered_date"), "physician_name").alias("_exported"))
    ours = orders.select("order_number", "order_id", "agency_id", F.struct("order_type", "ordered_date", "physician_name").alias("_stored"))
    both = ours.join(theirs, "order_number", "full_outer")

    def compared(side: str, field: str) -> Column:
        value = F.col(side)[field]
        return plain(normalize_date(clean_text(value)) if field == "ordered_date" else value)

    differing = [F.when(~compared("_stored", f).eqNullSafe(compared("_exported", f)), F.lit(f))
                 for f in ("order_type", "ordered_date", "physician_name")]
    met = F.col("order_id").isNotNull() & F.col("_exported").isNotNull()
    listed = both.withColumn("differences", F.when(met, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>")))
    outcome = F.when(F.col("order_id").isNull(), "missing").when(F.col("_exported").isNull(), "unexported").when(
        F.size("differences") > 0, "differs").otherwise("equal")
    return listed.select("order_number", "order_id", "agency_id", outcome.alias("outcome"), "differences")

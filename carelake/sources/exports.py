"""Spreadsheet export rows: header layouts and alias binding of canonical fields.

Each export row carries its file's header array and its cells. Files come in a
handful of header layouts, so the alias binding is worked out once per
distinct layout and joined back to the rows. The layout table is broadcast
only after its size has been counted; past the limit each row binds its own
header instead, which needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import any_contains, strip_ws
from carelake.session import checkpoint

# Canonical order fields and their header aliases, earliest-listed alias first.
ORDER_ALIASES: dict[str, tuple[str, ...]] = {
    "order_number": ("Order #", "Order Number", "Order No", "Order"),
    "patient_name": ("Patient Name", "Patient"),
    "patient_first_name": ("First Name", "Patient First Name"),
    "patient_last_name": ("Last Name", "Patient Last Name"),
    "mrn": ("MRN", "Medical Record", "Medical Record No", "Medical Record Number"),
    "episode": ("Episode", "Episode Number", "Episode ID"),
    "order_type": ("Order Type", "Document Name", "Doc Type", "Orders"),
    "order_date": ("Order Date", "Ordered", "Date"),
    "physician_name": ("Physician", "Physician Name", "Provider"),
    "clinic": ("Clinic", "Agency", "Location"),
    "npi": ("NPI", "Physician NPI"),
    "dob": ("DOB", "Date of Birth"),
    "phone": ("Phone", "Patient Phone", "Contact"),
    "pdf_path": ("PDF Path", "Document Path", "File Path"),
    "print_view_url": ("Print View URL", "Document URL", "PDF Link"),
    "document_status": ("Document Status", "Status"),
    "source_initial": ("Source Initial", "Initial"),
    "assigned_to": ("Assigned", "Assigned To", "Physician Assigned"),
}
ORDER_FIELDS = tuple(ORDER_ALIASES)

# A header (trimmed, any case) that marks a profile export file.
PROFILE_MARKER = "profile url"

# Most distinct header layouts that are broadcast to the row scan.
LAYOUT_BROADCAST_LIMIT = 20000


def normalized_header(header: Column) -> Column:
    """Header texts trimmed and lower-cased."""
    return F.transform(header, lambda h: F.lower(strip_ws(h)))


def binding_index(hn: Column, aliases: tuple[str, ...], substring: bool = True) -> Column:
    """1-based position of the header bound to a field, NULL when none binds.

    Exact matches are tried in alias order; failing that, the first header in
    column order that contains any alias.
    """
    keys = [a.strip().lower() for a in aliases]
    exact = F.coalesce(*[F.nullif(F.array_position(hn, k), F.lit(0)) for k in keys])
    if not substring:
        return exact.cast("int")
    sub = F.nullif(F.array_position(F.transform(hn, lambda h: any_contains(h, keys)), True), F.lit(0))
    return F.coalesce(exact, sub).cast("int")


def layout_columns(header: Column, aliases: dict[str, tuple[str, ...]] = ORDER_ALIASES) -> list[Column]:
    """Binding struct, bound field list and file kind computed from a header array."""
    hn = normalized_header(header)
    idx = {f: binding_index(hn, a) for f, a in aliases.items()}
    bind = F.struct(*[idx[f].alias(f) for f in aliases])
    bound = F.array_compact(F.array(*[F.when(idx[f].isNotNull(), F.lit(f)) for f in aliases]))
    return [
        bind.alias("_bind"),
        bound.alias("_bound"),
        idx["order_number"].isNotNull().alias("is_order"),
        F.array_contains(hn, PROFILE_MARKER).alias("is_profile"),
    ]


def with_layout(rows: DataFrame, limit: int = LAYOUT_BROADCAST_LIMIT) -> DataFrame:
    """Attach ``_bind``, ``_bound``, ``is_order`` and ``is_profile`` to every export row.

    The layout table is checkpointed: that gives its exact size for the
    broadcast check, and it stops the optimizer from pushing filters on the
    binding (which evaluate lambdas) below the distinct onto every row.
    """
    lay = checkpoint(rows.select("header").distinct().select(
        F.xxhash64("header").alias("_hk"), F.col("header").alias("_lh"), *layout_columns(F.col("header"))))
    n = lay.count()
    if n <= limit:
        keyed = rows.withColumn("_hk", F.xxhash64("header"))
        # The hash finds the layout; the header comparison keeps a hash collision from mixing two layouts.
        joined = keyed.join(F.broadcast(lay), (keyed["_hk"] == lay["_hk"]) & (keyed["header"] == lay["_lh"]))
        return joined.drop("_hk", "_lh")
    return rows.select("*", *layout_columns(F.col("header")))


def bound_cell(field: str) -> Column:
    """The raw cell of the header bound to ``field`` (NULL when unbound)."""
    return F.get(F.col("cells"), F.col("_bind")[field] - 1)

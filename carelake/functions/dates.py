"""Date and timestamp parsing of the loosely formatted texts in exports and pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date shapes in the order they are tried, each rewritten to yyyy-M-d by an
# anchored replacement: M/d/yyyy, yyyy-M-d, M-d-yyyy, M/d/yy (69-99 -> 19xx, else 20xx), yyyy/M/d.
CANONICAL_REWRITES = (
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2"),
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", "$3-$1-$2"),
    (r"^(\d{1,2})/(\d{1,2})/(69|[7-9]\d)$", "19$3-$1-$2"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "20$3-$1-$2"),
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})$", "$1-$2-$3"),
)
_CANONICAL = r"^\d{4}-\d{1,2}-\d{1,2}$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def parse_loose_date(c: Column | str) -> Column:
    """Parse a text in one of the accepted shapes to a DATE; NULL when none fits.

    The shapes are mutually exclusive, so the rewrites are chained: the input
    appears once in the chain, which keeps the expression small when it is
    itself a large expression.
    """
    canon = _c(c)
    for pat, rep in CANONICAL_REWRITES:
        canon = F.regexp_replace(canon, pat, rep)
    return F.when(canon.rlike(_CANONICAL), F.try_to_date(canon, "yyyy-M-d"))


def normalize_date(c: Column | str) -> Column:
    """Print a parsed date as ``MM/dd/yyyy``; text that does not parse is kept as it is."""
    col = _c(c)
    return F.coalesce(F.date_format(parse_loose_date(col), "MM/dd/yyyy"), col)


def parse_us_date(c: Column | str) -> Column:
    """Strict ``MM/dd/yyyy`` (also ``M/d/yyyy``) text to DATE, NULL otherwise."""
    col = _c(c)
    pat = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    iso = F.concat_ws("-", F.regexp_extract(col, pat, 3), F.lpad(F.regexp_extract(col, pat, 1), 2, "0"),
                      F.lpad(F.regexp_extract(col, pat, 2), 2, "0"))
    return F.when(col.rlike(pat), F.try_to_date(iso, "yyyy-MM-dd"))


def parse_strict_us_date(c: Column | str) -> Column:
    """Exactly ``MM/dd/yyyy`` (two-digit month and day) to DATE, NULL otherwise."""
    col = _c(c)
    return F.when(col.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(col, "MM/dd/yyyy"))


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO 8601 text (a space may replace ``T``; no zone means UTC) to TIMESTAMP.

    The shape is checked first because a bare year would otherwise parse.
    """
    col = F.trim(_c(c))
    shape = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$"
    norm = F.regexp_replace(col, " ", "T")
    return F.when(col.rlike(shape), F.try_to_timestamp(norm))


def parse_any_timestamp(c: Column | str) -> Column:
    """ISO 8601, else ``MM/dd/yyyy HH:mm:ss``, else a loose date, as a UTC TIMESTAMP."""
    col = F.trim(_c(c))
    us_ts = F.when(col.rlike(r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}$"),
                   F.try_to_timestamp(col, F.lit("M/d/yyyy H:mm:ss")))
    return F.coalesce(parse_iso_timestamp(col), us_ts, parse_loose_date(col).cast("timestamp"))

"""Text cleaning and small scalar rules as native Spark column expressions.

Every function here takes and returns a ``Column`` so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() whitespace: Unicode White_Space plus the four
# information separators \x1c-\x1f, which Java's \s does not cover.
PY_WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                 "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")
_WS = r"[\s\x1c-\x1f]"
_INNER_WS = rf"(?U){_WS}+"

# Cell texts that stand for "no value" in the exports (compared lower-cased).
NULL_TOKENS = ("", "nan", "none", "null")

# Display placeholders blanked in the read model (compared lower-cased, after
# whitespace collapsing); 'n / a' with any spacing is matched by a pattern.
DISPLAY_PLACEHOLDERS = (
    "n/a", "na", "none", "null", "unknown", "not available", "not entered",
    "-", "--", "n\\a",
)

# Phrases that mark a physician cell as holding document text instead of a name.
DOCUMENT_PHRASES = ("physician order", "print view document", "cms 485", "plan of care")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace the way Python's ``str.strip`` does.

    One ``btrim`` over the whitespace set: no regex, and the input appears once
    in the expression, which keeps nested cleaning small enough to compile.
    """
    return F.btrim(_c(c), F.lit(PY_WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """Trim; empty, ``nan``, ``none`` and ``null`` in any case become NULL."""
    t = strip_ws(c)
    # Texts longer than the longest token skip the lower-casing.
    return F.when(F.length(t) > 4, t).when(~F.lower(t).isin(*NULL_TOKENS), t)


def collapse_ws(c: Column | str) -> Column:
    """Trim and collapse inner whitespace runs to one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


def display_clean(c: Column | str) -> Column:
    """Display cleaning: collapsed whitespace, placeholders and blanks become NULL."""
    t = collapse_ws(c)
    lt = F.lower(t)
    bad = (t == "") | lt.isin(*DISPLAY_PLACEHOLDERS) | lt.rlike(r"^n\s*/\s*a$")
    return F.when(~bad, t)


def parse_flag(c: Column | str, default: bool = False) -> Column:
    """Yes and no in their usual spellings as a boolean; anything else is ``default``."""
    t = F.lower(strip_ws(c))
    return F.when(t.isin("true", "1", "yes", "y", "on"), True).when(t.isin("false", "0", "no", "n", "off"), False).otherwise(default)


def meaningful_values(values: Column | str) -> Column:
    """The values of an array that display cleaning leaves, in order, each once in any case."""
    kept = F.array_compact(F.transform(_c(values), display_clean))
    return F.filter(kept, lambda v, i: F.array_position(F.transform(kept, F.lower), F.lower(v)) == i + 1)


def digits_only(c: Column | str) -> Column:
    """Keep ASCII digits only; NULL when none remain."""
    d = F.regexp_replace(_c(c), "[^0-9]", "")
    return F.when(d != "", d)


def label_key(c: Column | str) -> Column:
    """Lower-case, turn runs of non-alphanumerics into one space, trim."""
    return F.trim(F.regexp_replace(F.lower(_c(c)), "[^a-z0-9]+", " "))


def looks_like_document_text(c: Column | str) -> Column:
    """True when a physician cell holds a document phrase or a bare number.

    Blank values are never flagged.
    """
    lc = F.lower(_c(c))
    phrase = F.lit(False)
    for p in DOCUMENT_PHRASES:
        phrase = phrase | lc.contains(p)
    return F.coalesce(phrase | _c(c).rlike(r"^\d+\.?$"), F.lit(False))


def safe_name(c: Column | str, collapse: bool = True) -> Column:
    """File-system safe form: runs outside ``[A-Za-z0-9._-]`` become ``_``.

    With ``collapse`` repeated underscores are merged; outer ``_`` and ``.`` go.
    """
    s = F.regexp_replace(_c(c), r"[^A-Za-z0-9._-]+", "_")
    if collapse:
        s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, r"^[_.]+|[_.]+$", "")


def truncate_text(c: Column | str, limit: int) -> Column:
    """Cut to ``limit`` characters, appending `` ...`` when anything was cut."""
    col = _c(c)
    return F.when(F.length(col) > limit, F.concat(F.substring(col, 1, limit), F.lit(" ..."))).otherwise(col)


def mask_ssn(c: Column | str) -> Column:
    """Exactly nine digits become ``***-**-`` plus the last four; else unchanged."""
    d = F.regexp_replace(_c(c), "[^0-9]", "")
    return F.when(F.length(d) == 9, F.concat(F.lit("***-**-"), F.substring(d, 6, 4))).otherwise(_c(c))


def format_phone(c: Column | str) -> Column:
    """Reformat the first 3-3-4 digit group as ``(AAA) BBB-CCCC``; else unchanged."""
    pat = r"\(?(\d{3})\)?[-\s.]?(\d{3})[-\s.]?(\d{4})"
    col = _c(c)
    return F.when(
        col.rlike(pat),
        F.format_string("(%s) %s-%s", F.regexp_extract(col, pat, 1), F.regexp_extract(col, pat, 2),
                        F.regexp_extract(col, pat, 3)),
    ).otherwise(col)


def split_name(c: Column | str) -> Column:
    """Split a person name into a struct(first, middle, last).

    ``Last, First Middle`` splits at the first comma; otherwise one word is the
    first name and longer names are first, middle words, last.
    """
    col = F.trim(_c(c))
    has_comma = col.contains(",")
    last_c = F.trim(F.substring_index(col, ",", 1))
    after = F.trim(F.regexp_replace(col, r"^[^,]*,", ""))
    after_words = F.split(after, r"\s+")
    words = F.split(col, r"\s+")
    n = F.size(words)
    first_nc = F.get(words, 0)
    last_nc = F.when(n > 1, F.element_at(words, -1))
    middle_nc = F.when(n > 2, F.array_join(F.slice(words, 2, n - 2), " "))
    first_c = F.when(after != "", F.get(after_words, 0))
    middle_c = F.when((after != "") & (F.size(after_words) > 1),
                      F.array_join(F.slice(after_words, 2, F.size(after_words) - 1), " "))
    blank = col.isNull() | (col == "")
    return F.when(blank, F.struct(F.lit(None).cast("string").alias("first"),
                                  F.lit(None).cast("string").alias("middle"),
                                  F.lit(None).cast("string").alias("last"))).otherwise(
        F.struct(
            F.when(has_comma, first_c).otherwise(first_nc).alias("first"),
            F.when(has_comma, middle_c).otherwise(middle_nc).alias("middle"),
            F.when(has_comma, F.when(last_c != "", last_c)).otherwise(last_nc).alias("last"),
        )
    )


def join_parts(parts: Sequence[Column], sep: str = " ") -> Column:
    """Join columns with ``sep`` keeping NULLs as empty strings (positions stay fixed)."""
    return F.array_join(F.array(*[F.coalesce(p.cast("string"), F.lit("")) for p in parts]), sep)


def any_contains(c: Column, needles: Iterable[str]) -> Column:
    """OR of ``contains`` over literal needles."""
    out = F.lit(False)
    for n in needles:
        out = out | c.contains(n)
    return out

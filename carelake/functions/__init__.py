"""Column-level building blocks: cleaning, dates, identifiers."""

from carelake.functions.dates import normalize_date, parse_loose_date, parse_us_date
from carelake.functions.ids import entity_id, sha256_hex, short_id, uuid5
from carelake.functions.text import (
    clean_text,
    collapse_ws,
    digits_only,
    display_clean,
    format_phone,
    label_key,
    looks_like_document_text,
    mask_ssn,
    safe_name,
    split_name,
    strip_ws,
    truncate_text,
)

__all__ = [
    "clean_text", "collapse_ws", "digits_only", "display_clean", "entity_id", "format_phone", "label_key",
    "looks_like_document_text", "mask_ssn", "normalize_date", "parse_loose_date", "parse_us_date", "safe_name",
    "sha256_hex", "short_id", "split_name", "strip_ws", "truncate_text", "uuid5",
]

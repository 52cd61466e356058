"""Deterministic identifiers computed from natural keys, so foreign keys need no lookup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.text import join_parts

# RFC 4122 DNS namespace, the namespace used for name-based (version 5) UUIDs.
NAMESPACE_DNS_HEX = "6ba7b8109dad11d180b400c04fd430c8"
DEFAULT_ID_PREFIX = "carelake"


def uuid5(name: Column) -> Column:
    """Version-5 UUID of ``name`` in the DNS namespace, equal to Python's ``uuid.uuid5``."""
    h = F.sha1(F.concat(F.unhex(F.lit(NAMESPACE_DNS_HEX)), F.encode(name, "UTF-8")))
    h = F.substring(h, 1, 32)
    version = F.concat(F.substring(h, 1, 12), F.lit("5"), F.substring(h, 14, 3))
    variant = F.translate(F.substring(h, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    tail = F.concat(variant, F.substring(h, 18, 15))
    return F.concat_ws(
        "-", F.substring(version, 1, 8), F.substring(version, 9, 4), F.substring(version, 13, 4),
        F.substring(tail, 1, 4), F.substring(tail, 5, 12),
    )


def entity_id(kind: str, agency_id: Column | None, key: Column, prefix: str = DEFAULT_ID_PREFIX) -> Column:
    """Id of an entity: UUIDv5 of ``<prefix>-<kind>:<agency>:<lower-cased key>``."""
    parts = [F.lit(f"{prefix}-{kind}")]
    if agency_id is not None:
        parts.append(F.coalesce(agency_id, F.lit("")))
    parts.append(F.lower(F.coalesce(key, F.lit(""))))
    return uuid5(F.concat_ws(":", *parts))


def short_id(prefix: str, parts: Sequence[Column]) -> Column:
    """``<prefix>-`` plus 20 hex digits of the SHA-1 of the pipe-joined parts (NULLs as empty)."""
    return F.concat(F.lit(prefix + "-"), F.substring(F.sha1(join_parts(parts, "|")), 1, 20))


def sha256_hex(c: Column) -> Column:
    """Lower-case hex SHA-256 of text (UTF-8) or binary."""
    return F.sha2(c, 256)

"""Provider registry: flattening the snapshot, matching physicians, the lookup cache.

The registry is joined, never called per row. Matching is by NPI first, then by
upper-cased first and last name with the lowest registry number winning; both
lookup sides are reduced to one row per key before the join, so the record
count never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.keys import keep_listed, spread_null_key
from carelake.functions.text import digits_only, split_name, strip_ws
from carelake.session import checkpoint, path_exists


def _blank_null(c: Column) -> Column:
    t = strip_ws(c)
    return F.when(t != "", t)


def flatten_registry(responses: DataFrame, physicians: DataFrame | None = None) -> DataFrame:
    """One provider record per registry number; the latest response wins, then the smaller query key.

    With ``physicians`` (``npi, physician_name``) only the providers that may match one of them
    are kept. The rest of the registry is left out before the shuffle.
    """
    el = responses.select("query_key", "fetched_at", F.posexplode("results").alias("pos", "r"))
    basic = F.col("r.basic")
    first, middle, last = (_blank_null(basic[f]) for f in ("first_name", "middle_name", "last_name"))
    tax = F.get(F.col("r.taxonomies"), 0)
    addr = F.get(F.col("r.addresses"), 0)
    rec = el.select(
        digits_only(F.col("r.number")).alias("npi"),
        F.struct(
            F.concat_ws(" ", first, middle, last).alias("name"),
            first.alias("first_name"), last.alias("last_name"),
            _blank_null(tax["desc"]).alias("specialty"),
            F.concat_ws(", ", *[_blank_null(addr[f]) for f in ("address_1", "city", "state", "postal_code")])
            .alias("address"),
            _blank_null(F.col("r.enumeration_type")).alias("enumeration_type"),
        ).alias("v"),
        F.struct((-F.unix_micros("fetched_at")).alias("t"), F.col("query_key").alias("q"), F.col("pos").alias("p"))
        .alias("o"),
    ).where(F.col("npi").isNotNull())
    if physicians is not None:
        rec = _candidates(rec, physicians)
    out = rec.groupBy("npi").agg(F.min_by("v", "o").alias("v")).select("npi", "v.*")
    return out.select("npi", F.when(F.col("name") != "", F.col("name")).alias("name"), "first_name", "last_name",
                      "specialty", F.when(F.col("address") != "", F.col("address")).alias("address"),
                      "enumeration_type")


def _candidates(records: DataFrame, physicians: DataFrame) -> DataFrame:
    """All records of the numbers that a physician states or that have ever had a physician's name."""
    full_name = lambda first, last: F.concat(F.upper(first), F.lit("\n"), F.upper(last))
    asked = split_name(F.col("physician_name"))
    named = keep_listed(records.select("npi", full_name(F.col("v.first_name"), F.col("v.last_name")).alias("full_name")),
                        F.col("full_name"), physicians.select(full_name(asked["first"], asked["last"])))
    return keep_listed(records, F.col("npi"), physicians.select("npi").union(named.select("npi")))


def resolve_physicians(physicians: DataFrame, responses: DataFrame) -> DataFrame:
    """``match_physicians`` against registry responses, of which only possible matches are shuffled."""
    asked = checkpoint(physicians)
    return match_physicians(asked, flatten_registry(responses, asked))


def cache_key(npi: Column, physician_name: Column) -> Column:
    """'npi:<digits>' when there is an NPI, else 'name:<lower-cased trimmed name>'."""
    return F.when(npi.isNotNull(), F.concat(F.lit("npi:"), npi)) \
        .otherwise(F.concat(F.lit("name:"), F.lower(F.trim(physician_name))))


def match_physicians(physicians: DataFrame, registry: DataFrame) -> DataFrame:
    """Resolve distinct (npi, physician_name) pairs against flattened registry records.

    Adds verification, match_method, candidate_count, matched_npi,
    standardized_name, specialty and address.
    """
    by_npi = registry.select(F.col("npi").alias("_rn"), F.col("name").alias("_n_name"),
                             F.col("specialty").alias("_n_spec"), F.col("address").alias("_n_addr"))
    named = registry.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull()).select(
        F.upper("first_name").alias("_f"), F.upper("last_name").alias("_l"), "npi", "name", "specialty", "address")
    by_name = named.groupBy("_f", "_l").agg(
        F.count("*").alias("_cands"),
        F.min_by(F.struct(F.col("npi").alias("npi"), "name", "specialty", "address"), F.col("npi")).alias("_m"),
    )
    sp = split_name(F.col("physician_name"))
    p = physicians.select("npi", "physician_name", F.upper(sp["first"]).alias("_pf"), F.upper(sp["last"]).alias("_pl"))
    j = p.join(by_npi, p["npi"] == by_npi["_rn"], "left")
    j = j.join(by_name, (j["_rn"].isNull()) & (j["_pf"] == by_name["_f"]) & (j["_pl"] == by_name["_l"]), "left")
    npi_hit = F.col("_rn").isNotNull()
    name_hit = ~npi_hit & F.col("_m").isNotNull()
    return j.select(
        "npi", "physician_name",
        F.when(npi_hit | name_hit, F.lit("verified")).otherwise(F.lit("unverified")).alias("verification"),
        F.when(npi_hit, F.lit("npi")).when(name_hit, F.lit("name")).alias("match_method"),
        F.when(npi_hit, F.lit(1)).when(name_hit, F.col("_cands")).otherwise(F.lit(0)).cast("bigint")
        .alias("candidate_count"),
        F.when(npi_hit, F.col("_rn")).when(name_hit, F.col("_m.npi")).alias("matched_npi"),
        F.when(npi_hit, F.col("_n_name")).when(name_hit, F.col("_m.name")).alias("standardized_name"),
        F.when(npi_hit, F.col("_n_spec")).when(name_hit, F.col("_m.specialty")).alias("specialty"),
        F.when(npi_hit, F.col("_n_addr")).when(name_hit, F.col("_m.address")).alias("address"),
    )


def distinct_physicians(records: DataFrame) -> DataFrame:
    """Distinct (npi, lower-cased physician name) of records naming a physician."""
    return records.where(F.col("physician_name").isNotNull()).select(
        "npi", F.lower("physician_name").alias("physician_name")).distinct()


CACHE_COLUMNS = ("cache_key", "matched_npi", "standardized_name", "specialty", "address")


class ProviderCache:
    """Append-only table of resolved lookups: consulted first, never rewritten, never expired."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame | None:
        if not path_exists(self.spark, self.path):
            return None
        return self.spark.read.parquet(self.path)

    def apply(self, lookups: DataFrame) -> DataFrame:
        """Lookups with cached values taking precedence for keys already in the cache."""
        cache = self.read()
        if cache is None:
            return lookups
        keyed = lookups.withColumn("_ck", cache_key(F.col("npi"), F.col("physician_name")))
        c = cache.select(F.col("cache_key").alias("_ck"), *[F.col(x).alias("_c_" + x) for x in CACHE_COLUMNS[1:]])
        j = keyed.join(c, "_ck", "left")
        hit = F.col("_c_matched_npi").isNotNull()
        out = j.withColumn("verification", F.when(hit, F.lit("verified")).otherwise(F.col("verification")))
        for x in CACHE_COLUMNS[1:]:
            out = out.withColumn(x, F.when(hit, F.col("_c_" + x)).otherwise(F.col(x)))
        return out.drop("_ck", *["_c_" + x for x in CACHE_COLUMNS[1:]])

    def new_hits(self, lookups: DataFrame) -> DataFrame:
        """One row per verified cache key not yet cached (the smallest physician name wins a key)."""
        hits = lookups.where(F.col("verification") == "verified").select(
            cache_key(F.col("npi"), F.col("physician_name")).alias("cache_key"), "physician_name",
            *CACHE_COLUMNS[1:])
        hits = hits.groupBy("cache_key").agg(
            F.min_by(F.struct(*CACHE_COLUMNS[1:]), F.col("physician_name")).alias("v")).select("cache_key", "v.*")
        cache = self.read()
        if cache is not None:
            hits = hits.join(cache.select("cache_key"), "cache_key", "left_anti")
        return hits

    def refresh(self, lookups: DataFrame) -> DataFrame:
        """Append the new hits and return the whole cache."""
        self.new_hits(lookups).write.mode("append").parquet(self.path)
        return self.spark.read.parquet(self.path)


# Most lookups that are sent to all tasks, so that no record is shuffled for them.
LOOKUP_BROADCAST_LIMIT = 100_000


def enrich_records(records: DataFrame, lookups: DataFrame) -> DataFrame:
    """Attach verification and registry values to every record; fill a blank NPI from the match.

    ``lookups`` has one row per (npi, lower-cased name), so the left join keeps
    the record count; records without a physician get NULL verification.
    """
    lookups = checkpoint(lookups)
    lk = lookups.select(lookup_key(F.col("npi"), F.col("physician_name")).alias("_lk"), "verification",
                        "match_method", "matched_npi", "standardized_name", "specialty", "address")
    r = records.withColumn("_lk", spread_null_key(
        F.when(F.col("physician_name").isNotNull(), lookup_key(F.col("npi"), F.lower("physician_name"))),
        [F.col("source_file"), F.col("source_row")]))
    j = r.join(F.broadcast(lk) if lookups.count() <= LOOKUP_BROADCAST_LIMIT else lk, "_lk", "left")
    has = F.col("physician_name").isNotNull()
    return j.withColumn("verification", F.when(has, F.coalesce("verification", F.lit("unverified")))) \
        .withColumn("npi", F.coalesce("npi", F.when(F.col("verification") == "verified", F.col("matched_npi")))) \
        .drop("_lk")


def lookup_key(npi: Column, lower_name: Column) -> Column:
    """One text key for the (npi, lower-cased name) pair; a NULL NPI is kept distinct from any number."""
    return F.concat(F.coalesce(npi, F.lit("-")), F.lit("|"), lower_name)

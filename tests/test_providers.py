import datetime as dt

from pyspark.sql import functions as F

from carelake.operators import providers as PR
from carelake.operators.keys import keep_listed

T0, T1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
RESULTS = ("array<struct<number:string,enumeration_type:string,basic:struct<first_name:string,middle_name:string,"
           "last_name:string>,addresses:array<struct<address_1:string,city:string,state:string,postal_code:string>>,"
           "taxonomies:array<struct<desc:string>>>>")


def _registry(spark):
    # Made-up registry answers: a re-fetched number, two candidates for one name, empty arrays.
    rows = [
        ("npi:1111111111", T0, 1, [("111-111-1111", "NPI-1", (" Ann ", None, "Lee"), [("1 Main", "Town", "TX", "75001")],
                                    [("Old Specialty",)])]),
        ("npi:1111111111", T1, 1, [("1111111111", "NPI-1", ("Ann", "B", "Lee"), [], [("Cardiology",)])]),
        ("name:bo kim", T0, 2, [("3333333333", "NPI-1", ("BO", None, "KIM"), [], []),
                                ("2222222222", "NPI-1", ("Bo", None, "Kim"), [(" 2 Oak ", "", "TX", None)], [])]),
    ]
    df = spark.createDataFrame(rows, f"query_key string, fetched_at timestamp, result_count bigint, results {RESULTS}")
    return PR.flatten_registry(df)


def test_flatten_registry_latest_response_wins(spark):
    reg = {r.npi: r for r in _registry(spark).collect()}
    assert set(reg) == {"1111111111", "2222222222", "3333333333"}
    assert reg["1111111111"].name == "Ann B Lee" and reg["1111111111"].specialty == "Cardiology"
    assert reg["1111111111"].address is None
    assert reg["2222222222"].address == "2 Oak, TX"


def test_match_by_npi_then_lowest_name_candidate(spark):
    phys = spark.createDataFrame([("1111111111", "someone else"), (None, "kim, bo"), (None, "dr. nobody"),
                                  ("9999999999", "bo kim")], "npi string, physician_name string")
    got = {(r.npi, r.physician_name): r for r in PR.match_physicians(phys, _registry(spark)).collect()}
    a = got[("1111111111", "someone else")]
    assert (a.verification, a.match_method, a.matched_npi, a.candidate_count) == ("verified", "npi", "1111111111", 1)
    b = got[(None, "kim, bo")]
    assert (b.match_method, b.matched_npi, b.candidate_count) == ("name", "2222222222", 2)
    assert got[(None, "dr. nobody")].verification == "unverified"
    assert got[("9999999999", "bo kim")].matched_npi == "2222222222"


def test_enrichment_keeps_row_count_and_fills_npi(spark):
    recs = spark.createDataFrame([("f", 2, None, "Kim, Bo"), ("f", 3, None, None), ("f", 4, None, "Kim, Bo")],
                                 "source_file string, source_row bigint, npi string, physician_name string")
    lookups = PR.match_physicians(PR.distinct_physicians(recs), _registry(spark))
    out = {r.source_row: r for r in PR.enrich_records(recs, lookups).collect()}
    assert len(out) == 3 and out[2].npi == "2222222222" and out[3].verification is None
    assert out[4].verification == "verified"


def test_cache_keeps_hits_and_never_rewrites(spark, tmp_path):
    recs = spark.createDataFrame([("1111111111", "x"), (None, "kim, bo"), (None, "dr. nobody")],
                                 "npi string, physician_name string")
    cache = PR.ProviderCache(spark, str(tmp_path / "cache"))
    lookups = PR.match_physicians(recs, _registry(spark))
    first = sorted(r.cache_key for r in cache.refresh(lookups).collect())
    again = sorted(r.cache_key for r in cache.refresh(cache.apply(lookups)).collect())
    assert first == again == ["name:kim, bo", "npi:1111111111"]
    assert cache.read().where(F.col("cache_key") == "name:kim, bo").first().matched_npi == "2222222222"


def test_key_filter_keeps_all_listed_keys(spark):
    rows = spark.range(20_000).selectExpr("if(id % 50 = 0, null, concat('k', id)) as k", "id")
    listed = spark.range(0, 20_000, 7).selectExpr("if(id % 3 = 0, null, concat('k', id)) as other")
    wanted = {r.k for r in rows.join(listed, F.col("k") == F.col("other")).collect()}
    passed = [r.k for r in keep_listed(rows, F.col("k"), listed).collect()]
    assert len(passed) == len(set(passed)) and wanted <= set(passed) and len(passed) < len(wanted) + 20
    # A table that is far too small lets others through, but loses none.
    assert wanted <= {r.k for r in keep_listed(rows, F.col("k"), listed, bits=8).collect()}
    assert keep_listed(rows, F.col("k"), listed.limit(0)).count() == 0


def test_filtered_registry_gives_the_same_matches(spark):
    # Made-up answers: number 4 has been renamed away from "Bo Kim" and number 5 to it.
    named = lambda number, day, first, last: ("q", dt.datetime(2025, 1, day), 1, [(number, "NPI-1", (first, None, last), [], [])])
    rows = [named("4", 1, "Bo", "Kim"), named("4", 2, "Bo", "Roe"), named("5", 1, "Al", "Poe"), named("5", 2, "bo", "kim"), named("6", 1, "Bo", "KIM"),
            named("7", 1, "Cy", "Low"), named("7", 2, "Cy", "High"), named("8", 1, "Not", "Asked"), named("9", 1, None, "Kim")]
    responses = spark.createDataFrame(rows, f"query_key string, fetched_at timestamp, result_count bigint, results {RESULTS}")
    asked = spark.createDataFrame([(None, "kim, bo"), ("7", "x"), ("4", "bo roe"), (None, "al poe"), (None, None), ("3", "no one")],
                                  "npi string, physician_name string")
    full = PR.match_physicians(asked, PR.flatten_registry(responses))
    found = PR.resolve_physicians(asked, responses)
    assert sorted(map(str, found.collect())) == sorted(map(str, full.collect()))
    assert {r.npi for r in PR.flatten_registry(responses, asked).collect()} == {"4", "5", "6", "7"}

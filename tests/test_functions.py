import datetime as dt
import hashlib
import uuid

from pyspark.sql import functions as F

from carelake.functions.dates import normalize_date
from carelake.functions.ids import short_id, uuid5
from carelake.functions.text import clean_text, display_clean, mask_ssn, meaningful_values, parse_flag, safe_name, split_name


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_clean_text_blanks_and_trims(spark):
    vals = ["  a b ", "NaN", " none", "NULL", "", None, " x　", "nulls"]
    assert _one(spark, vals, clean_text) == ["a b", None, None, None, None, None, "x", "nulls"]


def test_display_clean_placeholders(spark):
    vals = ["n/a", "N / A", " -- ", "Unknown", "not entered", " Jane   Doe ", "n\\a"]
    assert _one(spark, vals, display_clean) == [None, None, None, None, None, "Jane Doe", None]


def _py_date(text):
    for fmt in ("%m/%d/%Y", "%Y-%m-%d", "%m-%d-%Y", "%m/%d/%y", "%Y/%m/%d"):
        try:
            return dt.datetime.strptime(text, fmt).strftime("%m/%d/%Y")
        except ValueError:
            continue
    return text


def test_normalize_date_matches_strptime(spark):
    vals = ["1/2/2024", "2024-3-4", "12-31-2023", "7/4/69", "7/4/68", "2024/02/29", "2/30/2024", "TBD",
            "2025-07-23 00:00:00", "01/02/2024", "13/01/2024"]
    got = _one(spark, vals, normalize_date)
    assert got == [_py_date(v) for v in vals]


def test_uuid5_matches_python(spark):
    names = ["carelake-patient:a1:00000123", "x", "ümlaut-key", ""]
    got = _one(spark, names, uuid5)
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]


def test_short_id_matches_hashlib(spark):
    df = spark.createDataFrame([("Doe, Jane", None), ("A", "B")], "a string, b string")
    got = [r[0] for r in df.select(short_id("patient", [F.col("a"), F.col("b")])).collect()]
    want = ["patient-" + hashlib.sha1("Doe, Jane|".encode()).hexdigest()[:20],
            "patient-" + hashlib.sha1("A|B".encode()).hexdigest()[:20]]
    assert got == want


def test_mask_ssn_and_safe_name(spark):
    assert _one(spark, ["123-45-6789", "12345", None], mask_ssn) == ["***-**-6789", "12345", None]
    assert _one(spark, ["../a b//c.pdf", "__x__", "ok-name.pdf"], safe_name) == ["a_b_c.pdf", "x", "ok-name.pdf"]


def test_split_name_shapes(spark):
    got = _one(spark, ["Doe, Jane Q", "Jane Quinn Doe", "Cher", None], split_name)
    assert [tuple(r) if r else None for r in got] == [("Jane", "Q", "Doe"), ("Jane", "Quinn", "Doe"),
                                                     ("Cher", None, None), (None, None, None)]


def test_cleaning_is_idempotent(spark):
    import random
    rnd = random.Random(7)
    pieces = [" ", "\t", " ", "n/a", "N / A", "--", "none", "Null", "nan", "x", "Doe,", "Jane", "-", "  "]
    values = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 5))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (clean_text, display_clean):
        once = df.select(fn(F.col("v")).alias("a"))
        rows = once.select("a", fn(F.col("a")).alias("b")).collect()
        assert all(r.a == r.b for r in rows), fn.__name__


def test_flags_and_meaningful_values(spark):
    assert _one(spark, [" Yes", "OFF", "maybe", None], parse_flag) == [True, False, False, False]
    df = spark.createDataFrame([(["n/a", " Ann", None, "ANN", "Bo  B", "--"],), ([],), (None,)], "v array<string>")
    assert [r[0] for r in df.select(meaningful_values("v")).collect()] == [["Ann", "Bo B"], [], None]


def test_drop_repeats_like_spark(spark):
    from carelake.operators.keys import drop_repeats
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), (None, 1, "z"), (None, 1, "z"), (None, None, "n"), ("b", None, None), ("b", None, None)]
    rows += [(f"k{i}", i, "once") for i in range(300)]
    df = spark.createDataFrame(rows, "f string, r long, v string")
    expected = sorted(map(repr, df.dropDuplicates(["f", "r"]).collect()))
    # With 2**15 bits some single rows share a place with repeated ones.
    for bits in (15, 26):
        assert sorted(map(repr, drop_repeats(df, ["f", "r"], bits).collect())) == expected
    assert drop_repeats(df.limit(0), ["f", "r"]).count() == 0


def test_rows_without_a_match_are_kept_apart(spark):
    from carelake.operators.keys import split_listed
    rows = spark.range(1000).selectExpr("id", "if(id % 10 = 9, null, concat('a', id)) as a", "concat('b', id) as b")
    first, second = spark.createDataFrame([("a7",), (None,)], "k string"), spark.createDataFrame([("b8",), ("b9",), ("c",)], "k string")
    near, rest = split_listed(rows, (rows["a"], first), (rows["b"], second))
    assert near.columns == rest.columns == rows.columns
    assert {r.id for r in near.collect()} == {7, 8, 9} and rest.count() == 997

"""Tests of bucketed merges, of commits at once, and of the choice of an agency."""

import datetime as dt

import pytest
from carelake.operators.readmodel import resolve_tenant
from carelake.plans.imports import default_agency_name

AS_OF = dt.datetime(2026, 3, 1)


def rows(df):
    return sorted(map(repr, df.select(sorted(df.columns)).collect()))


def places(store, table):
    return {r.bucket: r.path for r in store._latest(table)}


def test_agency_of_the_dashboard(spark, smallest):
    agencies = spark.createDataFrame([("a1", "North ", dt.datetime(2025, 1, 1)), ("a2", "South", dt.datetime(2025, 1, 2))],
                                     "agency_id string, name string, updated_at timestamp")

    def runs(*ids):
        return spark.createDataFrame([(f"r{i}", a, dt.datetime(2025, 1, 1)) for i, a in enumerate(ids)],
                                     "import_run_id string, agency_id string, run_at timestamp")

    def pick(*args):
        return [tuple(r) for r in resolve_tenant(*args).collect()]

    assert pick(agencies, runs("a2", "a1"), " north") == [("a1", "North ", "configured")]
    assert pick(agencies, runs("a2", "a1")) == [("a1", "North ", "latest_run")]
    assert pick(agencies, runs("a1", "gone")) == [("gone", None, "latest_run")]
    assert pick(agencies, runs("a1", "gone"), " West ") == [("gone", "West", "latest_run")]
    assert pick(agencies, runs("a1", " ")) == pick(agencies, runs()) == [("a2", "South", "latest_updated")]
    assert pick(agencies.limit(0), runs()) == []


def test_import_name_of_an_unknown_agency(spark, tmp_path):
    spark.createDataFrame([("a1", "North", AS_OF)], "agency_id string, name string, updated_at timestamp").write.parquet(
        str(tmp_path / "agencies.parquet"))
    spark.createDataFrame([("r", "gone", AS_OF)], "import_run_id string, agency_id string, run_at timestamp").write.parquet(
        str(tmp_path / "import_runs.parquet"))
    assert default_agency_name(spark, str(tmp_path)) == "North"

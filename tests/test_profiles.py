import datetime as dt

from carelake.operators import profiles as PF

T = dt.datetime(2025, 1, 1)
H = ["Patient Name", "MRN", "DOB", "Insurance", "Primary Physician", "Profile URL", "Profile Data Path",
     "Profile Text Preview"]


def test_profile_exports_overlay_and_merge(spark):
    # Made-up profile export rows and a sidecar; one row lacks both name and MRN.
    rows = [
        ("/p/a.xlsx", 2, H, ["Doe, Jane", "M1", "1/2/50", "nan", "Dr. A", "u1", " /art/1.json ", "x" * 6000], T),
        ("/p/a.xlsx", 3, H, ["", "None", "", "", "", "u2", "", ""], T),
        ("/p/a.xlsx", 4, H, ["JANE DOE", "m1", "", "Acme", "", "u3", "", ""], T),
    ]
    export = spark.createDataFrame(rows, "source_file string, source_row bigint, header array<string>, "
                                         "cells array<string>, file_modified_at timestamp")
    prof = {r.source_row: r for r in PF.profile_records(export).collect()}
    assert set(prof) == {2, 4}
    assert prof[2].dob == "01/02/2050" and prof[2].insurance is None and len(prof[2].profile_text_preview) == 5000
    arts = spark.createDataFrame(
        [("/art/1.json", "Doe", "M1", [("Plan", "Gold"), ("plan", "dup"), (" ", "x")], ("3/4/1950", "Medicare"))],
        "artifact_path string, patient_name string, mrn string, profile_pairs array<struct<label:string,value:string>>, "
        "parsed_fields struct<dob:string,insurance:string>")
    arts = arts.selectExpr("*", "cast(null as string) as profile_url", "cast(null as string) as profile_title",
                           "cast(null as string) as extracted_at", "cast(null as string) as profile_text",
                           "cast(null as string) as profile_html_path")
    from pyspark.sql import functions as F
    full = F.struct(*[(F.col("parsed_fields")[f] if f in ("dob", "insurance") else F.lit(None).cast("string")).alias(f)
                      for f in PF.PARSED_FIELDS])
    read = PF.read_profile_artifacts(arts.withColumn("parsed_fields", full))
    r = read.first()
    assert r.pair_count == 1 and r.pairs[0].value == "Gold"
    over = {x.source_row: x for x in PF.overlay_profile_artifacts(PF.profile_records(export), read).collect()}
    assert over[2].dob == "03/04/1950" and over[2].insurance == "Medicare" and over[2].patient_name == "Doe, Jane"
    merged = PF.merge_profiles(PF.overlay_profile_artifacts(PF.profile_records(export), read)).collect()
    assert len(merged) == 1 and merged[0].rows == 2 and merged[0].patient_name == "Doe, Jane"
    assert merged[0].insurance == "Medicare"

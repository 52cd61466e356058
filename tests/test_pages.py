from carelake.operators import profiles as PF
from carelake.sources.html import parse_pages

# Made-up portal pages for the test.
ROSTER = """<html><body><table class="taskBoxTable"><tbody id="sortTable1">
<tr><td><a href="/patients/1/profile">Baker, Ann</a></td><td>MR-1</td><td>EP-2</td></tr>
<tr><td><a href="/patients/2/profile">Adams, Bo</a></td><td>MR-2</td><td></td></tr>
<tr><td>No patients found</td></tr></tbody></table>
<script>var x = "<tr><td><a>Bogus, Row</a></td></tr>";</script></body></html>"""
ORDERS = """<html><body><h2>Baker, Ann</h2><table>
<tr><td>CMS 485 Certification</td><td>Nurse</td><td>1/2/2025</td><td>Sent</td><td><a href="/print?docId.id=555">Print View</a></td></tr>
<tr><td>Visit Note</td><td>Nurse</td><td>1/3/2025</td><td>Sent</td><td><a href="javascript:void(0)">Print View</a></td></tr>
<tr><td></td><td></td><td></td><td></td><td><a href="/doc/123456/x">Print View</a></td></tr>
</table></body></html>"""
PROFILE = """<html><body><table><tr><th>MRN</th><td>MR-1</td></tr><tr><td>Insurance</td><td>Acme &amp; Co</td></tr></table>
<dl><dt>Gender</dt><dd>Female</dd></dl><label for="e">Email</label><input id="e" value="a@b.example">
<div>Address Phone Triage Code Referral Date</div><div>1 Main St</div><div>(555) 123-4567</div>
<div>Dx: I10, e11.9 and U07.1</div></body></html>"""


def _pages(spark):
    df = spark.createDataFrame([
        (1, "https://p/patients?initial=B&page=1", ROSTER, "B"),
        (2, "https://p/patients/1/orders", ORDERS, None),
        (3, "https://p/patients/1/profile", PROFILE, None)],
        "page_id bigint, url string, html string, source_initial string")
    return parse_pages(df.selectExpr("*", "current_timestamp() as fetched_at"))


def test_scraped_listing_rows_feed_the_order_pipeline(spark, smallest):
    from pyspark.sql import functions as F

    from carelake.operators.orders import order_records, validate
    from carelake.plans.profiles import scrape_order_listings
    rows = scrape_order_listings(spark, smallest).withColumn("file_modified_at", F.current_timestamp())
    recs = validate(order_records(rows)).collect()
    assert len(recs) == rows.count() > 0
    assert all(r.order_number is not None and r.patient_name is not None for r in recs)
    assert all("Order number is blank" not in r.errors for r in recs)


def test_page_artifacts_read_back_as_sidecars(spark):
    made = PF.page_artifacts(_pages(spark))
    row = PF.read_profile_artifacts(made).first()
    assert row.artifact_path.startswith("patient__MR-1__") and row.artifact_path.endswith("_3")
    assert (row.mrn, row.gender, row.insurance) == ("MR-1", "Female", "Acme & Co") and "1 Main St" in row.profile_text
    labels = [p["label"].lower() for p in row.pairs]
    assert labels[0] == "mrn" and len(labels) == len(set(labels)) and "phone" in labels

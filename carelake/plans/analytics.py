"""Analytics jobs over the order exports and profile sidecars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import analytics as A
from carelake.operators import orders as O
from carelake.operators import profiles as PF
from carelake.operators.history import union_history
from carelake.plans.orders import _ORDER_RECORDS_SQL
from carelake.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return O.order_records(read_table(spark, root, "export_rows"))


def order_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Orders exported more than once with disagreeing fields."""
    return A.order_conflicts(_records(spark, root))


def late_arrivals(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Late order rows per clinic and arrival month."""
    return A.late_arrivals(_records(spark, root), days)


def approx_patient_counts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct patients per clinic and order month."""
    return A.approx_patient_counts(_records(spark, root))


def link_patient_identities(spark: SparkSession, root: str, excluded_mrns: tuple[str, ...] = ()) -> DataFrame:
    """Records of one person grouped through shared MRNs or shared name and birth date."""
    rows = read_table(spark, root, "export_rows")
    hist = union_history(O.order_records(rows), PF.profile_records(rows)).select(
        "source_file", "source_row", "patient_name", "mrn", "dob")
    arts = PF.read_profile_artifacts(read_table(spark, root, "profile_artifacts")).select(
        F.col("artifact_path").alias("source_file"), F.lit(0).cast("bigint").alias("source_row"), "patient_name",
        "mrn", "dob")
    return A.link_identities(hist.unionByName(arts), excluded_mrns)


# DuckDB reference SQL for the tests, over views named after the tables.
LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT clinic, CAST(strptime(order_date, '%m/%d/%Y') AS DATE) AS d,
         CAST(timezone('UTC', file_modified_at) AS DATE) AS a
  FROM ({_ORDER_RECORDS_SQL})
  WHERE regexp_full_match(order_date, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$')
    AND try_strptime(order_date, '%m/%d/%Y') IS NOT NULL
)
SELECT clinic, CAST(date_trunc('month', a) AS DATE) AS arrival_month, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE date_diff('day', d, a) > 30) AS BIGINT) AS late,
       CAST(max(date_diff('day', d, a)) AS BIGINT) AS max_lag_days
FROM r GROUP BY clinic, date_trunc('month', a)
"""

ORDER_CONFLICTS_SQL = f"""
SELECT order_number, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT {{'n': lower(patient_name), 'm': lower(mrn), 't': order_type, 'd': order_date,
                             'p': physician_name}}) AS BIGINT) AS versions,
       timezone('UTC', min(file_modified_at)) AS first_seen, timezone('UTC', max(file_modified_at)) AS last_seen
FROM ({_ORDER_RECORDS_SQL})
WHERE order_number IS NOT NULL
GROUP BY order_number
HAVING count(DISTINCT {{'n': lower(patient_name), 'm': lower(mrn), 't': order_type, 'd': order_date,
                        'p': physician_name}}) > 1
"""

"""Jobs that review orders, documents and the links between stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.operators import orders as O
from carelake.operators import reviews as R
from carelake.plans.orders import attached_records, backfilled_records
from carelake.sources.tables import read_table


def latest_export(spark: SparkSession, root: str) -> DataFrame:
    """The newest export file: the one to take when a run names none."""
    return R.latest_export(read_table(spark, root, "export_rows"))


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """When each order's type, date or status changed across the exports."""
    return R.order_history(O.order_records(read_table(spark, root, "export_rows")))


def misfiled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that print another patient's MRN or birth date than their order has."""
    return R.misfiled_documents(attached_records(spark, root), read_table(spark, root, "document_files"))


def episode_certifications(spark: SparkSession, root: str) -> DataFrame:
    """Which episodes of care have a plan-of-care certification, and which have it on file."""
    return R.episode_certifications(attached_records(spark, root))


def audit_entity_links(spark: SparkSession, root: str) -> DataFrame:
    """Blank, dangling and cross-agency references between the stored tables."""
    names = {side.split(".")[0] for link in R.ENTITY_LINKS for side in link[:2]}
    return R.entity_links({n: read_table(spark, root, n) for n in names})


def status_durations(spark: SparkSession, root: str) -> DataFrame:
    """How long orders wait in each document status, and how many still wait."""
    return R.status_durations(O.order_records(read_table(spark, root, "export_rows")))


def reconcile_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders beside the exports they came from: what is missing, unexported or different."""
    return R.reconcile_orders(backfilled_records(spark, root), read_table(spark, root, "care_orders"))

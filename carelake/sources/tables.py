"""Readers for the stored Parquet tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Every table the jobs read, one Parquet file or folder each under the data root.
TABLES = (
    "export_rows", "document_files", "saved_pages", "profile_artifacts", "registry_responses", "agencies",
    "physicians", "patients", "care_orders", "order_documents", "import_runs", "run_summaries",
)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))

"""Reading the Parquet tables a job works on.

Every table lives as ``<tables_dir>/<name>.parquet``.  Jobs select their
columns and filter right after reading, so Catalyst prunes the scan to those
columns and pushes the filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RICH_LIST = "rich_list"
RICH_LIST_LINES = "rich_list_lines"
WORTH_UPDATES = "worth_updates"
LIST_CORRECTIONS = "list_corrections"
BIO_NOTES = "bio_notes"
REPORT_LINES = "report_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))

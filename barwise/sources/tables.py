"""Access to the landed tables of a table folder.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

PRICE_BARS = "price_bars"
VENDOR_RESPONSES = "vendor_responses"
SNAPSHOT_BARS = "snapshot_bars"
TRACKED_SYMBOLS = "tracked_symbols"
CSV_LINES = "csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))

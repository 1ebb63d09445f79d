"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sinks.files import run_dir, write_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder, stored as ``<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the session's shared folder and read it
    back. Later readers scan the table, so a lost executor costs no recomputation."""
    return write_table(df, run_dir(df.sparkSession, name))


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(F.col(text) if isinstance(text, str) else text, UPPER, LOWER)


def utf8_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column, ``NULL`` as the empty string."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 32_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` at most, one row
    at least; very long texts then do not add up within a batch."""
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, min(rows, rows * max_bytes // max(batch.nbytes, 1)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)

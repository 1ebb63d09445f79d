"""File sinks and the output folder of a run.

Outputs go to a folder the cluster can see: the ``barwise.output.dir`` session
setting when given, else a ``barwise-runs`` folder under the session's
``spark.checkpoint.dir``. Each run writes into a fresh sub-folder, so reruns
never overwrite each other unless a caller passes the same folder on purpose.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "barwise.output.dir"
CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints named by the session."""
    base = spark.conf.get(OUTPUT_DIR_SETTING, None) or spark.conf.get(CHECKPOINT_DIR_SETTING, None)
    if not base:
        raise RuntimeError(
            f"set {OUTPUT_DIR_SETTING} or {CHECKPOINT_DIR_SETTING} to a folder shared by the cluster"
        )
    return base


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), "barwise-runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def temporary_run_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh folder as from :func:`run_dir` for tables that only this run reads; it is
    deleted at the end, so long runs do not hold the disk of stages that they are done with."""
    folder = run_dir(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def numbered_folders(spark: SparkSession, table: str, key: str, finished: bool = True) -> list[int]:
    """The numbers of the ``<key>=<number>`` folders of ``table``, by default only of those
    whose write has finished."""
    jvm = spark.sparkContext._jvm
    folders = os.path.join(table, f"{key}=*")
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(folders, "_SUCCESS") if finished else folders)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    paths = [f.getPath().getParent() if finished else f.getPath() for f in found or []]
    return sorted(int(p.getName().split("=")[1]) for p in paths)


def read_numbered(spark: SparkSession, table: str, key: str, numbers: Iterable[int]) -> DataFrame:
    """The rows of some numbered folders of ``table``, with their number as column ``key``."""
    paths = [os.path.join(table, f"{key}={n}") for n in numbers]
    return spark.read.option("basePath", table).parquet(*paths)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV with a header line, in gzip files; timestamps as ``yyyy-MM-dd HH:mm:ss``."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("compression", "gzip")
        .option("zlib.compress.level", "BEST_SPEED")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("compression", "zstd").parquet(path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, which cuts the
    lineage for later readers of the same rows."""
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)

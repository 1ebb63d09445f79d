"""Loading a growing folder of CSV bar files, each file once.

A store holds one sub-folder per load, with the bars and malformed lines of the files that
were new then and a report with one row per file. The report is written last and also
serves as the ledger: a load counts once its report is complete. A load that stops halfway
leaves a folder that nobody reads, and the next one loads its files again.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.sinks.files import write_parquet, write_table
from barwise.sources.csv_lines import BAR, MALFORMED, SKIPPED, CsvScan, classify_csv_lines, read_csv_lines

REPORT = (
    "file_name string, has_adj_close boolean, bars bigint, malformed bigint, skipped bigint, "
    "first_timestamp timestamp_ntz, last_timestamp timestamp_ntz"
)
BARS = (
    "file_name string, line_no bigint, ticker string, timestamp timestamp_ntz, open double, high double, low double, "
    "close double, adj_close double, volume bigint, has_adj_close boolean"
)


@dataclass
class LoadedFiles:
    """All files loaded into a store so far."""

    report: DataFrame
    bars: DataFrame
    malformed: DataFrame


def complete_loads(spark: SparkSession, store: str) -> list[str]:
    """The folders of the loads whose report is complete."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(store, "load-*", "report", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(str(f.getPath().getParent().getParent()) for f in found or [])


def loaded_files(spark: SparkSession, store: str) -> LoadedFiles:
    loads = complete_loads(spark, store)

    def table(name: str, schema: str) -> DataFrame:
        paths = [os.path.join(load, name) for load in loads]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    lines = "file_name string, line_no bigint, line string"
    return LoadedFiles(table("report", REPORT), table("bars", BARS), table("malformed", lines))


def file_report(classified: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file of ``files``: how many of its lines became bars, were malformed or
    skipped, and the time range of the bars."""

    def lines(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, 1))

    counted = classified.groupBy("file_name").agg(
        F.max("has_adj_close").alias("has_adj_close"),
        lines(BAR).alias("bars"),
        lines(MALFORMED).alias("malformed"),
        lines(SKIPPED).alias("skipped"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    zeros = {"has_adj_close": False, "bars": 0, "malformed": 0, "skipped": 0}
    return files.join(counted, "file_name", "left").fillna(zeros)


def load_csv_folder(spark: SparkSession, path: str, store: str) -> LoadedFiles:
    """Load the CSV files under ``path`` that ``store`` does not hold yet, and return all that
    it holds then.

    Files are known by their full path. Their headers may differ: each names its own
    columns. Only the new files are read. A file that is still empty waits for a later load.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    listed = listed.select(F.col("path").alias("file_name"))
    known = loaded_files(spark, store).report.select("file_name")
    folder = os.path.join(store, f"load-{uuid.uuid4().hex}")
    new = listed.join(known, "file_name", "left_anti")
    paths = [r[0] for r in new.collect()]  # Spark's own file listing is as long
    if paths:
        new = spark.createDataFrame([(p,) for p in paths], "file_name string")
        lines = read_csv_lines(spark, paths).withColumn("file_name", F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))))
        classified = write_table(classify_csv_lines(lines), os.path.join(folder, "lines"))
        scan = CsvScan.of_classified(classified)
        write_parquet(scan.bars, os.path.join(folder, "bars"))
        write_parquet(scan.malformed, os.path.join(folder, "malformed"))
        write_parquet(file_report(classified, new), os.path.join(folder, "report"))
    return loaded_files(spark, store)

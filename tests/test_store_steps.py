"""Stored tables between runs: snapshots, refreshed tickers, and CSV files on disk."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from barwise.plans import jobs
from barwise.sources.csv_lines import read_csv_lines
from barwise.sources.snapshots import SNAPSHOT_COLUMNS, snapshot_key

AS_OF = dt.datetime(2026, 1, 2, 12)
REPLY_SCHEMA = "symbol string, output_size string, fetched_at timestamp_ntz, body string"


def reply(symbol, hours_ago, close="5.0", volume="10"):
    """A made-up vendor reply with one daily entry."""
    names = ("1. open", "2. high", "3. low", "4. close", "5. adjusted close")
    entry = {n: close for n in names} | {"6. volume": volume}
    body = json.dumps({"Time Series (Daily)": {"2025-12-30": entry}})
    return symbol, "compact", AS_OF - dt.timedelta(hours=hours_ago), body


def store_of(spark, ages):
    rows = [(s, "compact", AS_OF - dt.timedelta(hours=h), dt.datetime(2025, 12, 29), *[1.0] * 5, 1) for s, h in ages.items()]
    frame = spark.createDataFrame(
        rows,
        "symbol string, output_size string, fetched_at timestamp_ntz, timestamp timestamp_ntz, "
        "open double, high double, low double, close double, adj_close double, volume bigint",
    )
    return frame.withColumn("snapshot_key", snapshot_key(F.col("symbol"), F.col("output_size"))).select(*SNAPSHOT_COLUMNS)


def test_csv_files_are_read_from_a_folder(spark, scratch_dir):
    spark.conf.set("barwise.output.dir", scratch_dir)
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    files = {
        "a.csv": "timestamp,ticker,open,high,low,close,volume\n2024-01-02,A,1,2,1,2,10\n\nbroken\n2024-01-03,A,1,2,1,2,10\n",
        "b.csv": "ticker,timestamp,open,high,low,close,adj_close,volume\r\nB,2024-01-02,1,2,1,2,2,10\r\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)
    lines = {(os.path.basename(r.file_name), r.line_no): r.line for r in read_csv_lines(spark, folder).collect()}
    assert len(lines) == 7 and lines[("a.csv", 4)] == "broken" and lines[("b.csv", 2)].startswith("B,")
    cleaned = jobs.clean_csv_folder(spark, folder).collect()
    assert sorted((r.ticker, r.timestamp.day) for r in cleaned) == [("A", 2), ("A", 3), ("B", 2)]

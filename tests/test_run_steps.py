"""Steps of the jobs beyond their result: quarantine, alert log, purge, loads."""

from __future__ import annotations

import datetime as dt
import os

from barwise.operators.audit import late_bar_audit
from barwise.operators.clean import clean_bars
from barwise.plans import jobs
from conftest import BAR_SCHEMA, bars_frame, flat_bars


def test_malformed_lines_go_to_quarantine(spark, scratch_dir):
    spark.conf.set("barwise.output.dir", scratch_dir)
    header = "timestamp,ticker,open,high,low,close,volume"
    lines = [("a.csv", 2, header), ("a.csv", 3, "2024-01-02,T,1,2,1,2,10"), ("a.csv", 4, "2024-01-03,T,1")]
    tables = os.path.join(scratch_dir, "tables")
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    frame.write.parquet(os.path.join(tables, "csv_lines.parquet"))
    assert jobs.csv_bars(spark, tables).count() == 1
    (folder,) = (f for f in os.listdir(os.path.join(scratch_dir, "barwise-runs")) if f.startswith("csv-quarantine"))
    bad = spark.read.parquet(os.path.join(scratch_dir, "barwise-runs", folder)).collect()
    assert [(r.file_name, r.line_no) for r in bad] == [("a.csv", 4)]
    assert jobs.clean_csv_files(spark, tables).count() == 1


def test_late_rows_follow_the_landing_sequence(spark):
    day, landed = dt.datetime(2024, 1, 3), dt.datetime(2024, 2, 9)
    rows = [
        (n, "T", day - dt.timedelta(days=n), *[1.0] * 5, 1, landed - dt.timedelta(days=n)) for n in range(3)
    ]  # landed_at falls as seq rises
    assert late_bar_audit(spark.createDataFrame(rows, BAR_SCHEMA)).first()["late_rows"] == 2


def test_bars_without_adjusted_close_are_cleaned(spark):
    cleaned = clean_bars(bars_frame(spark, flat_bars(3)).drop("adj_close"))
    assert cleaned.count() == 3 and "adj_close" not in cleaned.columns

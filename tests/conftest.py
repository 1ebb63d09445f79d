"""Shared fixtures: one local Spark session and the test table folders.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="barwise-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("barwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("barwise.output.dir", os.path.join(scratch, "output"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="barwise-run-", dir="/tmp")


BAR_SCHEMA = (
    "seq bigint, ticker string, timestamp timestamp_ntz, open double, high double, low double, "
    "close double, adj_close double, volume bigint, landed_at timestamp_ntz"
)


def weekdays(n: int, start: dt.date = dt.date(2024, 1, 1)) -> list[dt.datetime]:
    days, d = [], start
    while len(days) < n:
        if d.weekday() < 5:
            days.append(dt.datetime(d.year, d.month, d.day))
        d += dt.timedelta(days=1)
    return days


def bars_frame(spark, rows):
    """Landed bars from ``(ticker, day, open, high, low, close, volume)`` tuples,
    with ``adj_close = close`` and ``seq`` in list order."""
    out = []
    def num(x):
        return None if x is None else float(x)

    for i, (ticker, day, o, h, lo, c, v) in enumerate(rows):
        out.append((i + 1, ticker, day, num(o), num(h), num(lo), num(c), num(c), v, day))
    return spark.createDataFrame(out, BAR_SCHEMA)


def flat_bars(n: int, ticker: str = "T", close: float = 100.0, volume: int = 1000):
    """``n`` weekday bars with open = close, high = close + 1, low = close - 1."""
    return [(ticker, d, close, close + 1, close - 1, close, volume) for d in weekdays(n)]

"""Alerts of bars judged as they arrive."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pandas_chain
import pytest
from conftest import  data_dir

from barwise.operators.arrival import capped_so_far, without_late_rows
from barwise.streaming import live

START = dt.datetime(2024, 1, 1, 9, 55)


def test_late_rows_match_brute_force(spark):
    draw = random.Random(3)
    rows, landed = [], START
    for seq in range(600):
        landed += dt.timedelta(seconds=draw.choice([0, 1, 30, 60, 120, 121, 7200] if seq % 40 == 0 else [0, 1, 20, 60]))
        rows.append((seq, draw.choice("AB"), landed - dt.timedelta(seconds=draw.choice([0, 10, 60, 200, 4000])), landed))
    frame = spark.createDataFrame(rows, "seq bigint, ticker string, timestamp timestamp_ntz, landed_at timestamp_ntz")
    grace = dt.timedelta(minutes=2)
    want = {s for s, t, at, land in rows if not any(u == t and b > at and x < land - grace for _, u, b, x in rows)}
    assert {r.seq for r in without_late_rows(frame).collect()} == want and 50 < len(want) < 600


def test_the_cap_comes_from_earlier_bars(spark):
    draw = random.Random(5)
    volumes = [draw.choice([100, 110, 120, 5000]) if i > 12 else 100 + i for i in range(70)]
    rows = [("A", START + dt.timedelta(days=i), *[1.0] * 5, v) for i, v in enumerate(volumes)]
    schema = "ticker string, timestamp timestamp_ntz, open double, high double, low double, close double, adj_close double, volume bigint"
    got = [r.volume for r in capped_so_far(spark.createDataFrame(rows, schema), 21).orderBy("timestamp").collect()]
    caps = [np.inf] + [np.mean(volumes[: i + 1]) + 3 * np.std(volumes[: i + 1], ddof=1) for i in range(1, 70)]
    assert np.allclose(got, np.minimum(volumes, caps)) and min(caps[13:]) < 5000


def expected_alerts(bars: pd.DataFrame) -> pd.DataFrame:
    """Alerts on arrival in plain pandas, one ticker at a time."""
    prices, parts = ["open", "high", "low", "close", "adj_close"], []
    valid = bars.dropna(subset=["ticker", "timestamp", *prices, "volume"])
    valid = valid[((valid[prices] >= 0) & (valid[prices] <= 10_000)).all(axis=1) & (valid.timestamp <= valid.landed_at)]
    for _, rows in valid.groupby("ticker"):
        rows = rows.sort_values(["landed_at", "seq"])
        landed, times = rows.landed_at.to_numpy(), rows.timestamp.to_numpy()
        before = np.searchsorted(landed, landed - np.timedelta64(2, "m"), side="left")
        in_time = (before == 0) | (np.maximum.accumulate(times)[before - 1] <= times)
        rows = pandas_chain.usable(rows[in_time], prices).sort_values("timestamp")
        so_far = rows.volume.expanding()
        cap = (so_far.mean() + 3 * so_far.std()).where(so_far.std() > 0, np.inf)
        parts.append(rows.assign(volume=np.minimum(rows.volume, cap), **{p: np.rint(rows[p] * 100) / 100 for p in prices}))
    found = pandas_chain.judged(pandas_chain.featured(pd.concat(parts)))
    return found.loc[found.anomaly_type.notna(), ["ticker", "timestamp", "close", "volume", "vwap", "anomaly_type", "severity"]]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_alerts_equal_a_plain_calculation(spark, scale):
    if not os.path.isdir(data_dir(scale)):
        pytest.skip("no such table folder")
    bars = spark.read.parquet(os.path.join(data_dir(scale), "price_bars.parquet")).toPandas()
    got = live.live_alerts(spark, data_dir(scale)).toPandas()
    pandas_chain.assert_equal(got, expected_alerts(bars), ["ticker", "timestamp"])

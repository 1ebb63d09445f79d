"""Vendor replies: classification, price strings and whole-reply rejection.

The reply bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from barwise.sources.snapshots import fresh_snapshots, snapshot_key, symbols_to_refresh

T0 = dt.datetime(2026, 1, 2, 10, 0, 0)
SCHEMA = "symbol string, output_size string, fetched_at timestamp_ntz, body string"


def _entry(o="1.00", h="2.00", lo="0.50", c="1.50", adj="1.50", v="1,000"):
    return {"1. open": o, "2. high": h, "3. low": lo, "4. close": c, "5. adjusted close": adj, "6. volume": v}


def _series(entries):
    return json.dumps({"Meta Data": {"2. Symbol": "X"}, "Time Series (Daily)": entries})


def test_snapshot_exactly_max_age_is_expired(spark):
    as_of = dt.datetime(2026, 1, 2, 12, 0, 0)
    schema = "snapshot_key string, symbol string, output_size string, fetched_at timestamp_ntz, timestamp timestamp_ntz"
    rows = [
        ("k1", "OLD", "compact", as_of - dt.timedelta(hours=24), dt.datetime(2025, 12, 31)),
        ("k2", "NEW", "compact", as_of - dt.timedelta(hours=23), dt.datetime(2025, 12, 31)),
    ]
    snaps = spark.createDataFrame(rows, schema)
    assert [r.symbol for r in fresh_snapshots(snaps, as_of).collect()] == ["NEW"]
    tracked = spark.createDataFrame([("OLD",), ("NEW",), ("NONE",), ("NONE",)], "symbol string")
    reasons = dict(symbols_to_refresh(tracked, snaps, as_of).collect())
    assert reasons == {"OLD": "expired", "NONE": "absent"}


def test_snapshot_key_is_md5_of_symbol_and_parameters(spark):
    import hashlib

    df = spark.createDataFrame([("ABC", "compact")], "s string, o string")
    got = df.select(snapshot_key(df["s"], df["o"])).first()[0]
    assert got == hashlib.md5(b"ABC_[('output_size', 'compact')]").hexdigest()

"""Snapshot coverage against a brute-force count in Python.

The store rows are built here and include repeated dates, a weekend date, a
null bar time, dates before 1970 and symbols that are tracked twice, tracked
in lower case or never stored.
"""

from __future__ import annotations

import datetime as dt

from barwise.sources.snapshots import COMPACT_BARS, snapshot_coverage, weekdays_between

SCHEMA = "snapshot_key string, symbol string, output_size string, fetched_at timestamp_ntz, timestamp timestamp_ntz"
FETCHED = dt.datetime(2026, 1, 1, 9, 30)


def brute_weekdays(first: dt.date, last: dt.date) -> int:
    n, d = 0, first
    while d <= last:
        n += d.weekday() < 5
        d += dt.timedelta(days=1)
    return n


def brute_coverage(tracked: list[str | None], rows: list[tuple]) -> dict:
    out = {}
    for symbol in {s for s in tracked if s is not None}:
        keys = {r[0] for r in rows if r[1] == symbol}
        if not keys:
            out[(symbol, None)] = (0, 0, None, None, None, None)
        for key in keys:
            mine = [r for r in rows if r[0] == key]
            days = {r[4].date() for r in mine if r[4] is not None}
            size = mine[0][2]
            promised = COMPACT_BARS if size == "compact" else None
            short = None if promised is None else len(days) < promised
            if days:
                spanned = brute_weekdays(min(days), max(days))
                missing = spanned - sum(d.weekday() < 5 for d in days)
            else:
                spanned = missing = None
            out[(symbol, size)] = (len(mine), len(days), spanned, missing, promised, short)
    return out


def test_weekdays_between_matches_calendar(spark):
    starts = [dt.date(1969, 12, 25) + dt.timedelta(days=i) for i in range(0, 40, 3)]
    pairs = [(a, a + dt.timedelta(days=n)) for a in starts for n in (0, 1, 4, 5, 6, 7, 13, 364, 3000)]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(weekdays_between(df["a"], df["b"])).collect()]
    assert got == [brute_weekdays(a, b) for a, b in pairs]


def test_coverage_matches_brute_force(spark):
    monday = dt.datetime(2025, 12, 1)
    rows = []
    for i in range(12):
        rows.append(("kA", "AAA", "compact", FETCHED, monday + dt.timedelta(days=i)))
    rows.append(("kA", "AAA", "compact", FETCHED, monday))  # the same date stored twice
    rows.append(("kA", "AAA", "compact", FETCHED, None))  # a bar with no time
    for i in (0, 3, 9):
        rows.append(("kF", "AAA", "full", FETCHED, dt.datetime(1969, 12, 20) + dt.timedelta(days=i)))
    rows.append(("kB", "BBB", "full", FETCHED, dt.datetime(2024, 2, 29)))
    rows.append(("kU", "UNTRACKED", "compact", FETCHED, monday))
    tracked = ["AAA", "AAA", "BBB", "bbb", "NEVER", None]
    snaps = spark.createDataFrame(rows, SCHEMA)
    tracked_df = spark.createDataFrame([(s,) for s in tracked], "symbol string")

    got = {
        (r.symbol, r.output_size): (
            r.bar_rows,
            r.bar_dates,
            r.weekdays_spanned,
            r.missing_weekdays,
            r.promised_bars,
            r.short_of_promise,
        )
        for r in snapshot_coverage(tracked_df, snaps).collect()
    }
    want = brute_coverage(tracked, rows)
    assert got == want
    assert got[("AAA", "compact")] == (14, 12, 10, 0, COMPACT_BARS, True)
    assert got[("bbb", None)] == (0, 0, None, None, None, None)

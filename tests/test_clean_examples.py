"""Example tests of cleaning: the project's six original cases and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from conftest import bars_frame, weekdays

from barwise.operators import clean

D = [dt.datetime(2024, 1, d) for d in range(1, 10)]
NAN = float("nan")


def _clean(spark, rows):
    return clean.clean_bars(bars_frame(spark, rows)).orderBy("timestamp").collect()


def test_negative_prices_dropped(spark):
    out = _clean(spark, [("AAPL", D[0], 150, 155, 145, 152, 1000), ("AAPL", D[1], -10, -5, -15, -10, 2000)])
    assert [r.timestamp for r in out] == [D[0]]
    assert all(r.open > 0 for r in out)


def test_prices_above_ceiling_dropped(spark):
    out = _clean(
        spark, [("AAPL", D[0], 150, 155, 145, 152, 1000), ("AAPL", D[1], 15000, 15500, 14500, 15200, 2000)]
    )
    assert [r.timestamp for r in out] == [D[0]]


def test_missing_values_dropped(spark):
    rows = [
        ("AAPL", D[0], 150, 155, 145, 152, 1000),
        ("AAPL", D[1], NAN, 156, 146, 153, 2000),
        ("AAPL", D[2], 152, NAN, 147, 154, 3000),
    ]
    out = _clean(spark, rows)
    assert [r.timestamp for r in out] == [D[0]]
    assert all(v is not None for r in out for v in r)


def test_duplicates_removed(spark):
    rows = [
        ("AAPL", D[0], 150, 155, 145, 152, 1000),
        ("AAPL", D[0], 150, 155, 145, 152, 1000),
        ("AAPL", D[1], 152, 156, 147, 154, 2000),
    ]
    assert len(_clean(spark, rows)) == 2


def test_inverted_bar_repaired(spark):
    out = _clean(spark, [("AAPL", D[0], 150, 145, 155, 152, 1000), ("AAPL", D[1], 155, 160, 150, 153, 2000)])
    assert (out[0].high, out[0].low) == (155, 145)
    assert all(r.high >= r.low for r in out)


def test_prices_rounded(spark):
    out = _clean(spark, [("AAPL", D[0], 150.1234, 155.5678, 145.9012, 152.3456, 1000)])
    assert (out[0].open, out[0].high, out[0].low, out[0].close) == (150.12, 155.57, 145.90, 152.35)


def test_first_duplicate_wins(spark):
    out = _clean(spark, [("T", D[0], 100, 101, 99, 100, 1000), ("T", D[0], 101, 102, 100, 101, 1000)])
    assert [r.close for r in out] == [100]


def test_gap_before_dedup_lets_second_win(spark):
    out = _clean(spark, [("T", D[0], None, 101, 99, 100, 1000), ("T", D[0], 101, 102, 100, 101, 1000)])
    assert [r.close for r in out] == [101]


def test_bounds_after_dedup_remove_bar(spark):
    out = _clean(spark, [("T", D[0], 100, 101, 99, -1, 1000), ("T", D[0], 101, 102, 100, 101, 1000)])
    assert out == []


def test_exact_bounds_kept_when_cleaning(spark):
    out = _clean(spark, [("T", D[0], 0, 0, 0, 0, 1000), ("T", D[1], 10000, 10000, 10000, 10000, 1000)])
    assert len(out) == 2


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (0.545, 0.55), (0.575, 0.57), (1.015, 1.01)])
def test_rounding_ties_half_even_on_scaled_value(spark, value, expected):
    out = _clean(spark, [("T", D[0], value, value, value, value, 1000)])
    assert out[0].close == expected


def test_cap_binds(spark):
    days = weekdays(11)
    rows = [("T", d, 100, 101, 99, 100, 100) for d in days[:10]] + [("T", days[10], 100, 101, 99, 100, 1200)]
    out = clean.clean_bars(bars_frame(spark, rows)).orderBy("timestamp").collect()
    assert math.isclose(out[-1].volume, 1194.987437, rel_tol=1e-9)
    assert all(r.volume == 100 for r in out[:-1])


def test_cap_cannot_bind_below_eleven_rows(spark):
    days = weekdays(10)
    rows = [("T", d, 100, 101, 99, 100, 100) for d in days[:9]] + [("T", days[9], 100, 101, 99, 100, 1200)]
    out = clean.clean_bars(bars_frame(spark, rows)).orderBy("timestamp").collect()
    assert out[-1].volume == 1200


def test_tickers_compare_exactly(spark):
    rows = [("ZXQ", D[0], 100, 101, 99, 100, 1), ("zxq", D[0], 100, 101, 99, 100, 1), ("ZXQ ", D[0], 100, 101, 99, 100, 1)]
    assert len(_clean(spark, rows)) == 3


def test_infinite_price_is_out_of_bounds(spark):
    out = _clean(spark, [("T", D[0], 100, float("inf"), 99, 100, 1000)])
    assert out == []

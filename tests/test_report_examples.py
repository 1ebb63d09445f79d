"""Reports over a few hand-made rows with worked-out values."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from barwise.operators import reports

DAY = dt.datetime(2024, 1, 1)


def alerts_frame(spark):
    rows = [
        ("A", DAY, "price_spike", 4.0, "HIGH"),
        ("A", DAY + dt.timedelta(1), "price_spike", 3.5, "HIGH"),
        ("B", DAY, "volume_shock", 3.0, "MEDIUM"),
        ("C", DAY, "price_spike", 5.0, "HIGH"),
    ]
    return spark.createDataFrame(rows, "ticker string, timestamp timestamp_ntz, anomaly_type string, severity double, priority string")


def series(spark):
    closes = {"A": [1.0, 2.0, 3.0], "B": [4.0, 5.0], "C": [6.0, 7.0], "D": [8.0]}
    rows = [(t, DAY + dt.timedelta(i), c) for t, values in closes.items() for i, c in enumerate(values)]
    return spark.createDataFrame(rows, "ticker string, timestamp timestamp_ntz, close double")


def test_alert_shares_and_priorities(spark):
    alerts = alerts_frame(spark)
    shares = {r.anomaly_type: (r.alerts, r.percent) for r in reports.alert_type_distribution(alerts).collect()}
    assert shares == {"price_spike": (3, 75.0), "volume_shock": (1, 25.0)}
    summary = reports.alert_priority_summary(alerts).first().asDict()
    assert (summary["total"], summary["high"], summary["medium"]) == (4, 3, 1)
    assert reports.alert_priority_summary(alerts.limit(0)).first()["total"] == 0


def test_top_tickers_break_ties_by_name_and_carry_their_alerts(spark):
    bars = series(spark)
    assert [tuple(r) for r in reports.top_tickers(bars, 2).orderBy("rank").collect()] == [(1, "A", 3), (2, "B", 2)]
    trend = reports.price_trend_with_alerts(bars, alerts_frame(spark), 2).orderBy("ticker", "timestamp").collect()
    assert [(r.ticker, r.close, r.severity) for r in trend] == [
        ("A", 1.0, 4.0), ("A", 2.0, 3.5), ("A", 3.0, None), ("B", 4.0, 3.0), ("B", 5.0, None),
    ]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([0.0, 1.0, 1.9, 4.0, math.inf, math.nan, None], [(0.0, 2.0, 3), (2.0, 4.0, 1)]),
        ([3.0, 3.0], [(2.5, 3.0, 0), (3.0, 3.5, 2)]),  # a single value widens the range
        ([None], []),
    ],
)
def test_histogram_counts_finite_values(spark, values, expected):
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    bins = reports.histogram(frame, "x", bins=2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.rows) for r in bins] == expected


def test_density_of_two_values(spark):
    frame = spark.createDataFrame([(0.0,), (2.0,)], "x double")
    found = reports.density_curve(frame, "m", "x", points=3, bins=4).orderBy("point").collect()
    h = math.sqrt(2) * 2 ** -0.2

    def density(at):
        return 0.5 / h * sum(math.exp(-0.5 * ((at - x) / h) ** 2) / math.sqrt(2 * math.pi) for x in (0, 2))

    assert [r.density for r in found] == pytest.approx([density(0), density(1), density(2)])
    assert reports.density_curve(frame.limit(1), "m", "x").count() == 0


def test_return_stats_and_volatility(spark):
    rows = [("A", 0.01, 0.3), ("A", 0.03, 0.1), ("B", None, 0.1)]
    frame = spark.createDataFrame(rows, "ticker string, daily_return double, volatility_20d double")
    stats = reports.return_stats(frame).first()
    assert (stats[0], stats[1], stats[2]) == (3, pytest.approx(2.0), pytest.approx(math.sqrt(2)))
    assert [tuple(r) for r in reports.volatility_by_ticker(frame).collect()] == [("B", 0.1), ("A", 0.2)]


def test_sample_has_its_size_and_repeats(spark):
    rows = [("A", DAY + dt.timedelta(i), 1.0, 1.0, None if i % 2 else 1.0) for i in range(40)]
    frame = spark.createDataFrame(
        rows, "ticker string, timestamp timestamp_ntz, volume_ma_20 double, volatility_20d double, vwap_premium double"
    )
    first = reports.volume_volatility_sample(frame, size=7).collect()
    again = reports.volume_volatility_sample(frame.repartition(5), size=7).collect()
    assert len(first) == 7 and first == again
    assert reports.volume_volatility_sample(frame, size=100).count() == 20  # the complete rows


def test_profile_of_landed_bars(spark):
    rows = [("A", DAY, 2.0), ("A", DAY + dt.timedelta(1), math.nan), (None, DAY, 5.0)]
    frame = spark.createDataFrame(rows, "ticker string, timestamp timestamp_ntz, close double")
    found = {(r.level, r.ticker): (r.rows, r.min_close, r.max_close) for r in reports.ingest_profile(frame).collect()}
    assert found[("total", None)] == (3, 2.0, 5.0)
    assert found[("ticker", "A")] == (2, 2.0, 2.0)

"""Example tests of indicators and detectors on small hand-built bars."""

from __future__ import annotations

import datetime as dt
import math

from conftest import bars_frame, flat_bars, weekdays
from pyspark.sql import functions as F

from barwise.operators.anomalies import alert_changes, find_anomalies
from barwise.operators.clean import clean_bars_positioned
from barwise.operators.features import build_features_positioned
from barwise.operators.sequence import CHUNK, POS, with_positions
from barwise.plans.chain import run_chain


def _alerts(spark, rows, chunk_rows=1_000_000):
    return run_chain(bars_frame(spark, rows), chunk_rows=chunk_rows).alerts.collect()


def test_warm_up_drops_first_twenty_rows(spark):
    assert run_chain(bars_frame(spark, flat_bars(20))).featured.count() == 0
    assert run_chain(bars_frame(spark, flat_bars(21))).featured.count() == 1


def test_flat_range_gives_no_featured_rows(spark):
    rows = [(t, d, 100.0, 100.0, 100.0, 100.0, v) for t, d, _, _, _, _, v in flat_bars(25)]
    assert run_chain(bars_frame(spark, rows)).featured.count() == 0


def test_flat_close_never_alerts(spark):
    assert _alerts(spark, flat_bars(45, close=100.1)) == []


def test_precedence_price_spike_over_divergence(spark):
    rows = flat_bars(40)
    t, d, o, _, _, _, v = rows[-1]
    rows[-1] = (t, d, o, 121.0, 119.0, 120.0, v)
    out = _alerts(spark, rows)
    assert len(out) == 1
    assert out[0].anomaly_type == "Price Spike" and out[0].priority == "HIGH"
    assert math.isclose(out[0].severity, 4.248529, rel_tol=1e-6)
    assert math.isclose(out[0].vwap_premium, 19.402985, rel_tol=1e-6)


def test_second_warm_up_leaves_only_divergence(spark):
    rows = flat_bars(39)
    t, d, o, _, _, _, v = rows[-1]
    rows[-1] = (t, d, o, 121.0, 119.0, 120.0, v)
    out = _alerts(spark, rows)
    assert len(out) == 1
    assert out[0].anomaly_type == "VWAP Divergence"
    assert math.isclose(out[0].severity, 19.387755, rel_tol=1e-6)
    assert out[0].volume_ratio is None


def test_volume_shock_without_cleaning(spark):
    rows = flat_bars(40)
    t, d, o, h, lo, c, _ = rows[-1]
    rows[-1] = (t, d, o, h, lo, c, 7000)
    raw = bars_frame(spark, rows).withColumn("is_clean", F.lit(True))
    positioned = with_positions(raw.drop("seq", "landed_at"), ["ticker"], "timestamp")
    positioned = positioned.withColumn("volume", positioned["volume"].cast("double"))
    featured = build_features_positioned(positioned)
    out = find_anomalies(featured).collect()
    assert [(r.anomaly_type, round(r.severity, 6)) for r in out] == [("Volume Shock", 5.384615)]


def test_cap_hides_a_shock(spark):
    rows = flat_bars(40)
    t, d, o, h, lo, c, _ = rows[-1]
    rows[-1] = (t, d, o, h, lo, c, 7000)
    result = run_chain(bars_frame(spark, rows))
    last = result.clean.orderBy("timestamp").collect()[-1]
    assert math.isclose(last.volume, 3996.049894, rel_tol=1e-9)
    assert result.alerts.count() == 0


def test_one_alert_per_bar_and_unique_keys(spark):
    rows = flat_bars(60) + flat_bars(45, ticker="U", close=50.0)
    rows[45] = (rows[45][0], rows[45][1], 100.0, 131.0, 129.0, 130.0, 9000)
    alerts = run_chain(bars_frame(spark, rows)).alerts
    assert alerts.count() == alerts.select("ticker", "timestamp").distinct().count()


def test_results_do_not_depend_on_chunk_size(spark):
    rows = flat_bars(70) + flat_bars(33, ticker="U", close=50.0)
    for i in (25, 41, 55):
        t, d, o, _, _, _, v = rows[i]
        rows[i] = (t, d, o, 100.0 + i + 1, 100.0 + i - 1, 100.0 + i, v * (i % 7 + 1))
    raw = bars_frame(spark, rows)
    whole = run_chain(raw, chunk_rows=1_000_000).alerts.collect()
    for chunk_rows in (21, 22, 30, 64):
        chunked = run_chain(raw, chunk_rows=chunk_rows).alerts.collect()
        assert [(r.ticker, r.timestamp, r.anomaly_type) for r in chunked] == [
            (r.ticker, r.timestamp, r.anomaly_type) for r in whole
        ]
        # running sums add chunk totals in a different order: equal up to rounding
        for a, b in zip(chunked, whole):
            for name, value in a.asDict().items():
                if isinstance(value, float):
                    assert math.isclose(value, b[name], rel_tol=1e-12, abs_tol=1e-12), name
                else:
                    assert value == b[name], name


def test_positions_are_dense_per_ticker(spark):
    rows = flat_bars(12) + flat_bars(5, ticker="U")
    clean_pos = clean_bars_positioned(bars_frame(spark, rows))
    by_ticker = {}
    for r in clean_pos.select("ticker", "timestamp", POS).collect():
        by_ticker.setdefault(r.ticker, []).append((r.timestamp, r[POS]))
    for items in by_ticker.values():
        assert [p for _, p in sorted(items)] == list(range(len(items)))
    assert CHUNK not in clean_pos.columns


def test_alert_changes_between_two_alert_sets(spark):
    schema = "ticker string, timestamp timestamp_ntz, anomaly_type string, severity double"
    days = weekdays(6)
    before = [
        ("A", days[0], "Price Spike", 4.0),  # unchanged
        ("A", days[1], "Volume Shock", 6.0),  # only the severity moves
        ("A", days[2], "VWAP Divergence", 2.5),  # becomes a price spike
        ("A", days[3], "Volume Shock", 5.5),  # goes away
        ("B", days[0], "Price Spike", 3.5),  # same timestamp, other ticker
    ]
    after = [
        ("A", days[0], "Price Spike", 4.0),
        ("A", days[1], "Volume Shock", 9.0),
        ("A", days[2], "Price Spike", 3.2),
        ("A", days[4], "Volume Shock", 5.1),  # new
        ("B", days[0], "Price Spike", 3.5),
        ("C", days[5], "VWAP Divergence", 2.1),  # a ticker with no earlier alerts
    ]
    got = alert_changes(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema)).collect()
    assert sorted((r.ticker, r.timestamp, r.change, r.old_type, r.new_type) for r in got) == [
        ("A", days[2], "retyped", "VWAP Divergence", "Price Spike"),
        ("A", days[3], "disappeared", "Volume Shock", None),
        ("A", days[4], "appeared", None, "Volume Shock"),
        ("C", days[5], "appeared", None, "VWAP Divergence"),
    ]


def test_late_spike_appears_in_alert_changes(spark):
    rows = flat_bars(40)
    t, d, o, h, lo, c, v = rows[-1]
    rows[-1] = (t, d, 130.0, 131.0, 129.0, 130.0, v)
    raw = bars_frame(spark, rows)
    landed = F.when(F.col("seq") == 40, F.lit(d + dt.timedelta(days=30))).otherwise(F.col("landed_at"))
    late = raw.withColumn("landed_at", landed)
    cutoff = d + dt.timedelta(days=1)
    before = run_chain(late.filter(F.col("landed_at") <= F.lit(cutoff)), ranked=False).alerts
    after = run_chain(late, ranked=False).alerts
    got = [(r.change, r.new_type) for r in alert_changes(before, after).collect()]
    assert got == [("appeared", "Price Spike")]

"""Scheduled, daily and list runs and the studies of alerts, against plain pandas."""

from __future__ import annotations

import datetime as dt
import glob
from itertools import product

import numpy as np
import pandas as pd
import pandas_chain as plain
import pytest
from conftest import bars_frame, data_dir, flat_bars, weekdays
from pyspark.sql import functions as F

from barwise.operators.quantiles import exact_medians
from barwise.plans import jobs, scheduled

PRICES = ["open", "high", "low", "close"]
BAR = ["ticker", "timestamp"]
AS_OF = pd.Timestamp(jobs.DEFAULT_AS_OF)
VALUES = [*PRICES, "adj_close", "volume"]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def raw(spark, folder):
    return spark.read.parquet(f"{folder}/price_bars.parquet").toPandas()


@pytest.fixture(scope="module")
def judged(raw):
    return plain.judged(plain.featured(plain.clean(raw))).sort_values(BAR)


@pytest.fixture(params=[None, "21"])
def chunks(spark, request):
    if request.param:
        spark.conf.set("barwise.sequence.chunkRows", request.param)
    yield
    spark.conf.unset("barwise.sequence.chunkRows")


def test_chain_equals_plain_pandas(spark, folder, raw, judged, chunks):
    plain.assert_equal(jobs.clean_landed_bars(spark, folder).toPandas(), plain.clean(raw), BAR)
    plain.assert_equal(jobs.featured_bars(spark, folder).toPandas(), plain.featured(plain.clean(raw)), BAR)
    found = judged[judged.anomaly_type.notna()].drop(columns=["_ma", "_ratio"])
    plain.assert_equal(jobs.alerts(spark, folder).toPandas(), found, BAR)


def test_bars_without_adjusted_close(spark, folder, raw):
    got = scheduled.unadjusted_run(spark, folder).toPandas()
    assert "adj_close" not in got.columns
    plain.assert_equal(got, plain.alerts(raw, PRICES), BAR)


def test_replayed_runs_see_what_had_landed(spark, folder, raw):
    want = [
        plain.alerts(raw[(raw.landed_at <= t) & (raw.timestamp <= t)]).assign(run_at=pd.Timestamp(t))
        for t in scheduled.MISSED_RUNS
    ]
    got = scheduled.replay_missed_runs(spark, folder).toPandas()
    plain.assert_equal(got, pd.concat(want), ["run_at", *BAR])


def test_a_late_bar_changes_the_alerts_of_later_runs_only(spark, scratch_dir):
    rows = flat_bars(45)
    days = weekdays(47)
    raw = bars_frame(spark, [*rows, ("T", days[44], 200, 201, 199, 200, 1000)]).toPandas()
    raw.loc[44, "close"] = float("nan")  # the first delivery of the last bar is unusable
    raw.loc[45, "landed_at"] = pd.Timestamp(days[46])
    landed = spark.createDataFrame(raw)
    times = [days[45], days[46]]
    first = scheduled.replay_runs(landed, times, scratch_dir + "/log")
    assert [(r.run_at, r.anomaly_type) for r in first.collect()] == [(days[46], "Price Spike")]
    again = scheduled.replay_runs(landed, times[1:], scratch_dir + "/log")  # a repeated run logs nothing twice
    assert again.count() == 1


def test_a_run_without_new_bars_logs_the_alerts_of_the_run_before(spark, scratch_dir):
    days = weekdays(48)
    spike = (days[44], 200, 201, 199, 200, 1000)
    landed = bars_frame(spark, [*flat_bars(44), ("T", *spike), *flat_bars(44, "U"), ("U", *spike), ("U", days[46], *spike[1:])])
    times = [days[45], days[46], days[47]]
    news = scheduled.runs_with_news(landed, times)
    assert {r.ticker: sorted(r.news) for r in news.collect()} == {"T": times[:1], "U": times[:2]}
    assert scheduled.seen_by_runs(landed, times, news).groupBy("ticker").count().collect() == [("T", 45), ("U", 45 + 46)]
    got = scheduled.replay_runs(landed, times, scratch_dir + "/log").filter(F.col("timestamp") == days[44])
    assert sorted((r.run_at, r.ticker) for r in got.collect()) == [(t, u) for t in times for u in "TU"]


def test_day_bars(spark, folder, raw):
    prices = [*PRICES, "adj_close"]
    usable = plain.usable(raw, prices).sort_values("timestamp")
    days = usable.groupby(["ticker", usable.timestamp.dt.normalize()])
    first_last = {"open": "first", "high": "max", "low": "min", "close": "last", "adj_close": "last", "volume": "sum"}
    want = plain.judged(plain.featured(plain.capped(days.agg(first_last).reset_index(), prices)))
    want = want[want.anomaly_type.notna()].drop(columns=["_ma", "_ratio"])
    plain.assert_equal(scheduled.daily_bar_run(spark, folder).toPandas(), want, BAR)


def test_every_list_gets_its_alerts(spark, folder, judged):
    lists = spark.read.parquet(f"{folder}/tracked_symbols.parquet").toPandas()[["list_name", "symbol"]]
    lists = lists.dropna().drop_duplicates().rename(columns={"symbol": "ticker"})
    found = judged[judged.anomaly_type.notna()].drop(columns=["_ma", "_ratio"])
    got = scheduled.watchlist_runs(spark, folder).toPandas()
    plain.assert_equal(got, found.merge(lists, on="ticker"), ["list_name", *BAR])


def test_a_list_without_alerts_is_an_empty_table(spark, scratch_dir):
    alerts = spark.createDataFrame([("A", 1.0)], "ticker string, severity double")
    tracked = spark.createDataFrame([("one", "A"), ("one", "A"), ("two", "B"), (None, "A")], "list_name string, symbol string")
    assert scheduled.list_alerts(alerts, tracked, scratch_dir).count() == 1
    empty = spark.read.parquet(f"{scratch_dir}/lists/0001")
    assert empty.count() == 0 and empty.columns == ["list_name", "ticker", "severity"]


def test_threshold_sweep(spark, folder, raw):
    featured, want = plain.featured(plain.clean(raw)), []
    for thresholds in product((2.5, 3.0, 3.5), (3.0, 5.0, 8.0), (2.0, 10.0, 25.0)):
        found = plain.judged(featured, *thresholds)
        found = found[found.anomaly_type.notna()]
        kinds = [(found.anomaly_type == k).sum() for k in ("Price Spike", "Volume Shock", "VWAP Divergence")]
        want.append((*thresholds, *kinds, len(found), found.ticker.nunique()))
    got = scheduled.threshold_counts(spark, folder).toPandas()
    plain.assert_equal(got, pd.DataFrame(want, columns=got.columns), list(got.columns[:3]))


def test_alert_outcomes(spark, folder, raw, judged, chunks):
    bars, want = plain.clean(raw).sort_values(BAR), []
    labels = judged[BAR].assign(label=judged.anomaly_type.fillna("No Alert"))
    for horizon in (1, 5, 20):
        ahead = bars.groupby("ticker").close.shift(-horizon) / bars.close - 1
        rows = labels.merge(bars[BAR].assign(ahead=ahead.where(np.isfinite(ahead))), on=BAR)
        for label in ("Price Spike", "Volume Shock", "VWAP Divergence", "No Alert"):
            own = rows[rows.label == label].ahead
            moves = own.dropna()
            medians = moves.median() * 100, moves.abs().median() * 100
            want.append((label, horizon, len(own), len(moves), *medians, (moves > 0).mean() if len(moves) else np.nan))
    got = scheduled.alert_outcomes(spark, folder).toPandas()
    plain.assert_equal(got, pd.DataFrame(want, columns=got.columns), ["anomaly_type", "horizon"])


def test_exact_medians(spark):
    rng = np.random.default_rng(8)
    groups = {"even": rng.normal(size=30_000), "odd": rng.normal(size=7), "ties": np.repeat([1.0, 5.0], 20_000), "one": [3.0]}
    rows = pd.concat([pd.DataFrame({"g": g, "x": v}) for g, v in groups.items()])
    table = spark.createDataFrame(rows).union(spark.createDataFrame([("even", None), ("none", None)], "g string, x double"))
    found = {r.g: r["median"] for r in exact_medians(table, ["g"], "x").collect()}
    assert found == {g: np.median(v) for g, v in groups.items()}


def test_episodes_of_alerts(spark, folder, judged, chunks):
    want = []
    for ticker, rows in judged.groupby("ticker"):
        run = (rows.anomaly_type != rows.anomaly_type.shift()).cumsum()
        for _, own in rows[rows.anomaly_type.notna()].groupby(run):
            peak = own.loc[own.severity.idxmax()]
            span = own.timestamp.iloc[0], own.timestamp.iloc[-1]
            ongoing = span[1] == rows.timestamp.iloc[-1]
            want.append((ticker, own.anomaly_type.iloc[0], *span, len(own), peak.severity, peak.timestamp, ongoing))
    got = scheduled.alerting_episodes(spark, folder).toPandas()
    plain.assert_equal(got, pd.DataFrame(want, columns=got.columns), ["ticker", "started_at"])


def test_status_of_tracked_symbols(spark, folder, raw):
    seen = raw[(raw.landed_at <= AS_OF) & (raw.timestamp <= AS_OF)]
    clean = plain.clean(seen).sort_values("timestamp")
    judged = plain.judged(plain.featured(clean)).sort_values("timestamp")
    got = scheduled.symbol_status(spark, folder).toPandas().set_index("symbol")
    tracked = spark.read.parquet(f"{folder}/tracked_symbols.parquet").toPandas().symbol.dropna().unique()
    assert sorted(got.index) == sorted(tracked)
    for symbol, row in got.iterrows():
        own = judged[judged.ticker == symbol]
        counts = [(t.ticker == symbol).sum() for t in (seen, clean)] + [len(own), own.anomaly_type.notna().sum()]
        assert [row.landed, row.clean, row.featured, row.alerts] == counts
        last = "alerting" if len(own) and own.anomaly_type.iloc[-1] else "quiet"
        lost = [s for s, n in zip(("not landed", "no clean bars", "no featured bars"), counts, strict=False) if not n]
        assert row.status == (lost[0] if lost else last)
        if counts[1]:
            assert row.last_close == clean[clean.ticker == symbol].close.iloc[-1]


def test_alerts_of_latest_deliveries(spark, folder, raw, judged):
    sides = judged[judged.anomaly_type.notna()], plain.alerts(raw.assign(seq=-raw.seq))
    first, latest = (dict(zip(zip(s.ticker, s.timestamp, strict=True), s.anomaly_type, strict=True)) for s in sides)
    want = {(*k, first.get(k), latest.get(k)) for k in {*first, *latest} if first.get(k) != latest.get(k)}
    rows = scheduled.revision_impact(spark, folder).collect()
    assert {(r.ticker, pd.Timestamp(r.timestamp), r.first_type, r.revised_type) for r in rows} == want
    names = {(True, False): "appeared", (False, True): "vanished", (False, False): "retyped"}
    assert all(r.change == names[r.first_type is None, r.revised_type is None] for r in rows)


def test_sources_are_compared_over_their_shared_days(spark):
    days = weekdays(6)
    schema = "ticker string, timestamp timestamp_ntz, close double, volume bigint"
    landed = [("A", days[i], 10.0, 5) for i in (0, 1, 2, 4)] + [("L", days[0], 1.0, 1)]
    fetched = [("A", days[1], 11.0, 5), ("A", days[3], 10.0, 5), ("A", days[4], 10.0, 6), ("A", days[5], 1.0, 1), ("F", days[0], 1.0, 1)]
    found = scheduled.compared_days(spark.createDataFrame(landed, schema), spark.createDataFrame(fetched, schema))
    rows = {r.ticker: tuple(r)[1:] for r in found.collect()}
    assert rows["A"][:7] == (4, 4, 2, 1, 1, 1, 1) and np.isclose(rows["A"][7], (1 - 10 / 11) * 50)
    assert rows["L"] == (1, 0, 0, 0, 0, 0, 0, None) and rows["F"] == (0, 1, 0, 0, 0, 0, 0, None)

"""The chain of cleaning, indicators and detectors in plain pandas, for comparison.

Written from the rules alone and one ticker at a time; nothing of the library is used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

WINDOW_COLUMNS = ["price_ma_20", "price_std_20", "z_score"]


def usable(bars: pd.DataFrame, prices: list[str]) -> pd.DataFrame:
    rows = bars[["seq", "ticker", "timestamp", *prices, "volume"]].dropna().sort_values("seq")
    rows = rows.drop_duplicates(["ticker", "timestamp"])
    rows = rows[((rows[prices] >= 0) & (rows[prices] <= 10_000)).all(axis=1)]
    high, low = rows[["high", "low"]].max(axis=1), rows[["high", "low"]].min(axis=1)
    return rows.assign(high=high, low=low, volume=rows.volume.astype(float)).drop(columns="seq")


def capped(rows: pd.DataFrame, prices: list[str]) -> pd.DataFrame:
    volumes = rows.groupby("ticker").volume
    cap = volumes.transform("mean") + 3 * volumes.transform("std")
    volume = rows.volume.where(~(volumes.transform("std") > 0) | (rows.volume <= cap), cap)
    return rows.assign(volume=volume, **{p: np.rint(rows[p] * 100) / 100 for p in prices})


def clean(bars: pd.DataFrame, prices=("open", "high", "low", "close", "adj_close")) -> pd.DataFrame:
    return capped(usable(bars, list(prices)), list(prices))


def rolled(values: np.ndarray, n: int, how) -> np.ndarray:
    """``how`` over each full window of finite values, else missing."""
    out = np.full(len(values), np.nan)
    if len(values) >= n:
        windows = np.lib.stride_tricks.sliding_window_view(values, n)
        fine = np.isfinite(windows).all(axis=1)
        out[n - 1 :][fine] = how(windows[fine])
    return out


def mean(w):
    return w.mean(axis=1)


def deviation(w):
    return np.where(w.max(axis=1) == w.min(axis=1), 0.0, w.std(axis=1, ddof=1))


def before(values: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([np.full(min(n, len(values)), np.nan), values[:-n]])


def indicators(rows: pd.DataFrame) -> pd.DataFrame:
    """All indicators of one ticker's clean bars."""
    rows = rows.sort_values("timestamp").reset_index(drop=True)
    high, low, close, volume = (rows[c].to_numpy(float) for c in ("high", "low", "close", "volume"))
    with np.errstate(all="ignore"):
        daily = close / before(close, 1) - 1
        typical = (high + low + close) / 3
        vwap = np.cumsum(typical * volume) / np.cumsum(volume)
        top, bottom, usual = rolled(high, 5, lambda w: w.max(axis=1)), rolled(low, 5, lambda w: w.min(axis=1)), rolled(volume, 20, mean)
        return rows.assign(
            daily_return=daily, log_return=np.log(close / before(close, 1)), typical_price=typical, vwap=vwap,
            returns_5d=close / before(close, 5) - 1, returns_20d=close / before(close, 20) - 1,
            volatility_5d=rolled(daily, 5, deviation), volatility_20d=rolled(daily, 20, deviation),
            vwap_premium=(close - vwap) / vwap * 100, volume_ma_5=rolled(volume, 5, mean), volume_ma_20=usual,
            volume_ratio=volume / usual, high_low_range=(high - low) / close * 100, high_5d=top, low_5d=bottom,
            price_position=(close - bottom) / (top - bottom) * 100,
            day_of_week=rows.timestamp.dt.dayofweek, month=rows.timestamp.dt.month,
        )


def featured(cleaned: pd.DataFrame) -> pd.DataFrame:
    parts = [indicators(rows).dropna() for _, rows in cleaned.groupby("ticker")]
    return pd.concat(parts, ignore_index=True) if parts else cleaned


def statistics(rows: pd.DataFrame) -> pd.DataFrame:
    """What the detectors look at, for one ticker's featured bars."""
    close, volume = rows.close.to_numpy(float), rows.volume.to_numpy(float)
    usual, spread, shares = rolled(close, 20, mean), rolled(close, 20, deviation), rolled(volume, 20, mean)
    with np.errstate(all="ignore"):
        z = np.where(spread > 0, (close - usual) / spread, np.nan)
        return rows.assign(price_ma_20=usual, price_std_20=spread, z_score=z, _ma=shares, _ratio=volume / shares)


def judged(rows: pd.DataFrame, price=3.0, volume=5.0, vwap=2.0) -> pd.DataFrame:
    """Featured bars with their alert's type and severity; no type where there is none."""
    rows = pd.concat([statistics(r) for _, r in rows.groupby("ticker")], ignore_index=True)
    tests = [rows.z_score.abs() > price, rows._ratio > volume, rows.vwap_premium.abs() > vwap]
    kind = np.select(tests, ["Price Spike", "Volume Shock", "VWAP Divergence"], None)
    severity = np.select(tests, [rows.z_score.abs(), rows._ratio, rows.vwap_premium.abs()], np.nan)
    other = kind != "Price Spike"
    return rows.assign(
        anomaly_type=kind, severity=severity,
        volume_ma_20=np.where(other, rows._ma, rows.volume_ma_20), volume_ratio=np.where(other, rows._ratio, rows.volume_ratio),
    )


def alerts(bars: pd.DataFrame, prices=("open", "high", "low", "close", "adj_close"), **thresholds) -> pd.DataFrame:
    found = judged(featured(clean(bars, prices)), **thresholds)
    return found[found.anomaly_type.notna()].drop(columns=["_ma", "_ratio"])


def assert_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    """Equal rows by ``keys``; numbers to one part in a billion. ``want`` names the columns."""
    assert len(got) == len(want)
    got, want = (d.sort_values(keys).reset_index(drop=True) for d in (got, want))
    for name in want.columns:
        a, b = got[name], want[name]
        if b.dtype.kind in "fiu":
            a, b = a.to_numpy(float), b.to_numpy(float)
            assert np.all(np.isclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True)), name
        else:
            assert (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None))[b.notna()].all(), name
            assert (a.isna() == b.isna()).all(), name

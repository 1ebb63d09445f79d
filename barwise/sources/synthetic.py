"""Seeded stand-in bars, generated as a distributed table.

Used only when asked, when no tracked symbol yields vendor data. Each symbol
gets one bar per weekday from ``end - days`` to ``end`` inclusive: a random
walk of daily steps within ±3 %, open within 1 % of close, high and low up to
1 % beyond them, volume from 1 to 50 million shares and ``adj_close = close``.
Random numbers are uniform values derived from a 64-bit hash of the seed, the
symbol, the day and the purpose, so the table is the same for the same seed
on any cluster and each task generates its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.exprs import round_half_even

# Starting prices of well-known symbols; others start uniformly in 50–500.
BASE_PRICES = {"AAPL": 175.0, "GOOGL": 140.0, "MSFT": 370.0, "AMZN": 185.0, "TSLA": 250.0}
DAILY_STEP = 0.03
OPEN_SPREAD = 0.01
WICK = 0.01
VOLUME_RANGE = (1_000_000, 50_000_000)


def _uniform(seed: int, purpose: str, *cols: str) -> Column:
    """A uniform value in [0, 1) from a hash of the seed, ``purpose`` and ``cols``."""
    bits = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return (bits.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def synthetic_bars(symbols: DataFrame, end: dt.date, days: int = 30, seed: int = 0) -> DataFrame:
    """Raw bars for every distinct ``symbol`` of ``symbols``."""
    start = end - dt.timedelta(days=days)
    names = symbols.select(F.col("symbol").alias("ticker")).filter(F.col("ticker").isNotNull()).distinct()
    day = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    rows = names.select("ticker", day.alias("day")).filter(F.weekday("day") < 5)
    fixed = F.lit(None).cast("double")
    for name, price in BASE_PRICES.items():
        fixed = F.when(F.col("ticker") == name, F.lit(price)).otherwise(fixed)
    base = F.coalesce(fixed, 50.0 + 450.0 * _uniform(seed, "base", "ticker"))
    step = -DAILY_STEP + 2 * DAILY_STEP * _uniform(seed, "step", "ticker", "day")
    # one symbol holds at most days + 1 rows, so a per-symbol window is bounded
    so_far = Window.partitionBy("ticker").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_level", base * F.exp(F.sum(F.log1p(step)).over(so_far)))
    close = round_half_even("_level")
    rows = rows.withColumn("close", close)
    rows = rows.withColumn(
        "open", round_half_even(F.col("close") * (1 + (-OPEN_SPREAD + 2 * OPEN_SPREAD * _uniform(seed, "open", "ticker", "day"))))
    )
    lo_v, hi_v = VOLUME_RANGE
    return rows.select(
        F.to_timestamp_ntz(F.date_format("day", "yyyy-MM-dd")).alias("timestamp"),
        "ticker",
        "open",
        round_half_even(F.greatest("open", "close") * (1 + WICK * _uniform(seed, "high", "ticker", "day"))).alias("high"),
        round_half_even(F.least("open", "close") * (1 - WICK * _uniform(seed, "low", "ticker", "day"))).alias("low"),
        "close",
        F.col("close").alias("adj_close"),
        (F.lit(lo_v) + F.floor(_uniform(seed, "volume", "ticker", "day") * (hi_v - lo_v + 1))).cast("long").alias("volume"),
    )

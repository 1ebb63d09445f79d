"""Day bars from intraday bars."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_bars(bars: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """One bar per key and calendar date, at midnight: the first open, the last close and
    adjusted close, the highest high, the lowest low and all volume.

    First and last come from ``min_by`` and ``max_by``, so a day of one-second bars shrinks
    to one row in each task before anything is shuffled. Days without bars stay out. A
    ticker with one bar a day at midnight keeps its bars as they are.
    """
    midnight = F.col("timestamp").cast("date").cast("timestamp_ntz")
    latest = F.max_by(F.struct("close", "adj_close"), "timestamp")
    rolled = bars.groupBy(*keys, midnight.alias("_day")).agg(
        F.min_by("open", "timestamp").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        latest.alias("_latest"),
        F.sum("volume").alias("volume"),
    )
    return rolled.select(
        *keys, F.col("_day").alias("timestamp"), "open", "high", "low",
        F.col("_latest.close").alias("close"), F.col("_latest.adj_close").alias("adj_close"), "volume",
    )

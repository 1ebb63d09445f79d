"""Runs of consecutive alerting bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.sequence import DEFAULT_CHUNK_ROWS, HALO, POS, chunk_window, with_chunks, with_running_sums


def alert_episodes(judged: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """One row per longest unbroken run of a ticker's bars that alert with one type.

    ``judged`` has every featured bar: ``ticker, timestamp, _pos``, and ``anomaly_type`` and
    ``severity``, ``NULL`` where the bar does not alert. A bar starts an episode when the one
    before has another type; running sums number the episodes, so one that lasts for
    millions of bars spans chunks. ``ongoing`` tells whether the ticker's last bar is in it.
    """
    rows = with_chunks(judged.select("ticker", "timestamp", "anomaly_type", "severity", POS), 1, chunk_rows)
    before = F.lag("anomaly_type").over(chunk_window(["ticker"]))
    starts = F.col("anomaly_type").isNotNull() & ~F.col("anomaly_type").eqNullSafe(before)
    rows = with_running_sums(rows.withColumn("_starts", starts), ["ticker"], {"_episode": F.col("_starts").cast("double")})
    last = judged.groupBy("ticker").agg(F.max(POS).alias("_last"))
    peak = F.min(F.struct((-F.col("severity")).alias("least"), F.col("timestamp").alias("at")))
    episodes = rows.filter(~F.col(HALO) & F.col("anomaly_type").isNotNull()).groupBy("ticker", "anomaly_type", "_episode")
    episodes = episodes.agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        F.count(F.lit(1)).alias("bars"),
        peak.alias("_peak"),
        F.max(POS).alias("_end"),
    )
    return episodes.join(last, "ticker").select(
        "ticker",
        "anomaly_type",
        "started_at",
        "ended_at",
        "bars",
        (-F.col("_peak.least")).alias("peak_severity"),
        F.col("_peak.at").alias("peak_at"),
        (F.col("_end") == F.col("_last")).alias("ongoing"),
    )

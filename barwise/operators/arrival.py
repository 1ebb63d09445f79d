"""Bars judged as they arrive: only by what had landed in time, and only by earlier bars.

A row is late when a later bar of its ticker landed more than the grace period before it.
Late rows are ignored, so a bar is settled once its ticker's horizon has passed it, and
nothing that lands afterwards changes its indicators or its alert.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS, ntz_literal
from barwise.operators.anomalies import Thresholds, find_anomalies, window_statistics, with_joined_statistics
from barwise.operators.clean import (
    CLEAN_COLUMNS,
    capped_volume,
    flag_clean,
    nans_to_nulls,
    round_prices,
    usable_bars,
    within_price_bounds,
)
from barwise.operators.features import build_features_positioned
from barwise.operators.sequence import (
    CHUNK,
    HALO,
    POS,
    chunk_window,
    with_chunks,
    with_positions,
    with_running_sums,
)
from barwise.sinks.files import write_table

GRACE = dt.timedelta(minutes=2)
# The frames below spell the grace period out: rows landed more than two minutes before.
_MORE_THAN_GRACE = "INTERVAL '0 00:02:00.000001' DAY TO SECOND"


def valid_rows(raw: DataFrame) -> DataFrame:
    """Landed rows that are complete, plausibly priced and not dated after they landed."""
    rows = nans_to_nulls(raw).na.drop(how="any", subset=["ticker", "timestamp", *PRICE_COLUMNS, "volume"])
    return rows.filter(within_price_bounds(PRICE_COLUMNS) & (F.col("timestamp") <= F.col("landed_at")))


def horizons(valid: DataFrame, reached: dt.datetime, name: str) -> DataFrame:
    """Per ticker, the time before which every row that lands from ``reached`` on is late."""
    seen = valid.filter(F.col("landed_at") < ntz_literal(reached - GRACE))
    return seen.groupBy("ticker").agg(F.max("timestamp").alias(name))


def without_late_rows(valid: DataFrame) -> DataFrame:
    """Drop the late rows of :func:`valid_rows`.

    A ticker's rows are looked at per hour of landing. What landed in earlier hours is one
    small row per hour, carried forward; only rows of an hour's last two minutes are copied
    into the next hour, where some rows are too close to them.
    """
    hour = F.datediff("landed_at", F.lit("1970-01-01")) * 24 + F.hour("landed_at")
    close = F.minute("landed_at") >= 58
    rows = valid.withColumns({"_hour": hour, "_close": close})
    tops = rows.groupBy("ticker", "_hour").agg(
        F.max("timestamp").alias("_top"), F.max(F.when(~F.col("_close"), F.col("timestamp"))).alias("_early")
    )
    hours = tops.select("ticker", "_hour").unionByName(tops.select("ticker", (F.col("_hour") + 1).alias("_hour")))
    tops = hours.distinct().join(tops, ["ticker", "_hour"], "left")
    by_hour = "PARTITION BY ticker ORDER BY _hour RANGE BETWEEN"
    carried = tops.select(
        "ticker",
        "_hour",
        F.expr(
            f"greatest(max(_top) OVER ({by_hour} UNBOUNDED PRECEDING AND 2 PRECEDING), "
            f"max(_early) OVER ({by_hour} 1 PRECEDING AND 1 PRECEDING))"
        ).alias("_carried"),
    )
    copies = F.when(F.col("_close"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    copied = rows.withColumn("_copy", F.explode(copies)).withColumn("_hour", F.col("_hour") + F.col("_copy"))
    within = F.expr(
        "max(timestamp) OVER (PARTITION BY ticker, _hour ORDER BY landed_at "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {_MORE_THAN_GRACE} PRECEDING)"
    )
    judged = copied.withColumn("_within", within).filter("_copy = 0").join(carried, ["ticker", "_hour"])
    latest = F.greatest("_within", "_carried")
    return judged.filter(latest.isNull() | (latest <= F.col("timestamp"))).select(*valid.columns)


def capped_so_far(bars: DataFrame, chunk_rows: int) -> DataFrame:
    """Like :func:`barwise.operators.clean.capped_and_rounded`, but each bar's volume cap comes
    from its ticker's bars up to and including it."""
    rows = with_chunks(with_positions(bars, ["ticker"], "timestamp"), 0, chunk_rows)
    volume = F.col("volume").cast("double")
    rows = with_running_sums(rows, ["ticker"], {"_sum": volume, "_squares": volume * volume})
    n = F.col(POS) + 1
    spread = F.greatest(F.col("_squares") - F.col("_sum") * F.col("_sum") / n, F.lit(0.0))
    deviation = F.when(n > 1, F.sqrt(spread / F.nullif(n - 1, F.lit(0))))
    rows = rows.withColumn("volume", capped_volume(F.col("volume"), F.col("_sum") / n, deviation))
    return flag_clean(round_prices(rows, prices=PRICE_COLUMNS)).drop(CHUNK, HALO).select(*CLEAN_COLUMNS, POS)


def alerts_on_arrival(
    valid: DataFrame, folder: str, chunk_rows: int, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """The alert of every bar of :func:`valid_rows`, judged by bars up to its own time.
    Stages are stored in ``folder``."""
    clean = capped_so_far(usable_bars(without_late_rows(valid)), chunk_rows)
    clean = write_table(clean, os.path.join(folder, "clean"))
    statistics = window_statistics(chunk_window(["ticker"]))
    featured = build_features_positioned(clean, ["ticker"], True, chunk_rows, statistics)
    featured = write_table(featured, os.path.join(folder, "featured"))
    featured = with_joined_statistics(featured, ["ticker"], os.path.join(folder, "featured-chunks"))
    return find_anomalies(featured, thresholds, ["ticker"], chunk_rows=chunk_rows, ranked=False)

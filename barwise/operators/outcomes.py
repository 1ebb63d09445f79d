"""How prices moved after alerts, and what other thresholds would have raised.

Both read the detector statistics of every featured bar once.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.exprs import div, finite_or_null
from barwise.operators.anomalies import (
    PRICE_SPIKE,
    VOLUME_SHOCK,
    VWAP_DIVERGENCE,
    Thresholds,
    alert_type,
    detector_frame,
)
from barwise.operators.quantiles import exact_medians
from barwise.operators.sequence import DEFAULT_CHUNK_ROWS, HALO, POS, chunk_window, with_lookahead

NO_ALERT = "No Alert"
LABELS = (PRICE_SPIKE, VOLUME_SHOCK, VWAP_DIVERGENCE, NO_ALERT)
HORIZONS = (1, 5, 20)

PRICE_THRESHOLDS = (2.5, 3.0, 3.5)
VOLUME_THRESHOLDS = (3.0, 5.0, 8.0)
VWAP_THRESHOLDS = (2.0, 10.0, 25.0)


def forward_returns(
    clean: DataFrame, horizons: Sequence[int] = HORIZONS, chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """``ticker, timestamp, horizon, forward_return`` of every clean bar: its ticker's close
    ``horizon`` rows later against its own, ``NULL`` where that row or a finite value is
    missing. ``clean`` carries positions."""
    rows = with_lookahead(clean.select("ticker", "timestamp", "close", POS), max(horizons), chunk_rows)
    later = chunk_window(["ticker"])
    returns = {f"_{h}": finite_or_null(div(F.lead("close", h).over(later), "close") - 1) for h in horizons}
    pairs = [F.struct(F.lit(h).alias("horizon"), F.col(f"_{h}").alias("forward_return")) for h in horizons]
    return rows.withColumns(returns).filter(~F.col(HALO)).select("ticker", "timestamp", F.inline(F.array(*pairs)))


def labelled_outcomes(
    clean: DataFrame, featured: DataFrame, thresholds: Thresholds = Thresholds(), chunk_rows: int = DEFAULT_CHUNK_ROWS
) -> DataFrame:
    """``anomaly_type, horizon, forward_return`` of every featured bar and horizon. Both
    stages carry positions."""
    label = F.coalesce(alert_type(thresholds), F.lit(NO_ALERT)).alias("anomaly_type")
    bars = detector_frame(featured, chunk_rows=chunk_rows).select("ticker", "timestamp", label)
    outcomes = forward_returns(clean, chunk_rows=chunk_rows)
    return bars.join(outcomes, ["ticker", "timestamp"]).drop("ticker", "timestamp")


def outcome_summary(outcomes: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """One row per label and horizon, also where no bar has the label: bars, those with a
    forward return, the median return and median absolute return in percent, and the share
    of returns above zero."""
    keys = ["anomaly_type", "horizon"]
    every = outcomes.sparkSession.createDataFrame(list(product(LABELS, horizons)), "anomaly_type string, horizon int")
    counts = outcomes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("bars"),
        F.count("forward_return").alias("outcomes"),
        F.avg((F.col("forward_return") > 0).cast("double")).alias("up_share"),
    )
    moves = exact_medians(outcomes, keys, "forward_return").withColumnRenamed("median", "_move")
    sizes = outcomes.withColumn("_size", F.abs("forward_return"))
    sizes = exact_medians(sizes, keys, "_size").withColumnRenamed("median", "_size")
    joined = every.join(counts, keys, "left").join(moves, keys, "left").join(sizes, keys, "left")
    return joined.select(
        *keys,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("bars", "outcomes")],
        (F.col("_move") * 100).alias("median_return_pct"),
        (F.col("_size") * 100).alias("median_abs_return_pct"),
        "up_share",
    )


def threshold_sweep(
    featured: DataFrame,
    price: Sequence[float] = PRICE_THRESHOLDS,
    volume: Sequence[float] = VOLUME_THRESHOLDS,
    vwap: Sequence[float] = VWAP_THRESHOLDS,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """The alerts that each combination of detector thresholds gives, one row each.

    A bar's statistics tell how many thresholds of each kind it exceeds. Bars are counted by
    ticker and these three numbers; every combination then sums the cells it covers, so the
    bars are read once for all of them. ``featured`` carries positions.
    """
    spark, frame = featured.sparkSession, detector_frame(featured, chunk_rows=chunk_rows)
    grid = {"_price": sorted(price), "_volume": sorted(volume), "_vwap": sorted(vwap)}
    values = {"_price": F.abs("z_score"), "_volume": F.col("_volume_ratio"), "_vwap": F.abs("vwap_premium")}
    over = {
        c: sum((F.coalesce(values[c] > t, F.lit(False)).cast("int") for t in steps), F.lit(0)) for c, steps in grid.items()
    }
    cells = frame.select("ticker", *[over[c].alias(c) for c in grid]).filter("_price + _volume + _vwap > 0")
    cells = cells.groupBy("ticker", *grid).agg(F.count(F.lit(1)).alias("_n"))
    names = ("price_threshold", "volume_threshold", "vwap_threshold")
    steps = [[(i, float(t)) for i, t in enumerate(s)] for s in grid.values()]
    rows = [tuple(x for pair in combination for x in pair) for combination in product(*steps)]
    schema = ", ".join(f"_{n} int, {n} double" for n in names)
    combinations = spark.createDataFrame(rows, schema)
    wanted = F.array(*[F.struct(*[F.lit(x).alias(c) for x, c in zip(r, combinations.columns, strict=True)]) for r in rows])
    kinds = ("price_spikes", "volume_shocks", "vwap_divergences")
    spread = cells.select("ticker", *grid, "_n", F.inline(wanted))
    kind = F.lit(None).cast("string")
    for column, name, output in reversed(list(zip(grid, names, kinds, strict=True))):  # the first kind wins
        kind = F.when(F.col(column) > F.col(f"_{name}"), output).otherwise(kind)
    spread = spread.withColumn("_kind", kind).filter("_kind IS NOT NULL")
    sums = [F.sum(F.when(F.col("_kind") == k, F.col("_n")).otherwise(0)).alias(k) for k in kinds]
    found = spread.groupBy(*names, "ticker").agg(*sums).groupBy(*names)
    found = found.agg(*[F.sum(k).alias(k) for k in kinds], F.count(F.lit(1)).alias("tickers"))
    counts = [F.coalesce(F.col(k), F.lit(0)) for k in kinds]
    return combinations.select(*names).join(found, list(names), "left").select(
        *names,
        *[c.alias(k) for c, k in zip(counts, kinds, strict=True)],
        sum(counts[1:], counts[0]).alias("alerts"),
        F.coalesce("tickers", F.lit(0)).alias("tickers"),
    )

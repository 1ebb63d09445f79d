"""Report tables: the numbers behind the run's charts and summaries.

Every report is an aggregation over the featured bars or the alerts; none
collects rows to the driver. Whole-table statistics (minimum, maximum, counts)
enter row-level expressions as scalar subqueries, which Spark evaluates once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.exprs import finite_or_null, nan_to_null
from barwise.operators.anomalies import PRIORITIES

HISTOGRAM_BINS = 50
DENSITY_POINTS = 200


def alert_type_distribution(alerts: DataFrame) -> DataFrame:
    """Alerts and share of all alerts, in percent, per anomaly type present."""
    counts = alerts.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("alerts"))
    # at most one row per anomaly type, so the total window sees a handful of rows
    total = F.sum("alerts").over(Window.partitionBy())
    return counts.select("anomaly_type", "alerts", (F.col("alerts") / total * 100).alias("percent"))


def alert_priority_summary(alerts: DataFrame) -> DataFrame:
    """Exactly one row: total alerts and counts per priority, zeros included."""
    levels = list(dict.fromkeys(PRIORITIES.values()))
    return alerts.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("priority") == level).alias(level.lower()) for level in levels],
    )


def top_tickers(featured: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` tickers with the most featured rows (ties by ticker), ranked from 1."""
    counts = featured.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.desc("rows"), "ticker").limit(k)
    # the top list holds at most k rows
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), "ticker")).cast("int")
    return top.select(rank.alias("rank"), "ticker", "rows")


def price_trend_with_alerts(featured: DataFrame, alerts: DataFrame, k: int = 3) -> DataFrame:
    """Close series of the top-``k`` tickers with each bar's alert, if any."""
    top = F.broadcast(top_tickers(featured, k).select("ticker"))  # at most k rows
    series = featured.join(top, on="ticker", how="left_semi").select("ticker", "timestamp", "close")
    marks = alerts.join(top, on="ticker", how="left_semi").select("ticker", "timestamp", "anomaly_type", "severity")
    return series.join(marks, on=["ticker", "timestamp"], how="left")


def histogram(values: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of the finite values of ``column``.

    Bin ``i`` covers ``[lo + (i-1)w, lo + iw)``; the last bin also holds the
    maximum. With a single distinct value the range is widened by 0.5 on each
    side. Every bin appears, empty ones with 0 rows.
    """
    spark = values.sparkSession
    x = values.select(finite_or_null(column).alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("s")).scalar()
    raw_lo, raw_hi = stats["lo"], stats["hi"]
    lo = F.when(raw_lo == raw_hi, raw_lo - 0.5).otherwise(raw_lo)
    hi = F.when(raw_lo == raw_hi, raw_hi + 0.5).otherwise(raw_hi)
    width = (hi - lo) / bins
    binned = x.select(F.least(F.floor((F.col("x") - lo) / width) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    # the bin axis has exactly `bins` rows
    axis = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = axis.select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
    )
    has_values = raw_lo.isNotNull()
    return (
        edges.filter(has_values)
        .join(F.broadcast(counts), on="bin", how="left")
        .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


def density_curve(
    values: DataFrame, measure: str, column: str, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Gaussian kernel density of the finite values of ``column``, scaled to
    histogram counts: ``w / h * sum(phi((g - x) / h))`` on ``points`` grid points
    from min to max, with Scott's bandwidth ``h = s * n^(-1/5)`` and bin width
    ``w = (max - min) / bins``.

    Each value adds its kernel to the grid points inside its own task, and the
    partial aggregation sums them per point, so only ``points`` rows per task
    reach the shuffle. Points that are over 39 bandwidths away are left out: there
    the kernel is exactly 0 as a double. No rows when there are fewer than 2 values
    or ``s = 0``.
    """
    x = values.select(finite_or_null(column).alias("x")).filter(F.col("x").isNotNull())
    stats = x.agg(
        F.struct(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("x").alias("s"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
        ).alias("stats")
    ).scalar()
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    h = s * F.pow(n, -0.2)
    step = (hi - lo) / (points - 1)
    curve = (n >= 2) & (s > 0)
    nearest, reach = (F.col("x") - lo) / step + 1, 39 * h / step
    first = F.greatest(F.floor(nearest - reach), F.lit(1))
    last = F.least(F.ceil(nearest + reach), F.lit(points))
    contributions = x.filter(curve).select(F.explode(F.sequence(first, last)).alias("point"), "x")
    z = (lo + (F.col("point") - 1) * step - F.col("x")) / h
    kernel = F.exp(-0.5 * z * z) / F.sqrt(F.lit(2 * 3.141592653589793))
    sums = contributions.groupBy("point").agg(F.sum(kernel).alias("_k"))
    grid = values.sparkSession.range(1, points + 1).toDF("point").filter(curve)
    sums = grid.join(sums, "point", "left").withColumn("_k", F.coalesce("_k", F.lit(0.0)))
    return sums.select(
        F.lit(measure).alias("measure"),
        F.col("point").cast("int").alias("point"),
        (lo + (F.col("point") - 1) * step).alias("x"),
        ((hi - lo) / bins / h * F.col("_k")).alias("density"),
    )


def return_stats(featured: DataFrame) -> DataFrame:
    """Pooled mean and sample standard deviation of daily returns in percent."""
    x = F.col("daily_return") * 100
    return featured.agg(
        F.count(F.lit(1)).alias("rows"),
        nan_to_null(F.avg(x)).alias("mean_return_pct"),
        nan_to_null(F.stddev_samp(x)).alias("std_return_pct"),
    )


def volatility_by_ticker(featured: DataFrame) -> DataFrame:
    """Mean 20-row volatility per ticker, calmest first."""
    return (
        featured.groupBy("ticker")
        .agg(F.avg("volatility_20d").alias("avg_volatility_20d"))
        .orderBy("avg_volatility_20d", "ticker")
    )


def volume_volatility_sample(featured: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """At most ``size`` complete bars, each equally likely, fixed by ``seed``.

    Rows are ranked by a seeded 64-bit hash of their key and the first ``size``
    are kept: a top-k that Spark runs as a per-task partial top-k, so the sample
    is exact in size and the same for the same input and seed.
    """
    cols = ["volume_ma_20", "volatility_20d", "vwap_premium"]
    complete = featured.na.drop(how="any", subset=cols)
    key = F.xxhash64(F.lit(seed), "ticker", "timestamp")
    return complete.orderBy(key, "ticker", "timestamp").limit(size).select("ticker", "timestamp", *cols)


def ticker_series(featured: DataFrame, column: str = "close") -> DataFrame:
    """One column of the featured bars per ticker in time order."""
    return featured.select("ticker", "timestamp", F.col(column).cast("double").alias("value")).orderBy(
        "ticker", "timestamp"
    )


def ingest_profile(bars: DataFrame) -> DataFrame:
    """Rows and close range per ticker, plus a total row; ``NaN`` closes are missing.

    One rollup: the ticker level and the grand total are computed in a single
    aggregation, told apart by ``grouping``.
    """
    close = nan_to_null("close")
    agg = bars.rollup("ticker").agg(
        F.grouping("ticker").alias("_total"),
        F.count(F.lit(1)).alias("rows"),
        F.min(close).alias("min_close"),
        F.max(close).alias("max_close"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, "total").otherwise("ticker").alias("level"),
        "ticker",
        "rows",
        "min_close",
        "max_close",
        "first_timestamp",
        "last_timestamp",
    )


def run_summary(raw: DataFrame, clean: DataFrame, featured: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row of stage row counts and the column counts of the outputs."""
    spark = raw.sparkSession
    one = spark.range(1)
    return one.select(
        raw.select(F.count(F.lit(1))).scalar().alias("raw_rows"),
        clean.select(F.count(F.lit(1))).scalar().alias("clean_rows"),
        featured.select(F.count(F.lit(1))).scalar().alias("featured_rows"),
        alerts.select(F.count(F.lit(1))).scalar().alias("alert_rows"),
        F.lit(len(featured.columns)).cast("int").alias("featured_columns"),
        F.lit(len(alerts.columns)).cast("int").alias("alert_columns"),
    )


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row with the row count of each named stage."""
    spark = stages[0][1].sparkSession
    return spark.range(1).select(*[df.select(F.count(F.lit(1))).scalar().alias(name) for name, df in stages])

"""Cleaning landed bars.

The steps run in a fixed order because each one changes what the next sees:

1. :func:`drop_missing` – a bar missing any value is unusable;
2. :func:`dedup_bars` – keep the first delivery of each ``(ticker, timestamp)``;
3. :func:`filter_price_bounds` – prices must lie in ``[0, 10000]``;
4. :func:`repair_high_low` – swap inverted high/low;
5. :func:`cap_volume` – cap volume bursts at mean + 3 sample deviations per ticker;
6. :func:`round_prices` – two decimals, half to even on the scaled value.

Missing values are dropped before deduplication, so a first delivery with a gap
yields to a later complete one, while bounds are checked after it, so a bad
first delivery removes the bar altogether. The cap sees only surviving rows.

:func:`clean_bars` composes the steps. Its positioned variant also returns each
bar's dense per-ticker position (see :mod:`barwise.operators.sequence`), which
the indicator stage reuses, so the chain shuffles the bars by ticker and month once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS, nan_to_null, round_half_even
from barwise.operators.sequence import BUCKET, POS, month_bucket, with_positions

BAR_KEY = ("ticker", "timestamp")
CLEAN_COLUMNS = ("ticker", "timestamp", "open", "high", "low", "close", "adj_close", "volume", "is_clean")

# Bounds of a plausible price, inclusive, and the width of the volume cap in
# sample standard deviations.
PRICE_FLOOR = 0.0
PRICE_CEILING = 10_000.0
CAP_DEVIATIONS = 3.0


def price_columns(df: DataFrame, candidates: Sequence[str] = PRICE_COLUMNS) -> list[str]:
    return [c for c in candidates if c in df.columns]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Turn ``NaN`` into ``NULL`` in every floating-point column."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: nan_to_null(c) for c in floats}) if floats else df


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a ``NULL`` or ``NaN`` in any of ``subset`` (default: every column).

    Infinity is a value and stays.
    """
    return df.na.drop(how="any", subset=list(subset) if subset is not None else None)


def dedup_bars(df: DataFrame, keys: Sequence[str] = BAR_KEY, first_by: str | Column = "seq") -> DataFrame:
    """Keep, per ``keys``, the row with the smallest ``first_by`` (landing order).

    Written as an aggregation with ``min_by`` so that repeated deliveries collapse
    in the map-side partial aggregation: a key delivered millions of times
    still sends one row per map task through the shuffle. ``NULL`` keys group
    together. ``first_by`` must be unique within a key for a deterministic result.
    """
    keys = list(keys)
    order = F.col(first_by) if isinstance(first_by, str) else first_by
    rest = [c for c in df.columns if c not in keys]
    # one min_by per column: numbers are aggregated by hash, where a struct of them needs a sort
    return df.groupBy(*keys).agg(*[F.min_by(c, order).alias(c) for c in rest]).select(*df.columns)


def filter_price_bounds(
    df: DataFrame, lo: float = PRICE_FLOOR, hi: float = PRICE_CEILING, prices: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows that are :func:`within_price_bounds`."""
    return df.filter(within_price_bounds(price_columns(df) if prices is None else prices, lo, hi))


def within_price_bounds(prices: Sequence[str], lo: float = PRICE_FLOOR, hi: float = PRICE_CEILING) -> Column:
    """Whether every price is present and within ``[lo, hi]``; ``NaN`` and infinities fall
    outside."""
    cond = F.lit(True)
    for p in prices:
        c = F.col(p)
        cond = cond & c.isNotNull() & ~F.isnan(c) & (c >= lo) & (c <= hi)
    return cond


def repair_high_low(df: DataFrame) -> DataFrame:
    """Swap ``high`` and ``low`` where both are present and ``high < low``.

    Both new values are computed from the old ones in a single projection.
    """
    h, lo = F.col("high"), F.col("low")
    inverted = h.isNotNull() & lo.isNotNull() & ~F.isnan(h) & ~F.isnan(lo) & (h < lo)
    return df.withColumns({"high": F.when(inverted, lo).otherwise(h), "low": F.when(inverted, h).otherwise(lo)})


def capped_volume(volume: Column, mean: Column, sd: Column, k: float = CAP_DEVIATIONS) -> Column:
    """``volume`` capped at ``mean + k * sd`` when ``sd > 0``; the result is a double."""
    cap = mean + F.lit(k) * sd
    v = volume.cast("double")
    return F.when(sd.isNotNull() & (sd > 0) & (v > cap), cap).otherwise(v)


def volume_stats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation of ``volume`` per key (partial aggregation)."""
    v = F.col("volume").cast("double")
    return df.groupBy(*keys).agg(F.avg(v).alias("_vol_mean"), F.stddev_samp(v).alias("_vol_sd"))


def bucket_volume_stats() -> list[Column]:
    """Per-bucket volume count, mean and sum of squared deviations (``_b_*``)."""
    v = F.col("volume").cast("double")
    return [
        F.count(v).alias("_b_n"),
        F.avg(v).alias("_b_mean"),
        F.coalesce(F.var_samp(v) * (F.count(v) - 1), F.lit(0.0)).alias("_b_m2"),
    ]


def merge_volume_stats(keys: Sequence[str]):
    """Per-key mean and sample standard deviation from per-bucket statistics,
    merged with the pairwise formula ``M2 = sum(M2_b + n_b (mean_b - mean)^2)``,
    which stays accurate for large volumes."""
    whole = Window.partitionBy(*keys)

    def merge(buckets: DataFrame) -> DataFrame:
        n = F.sum("_b_n").over(whole)
        mean = F.sum(F.col("_b_n") * F.col("_b_mean")).over(whole) / n
        rows = buckets.withColumns({"_vol_n": n, "_vol_mean": mean})
        m2 = F.sum(F.col("_b_m2") + F.col("_b_n") * F.pow(F.col("_b_mean") - F.col("_vol_mean"), 2)).over(whole)
        sd = F.when(F.col("_vol_n") > 1, F.sqrt(m2 / (F.col("_vol_n") - 1)))
        return rows.withColumn("_vol_sd", sd).drop("_vol_n")

    return merge


def cap_volume(df: DataFrame, keys: Sequence[str] = ("ticker",), k: float = CAP_DEVIATIONS) -> DataFrame:
    """Cap each key's volume at its mean + ``k`` sample standard deviations.

    Only the upper side is capped and no row is removed; ``NULL`` volumes stay
    ``NULL`` and are left out of the statistics; ``NULL`` keys form one group.
    The per-key statistics are one row per key; the join lets adaptive execution
    broadcast them when they are small and split a hot key's partition when not.
    """
    keys = list(keys)
    stats = volume_stats(df, keys)
    stats = stats.select(*[F.col(k).alias(f"_key_{k}") for k in keys], "_vol_mean", "_vol_sd")
    cond = None
    for key in keys:
        term = F.col(key).eqNullSafe(F.col(f"_key_{key}"))
        cond = term if cond is None else cond & term
    joined = df.join(stats, on=cond, how="left")
    volume = capped_volume(F.col("volume"), F.col("_vol_mean"), F.col("_vol_sd"), k)
    return joined.withColumn("volume", volume).select(*df.columns)


def round_prices(df: DataFrame, scale: int = 2, prices: Sequence[str] | None = None) -> DataFrame:
    """Round every price column half to even on the scaled value."""
    prices = price_columns(df) if prices is None else list(prices)
    return df.withColumns({p: round_half_even(p, scale) for p in prices})


def flag_clean(df: DataFrame) -> DataFrame:
    return df.withColumn("is_clean", F.lit(True))


def usable_bars(
    df: DataFrame,
    scope: Sequence[str] = (),
    first_by: str | Column = "seq",
    require_adj_close: bool | Column = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Steps 1-4 of cleaning: complete first deliveries with plausible prices and ranges
    the right way round, with their month as ``_bucket``. Arguments are as in
    :func:`clean_bars_positioned`."""
    scope = list(scope)
    order_cols = [first_by] if isinstance(first_by, str) else []
    if "adj_close" not in df.columns:
        df, require_adj_close = df.withColumn("adj_close", F.lit(None).cast("double")), False
    rows = nans_to_nulls(df)
    rows = rows.select(
        *scope,
        *BAR_KEY,
        *PRICE_COLUMNS,
        "volume",
        *[c for c in keep if c not in scope],
        *[c for c in order_cols if c not in (*scope, *keep)],
        *([] if isinstance(first_by, str) else [first_by.alias("_first_by")]),
    )
    order = first_by if isinstance(first_by, str) else "_first_by"

    # 1. missing values
    must = [*scope, *BAR_KEY, "open", "high", "low", "close", "volume"]
    rows = rows.na.drop(how="any", subset=must)
    # the position pass adds this filter to one of its two reads; stating it here lets them share one
    rows = rows.withColumn(BUCKET, month_bucket("timestamp")).filter(F.col(BUCKET).isNotNull())
    if isinstance(require_adj_close, bool):
        if require_adj_close:
            rows = rows.filter(F.col("adj_close").isNotNull())
    else:
        rows = rows.filter(F.col("adj_close").isNotNull() | ~require_adj_close)
    # 2. first delivery per bar, in the layout that the position pass needs: one shuffle serves both
    rows = rows.repartition(*scope, "ticker", BUCKET)
    rows = dedup_bars(rows, keys=[*scope, *BAR_KEY, BUCKET], first_by=order)
    # 3. price bounds; an absent adj_close is not checked
    rows = filter_price_bounds(rows, prices=["open", "high", "low", "close"])
    adj = F.col("adj_close")
    rows = rows.filter(adj.isNull() | ((adj >= PRICE_FLOOR) & (adj <= PRICE_CEILING)))
    # 4. inverted ranges
    return repair_high_low(rows)


def capped_and_rounded(
    rows: DataFrame, scope: Sequence[str] = (), keep: Sequence[str] = (), k: float = CAP_DEVIATIONS
) -> DataFrame:
    """Steps 5 and 6 of cleaning over :func:`usable_bars`; returns the clean columns plus
    ``_pos``."""
    group = [*scope, "ticker"]
    # 5. volume cap, statistics attached through the position index
    rows = with_positions(
        rows,
        keys=group,
        order_col="timestamp",
        bucket_aggs=bucket_volume_stats(),
        per_key=merge_volume_stats(group),
    )
    rows = rows.withColumn("volume", capped_volume(F.col("volume"), F.col("_vol_mean"), F.col("_vol_sd"), k))
    # 6. rounding, then the flag
    rows = flag_clean(round_prices(rows, prices=PRICE_COLUMNS))
    return rows.select(*scope, *CLEAN_COLUMNS, *[c for c in keep if c not in scope], POS)


def clean_bars_positioned(
    df: DataFrame,
    scope: Sequence[str] = (),
    first_by: str | Column = "seq",
    require_adj_close: bool | Column = True,
    keep: Sequence[str] = (),
    k: float = CAP_DEVIATIONS,
) -> DataFrame:
    """Steps 1–6 of cleaning; returns the clean columns plus ``_pos``.

    ``scope`` adds key columns that cleaning runs within (for example a file
    and chunk), so deduplication, the cap and positions are per
    ``(*scope, ticker)``. ``first_by`` orders the deliveries of one bar.
    ``require_adj_close`` says whether a missing ``adj_close`` drops the row; it
    may be a boolean column (evaluated per row) for inputs where the column is
    only sometimes carried. ``keep`` lists extra input columns to carry along.
    """
    return capped_and_rounded(usable_bars(df, scope, first_by, require_adj_close, keep), scope, keep, k)


def clean_bars(df: DataFrame, **kwargs) -> DataFrame:
    """Clean landed bars: the six steps above, one row per surviving bar.

    Returns ``ticker, timestamp, open, high, low, close, adj_close, volume (double),
    is_clean``; landing columns such as ``seq`` are not returned, and ``adj_close`` only
    where the input has it.
    """
    cleaned = clean_bars_positioned(df, **kwargs).drop(POS)
    return cleaned if "adj_close" in df.columns else cleaned.drop("adj_close")


def _clean_sql(source: str, first_by: str, partition_extra: str = "") -> str:
    from barwise.functions.sqltext import sql_nan_null, sql_round2

    prices = ", ".join(f"{sql_nan_null(p)} AS {p}" for p in PRICE_COLUMNS)
    present = " AND ".join(f"{c} IS NOT NULL" for c in ("ticker", '"timestamp"', *PRICE_COLUMNS, "volume"))
    bounded = " AND ".join(f"{p} >= 0 AND {p} <= 10000" for p in PRICE_COLUMNS)
    rounded = ", ".join(f"{sql_round2(p)} AS {p}" for p in PRICE_COLUMNS)
    part = f"{partition_extra}ticker"
    return f"""
    WITH s0 AS (SELECT * REPLACE ({prices}) FROM {source}),
    s1 AS (SELECT * FROM s0 WHERE {present}),
    s2 AS (SELECT * FROM s1
           QUALIFY row_number() OVER (PARTITION BY {part}, "timestamp" ORDER BY {first_by}) = 1),
    s3 AS (SELECT * FROM s2 WHERE {bounded}),
    s4 AS (SELECT * REPLACE (CASE WHEN high < low THEN low ELSE high END AS high,
                             CASE WHEN high < low THEN high ELSE low END AS low) FROM s3),
    s5 AS (SELECT *, avg(volume) OVER (PARTITION BY {part}) AS vm,
                     stddev_samp(volume) OVER (PARTITION BY {part}) AS vs FROM s4)
    SELECT {partition_extra}ticker, "timestamp", {rounded},
           CASE WHEN vs > 0 AND volume > vm + 3 * vs THEN vm + 3 * vs ELSE CAST(volume AS DOUBLE) END AS volume,
           true AS is_clean
    FROM s5"""


# Reference SQL (DuckDB) of clean_bars over the landed price_bars table.
CLEAN_BARS_SQL = _clean_sql("price_bars", "seq")

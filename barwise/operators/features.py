"""Per-ticker indicators of cleaned bars.

All windows count rows, not days, and include the current row; returns use
``close``. The eighteen indicators:

==================  ==========================================================
daily_return        close / previous close - 1
log_return          ln(close / previous close)
typical_price       (high + low + close) / 3
vwap                cumulative sum(typical_price * volume) / sum(volume), never reset
returns_5d/_20d     close / close n rows back - 1
volatility_5d/_20d  sample std of daily_return over n rows (all finite)
vwap_premium        (close - vwap) / vwap * 100
volume_ma_5/_20     mean volume over n rows
volume_ratio        volume / volume_ma_20
high_low_range      (high - low) / close * 100
high_5d, low_5d     max high, min low over 5 rows
price_position      (close - low_5d) / (high_5d - low_5d) * 100, not clamped
day_of_week         Monday = 0
month               1..12
==================  ==========================================================

Division is IEEE (see :func:`barwise.functions.exprs.div`). :func:`build_features`
finally drops every row with a missing value, which removes each ticker's first
20 rows and any ``0/0`` row.

Windows run per ``(ticker, chunk)`` over the dense positions from cleaning, with
the previous 20 rows copied into each chunk, so a ticker of any size is spread
over many tasks and every value is the same as with one window per ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.exprs import div, ln_ratio, rolling, rolling_deviation, rolling_mean, rows_frame
from barwise.operators.clean import CLEAN_COLUMNS
from barwise.operators.sequence import (
    CHUNK,
    DEFAULT_CHUNK_ROWS,
    HALO,
    POS,
    chunk_window,
    with_chunks,
    with_running_sums,
)

FEATURE_COLUMNS = (
    "daily_return",
    "log_return",
    "typical_price",
    "vwap",
    "returns_5d",
    "returns_20d",
    "volatility_5d",
    "volatility_20d",
    "vwap_premium",
    "volume_ma_5",
    "volume_ma_20",
    "volume_ratio",
    "high_low_range",
    "high_5d",
    "low_5d",
    "price_position",
    "day_of_week",
    "month",
)
FEATURED_COLUMNS = (*CLEAN_COLUMNS, *FEATURE_COLUMNS)

# The longest look-back of any indicator: returns_20d reads the close 20 rows
# back, and volatility_20d needs 20 daily returns, hence 21 closes.
LOOKBACK_ROWS = 20


def indicator_frame(
    clean: DataFrame,
    keys: Sequence[str] = ("ticker",),
    periods: Sequence[int] = (5, 20),
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """All indicators on every clean bar, warm-up rows included.

    ``clean`` is the output of :func:`barwise.operators.clean.clean_bars_positioned`
    (it needs ``_pos``). Returns the clean columns, the indicators, ``_pos`` and
    ``_chunk``; unused indicators are pruned by the optimizer.
    """
    keys = list(keys)
    short, long_ = periods
    rows = with_chunks(clean, halo=max(LOOKBACK_ROWS, long_), chunk_rows=chunk_rows)
    rows = rows.withColumn("typical_price", (F.col("high") + F.col("low") + F.col("close")) / 3)
    rows = with_running_sums(
        rows, keys, {"_cum_pv": F.col("typical_price") * F.col("volume"), "_cum_v": F.col("volume")}
    )
    w = chunk_window(keys)
    close = F.col("close")
    # window values first, each computed once; the formulas below only read columns
    rows = rows.withColumns(
        {
            "_prev_close": F.lag("close", 1).over(w),
            f"_close_{short}": F.lag("close", short).over(w),
            f"_close_{long_}": F.lag("close", long_).over(w),
            f"volume_ma_{short}": rolling_mean("volume", short, rows_frame(w, short)),
            f"volume_ma_{long_}": rolling_mean("volume", long_, rows_frame(w, long_)),
            f"high_{short}d": rolling(F.max, "high", short, rows_frame(w, short)),
            f"low_{short}d": rolling(F.min, "low", short, rows_frame(w, short)),
            "vwap": div("_cum_pv", "_cum_v"),
        }
    )
    rows = rows.withColumns(
        {
            "daily_return": div(close, "_prev_close") - 1,
            "log_return": ln_ratio(close, F.col("_prev_close")),
            f"returns_{short}d": div(close, f"_close_{short}") - 1,
            f"returns_{long_}d": div(close, f"_close_{long_}") - 1,
            "vwap_premium": div(close - F.col("vwap"), F.col("vwap")) * 100,
            "volume_ratio": div("volume", f"volume_ma_{long_}"),
            "high_low_range": div(F.col("high") - F.col("low"), close) * 100,
            "price_position": div(close - F.col(f"low_{short}d"), F.col(f"high_{short}d") - F.col(f"low_{short}d"))
            * 100,
            "day_of_week": F.weekday("timestamp"),
            "month": F.month("timestamp"),
        }
    ).drop("_prev_close", f"_close_{short}", f"_close_{long_}", "_cum_pv", "_cum_v")
    # These windows come last: filters on the formulas above stay above them and read finished
    # columns, where they would otherwise work every formula out a second time.
    rows = rows.withColumns(
        {
            f"volatility_{short}d": rolling_deviation("daily_return", short, rows_frame(w, short)),
            f"volatility_{long_}d": rolling_deviation("daily_return", long_, rows_frame(w, long_)),
        }
    )
    return rows.filter(~F.col(HALO)).drop(HALO)


def drop_warmup(featured: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop every row with a missing value in ``required``."""
    return featured.na.drop(how="any", subset=list(required))


def build_features_positioned(
    clean: DataFrame,
    keys: Sequence[str] = ("ticker",),
    require_adj_close=True,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    further: dict[str, Column] | None = None,
) -> DataFrame:
    """Featured bars plus their ``_chunk`` and ``_pos``, the rank among its featured bars.

    ``further`` adds columns with windows over a chunk's featured bars, which are at hand here.
    ``require_adj_close`` is as in cleaning: a boolean, or a boolean column
    telling per row whether a missing ``adj_close`` counts as missing.
    """
    keys = list(keys)
    rows = indicator_frame(clean, keys, chunk_rows=chunk_rows)
    extra = [c for c in keys if c != "ticker"]
    required = [c for c in (*extra, *FEATURED_COLUMNS) if c != "adj_close"]
    rows = drop_warmup(rows, required)
    if isinstance(require_adj_close, bool):
        if require_adj_close:
            rows = rows.filter(F.col("adj_close").isNotNull())
    else:
        rows = rows.filter(F.col("adj_close").isNotNull() | ~require_adj_close)
    further = {**(further or {}), "_rank": F.row_number().over(chunk_window(keys)) - 1}
    rows = rows.withColumns(further).withColumn(POS, F.col("_rank")).drop("_rank")
    return rows.select(*extra, *FEATURED_COLUMNS, *[c for c in further if c != "_rank"], POS, CHUNK)


def build_features(clean: DataFrame, **kwargs) -> DataFrame:
    """Featured bars: clean columns plus the eighteen indicators, warm-up dropped."""
    return build_features_positioned(clean, **kwargs).drop(POS, CHUNK)


def _features_sql(clean_sql: str, partition_extra: str = "", drop_warmup_rows: bool = True) -> str:
    from barwise.functions.sqltext import sql_div, sql_rolling

    part = f"{partition_extra}ticker"
    order = '"timestamp"'
    w = f'OVER (PARTITION BY {part} ORDER BY "timestamp")'
    cum = f'OVER (PARTITION BY {part} ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)'
    ratio = sql_div("close", "pc")
    required = " AND ".join(f"{c} IS NOT NULL" for c in FEATURED_COLUMNS)
    return f"""
    WITH clean AS ({clean_sql}),
    f1 AS (SELECT *, lag(close) {w} AS pc, lag(close, 5) {w} AS c5, lag(close, 20) {w} AS c20,
                  (high + low + close) / 3 AS typical_price FROM clean),
    f2 AS (SELECT *,
           {ratio} - 1 AS daily_return,
           CASE WHEN {ratio} = 0 THEN '-Infinity'::DOUBLE WHEN {ratio} = 'Infinity'::DOUBLE THEN 'Infinity'::DOUBLE
                WHEN {ratio} > 0 THEN ln({ratio}) END AS log_return,
           {sql_div("sum(typical_price * volume) " + cum, "sum(volume) " + cum)} AS vwap,
           {sql_div("close", "c5")} - 1 AS returns_5d,
           {sql_div("close", "c20")} - 1 AS returns_20d,
           {sql_rolling("avg", "volume", 5, part, order)} AS volume_ma_5,
           {sql_rolling("avg", "volume", 20, part, order)} AS volume_ma_20,
           {sql_div("high - low", "close")} * 100 AS high_low_range,
           {sql_rolling("max", "high", 5, part, order)} AS high_5d,
           {sql_rolling("min", "low", 5, part, order)} AS low_5d,
           CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
           CAST(month("timestamp") AS INTEGER) AS month
           FROM f1),
    f3 AS (SELECT *,
           {sql_rolling("stddev_samp", "daily_return", 5, part, order)} AS volatility_5d,
           {sql_rolling("stddev_samp", "daily_return", 20, part, order)} AS volatility_20d,
           {sql_div("close - vwap", "vwap")} * 100 AS vwap_premium,
           {sql_div("volume", "volume_ma_20")} AS volume_ratio,
           {sql_div("close - low_5d", "high_5d - low_5d")} * 100 AS price_position
           FROM f2)
    SELECT {partition_extra}{", ".join(FEATURED_COLUMNS)} FROM f3 {"WHERE " + required if drop_warmup_rows else ""}"""


def _import_clean_sql() -> str:
    from barwise.operators.clean import CLEAN_BARS_SQL

    return CLEAN_BARS_SQL


# Reference SQL (DuckDB) of build_features over the landed price_bars table.
BUILD_FEATURES_SQL = _features_sql(_import_clean_sql())
# Reference SQL (DuckDB) of the indicators on every clean bar, warm-up included.
INDICATORS_SQL = _features_sql(_import_clean_sql(), drop_warmup_rows=False)

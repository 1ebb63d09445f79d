"""Anomaly detection on featured bars.

Three detectors, all with strict thresholds and windows over the *featured*
rows only (the feature warm-up is already gone, so their 20-row windows start
again):

* price spike – ``|z_score| > 3`` with ``z = (close - mean20) / std20``;
* volume shock – ``volume / mean20(volume) > 5``, the mean recomputed on
  featured rows;
* VWAP divergence – ``|vwap_premium| > 2`` percent.

A bar gets at most one alert, chosen by that fixed precedence rather than by
severity. Price spikes keep the feature-stage ``volume_ma_20`` and
``volume_ratio``; the other types carry the recomputed ones. A missing value
passes no threshold. A flat window has deviation 0, and its z-score is missing
rather than infinite.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from barwise.functions.exprs import div, rolling_deviation, rolling_mean, rows_frame
from barwise.operators.features import FEATURED_COLUMNS
from barwise.operators.sequence import (
    CHUNK,
    DEFAULT_CHUNK_ROWS,
    HALO,
    POS,
    chunk_offsets,
    chunk_window,
    with_chunks,
    with_key_positions,
)
from barwise.sinks.files import write_table

PRICE_SPIKE = "Price Spike"
VOLUME_SHOCK = "Volume Shock"
VWAP_DIVERGENCE = "VWAP Divergence"

# Priority of each anomaly type.
PRIORITIES = {PRICE_SPIKE: "HIGH", VOLUME_SHOCK: "MEDIUM", VWAP_DIVERGENCE: "LOW"}

ZSCORE_COLUMNS = ("price_ma_20", "price_std_20", "z_score")
ALERT_COLUMNS = (*FEATURED_COLUMNS, *ZSCORE_COLUMNS, "anomaly_type", "severity", "priority")

DETECTOR_WINDOW = 20


@dataclass(frozen=True)
class Thresholds:
    """Detector thresholds: z-score, volume ratio and VWAP premium in percent."""

    price_zscore: float = 3.0
    volume_ratio: float = 5.0
    vwap_premium: float = 2.0


def window_statistics(rows: WindowSpec, window: int = DETECTOR_WINDOW) -> dict[str, Column]:
    """Means and deviation of the last ``window`` rows of an ordered window."""
    frame = rows_frame(rows, window)
    return {
        "price_ma_20": rolling_mean("close", window, frame),
        "price_std_20": rolling_deviation("close", window, frame),
        "_volume_ma": rolling_mean("volume", window, frame),
    }


def with_joined_statistics(
    featured: DataFrame, keys: Sequence[str], folder: str, window: int = DETECTOR_WINDOW
) -> DataFrame:
    """Make the :func:`window_statistics` of single chunks those of whole keys, and ``_pos``
    the rank within the key; ``_chunk`` is dropped.

    Only a chunk's first rows look back into the chunk before. They are computed again from
    the rows next to chunk borders, so the other rows stay where they are. ``featured`` is a
    stored table; the small table of chunks is stored in ``folder``.
    """
    keys, near = list(keys), window - 1
    chunks = write_table(chunk_offsets(featured, keys), folder)
    cut = chunks.filter("_offset > 0")
    if cut.isEmpty():  # every key lies in one chunk
        return featured.drop(CHUNK)
    rows = featured.join(chunks, [*keys, CHUNK])
    first = (F.col(POS) < near) & (F.col("_offset") > 0)
    rows = rows.withColumns({"_first": first, "_last": F.col(POS) >= F.col("_n") - near})
    rows = rows.withColumn(POS, F.col("_offset") + F.col(POS))
    borders = rows.filter("_first OR _last").join(cut.select(*keys).distinct(), keys, "left_semi")
    borders = borders.withColumns(window_statistics(Window.partitionBy(*keys).orderBy(POS), window))
    columns = [c for c in featured.columns if c != CHUNK]
    return rows.filter("NOT _first").select(*columns).unionByName(borders.filter("_first").select(*columns))


def detector_frame(
    featured: DataFrame,
    keys: Sequence[str] = ("ticker",),
    window: int = DETECTOR_WINDOW,
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
) -> DataFrame:
    """Featured bars with the detector statistics over featured rows.

    ``featured`` comes from :func:`barwise.operators.features.build_features_positioned`.
    Adds ``price_ma_20``, ``price_std_20``, ``z_score``, ``_volume_ma`` and
    ``_volume_ratio`` (the recomputed volume mean and ratio). Rows that still carry
    their feature-stage ``_chunk`` get dense positions first; then all are chunked
    again with a halo of ``window - 1`` rows. Rows from :func:`with_joined_statistics`
    have the windows already.
    """
    keys = list(keys)
    if "_volume_ma" in featured.columns:
        return _with_ratios(featured)
    rows = with_key_positions(featured, keys) if CHUNK in featured.columns else featured
    rows = with_chunks(rows, halo=window - 1, chunk_rows=chunk_rows)
    rows = _with_ratios(rows.withColumns(window_statistics(chunk_window(keys), window)))
    return rows.filter(~F.col(HALO)).drop(HALO, CHUNK)


def _with_ratios(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "z_score": F.try_divide(F.col("close") - F.col("price_ma_20"), F.col("price_std_20")),
            "_volume_ratio": div("volume", "_volume_ma"),
        }
    )


def _is_spike(t: Thresholds):
    return F.coalesce(F.abs(F.col("z_score")) > t.price_zscore, F.lit(False))


def _is_shock(t: Thresholds):
    return F.coalesce(F.col("_volume_ratio") > t.volume_ratio, F.lit(False))


def _is_divergence(t: Thresholds):
    return F.coalesce(F.col("vwap").isNotNull() & (F.abs(F.col("vwap_premium")) > t.vwap_premium), F.lit(False))


def price_spikes(frame: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Bars with ``|z_score|`` above the threshold, severity ``|z_score|``."""
    return frame.filter(_is_spike(thresholds)).withColumns(
        {"anomaly_type": F.lit(PRICE_SPIKE), "severity": F.abs("z_score")}
    )


def volume_shocks(frame: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Bars whose volume exceeds ``threshold`` times the recomputed 20-row mean."""
    return frame.filter(_is_shock(thresholds)).withColumns(
        {
            "volume_ma_20": F.col("_volume_ma"),
            "volume_ratio": F.col("_volume_ratio"),
            "anomaly_type": F.lit(VOLUME_SHOCK),
            "severity": F.col("_volume_ratio"),
        }
    )


def vwap_divergences(frame: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Bars whose close is more than ``threshold`` percent from the running VWAP."""
    return frame.filter(_is_divergence(thresholds)).withColumns(
        {"anomaly_type": F.lit(VWAP_DIVERGENCE), "severity": F.abs("vwap_premium")}
    )


def alert_type(thresholds: Thresholds = Thresholds()):
    """The type of a bar's alert by precedence spike, shock, divergence; ``NULL`` without one."""
    return (
        F.when(_is_spike(thresholds), F.lit(PRICE_SPIKE))
        .when(_is_shock(thresholds), F.lit(VOLUME_SHOCK))
        .when(_is_divergence(thresholds), F.lit(VWAP_DIVERGENCE))
    )


def alert_severity(kind):
    """How far a bar of an alert type is out of the usual."""
    return (
        F.when(kind == PRICE_SPIKE, F.abs("z_score"))
        .when(kind == VOLUME_SHOCK, F.col("_volume_ratio"))
        .when(kind == VWAP_DIVERGENCE, F.abs("vwap_premium"))
    )


def resolve_alerts(frame: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """One alert per bar by precedence spike, shock, divergence; bars without
    an alert are dropped. One ordered ``CASE`` replaces union plus deduplication."""
    rows = frame.withColumn("anomaly_type", alert_type(thresholds)).filter(F.col("anomaly_type").isNotNull())
    recomputed = F.col("anomaly_type") != PRICE_SPIKE
    return rows.withColumns(
        {
            "severity": alert_severity(F.col("anomaly_type")),
            "volume_ma_20": F.when(recomputed, F.col("_volume_ma")).otherwise(F.col("volume_ma_20")),
            "volume_ratio": F.when(recomputed, F.col("_volume_ratio")).otherwise(F.col("volume_ratio")),
        }
    )


def assign_priority(alerts: DataFrame) -> DataFrame:
    kind = F.col("anomaly_type")
    priority = None
    for name, level in PRIORITIES.items():
        priority = F.when(kind == name, level) if priority is None else priority.when(kind == name, level)
    return alerts.withColumn("priority", priority)


def rank_alerts(alerts: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Most severe first; ties by key and time so the order is total."""
    return alerts.orderBy(F.desc("severity"), *keys, "timestamp")


def find_anomalies(
    featured: DataFrame,
    thresholds: Thresholds = Thresholds(),
    keys: Sequence[str] = ("ticker",),
    chunk_rows: int = DEFAULT_CHUNK_ROWS,
    ranked: bool = True,
) -> DataFrame:
    """Alerts of the three detectors, one per bar, ranked by severity.

    ``featured`` must carry positions, as from
    :func:`barwise.operators.features.build_features_positioned`.
    """
    keys = list(keys)
    extra = [c for c in keys if c != "ticker"]
    frame = detector_frame(featured, keys, chunk_rows=chunk_rows)
    alerts = assign_priority(resolve_alerts(frame, thresholds)).select(*extra, *ALERT_COLUMNS)
    return rank_alerts(alerts, keys) if ranked else alerts


def alert_changes(before: DataFrame, after: DataFrame, keys: Sequence[str] = ("ticker",)) -> DataFrame:
    """Alerts that appeared, disappeared or changed type between two alert sets
    of the same tickers, one row per (key, timestamp) that differs.

    ``change`` is ``appeared`` (only in ``after``), ``disappeared`` (only in
    ``before``) or ``retyped`` (in both with another type); the old and new
    type and severity sit beside it. Bars whose alert kept its type are left
    out even if the severity moved. A full outer join on (key, timestamp)
    spreads the work over every alert, not over tickers.
    """
    keys = list(keys)
    on = [*keys, "timestamp"]

    def side(alerts: DataFrame, prefix: str) -> DataFrame:
        return alerts.select(
            *on,
            F.col("anomaly_type").alias(f"{prefix}_type"),
            F.col("severity").alias(f"{prefix}_severity"),
            F.lit(True).alias(f"_{prefix}"),
        )

    joined = side(before, "old").join(side(after, "new"), on=on, how="full_outer")
    change = (
        F.when(F.col("_old").isNull(), "appeared")
        .when(F.col("_new").isNull(), "disappeared")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
    )
    return (
        joined.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(*on, "change", "old_type", "new_type", "old_severity", "new_severity")
    )


def _detector_sql(features_sql: str) -> str:
    from barwise.functions.sqltext import sql_div, sql_rolling

    order = '"timestamp"'
    return f"""
    WITH featured AS ({features_sql}),
    d1 AS (SELECT *,
           {sql_rolling("avg", "close", 20, "ticker", order)} AS price_ma_20,
           {sql_rolling("stddev_samp", "close", 20, "ticker", order)} AS price_std_20,
           {sql_rolling("avg", "volume", 20, "ticker", order)} AS vm20
           FROM featured)
    SELECT *, CASE WHEN price_std_20 <> 0 THEN (close - price_ma_20) / price_std_20 END AS z_score,
           {sql_div("volume", "vm20")} AS vr20 FROM d1"""


def _anomalies_sql(detector_sql: str, t: Thresholds = Thresholds()) -> str:
    featured = ", ".join(
        f"CASE WHEN anomaly_type = '{PRICE_SPIKE}' THEN {c} ELSE {r} END AS {c}"
        if c in ("volume_ma_20", "volume_ratio")
        else c
        for c, r in ((c, "vm20" if c == "volume_ma_20" else "vr20") for c in FEATURED_COLUMNS)
    )
    return f"""
    WITH d2 AS ({detector_sql}),
    d3 AS (SELECT *, CASE WHEN abs(z_score) > {t.price_zscore} THEN '{PRICE_SPIKE}'
                          WHEN vr20 > {t.volume_ratio} THEN '{VOLUME_SHOCK}'
                          WHEN vwap IS NOT NULL AND abs(vwap_premium) > {t.vwap_premium} THEN '{VWAP_DIVERGENCE}'
                     END AS anomaly_type FROM d2)
    SELECT {featured},
           price_ma_20, price_std_20, z_score, anomaly_type,
           CASE anomaly_type WHEN '{PRICE_SPIKE}' THEN abs(z_score) WHEN '{VOLUME_SHOCK}' THEN vr20
                ELSE abs(vwap_premium) END AS severity,
           CASE anomaly_type WHEN '{PRICE_SPIKE}' THEN 'HIGH' WHEN '{VOLUME_SHOCK}' THEN 'MEDIUM' ELSE 'LOW' END AS priority
    FROM d3 WHERE anomaly_type IS NOT NULL
    ORDER BY severity DESC, ticker, "timestamp\""""


def _import_features_sql() -> str:
    from barwise.operators.features import BUILD_FEATURES_SQL

    return BUILD_FEATURES_SQL


# Reference SQL (DuckDB) of the detector statistics over featured bars.
DETECTOR_FRAME_SQL = _detector_sql(_import_features_sql())
# Reference SQL (DuckDB) of find_anomalies over the landed price_bars table.
FIND_ANOMALIES_SQL = _anomalies_sql(DETECTOR_FRAME_SQL)


def anomalies_sql_over(source: str) -> str:
    """Reference SQL (DuckDB) of the whole chain over ``source``, a table name or
    a parenthesised query with the landed-bar columns."""
    from barwise.operators.clean import _clean_sql
    from barwise.operators.features import _features_sql

    return _anomalies_sql(_detector_sql(_features_sql(_clean_sql(source, "seq"))))

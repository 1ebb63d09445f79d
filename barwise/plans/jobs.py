"""Jobs over a table folder: each takes ``(spark, tables_dir)`` and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They read the landed
tables (``price_bars``, ``vendor_responses``, ``snapshot_bars``,
``tracked_symbols``, ``csv_lines``), run the operators of
:mod:`barwise.operators` and :mod:`barwise.sources`, and return lazy results;
jobs with side effects (writes, loads) live in :mod:`barwise.plans.runs`.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS, ntz_literal
from barwise.operators import audit, clean, reports
from barwise.operators.anomalies import (
    Thresholds,
    alert_changes,
    detector_frame,
    price_spikes,
    vwap_divergences,
    volume_shocks,
)
from barwise.operators.clean import clean_bars_positioned
from barwise.operators.features import build_features, indicator_frame
from barwise.operators.sequence import chunk_rows_of
from barwise.plans.chain import run_chain
from barwise.sinks.files import run_dir, write_csv, write_parquet, write_table
from barwise.sources import snapshots as snap
from barwise.sources import vendor
from barwise.sources.csv_lines import CsvScan, classify_csv_lines, read_csv_lines, scan_csv_lines
from barwise.sources.tables import (
    CSV_LINES,
    PRICE_BARS,
    SNAPSHOT_BARS,
    TRACKED_SYMBOLS,
    VENDOR_RESPONSES,
    read_table,
)

# The as-of time of a run over the landed tables, and the cut-off of an
# incremental refresh; both are parameters of the jobs below.
DEFAULT_AS_OF = dt.datetime(2026, 1, 2, 12, 0, 0)
DEFAULT_CUTOFF = dt.datetime(2025, 12, 1, 0, 0, 0)

RAW_COLUMNS = ("seq", "ticker", "timestamp", *PRICE_COLUMNS, "volume", "landed_at")
BAR_COLUMNS = ("ticker", "timestamp", *PRICE_COLUMNS, "volume")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PRICE_BARS)


def _chain(spark: SparkSession, tables_dir: str, staged: bool = True, detect: bool = True):
    """The batch chain. ``staged`` stores the clean and featured stages as
    Parquet in the shared folder first, so every later reader of a stage
    (the next stage's windows and counts, whole-table statistics) scans a
    stored table instead of recomputing the chain from the landed bars."""
    stage_dir = run_dir(spark, "stages") if staged else None
    return run_chain(_bars(spark, tables_dir), chunk_rows=chunk_rows_of(spark), stage_dir=stage_dir, detect=detect)


def _clean_positioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_bars_positioned(_bars(spark, tables_dir))


def _staged(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, os.path.join(run_dir(df.sparkSession, "stages"), name))


def _indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean_pos = _staged(_clean_positioned(spark, tables_dir), "clean")
    return indicator_frame(clean_pos, chunk_rows=chunk_rows_of(spark))


def _detectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detector_frame(_chain(spark, tables_dir).positioned[1], chunk_rows=chunk_rows_of(spark))


# --- cleaning -------------------------------------------------------------


def clean_landed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned bars of ``price_bars``: the six cleaning steps in order."""
    return clean.clean_bars(_bars(spark, tables_dir))


def landed_bars_without_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars with no ``NULL`` or ``NaN`` in any column."""
    return clean.drop_missing(_bars(spark, tables_dir))


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery (smallest ``seq``) of every ``(ticker, timestamp)``."""
    return clean.dedup_bars(_bars(spark, tables_dir))


def bars_within_price_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars whose five prices all lie within ``[0, 10000]``."""
    return clean.filter_price_bounds(_bars(spark, tables_dir), prices=PRICE_COLUMNS)


def bars_with_repaired_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars with inverted high and low swapped."""
    return clean.repair_high_low(_bars(spark, tables_dir))


def capped_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed volumes capped per ticker at mean + 3 sample deviations."""
    bars = clean.nans_to_nulls(_bars(spark, tables_dir)).select("seq", "ticker", "timestamp", "volume")
    return clean.cap_volume(bars)


def rounded_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed prices rounded to two decimals, half to even on the scaled value."""
    return clean.round_prices(_bars(spark, tables_dir).select("seq", *PRICE_COLUMNS), prices=PRICE_COLUMNS)


def cleaning_step_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each cleaning step removed or changed in one run."""
    return audit.cleaning_audit(_bars(spark, tables_dir))


def past_bars(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Landed bars dated no later than ``as_of``."""
    limit = ntz_literal(as_of)
    return _bars(spark, tables_dir).filter(F.col("timestamp").isNotNull() & (F.col("timestamp") <= limit))


def tracked_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars of the symbols users track (exact text match)."""
    symbols = snap.distinct_symbols(read_table(spark, tables_dir, TRACKED_SYMBOLS))
    bars = _bars(spark, tables_dir)
    return bars.join(symbols, bars["ticker"] == symbols["symbol"], "left_semi")


def landed_bar_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and close range per ticker, plus the totals, of the landed bars."""
    return reports.ingest_profile(_bars(spark, tables_dir))


def landing_delay_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker: re-deliveries, late bars and the largest landing delay."""
    return audit.late_bar_audit(_bars(spark, tables_dir), chunk_rows=chunk_rows_of(spark))


# --- indicators -------------------------------------------------------------


def featured_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean bars with the eighteen indicators, warm-up rows dropped."""
    clean_pos = _staged(_clean_positioned(spark, tables_dir), "clean")
    return build_features(clean_pos, chunk_rows=chunk_rows_of(spark))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "close", "daily_return", "log_return")


def running_vwap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "typical_price", "vwap")


def period_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "returns_5d", "returns_20d")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "volatility_5d", "volatility_20d")


def vwap_premium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "vwap", "vwap_premium")


def volume_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "volume_ma_5", "volume_ma_20", "volume_ratio")


def high_low_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "high_low_range")


def rolling_high_low_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "high_5d", "low_5d", "price_position")


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _indicators(spark, tables_dir).select("ticker", "timestamp", "day_of_week", "month")


def vwap_divergence_ranking(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Clean bars more than ``threshold`` percent from their running VWAP, worst first."""
    rows = _indicators(spark, tables_dir)
    return (
        rows.filter(F.abs("vwap_premium") > threshold)
        .select("ticker", "timestamp", "close", "vwap", "vwap_premium", F.abs("vwap_premium").alias("severity"))
        .orderBy(F.desc("severity"), "ticker", "timestamp")
    )


# --- detectors ----------------------------------------------------------------


def alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per anomalous featured bar, most severe first."""
    return _chain(spark, tables_dir).alerts


def price_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detectors(spark, tables_dir).select(
        "ticker", "timestamp", "close", "price_ma_20", "price_std_20", "z_score"
    )


def price_spike_bars(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    return price_spikes(_detectors(spark, tables_dir), thresholds).select(
        "ticker", "timestamp", "z_score", "anomaly_type", "severity"
    )


def volume_shock_bars(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    return volume_shocks(_detectors(spark, tables_dir), thresholds).select(
        "ticker", "timestamp", "volume", "volume_ma_20", "volume_ratio", "anomaly_type", "severity"
    )


def vwap_divergence_bars(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    return vwap_divergences(_detectors(spark, tables_dir), thresholds).select(
        "ticker", "timestamp", "vwap", "vwap_premium", "anomaly_type", "severity"
    )


def alert_changes_since(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """What the bars landed after ``cutoff`` changed in the alert log: for each
    ticker that received such bars, the alerts that appeared, disappeared or
    changed type against a run over the bars landed by the cut-off.

    Every stage works per ticker, so both runs start from the touched tickers'
    bars only; the untouched tickers' alerts cannot change. Each run stores its
    clean and featured stages, as the batch chain does.
    """
    raw = _bars(spark, tables_dir)
    limit = ntz_literal(cutoff)
    touched = raw.filter(F.col("landed_at") > limit).select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    bars = raw.join(touched, on="ticker", how="left_semi")
    rows = chunk_rows_of(spark)
    before = run_chain(
        bars.filter(F.col("landed_at") <= limit),
        chunk_rows=rows,
        stage_dir=run_dir(spark, "alert-changes-before"),
        ranked=False,
    ).alerts
    after = run_chain(bars, chunk_rows=rows, stage_dir=run_dir(spark, "alert-changes-after"), ranked=False).alerts
    return alert_changes(before, after)


# --- reports --------------------------------------------------------------------


def alert_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_type_distribution(_chain(spark, tables_dir).alerts)


def alert_priority_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.alert_priority_summary(_chain(spark, tables_dir).alerts)


def top_tickers_by_rows(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return reports.top_tickers(_chain(spark, tables_dir, detect=False).featured, k)


def price_trend_with_alerts(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    result = _chain(spark, tables_dir)
    return reports.price_trend_with_alerts(result.featured, result.alerts.drop("priority"), k)


def vwap_premium_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.histogram(_chain(spark, tables_dir, detect=False).featured, "vwap_premium")


def returns_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    featured = _chain(spark, tables_dir, detect=False).featured
    return reports.histogram(featured.select((F.col("daily_return") * 100).alias("return_pct")), "return_pct")


def density_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    featured = _chain(spark, tables_dir, detect=False).featured
    premium = reports.density_curve(featured, "vwap_premium", "vwap_premium")
    returns = reports.density_curve(
        featured.select((F.col("daily_return") * 100).alias("return_pct")), "daily_return", "return_pct"
    )
    return premium.unionByName(returns)


def return_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.return_stats(_chain(spark, tables_dir, detect=False).featured)


def volatility_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.volatility_by_ticker(_chain(spark, tables_dir, detect=False).featured)


def volume_volatility_sample(spark: SparkSession, tables_dir: str, size: int = 1000, seed: int = 42) -> DataFrame:
    return reports.volume_volatility_sample(_chain(spark, tables_dir, detect=False).featured, size, seed)


def close_series(spark: SparkSession, tables_dir: str, column: str = "close") -> DataFrame:
    return reports.ticker_series(_chain(spark, tables_dir, detect=False).featured, column)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _bars(spark, tables_dir)
    result = run_chain(raw, chunk_rows=chunk_rows_of(spark), stage_dir=run_dir(spark, "stages"))
    return reports.run_summary(raw, result.clean, result.featured, result.alerts)


# --- vendor replies ---------------------------------------------------------------


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VENDOR_RESPONSES)


def reply_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.classify_payloads(_responses(spark, tables_dir)).select(
        "symbol", "output_size", "fetched_at", "status"
    )


def reply_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = vendor.flatten_payloads(vendor.ok_replies(_responses(spark, tables_dir)))
    return flat.select(
        "symbol",
        "fetched_at",
        "date_key",
        "timestamp",
        *[f"{name}_text" for name in vendor.ENTRY_FIELDS],
    )


def parsed_reply_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = vendor.parse_price_strings(vendor.flatten_payloads(vendor.ok_replies(_responses(spark, tables_dir))))
    return parsed.select("symbol", "fetched_at", "date_key", "timestamp", *PRICE_COLUMNS, "volume")


def reply_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = vendor.normalize_bars(
        vendor.parse_price_strings(vendor.flatten_payloads(vendor.ok_replies(_responses(spark, tables_dir))))
    )
    return bars.select(*BAR_COLUMNS, "fetched_at")


def reply_acceptance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.reject_bad_payloads(vendor.ok_replies(_responses(spark, tables_dir)))


def accepted_reply_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vendor.vendor_bars(vendor.ok_replies(_responses(spark, tables_dir))).select(*BAR_COLUMNS, "fetched_at")


# --- snapshot store -----------------------------------------------------------------


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SNAPSHOT_BARS)


def fresh_snapshot_bars(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return snap.fresh_snapshots(_snapshots(spark, tables_dir), as_of).select(*snap.SNAPSHOT_COLUMNS)


def symbols_needing_fetch(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return snap.symbols_to_refresh(read_table(spark, tables_dir, TRACKED_SYMBOLS), _snapshots(spark, tables_dir), as_of)


def snapshot_store_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snap.snapshot_stats(_snapshots(spark, tables_dir))


def tracked_snapshot_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much history the store holds for each tracked symbol, against what
    its requests promise."""
    return snap.snapshot_coverage(read_table(spark, tables_dir, TRACKED_SYMBOLS), _snapshots(spark, tables_dir))


# --- CSV files and unions ---------------------------------------------------------------


def _csv_scan(spark: SparkSession, tables_dir: str):
    return scan_csv_lines(read_table(spark, tables_dir, CSV_LINES))


def _stored_scan(lines: DataFrame) -> CsvScan:
    """Parse lines once into a stored table, and put the malformed ones in quarantine."""
    scan = CsvScan.of_classified(_staged(classify_csv_lines(lines), "csv_lines"))
    write_parquet(scan.malformed, run_dir(lines.sparkSession, "csv-quarantine"))
    return scan


def csv_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed raw bars of the good lines of the landed CSV files; lines that do not parse
    are stored in quarantine."""
    scan = _stored_scan(read_table(spark, tables_dir, CSV_LINES))
    return scan.bars.drop("has_adj_close")


def union_bar_sources_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_sources(spark, tables_dir).select(*BAR_COLUMNS, "source")


def union_sources(spark: SparkSession, tables_dir: str, csv_bars: DataFrame | None = None) -> DataFrame:
    """Landed, CSV and snapshot bars by column name, with their source and the
    columns that order the deliveries of one bar. ``csv_bars`` replaces the
    parse of the CSV lines, for callers that stored it."""
    landed = _bars(spark, tables_dir).select(*BAR_COLUMNS, "seq").withColumn("source", F.lit("landed"))
    parsed = csv_bars if csv_bars is not None else _csv_scan(spark, tables_dir).bars
    files = parsed.select(*BAR_COLUMNS, "file_name", "line_no").withColumn("source", F.lit("csv"))
    stored = (
        _snapshots(spark, tables_dir)
        .withColumnRenamed("symbol", "ticker")
        .select(*BAR_COLUMNS, "fetched_at")
        .withColumn("source", F.lit("snapshot"))
    )
    return landed.unionByName(files, allowMissingColumns=True).unionByName(stored, allowMissingColumns=True)


def clean_union_of_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning over the union of sources; per bar the landed delivery with the
    smallest seq wins, then the CSV line with the smallest (file, line), then
    the newest snapshot. The parsed CSV lines are stored first, as in
    :func:`clean_csv_files`; choosing the good ones while parsing would parse each line again
    for the choice."""
    lines = _staged(classify_csv_lines(read_table(spark, tables_dir, CSV_LINES)), "csv_lines")
    rows = union_sources(spark, tables_dir, csv_bars=CsvScan.of_classified(lines).bars)
    rank = F.when(F.col("source") == "landed", 0).when(F.col("source") == "csv", 1).otherwise(2)
    order = F.struct(
        rank.alias("source_rank"),
        F.col("seq"),
        F.col("file_name"),
        F.col("line_no"),
        F.timestamp_diff("MICROSECOND", F.col("fetched_at"), ntz_literal(dt.datetime(9999, 1, 1))).alias("newest_first"),
    )
    return clean.clean_bars(rows, first_by=order)


def clean_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed CSV files cleaned together (see :func:`clean_csv_lines`)."""
    return clean_csv_lines(read_table(spark, tables_dir, CSV_LINES))


def clean_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """The CSV bar files under ``path`` cleaned together (see :func:`clean_csv_lines`)."""
    return clean_csv_lines(read_csv_lines(spark, path))


def clean_csv_lines(lines: DataFrame) -> DataFrame:
    """Clean bars from the lines of CSV files; per bar the first (file, line) wins.

    The parsed lines are stored as a stage first: the quarantine and cleaning read them
    several times (dedup, positions, cap statistics), and a stored table keeps the
    text parsing out of those plans, parsed once instead of once per reader.
    Malformed lines go to quarantine, and the cleaned bars are also written as CSV.
    """
    spark, bars = lines.sparkSession, _stored_scan(lines).bars
    order = F.struct("file_name", "line_no")
    cleaned = clean.clean_bars(bars, first_by=order, require_adj_close=F.col("has_adj_close"), keep=["has_adj_close"])
    cleaned = _staged(cleaned.drop("has_adj_close"), "csv_clean")
    write_csv(cleaned, run_dir(spark, "csv-clean-files"))
    return cleaned


def clean_csv_chunks(spark: SparkSession, tables_dir: str, chunksize: int = 100_000) -> DataFrame:
    """Each landed CSV file cleaned in chunks of ``chunksize`` data rows, with
    deduplication and the volume cap within each chunk."""
    from barwise.operators.sequence import with_positions

    bars = _csv_scan(spark, tables_dir).bars
    numbered = with_positions(
        bars, ["file_name"], order_col="line_no", bucket=F.floor(F.col("line_no") / 65536), pos_col="_row"
    )
    chunked = numbered.withColumn("chunk", F.floor(F.col("_row") / chunksize).cast("long")).drop("_row")
    cleaned = clean.clean_bars(
        chunked,
        scope=["file_name", "chunk"],
        first_by="line_no",
        require_adj_close=F.col("has_adj_close"),
        keep=["has_adj_close"],
    )
    return cleaned.drop("has_adj_close")


"""Runs for schedules and lists: several runs, or several lists, in one pass.

Each job stores its results in a folder of its own and returns what it stored.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.exprs import ntz_literal
from barwise.operators import outcomes
from barwise.operators.anomalies import (
    ALERT_COLUMNS,
    Thresholds,
    alert_changes,
    alert_severity,
    alert_type,
    detector_frame,
    rank_alerts,
)
from barwise.operators.clean import round_prices, usable_bars
from barwise.operators.daily import day_bars
from barwise.operators.episodes import alert_episodes
from barwise.operators.features import FEATURED_COLUMNS
from barwise.operators.quantiles import exact_medians
from barwise.operators.reports import alert_priority_summary
from barwise.operators.sequence import POS, chunk_rows_of
from barwise.plans.chain import run_chain
from barwise.plans.jobs import DEFAULT_AS_OF
from barwise.plans.runs import ANOMALY_ALERTS, jdbc_url, store_run
from barwise.sinks.files import run_dir, temporary_run_dir, write_csv, write_parquet, write_table
from barwise.sinks.jdbc import format_timestamps, load_table
from barwise.sinks.releases import ReleaseOutcome, latest_run, publish
from barwise.sources import vendor
from barwise.sources.history import restatements, vendor_history
from barwise.sources.snapshots import distinct_symbols
from barwise.sources.tables import PRICE_BARS, SNAPSHOT_BARS, TRACKED_SYMBOLS, VENDOR_RESPONSES, read_table

MISSED_RUNS = tuple(DEFAULT_AS_OF - dt.timedelta(days=d) for d in (2, 1, 0))


def _with_first_run(raw: DataFrame, run_times: Sequence[dt.datetime]) -> DataFrame:
    """The landed bars that some run may see, with the first such run: the bar had landed by
    then and is not dated later."""
    runs, since = F.array(*[ntz_literal(t) for t in sorted(run_times)]), F.greatest("landed_at", "timestamp")
    rows = raw.withColumn("_first", F.get(F.filter(runs, lambda run: run >= since), F.lit(0)))
    return rows.filter("_first IS NOT NULL AND ticker IS NOT NULL")


def runs_with_news(raw: DataFrame, run_times: Sequence[dt.datetime]) -> DataFrame:
    """``ticker, news``: the runs that see bars of the ticker which no earlier run saw. At any
    other run its alerts are those of the run before."""
    return _with_first_run(raw, run_times).groupBy("ticker").agg(F.collect_set("_first").alias("news"))


def seen_by_runs(raw: DataFrame, run_times: Sequence[dt.datetime], news: DataFrame) -> DataFrame:
    """Each landed bar once for every run that may see it and has :func:`runs_with_news` of
    its ticker, with that ``run_at``."""
    rows = _with_first_run(raw, run_times).join(news, "ticker")
    later = F.filter("news", lambda run: run >= F.col("_first"))
    return rows.withColumn("run_at", F.explode(later)).drop("_first", "news")


def alerts_of_run(alerts: DataFrame, news: DataFrame, run: dt.datetime) -> DataFrame:
    """The alerts of one run: each ticker's from its latest run with news."""
    at = ntz_literal(run)
    latest = news.select("ticker", F.array_max(F.filter("news", lambda r: r <= at)).alias("run_at"))
    return alerts.join(latest, ["ticker", "run_at"]).withColumn("run_at", at).select("run_at", *ALERT_COLUMNS)


def replay_runs(raw: DataFrame, run_times: Sequence[dt.datetime], log: str, url: str | None = None) -> DataFrame:
    """Catch up on missed runs and append their alerts to the log, oldest run first.

    All runs are computed in one pass that carries ``run_at`` as a key: first deliveries,
    caps and indicators of a run depend only on the bars it may see. A ticker without new
    bars since the run before is not computed again. ``log`` is a folder
    that outlives the runs. Every run has a part of its own there, so a run that is
    repeated after a failure never logs an alert twice, and other runs' parts stay. With a
    database ``url``, new runs are also appended to ``anomaly_alerts``, else to CSV files.
    """
    spark, folder = raw.sparkSession, run_dir(raw.sparkSession, "replay")
    parts = {run: f"{run:%Y%m%dT%H%M%S}" for run in sorted(run_times)}
    with temporary_run_dir(spark, "replay-stages") as stages:
        news = write_table(runs_with_news(raw, run_times), os.path.join(stages, "news"))
        result = run_chain(seen_by_runs(raw, run_times, news), stage_dir=stages, ranked=False, scope=["run_at"])
        for run, part in parts.items():
            write_parquet(alerts_of_run(result.alerts, news, run), os.path.join(log, part))
    for part in parts.values():
        own = spark.read.parquet(os.path.join(log, part))
        write_parquet(alert_priority_summary(own), os.path.join(folder, "summaries", part))
        load_table(format_timestamps(own, ("run_at", "timestamp")), ANOMALY_ALERTS, url, os.path.join(folder, "log", part), "append")
    return spark.read.schema(own.schema).parquet(os.path.join(log, "*")).select("run_at", *ALERT_COLUMNS)


def publish_run_as_of(
    spark: SparkSession,
    tables_dir: str,
    run_at: dt.datetime,
    store: str,
    write: Callable[[DataFrame, str], None] = write_parquet,
) -> ReleaseOutcome:
    """Run the chain over the bars that had landed by ``run_at`` and are not dated later, and
    publish its featured rows and alerts together (see :func:`barwise.sinks.releases.publish`).
    A run that is the latest published one is not computed again."""
    if latest_run(spark, store) == run_at:
        return ReleaseOutcome(True)
    raw, limit = read_table(spark, tables_dir, PRICE_BARS), ntz_literal(run_at)
    seen = raw.filter((F.col("landed_at") <= limit) & (F.col("timestamp") <= limit))
    with temporary_run_dir(spark, "publish-stages") as folder:
        result = run_chain(seen, chunk_rows=chunk_rows_of(spark), stage_dir=folder, ranked=False)
        featured, alerts = result.featured.select(*FEATURED_COLUMNS), result.alerts.select(*ALERT_COLUMNS)
        return publish(featured, alerts, run_at, store, write)


def replay_missed_runs(
    spark: SparkSession, tables_dir: str, run_times: Sequence[dt.datetime] = MISSED_RUNS, log: str | None = None
) -> DataFrame:
    """The alert log after replaying ``run_times``; without a ``log`` folder, a new one."""
    raw = read_table(spark, tables_dir, PRICE_BARS)
    return replay_runs(raw, run_times, log or run_dir(spark, "alert-history"), jdbc_url(spark))


def unadjusted_run(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The whole batch run over bars whose feed carries no adjusted close."""
    folder = run_dir(spark, "unadjusted")
    raw = read_table(spark, tables_dir, PRICE_BARS).drop("adj_close")
    result = run_chain(raw, thresholds, stage_dir=os.path.join(folder, "stages"), ranked=False)
    stored = store_run(result, folder, jdbc_url(spark))
    return rank_alerts(spark.read.parquet(stored.alerts + ".parquet"))


def daily_bar_run(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """The batch run over day bars, so that a window of 20 rows spans 20 trading days for
    intraday tickers as well."""
    folder = run_dir(spark, "daily-bars")
    raw = read_table(spark, tables_dir, PRICE_BARS)
    result = run_chain(raw, thresholds, stage_dir=folder, by_day=True, ranked=False)
    return rank_alerts(write_table(result.alerts, os.path.join(folder, "alerts")))


def list_alerts(alerts: DataFrame, tracked: DataFrame, folder: str) -> DataFrame:
    """``alerts`` of one run over all symbols, dealt to every list that holds the symbol.

    Each list's alerts are written apart, a list without any as an empty table with its
    columns. Symbols and list names compare exactly; repeated entries count once.
    """
    entries = tracked.select("list_name", F.col("symbol").alias("ticker")).na.drop().distinct()
    dealt = write_table(alerts.join(entries, "ticker").select("list_name", *alerts.columns), os.path.join(folder, "all"))
    names = sorted(r[0] for r in tracked.select("list_name").na.drop().distinct().collect())
    for number, name in enumerate(names):  # a list name may hold any character, so folders are numbered
        write_parquet(dealt.filter(F.col("list_name") == name), os.path.join(folder, "lists", f"{number:04d}"))
    index = alerts.sparkSession.createDataFrame([(n, i) for i, n in enumerate(names)], "list_name string, folder int")
    write_csv(index.coalesce(1), os.path.join(folder, "index"))
    return dealt


def watchlist_runs(spark: SparkSession, tables_dir: str, lists: Sequence[str] | None = None) -> DataFrame:
    """One run over the symbols of all tracked lists, or of ``lists``; every list gets its
    own alerts. A symbol on several lists is computed once."""
    tracked = read_table(spark, tables_dir, TRACKED_SYMBOLS)
    tracked = tracked if lists is None else tracked.filter(F.col("list_name").isin(list(lists)))
    symbols = tracked.filter("list_name IS NOT NULL").select(F.col("symbol").alias("ticker")).distinct()
    raw = read_table(spark, tables_dir, PRICE_BARS).join(symbols, "ticker", "left_semi")
    folder = run_dir(spark, "watchlists")
    result = run_chain(raw, stage_dir=os.path.join(folder, "stages"), ranked=False)
    return list_alerts(result.alerts, tracked, folder)


def alert_outcomes(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """How prices moved 1, 5 and 20 bars after alerts of each type, next to other bars."""
    folder, rows = run_dir(spark, "outcomes"), chunk_rows_of(spark)
    result = run_chain(read_table(spark, tables_dir, PRICE_BARS), thresholds, stage_dir=folder)
    found = outcomes.labelled_outcomes(*result.positioned, thresholds, rows)
    return outcomes.outcome_summary(write_table(found, os.path.join(folder, "outcomes")))


def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many alerts other detector thresholds would give."""
    result = run_chain(read_table(spark, tables_dir, PRICE_BARS), stage_dir=run_dir(spark, "sweep"))
    return outcomes.threshold_sweep(result.positioned[1], chunk_rows=chunk_rows_of(spark))


def _parsed_replies(spark: SparkSession, tables_dir: str, as_of: dt.datetime, folder: str) -> DataFrame:
    landed = read_table(spark, tables_dir, VENDOR_RESPONSES).filter(F.col("fetched_at") <= ntz_literal(as_of))
    return write_table(vendor.reply_facts(landed), os.path.join(folder, "replies"))


def longest_history(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The longest history per symbol from all replies and snapshots; replies that gave no
    bars are stored with the reason."""
    folder = run_dir(spark, "history")
    replies = _parsed_replies(spark, tables_dir, as_of, folder)
    reason = F.when(F.col("status") != vendor.OK, F.col("status")).otherwise("rejected")
    rejects = replies.filter(~F.col("accepted")).select(*vendor.REPLY_KEY, reason.alias("reason"), "bad_entries")
    write_parquet(rejects, os.path.join(folder, "rejects"))
    history = vendor_history(replies, read_table(spark, tables_dir, SNAPSHOT_BARS), as_of)
    return write_table(history, os.path.join(folder, "history"))


def vendor_restatements(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The bars that the vendor restated between fetches, with old and new values."""
    replies = _parsed_replies(spark, tables_dir, as_of, run_dir(spark, "restatements"))
    return restatements(replies, read_table(spark, tables_dir, SNAPSHOT_BARS), as_of)


def _judged_bars(result, thresholds: Thresholds, chunk_rows: int) -> DataFrame:
    """Every featured bar with its position, and its alert's type and severity if it has one."""
    kind = alert_type(thresholds)
    rows = detector_frame(result.positioned[1], chunk_rows=chunk_rows).withColumn("anomaly_type", kind)
    return rows.select("ticker", "timestamp", POS, "anomaly_type", alert_severity(F.col("anomaly_type")).alias("severity"))


def alerting_episodes(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Consecutive alerts of one ticker and type as one episode with its peak."""
    folder, rows = run_dir(spark, "episodes"), chunk_rows_of(spark)
    result = run_chain(read_table(spark, tables_dir, PRICE_BARS), thresholds, stage_dir=folder)
    judged = write_table(_judged_bars(result, thresholds, rows), os.path.join(folder, "judged"))
    return alert_episodes(judged, rows)


def symbol_status(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every tracked symbol's latest price and alert, or the stage where its bars were lost."""
    folder, limit = run_dir(spark, "status"), ntz_literal(as_of)
    raw = read_table(spark, tables_dir, PRICE_BARS)
    raw = raw.filter((F.col("landed_at") <= limit) & (F.col("timestamp") <= limit))
    symbols = distinct_symbols(read_table(spark, tables_dir, TRACKED_SYMBOLS)).withColumnRenamed("symbol", "ticker")
    raw = raw.join(symbols, "ticker", "left_semi")  # every stage works by ticker
    result = run_chain(raw, stage_dir=folder)
    judged = _judged_bars(result, Thresholds(), chunk_rows_of(spark))
    landed = raw.groupBy("ticker").agg(F.count(F.lit(1)).alias("landed"))
    clean = result.clean.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("clean"),
        F.max("timestamp").alias("last_bar_at"),
        F.max_by("close", "timestamp").alias("last_close"),
    )
    alerting = F.when(F.col("anomaly_type").isNotNull(), F.struct("timestamp", "anomaly_type", "severity"))
    bars = judged.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("featured"),
        F.count("anomaly_type").alias("alerts"),
        F.max("timestamp").alias("_last"),
        F.max(alerting).alias("_alert"),
    )
    joined = symbols.join(landed, "ticker", "left").join(clean, "ticker", "left").join(bars, "ticker", "left")
    counts = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("landed", "clean", "featured", "alerts")}
    status = (
        F.when(counts["landed"] == 0, "not landed")
        .when(counts["clean"] == 0, "no clean bars")
        .when(counts["featured"] == 0, "no featured bars")
        .when(F.col("_alert.timestamp") == F.col("_last"), "alerting")
        .otherwise("quiet")
    )
    return joined.select(
        F.col("ticker").alias("symbol"),
        status.alias("status"),
        *[c.alias(name) for name, c in counts.items()],
        "last_bar_at",
        "last_close",
        F.col("_alert.timestamp").alias("last_alert_at"),
        F.col("_alert.anomaly_type").alias("last_alert_type"),
        F.col("_alert.severity").alias("last_severity"),
    )


def revision_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What would change in the alerts if each bar's latest delivery counted, not its first.

    Only tickers with a bar that was delivered again can change, so only those are run.
    """
    raw = read_table(spark, tables_dir, PRICE_BARS).filter("ticker IS NOT NULL")
    again = raw.groupBy("ticker", "timestamp").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    raw = raw.join(again.select("ticker").distinct(), "ticker", "left_semi")
    first = run_chain(raw, stage_dir=run_dir(spark, "revisions-first"), ranked=False).alerts
    latest = run_chain(raw, stage_dir=run_dir(spark, "revisions-latest"), ranked=False, first_by=-F.col("seq")).alerts
    change = F.when(F.col("change") == "disappeared", "vanished").otherwise(F.col("change"))
    return alert_changes(first, latest).select(
        "ticker",
        "timestamp",
        change.alias("change"),
        F.col("old_type").alias("first_type"),
        F.col("old_severity").alias("first_severity"),
        F.col("new_type").alias("revised_type"),
        F.col("new_severity").alias("revised_severity"),
    )


def compared_days(landed: DataFrame, fetched: DataFrame) -> DataFrame:
    """Two sources' day bars per ticker: their days, and within the span that both cover the
    days that one lacks or that differ, with the median gap between the closes."""
    sides = [
        days.select("ticker", "timestamp", F.struct("close", "volume").alias(name))
        for name, days in (("landed", landed), ("fetched", fetched))
    ]
    days = sides[0].join(sides[1], ["ticker", "timestamp"], "full")
    has = {name: F.col(name).isNotNull() for name in ("landed", "fetched")}
    spans = days.groupBy("ticker").agg(
        *[F.count(name).alias(f"_{name}_days") for name in has],
        *[F.min(F.when(c, F.col("timestamp"))).alias(f"_{name}_first") for name, c in has.items()],
        *[F.max(F.when(c, F.col("timestamp"))).alias(f"_{name}_last") for name, c in has.items()],
    )
    # greatest and least skip NULL, so a side without days must rule the span out itself
    both = F.col("_landed_first").isNotNull() & F.col("_fetched_first").isNotNull()
    inside = F.col("timestamp").between(
        F.greatest("_landed_first", "_fetched_first"), F.least("_landed_last", "_fetched_last")
    )
    shared = days.join(spans.filter(both), "ticker").filter(inside)
    gap = F.try_divide(F.col("landed.close"), F.col("fetched.close")) - 1
    shared = shared.withColumn("_gap", F.when(has["landed"] & has["fetched"], F.abs(gap) * 100))

    def count(condition):
        return F.count(F.when(condition, 1))

    common = has["landed"] & has["fetched"]
    counts = shared.groupBy("ticker").agg(
        count(common).alias("common_days"),
        count(~has["landed"]).alias("missing_landed"),
        count(~has["fetched"]).alias("missing_vendor"),
        count(common & (F.col("landed.close") != F.col("fetched.close"))).alias("close_differs"),
        count(common & (F.col("landed.volume") != F.col("fetched.volume"))).alias("volume_differs"),
    )
    gaps = exact_medians(shared, ["ticker"], "_gap").withColumnRenamed("median", "median_close_gap_pct")
    names = ("common_days", "missing_landed", "missing_vendor", "close_differs", "volume_differs")
    return spans.join(counts, "ticker", "left").join(gaps, "ticker", "left").select(
        "ticker",
        F.col("_landed_days").alias("landed_days"),
        F.col("_fetched_days").alias("vendor_days"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names],
        "median_close_gap_pct",
    )


def source_reconciliation(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Where landed bars and the vendor's bars lack days or disagree, per ticker."""
    folder = run_dir(spark, "reconciliation")
    usable = usable_bars(read_table(spark, tables_dir, PRICE_BARS).drop("adj_close"))
    in_time = F.col("timestamp") <= ntz_literal(as_of)
    landed = write_table(day_bars(round_prices(usable).filter(in_time)), os.path.join(folder, "landed"))
    replies = _parsed_replies(spark, tables_dir, as_of, folder)
    history = vendor_history(replies, read_table(spark, tables_dir, SNAPSHOT_BARS), as_of)
    return compared_days(landed, write_table(day_bars(history), os.path.join(folder, "fetched")))

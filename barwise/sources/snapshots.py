"""The snapshot store: stored vendor bars, one row per snapshot and bar date.

A snapshot is identified by ``snapshot_key``, the MD5 of the symbol and its
sorted request parameters, and all its rows share one ``fetched_at``. The store
is an ordinary Parquet table and a folder of puts, each with the rows of the keys that it
changed; lookups are filters and joins.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS, ntz_literal
from barwise.sinks.files import numbered_folders, read_numbered, write_parquet

SNAPSHOT_COLUMNS = ("snapshot_key", "symbol", "output_size", "fetched_at", "timestamp", *PRICE_COLUMNS, "volume")
MAX_AGE_HOURS = 24
PUT = "put"  # numbers the puts of a store


def snapshot_key(symbol: Column, output_size: Column) -> Column:
    """Lower-case hex MD5 of ``SYMBOL_[('output_size', 'SIZE')]``: the symbol, then
    the sorted request parameters as a list of name/value pairs."""
    text = F.concat(symbol, F.lit("_[('output_size', '"), output_size, F.lit("')]"))
    return F.md5(text)


def fresh_after(as_of: dt.datetime, max_age_hours: float = MAX_AGE_HOURS) -> Column:
    return ntz_literal(as_of - dt.timedelta(hours=max_age_hours))


def fresh_snapshots(snapshots: DataFrame, as_of: dt.datetime, max_age_hours: float = MAX_AGE_HOURS) -> DataFrame:
    """Snapshot rows fetched strictly less than ``max_age_hours`` before ``as_of``;
    a snapshot exactly that old has expired."""
    return snapshots.filter(F.col("fetched_at") > fresh_after(as_of, max_age_hours))


def distinct_symbols(tracked: DataFrame) -> DataFrame:
    """The distinct symbol texts of a tracked-symbol list, compared exactly."""
    return tracked.select("symbol").filter(F.col("symbol").isNotNull()).distinct()


def symbols_to_refresh(
    tracked: DataFrame,
    snapshots: DataFrame,
    as_of: dt.datetime,
    max_age_hours: float = MAX_AGE_HOURS,
    output_size: str = "compact",
) -> DataFrame:
    """Tracked symbols without a fresh ``output_size`` snapshot, with the reason
    ``absent`` (no such snapshot at all) or ``expired``."""
    compact = snapshots.filter(F.col("output_size") == output_size)
    state = compact.groupBy("symbol").agg(F.max("fetched_at").alias("_latest"))
    limit = fresh_after(as_of, max_age_hours)
    return (
        distinct_symbols(tracked)
        .join(state, on="symbol", how="left")
        .filter(F.col("_latest").isNull() | (F.col("_latest") <= limit))
        .select("symbol", F.when(F.col("_latest").isNull(), "absent").otherwise("expired").alias("reason"))
    )


def purge_snapshots(snapshots: DataFrame, symbols: Iterable[str] = ()) -> DataFrame:
    """The store without the snapshots of ``symbols``; an empty set removes all."""
    symbols = list(symbols)
    if not symbols:
        return snapshots.limit(0)
    return snapshots.filter(~F.col("symbol").isin(symbols) | F.col("symbol").isNull())


def purge_snapshots_of(snapshots: DataFrame, symbols: DataFrame) -> DataFrame:
    """The store without the snapshots of the symbols listed in ``symbols``
    (a table with a ``symbol`` column), by an anti join."""
    return snapshots.join(symbols.select("symbol"), on="symbol", how="left_anti")


def snapshot_stats(snapshots: DataFrame) -> DataFrame:
    """Snapshots and bar rows per symbol, plus one total row, in one rollup."""
    agg = snapshots.rollup("symbol").agg(
        F.grouping("symbol").alias("_total"),
        F.countDistinct("symbol").alias("symbols"),
        F.countDistinct("snapshot_key").alias("snapshots"),
        F.count(F.lit(1)).alias("bar_rows"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, "total").otherwise("symbol").alias("level"),
        "symbol",
        F.col("symbols").cast("long").alias("symbols"),
        F.col("snapshots").cast("long").alias("snapshots"),
        "bar_rows",
    )


# A compact reply promises the latest 100 trading days; a full reply promises no length.
COMPACT_BARS = 100
# 1970-01-05 was a Monday; weekdays are counted from it.
_MONDAY_EPOCH = "1970-01-05"


def _weekdays_through(day: Column) -> Column:
    """Weekdays from the Monday epoch up to and including ``day`` (negative
    before the epoch), so the weekdays of ``[a, b]`` are ``f(b) - f(a - 1)``."""
    k = F.datediff(day, F.lit(_MONDAY_EPOCH).cast("date"))
    return F.floor(k / 7) * 5 + F.least(F.pmod(k, F.lit(7)), F.lit(4)) + 1


def weekdays_between(first: Column, last: Column) -> Column:
    """Weekdays (Monday to Friday) in the closed date range ``[first, last]``."""
    return (_weekdays_through(last) - _weekdays_through(F.date_sub(first, 1))).cast("long")


def snapshot_coverage(tracked: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per tracked symbol and stored snapshot: the dates the store holds against
    the span they cover and the length the request promises.

    ``weekdays_spanned`` counts Monday to Friday from the first to the last bar
    date; ``missing_weekdays`` are those with no bar (exchange holidays
    included). A compact snapshot promises ``COMPACT_BARS`` bar dates and is
    ``short_of_promise`` below that. A tracked symbol with no snapshot gets one
    row with no output size and zero bars.

    Rows first collapse to one per snapshot and date, then to one per
    snapshot, both with map-side partial aggregation; this counts distinct
    dates without expanding every row once per distinct count.
    """
    snap_cols = ["snapshot_key", "symbol", "output_size"]
    per_date = snapshots.groupBy(*snap_cols, F.to_date("timestamp").alias("_day")).agg(
        F.max("fetched_at").alias("_fetched_at"),
        F.count(F.lit(1)).alias("_rows"),
    )
    day = F.col("_day")
    per_key = per_date.groupBy(*snap_cols).agg(
        F.max("_fetched_at").alias("fetched_at"),
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.sum("_rows").alias("bar_rows"),
        F.count(day).alias("bar_dates"),
        F.count(F.when(F.dayofweek(day).between(2, 6), day)).alias("_weekday_dates"),
    )
    spanned = weekdays_between(F.col("first_date"), F.col("last_date"))
    promised = F.when(F.col("output_size") == "compact", F.lit(COMPACT_BARS).cast("long"))
    return (
        distinct_symbols(tracked)
        .join(per_key, on="symbol", how="left")
        .select(
            "symbol",
            "output_size",
            "snapshot_key",
            "fetched_at",
            "first_date",
            "last_date",
            F.coalesce(F.col("bar_rows"), F.lit(0)).cast("long").alias("bar_rows"),
            F.coalesce(F.col("bar_dates"), F.lit(0)).cast("long").alias("bar_dates"),
            spanned.alias("weekdays_spanned"),
            (spanned - F.col("_weekday_dates")).cast("long").alias("missing_weekdays"),
            promised.alias("promised_bars"),
            (F.coalesce(F.col("bar_dates"), F.lit(0)) < promised).alias("short_of_promise"),
        )
    )


def snapshots_from_bars(bars: DataFrame) -> DataFrame:
    """Snapshot rows from parsed vendor bars (``ticker``, ``output_size``, ``fetched_at``)."""
    return bars.select(
        snapshot_key(F.col("ticker"), F.col("output_size")).alias("snapshot_key"),
        F.col("ticker").alias("symbol"),
        "output_size",
        "fetched_at",
        "timestamp",
        *PRICE_COLUMNS,
        "volume",
    )


def changed_snapshots(store: DataFrame, replies: DataFrame, bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The keys whose newest landed reply is usable and newer than the stored snapshot,
    and their new rows, which may be none.

    ``replies`` holds one row per distinct landed reply of any status
    (``symbol, output_size, fetched_at, accepted``) and ``bars`` the parsed,
    filtered bars of the accepted replies. A key whose newest reply is not
    usable keeps its stored rows.
    """
    latest_all = replies.groupBy("symbol", "output_size").agg(F.max("fetched_at").alias("fetched_at"))
    usable = replies.filter(F.col("accepted")).join(latest_all, on=["symbol", "output_size", "fetched_at"], how="inner")
    stored = store.groupBy("snapshot_key").agg(F.max("fetched_at").alias("_stored_at"))
    winners = (
        usable.withColumn("snapshot_key", snapshot_key(F.col("symbol"), F.col("output_size")))
        .join(stored, on="snapshot_key", how="left")
        .filter(F.col("_stored_at").isNull() | (F.col("fetched_at") > F.col("_stored_at")))
        .select("snapshot_key", "symbol", "output_size", "fetched_at")
    )
    new_rows = snapshots_from_bars(bars).join(
        winners, on=["snapshot_key", "symbol", "output_size", "fetched_at"], how="left_semi"
    )
    return winners.select("snapshot_key").distinct(), new_rows.select(*SNAPSHOT_COLUMNS)


def current_snapshots(base: DataFrame, changes: str) -> DataFrame:
    """The store: the rows of ``base``, with those of changed keys from the newest put of
    each key under ``changes``."""
    spark, bars, keys = base.sparkSession, os.path.join(changes, "bars"), os.path.join(changes, "keys")
    puts = numbered_folders(spark, keys, PUT)
    if not puts:
        return base.select(*SNAPSHOT_COLUMNS)
    newest = read_numbered(spark, keys, PUT, puts).groupBy("snapshot_key").agg(F.max(PUT).alias(PUT))
    changed = read_numbered(spark, bars, PUT, puts).join(newest, ["snapshot_key", PUT], "left_semi")
    kept = base.join(newest, "snapshot_key", "left_anti")
    return kept.select(*SNAPSHOT_COLUMNS).unionByName(changed.select(*SNAPSHOT_COLUMNS))


def put_snapshots(base: DataFrame, changes: str, replies: DataFrame, bars: DataFrame) -> DataFrame:
    """Put the usable replies into the store and return it.

    Only the rows of changed keys are written, under ``changes``; ``base`` and earlier puts
    are left as they are. The list of changed keys is written last and makes the put count,
    so one that stops halfway changes nothing. Of two puts at once, one fails.
    """
    spark, folder = base.sparkSession, os.path.join(changes, "bars")
    keys, rows = changed_snapshots(current_snapshots(base, changes), replies, bars)
    number = max(numbered_folders(spark, folder, PUT, finished=False), default=0) + 1
    write_parquet(rows, os.path.join(folder, f"{PUT}={number}"), mode="errorifexists")
    write_parquet(keys, os.path.join(changes, "keys", f"{PUT}={number}"), mode="errorifexists")
    return current_snapshots(base, changes)

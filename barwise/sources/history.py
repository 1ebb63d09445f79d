"""The longest bar history that landed replies and stored snapshots give together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS, ntz_literal
from barwise.sources import vendor

VERSION_COLUMNS = ("ticker", "timestamp", *PRICE_COLUMNS, "volume", "fetched_at")


def bar_versions(replies: DataFrame, snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every version of every vendor bar fetched and dated by ``as_of``, with ``_rank``.

    ``replies`` are rows of :func:`barwise.sources.vendor.reply_facts`; rejected ones give no
    bars. The larger ``_rank`` of a bar's versions is preferred: the later fetch, then a
    reply before a snapshot, then a full one before a compact one.
    """
    fetched = vendor.vendor_bars(replies).withColumn("_reply", F.lit(1))
    stored = snapshots.withColumnRenamed("symbol", "ticker").withColumn("_reply", F.lit(0))
    columns = [*VERSION_COLUMNS, "output_size", "_reply"]
    versions = fetched.select(*columns).unionByName(stored.select(*columns))
    limit = ntz_literal(as_of)
    rank = F.struct("fetched_at", "_reply", (F.col("output_size") == "full").alias("full"))
    in_time = (F.col("fetched_at") <= limit) & (F.col("timestamp") <= limit)
    return versions.filter(in_time).select(*VERSION_COLUMNS, rank.alias("_rank"))


def vendor_history(replies: DataFrame, snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per symbol and bar date: the preferred version as a whole.

    A bar that a newer reply lacks, or carries with an unusable price, keeps its older
    values. Versions meet in an aggregation, so a bar fetched every day for years sends one
    row per task.
    """
    values = [c for c in VERSION_COLUMNS if c not in ("ticker", "timestamp")]
    best = bar_versions(replies, snapshots, as_of).groupBy("ticker", "timestamp")
    best = best.agg(F.max_by(F.struct(*values), "_rank").alias("_best"))
    return best.select("ticker", "timestamp", *[F.col("_best")[c].alias(c) for c in values])


def restatements(replies: DataFrame, snapshots: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per version of a bar that differs from the version fetched before it.

    ``changed`` names the columns that differ, ``NULL`` being equal to ``NULL`` only. Of
    versions fetched at one time the preferred one counts. A fetch without the bar is no
    version of it.
    """
    compared = [*PRICE_COLUMNS, "volume"]
    versions = bar_versions(replies, snapshots, as_of).groupBy("ticker", "timestamp", "fetched_at")
    versions = versions.agg(F.max_by(F.struct(*compared), "_rank").alias("new"))
    # a bar has one version per fetch at most
    earlier = Window.partitionBy("ticker", "timestamp").orderBy("fetched_at")
    versions = versions.withColumns(
        {"old": F.lag("new").over(earlier), "previous_fetched_at": F.lag("fetched_at").over(earlier)}
    )
    differs = [F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in compared]
    rows = versions.filter("previous_fetched_at IS NOT NULL").withColumn("changed", F.concat_ws(",", *differs))
    sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("close", "adj_close", "volume") for side in ("old", "new")]
    return rows.filter("changed <> ''").select("ticker", "timestamp", "fetched_at", "previous_fetched_at", "changed", *sides)

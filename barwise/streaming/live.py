"""Alerts while bars stream in, each logged once and never withdrawn.

Every batch looks at the tickers that received rows since shortly before the last batch,
and logs the alerts of the bars that have become settled since then (see
:mod:`barwise.operators.arrival`). What is settled follows from the landed rows alone, so
batch borders, stops and replays change nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.exprs import ntz_literal
from barwise.operators.anomalies import ALERT_COLUMNS, rank_alerts
from barwise.operators.arrival import GRACE, alerts_on_arrival, horizons, valid_rows
from barwise.operators.sequence import chunk_rows_of
from barwise.sinks.files import numbered_folders, read_numbered, run_dir
from barwise.sources.tables import PRICE_BARS
from barwise.streaming.refresh import (
    BATCH,
    BUCKETS,
    StreamRun,
    earlier_rows,
    land_bars,
    landed_bars,
    read_stream,
    start_stream,
    touched_buckets,
    write_batch,
)


def _reached(spark: SparkSession, folder: str, before: int) -> dt.datetime | None:
    """The latest landing time of the batches before ``before``."""
    times = earlier_rows(spark, os.path.join(folder, "progress"), before, "reached timestamp_ntz")
    return times.agg(F.max("reached")).first()[0]


def _settled_and_waiting(
    history: DataFrame, folder: str, previous: dt.datetime | None, reached: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """The alerts of the bars settled after ``previous`` (``None``: the start of the input) and
    by ``reached``, and those that the bars still waiting have if no more rows land."""
    valid = valid_rows(history)
    alerts = alerts_on_arrival(valid, os.path.join(folder, "stages"), chunk_rows_of(history.sparkSession))
    if previous:
        alerts = alerts.join(horizons(valid, previous, "_from"), "ticker", "left")
        alerts = alerts.filter(F.col("_from").isNull() | (F.col("timestamp") >= F.col("_from")))
    alerts = alerts.join(horizons(valid, reached, "_to"), "ticker", "left")
    settled = F.coalesce(F.col("timestamp") < F.col("_to"), F.lit(False))
    return alerts.filter(settled).select(*ALERT_COLUMNS), alerts.filter(~settled).select(*ALERT_COLUMNS)


def raise_alerts(stream: DataFrame, folder: str, available_now: bool = True) -> StreamRun:
    """Append the alerts of settled bars to ``folder/alerts`` while landed bars stream in, in
    the order of landing. Rows without a landing time are ignored."""
    landed, schema = os.path.join(folder, "landed"), stream.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        land_bars(batch.filter("landed_at IS NOT NULL AND ticker IS NOT NULL"), landed, batch_id)
        previous = _reached(spark, folder, batch_id)
        write_batch(batch.agg(F.max("landed_at").alias("reached")), os.path.join(folder, "progress"), batch_id)
        reached = _reached(spark, folder, batch_id + 1)
        if reached is None:
            return
        recent = landed_bars(spark, landed, schema, batch_id + 1, list(range(BUCKETS)))
        if previous:
            recent = recent.filter(F.col("landed_at") >= ntz_literal(previous - GRACE))
        history = landed_bars(spark, landed, schema, batch_id + 1, touched_buckets(recent))
        touched = recent.select("ticker").distinct()
        history = history.join(touched, "ticker", "left_semi").select(*schema.names)
        settled, waiting = _settled_and_waiting(history, folder, previous, reached)
        # a touched ticker without waiting alerts gets a row too, which replaces its earlier ones
        write_batch(touched.join(waiting, "ticker", "left"), os.path.join(folder, "waiting"), batch_id)
        write_batch(settled, os.path.join(folder, "alerts"), batch_id)

    return start_stream(stream, handle, folder, available_now)


def close_alerts(spark: SparkSession, folder: str, schema) -> None:
    """Log the alerts of the bars still waiting, once the input has ended for good. They are
    known from the last batch that looked at their ticker."""
    last = max(numbered_folders(spark, os.path.join(folder, "progress"), BATCH), default=-1)
    judged = numbered_folders(spark, os.path.join(folder, "waiting"), BATCH)
    if judged:
        rows = read_numbered(spark, os.path.join(folder, "waiting"), BATCH, judged)
        newest = rows.groupBy("ticker").agg(F.max(BATCH).alias(BATCH))
        waiting = rows.join(newest, ["ticker", BATCH]).filter("timestamp IS NOT NULL")
    else:  # no batch had rows to judge
        history = landed_bars(spark, os.path.join(folder, "landed"), schema, last + 1, list(range(BUCKETS)))
        waiting = alerts_on_arrival(valid_rows(history), os.path.join(folder, "stages"), chunk_rows_of(spark))
    write_batch(waiting.select(*ALERT_COLUMNS), os.path.join(folder, "alerts"), last + 1)


def logged_alerts(spark: SparkSession, folder: str) -> DataFrame:
    store = os.path.join(folder, "alerts")
    return rank_alerts(spark.read.option("basePath", store).parquet(store).select(*ALERT_COLUMNS))


def live_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ``price_bars`` through the live detectors and return the log."""
    folder, stream = run_dir(spark, "live-alerts"), read_stream(spark, tables_dir, PRICE_BARS)
    raise_alerts(stream, folder).query.awaitTermination()
    close_alerts(spark, folder, stream.schema)
    return logged_alerts(spark, folder)

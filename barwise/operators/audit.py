"""Audits of landed bars and of one cleaning run.

* :func:`cleaning_audit` counts what each cleaning step removed or changed;
* :func:`late_bar_audit` counts, per ticker, re-deliveries and bars that
  landed after a later bar of the same ticker, the numbers that size the
  refresh job's look-back.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS
from barwise.operators.clean import (
    BAR_KEY,
    capped_volume,
    dedup_bars,
    volume_stats,
    within_price_bounds,
)
from barwise.operators.sequence import HALO, with_chunks, with_positions, with_running_max_before

BAR_COLUMNS = ("ticker", "timestamp", *PRICE_COLUMNS, "volume")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row of step counts for one cleaning run over ``raw`` landed bars.

    The steps are those of :func:`barwise.operators.clean.clean_bars`. One aggregate over the
    landed rows counts what is missing, and one over the first deliveries counts the later steps.
    """
    missing = {
        f.name: F.col(f.name).isNull() | F.isnan(f.name) if f.dataType.typeName() in ("double", "float") else F.col(f.name).isNull()
        for f in raw.schema.fields
    }
    gap = reduce(or_, [missing[c] for c in BAR_COLUMNS])
    landed = raw.agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            reduce(add, [F.count_if(m) for m in missing.values()]).alias("missing_cells"),
            F.count_if(gap).alias("missing_rows"),
        )
    ).scalar()

    first = dedup_bars(raw.filter(~gap).select("seq", *BAR_COLUMNS), keys=BAR_KEY, first_by="seq")
    first = first.withColumn("_bounded", within_price_bounds(PRICE_COLUMNS))
    stats = volume_stats(first.filter("_bounded"), ["ticker"])
    capped = capped_volume(F.col("volume"), F.col("_vol_mean"), F.col("_vol_sd")) != F.col("volume")
    steps = first.join(stats, on="ticker", how="left").agg(
        F.count(F.lit(1)).alias("first_rows"),
        F.count_if("_bounded").alias("output_rows"),
        F.count_if(F.col("_bounded") & (F.col("high") < F.col("low"))).alias("inverted_rows"),
        F.count_if(F.col("_bounded") & capped).alias("capped_rows"),
    )
    return steps.select(
        landed["rows"].alias("input_rows"),
        landed["missing_cells"].alias("missing_cells"),
        landed["missing_rows"].alias("missing_rows"),
        (landed["rows"] - landed["missing_rows"] - F.col("first_rows")).alias("duplicate_rows"),
        (F.col("first_rows") - F.col("output_rows")).alias("out_of_bounds_rows"),
        "inverted_rows",
        "capped_rows",
        "output_rows",
        (landed["rows"] - F.col("output_rows")).alias("removed_rows"),
    )


def late_bar_audit(bars: DataFrame, chunk_rows: int | None = None) -> DataFrame:
    """Per ticker: rows, re-deliveries, late rows and the largest landing delay.

    A re-delivery repeats a ``(ticker, timestamp)`` seen with a smaller ``seq``;
    a late row has a timestamp before that of some earlier-landed row of its
    ticker. The running maximum over landing order uses the chunked sequence,
    bucketed by ranges of ``seq``, so a hot ticker is spread across tasks.
    """
    from barwise.operators.sequence import DEFAULT_CHUNK_ROWS

    rows = bars.filter(F.col("ticker").isNotNull() & F.col("timestamp").isNotNull()).select(
        "seq", "ticker", "timestamp", "landed_at"
    )
    keys = rows.groupBy("ticker", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    repeats = keys.groupBy("ticker").agg(F.sum(F.col("n") - 1).alias("redeliveries"))
    positioned = with_positions(rows, ["ticker"], order_col="seq", bucket=F.floor(F.col("seq") / 65536))
    chunked = with_chunks(positioned, halo=0, chunk_rows=chunk_rows or DEFAULT_CHUNK_ROWS)
    running = with_running_max_before(chunked, ["ticker"], "timestamp", "_latest_before").filter(~F.col(HALO))
    delay_hours = F.timestamp_diff("MICROSECOND", F.col("timestamp"), F.col("landed_at")) / 3.6e9
    per_ticker = running.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("timestamp") < F.col("_latest_before")).alias("late_rows"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
    return per_ticker.join(repeats, on="ticker", how="left").select(
        "ticker", "rows", F.coalesce("redeliveries", F.lit(0)).cast("long").alias("redeliveries"), "late_rows",
        "max_delay_hours"
    )

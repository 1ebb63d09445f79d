"""Exact medians of large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A sketch of this accuracy is off by at most one part in as many of a group's rows.
SKETCH_ACCURACY = 10_000


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``*keys, median`` of ``value`` per group, the mean of the middle two for an even count.

    No group is collected. A quantile sketch finds two values that enclose the middle. Rows
    below them are only counted, rows above them are left out, and the few distinct values
    between them are ranked, so memory does not grow with the rows. The table of groups is
    broadcast. ``NULL`` values do not count; a group without any value is left out. Keys are
    not ``NULL``.
    """
    keys = list(keys)
    rows = rows.filter(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_value"))
    slack = 4 / SKETCH_ACCURACY
    enclosing = F.percentile_approx("_value", [0.5 - slack, 0.5 + slack], SKETCH_ACCURACY)
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"), enclosing.alias("_between"))
    groups = groups.select(*keys, "_total", F.col("_between")[0].alias("_least"), F.col("_between")[1].alias("_most"))
    # the rows below become one NULL value, which sorts first
    between = F.when(F.col("_value") >= F.col("_least"), F.col("_value")).alias("_value")
    middle = rows.join(F.broadcast(groups), keys).filter("_value <= _most").groupBy(*keys, "_total", between)
    so_far = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_value").rowsBetween(Window.unboundedPreceding, 0))
    middle = middle.agg(F.count(F.lit(1)).alias("_n")).withColumn("_upto", so_far)
    upto = F.col("_upto")

    def ranked(rank):  # the value at a rank counted from 1
        return F.max(F.when((rank > upto - F.col("_n")) & (rank <= upto), F.col("_value")))

    halves = ranked(F.floor((F.col("_total") + 1) / 2)), ranked(F.floor(F.col("_total") / 2) + 1)
    return middle.groupBy(*keys).agg(((halves[0] + halves[1]) / 2).alias("median"))

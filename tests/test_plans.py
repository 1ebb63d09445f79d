"""Plan checks: the chain stays in built-in expressions and never windows a
whole ticker in one partition."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
from conftest import data_dir
from pyspark.sql import Window
from pyspark.sql import functions as F

from barwise.functions.exprs import rolling_deviation, rolling_mean, rows_frame
from barwise.operators.anomalies import window_statistics
from barwise.operators.clean import capped_and_rounded, clean_bars_positioned, dedup_bars, usable_bars
from barwise.operators.features import build_features_positioned
from barwise.operators.quantiles import exact_medians
from barwise.operators.sequence import chunk_window, with_chunks, with_running_sums
from barwise.operators.reports import density_curve
from barwise.plans.chain import run_chain


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chain_has_no_python_udf_and_windows_by_chunk(spark):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    plan = _plan(run_chain(bars).alerts)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
    assert windows
    for keys, order in windows:
        names = [k.split("#")[0].strip() for k in keys.split(",") if k.strip()]
        ordered_by = [k.split("#")[0].strip() for k in order.split(",") if k.strip()]
        if "_pos" in ordered_by:
            # a window over bars: always one chunk of a ticker, never a whole ticker
            assert "_chunk" in names, names
        else:
            # windows over the small per-month and per-chunk tables
            assert not ordered_by or ordered_by[0] in ("_bucket", "_chunk", "timestamp"), (names, ordered_by)


def test_stored_stages_shuffle_the_featured_bars_once(spark, scratch_dir):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    plan = _plan(run_chain(bars, stage_dir=scratch_dir, ranked=False).alerts)
    assert plan.count("Exchange hashpartitioning") == 0


def test_first_deliveries_and_positions_share_a_shuffle(spark):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    plan = _plan(capped_and_rounded(usable_bars(bars)))
    by_bar = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "timestamp#" in line]
    assert by_bar == [] and plan.count("REPARTITION_BY_COL") == 2  # the rows and their counts, one reused at run time


def test_day_bars_need_no_shuffle_of_their_own(spark):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    plan = _plan(run_chain(bars, by_day=True).clean)
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_day#" in line]


def test_featured_bars_for_reports_carry_no_detector_windows(spark, scratch_dir):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    result = run_chain(bars, stage_dir=scratch_dir, ranked=False, detect=False)
    assert "price_std_20" not in result.positioned[1].columns
    assert result.alerts.count() == run_chain(bars, ranked=False).alerts.count()


def test_scan_prunes_columns_for_narrow_jobs(spark):
    from barwise.plans import jobs

    df = jobs.rounded_prices(spark, data_dir("sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "landed_at" not in scan and "ticker" not in scan


def test_filters_reach_the_scan(spark):
    from barwise.plans import jobs

    plan = _plan(jobs.past_bars(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp)" in plan


def test_stored_stages_give_the_same_alerts_in_short_chunks(spark, scratch_dir):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    columns = ["ticker", "timestamp", "anomaly_type", "price_std_20", "severity", "volume_ma_20"]
    whole = run_chain(bars, ranked=False).alerts.select(columns).toPandas()
    result = run_chain(bars, chunk_rows=30, stage_dir=scratch_dir, ranked=False)
    short = result.alerts.select(columns).toPandas()
    by_bar = [f.sort_values(columns[:2]).reset_index(drop=True) for f in (whole, short)]
    pd.testing.assert_frame_equal(*by_bar, rtol=1e-9)
    ranks = result.positioned[1].groupBy("ticker").agg({"_pos": "max", "*": "count"}).collect()
    assert len(ranks) > 1 and all(r["max(_pos)"] == r["count(1)"] - 1 for r in ranks)


def test_generated_code_of_the_indicators_is_short_enough_to_compile(spark, scratch_dir):
    bars = spark.read.parquet(os.path.join(data_dir("sf0.001"), "price_bars.parquet"))
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        clean = clean_bars_positioned(bars)
        featured = build_features_positioned(clean, further=window_statistics(chunk_window(["ticker"])))
        debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
        code = debug.codegenString(featured._jdf.queryExecution().executedPlan())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # the JVM interprets longer methods instead of compiling them


def test_medians_group_only_the_values_near_the_middle(spark):
    rows = spark.range(1000).selectExpr("id % 3 AS g", "CAST(id AS double) AS x")
    plan = _plan(exact_medians(rows, ["g"], "x"))
    assert "SortMergeJoin" not in plan
    read = plan.split("BroadcastHashJoin", 1)[1]
    assert not re.findall(r"HashAggregate\(keys=\[[^\]]*_value", read)


def test_first_deliveries_are_chosen_without_sorting(spark):
    bars = spark.createDataFrame([], "seq bigint, ticker string, timestamp timestamp_ntz, close double")
    plan = _plan(dedup_bars(bars))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_indicator_windows_are_spread_over_all_shuffle_partitions(spark):
    schema = "ticker string, _pos bigint, x double"
    rows = with_chunks(spark.createDataFrame([("A", 0, 1.0), ("A", 1, 2.0)], schema), halo=0)
    plan = _plan(with_running_sums(rows, ["ticker"], {"total": rows["x"]}))
    assert "8), REPARTITION_BY_NUM" in plan  # the tests' session has 8


def test_density_reaches_only_points_near_a_value(spark):
    x = [0.0, 1.0] * 5000 + [1000.0]
    values = spark.createDataFrame([(v,) for v in x], "x double")
    curve = density_curve(values, "m", "x").orderBy("point").toPandas()
    h, step = np.std(x, ddof=1) * len(x) ** -0.2, 1000 / 199
    z = (np.arange(200)[:, None] * step - np.array(x)) / h
    expected = 20 / h * (np.exp(-0.5 * z * z) / np.sqrt(2 * np.pi)).sum(axis=1)
    assert list(curve["point"]) == list(range(1, 201)) and (expected == 0).any()
    np.testing.assert_allclose(curve["density"], expected, rtol=1e-9, atol=1e-300)
    assert "explode(sequence(1, 200" not in _plan(density_curve(values, "m", "x"))


def test_sliding_means_and_deviations_need_no_counts(spark):
    x = [1.0, 2.0, 4.0, None, 5.0, 5.0, 5.0, float("inf"), 1.0, 2.0, 3.0]
    rows = spark.createDataFrame(list(enumerate(x)), "i int, x double")
    frame = rows_frame(Window.partitionBy(F.lit(1)).orderBy("i"), 3)
    out = rows.select("i", rolling_mean("x", 3, frame).alias("mean"), rolling_deviation("x", 3, frame).alias("sd"))
    assert "count(" not in _plan(out)
    got = {r["i"]: (r["mean"], r["sd"]) for r in out.collect() if r["mean"] is not None or r["sd"] is not None}
    assert sorted(got) == [2, 6, 10] and got[6] == (5.0, 0.0) and got[10] == (2.0, 1.0)

"""The batch chain over landed bars: clean, derive, detect.

Each stage is a lazy DataFrame over the previous one, so the whole chain is
one plan. The positioned variants carry the dense per-ticker positions from
stage to stage; the public functions return the documented columns only.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barwise.operators.anomalies import Thresholds, find_anomalies, window_statistics, with_joined_statistics
from barwise.operators.clean import capped_and_rounded, usable_bars
from barwise.operators.daily import day_bars
from barwise.operators.features import build_features_positioned
from barwise.operators.sequence import BUCKET, CHUNK, DEFAULT_CHUNK_ROWS, POS, chunk_rows_of, chunk_window
from barwise.sinks.files import write_table


@dataclass
class ChainResult:
    """The three stages of one run over the same landed bars."""

    clean: DataFrame
    featured: DataFrame
    alerts: DataFrame
    positioned: tuple[DataFrame, DataFrame]  # the clean and featured stages with their positions


def run_chain(
    raw: DataFrame,
    thresholds: Thresholds = Thresholds(),
    chunk_rows: int | None = None,
    require_adj_close=True,
    first_by="seq",
    stage_dir: str | None = None,
    ranked: bool = True,
    scope: Sequence[str] = (),
    by_day: bool = False,
    detect: bool = True,
) -> ChainResult:
    """Clean ``raw`` bars, derive indicators and detect anomalies.

    With ``stage_dir``, the clean and featured stages are written there as
    Parquet and read back, so several consumers of a stage (reports, counts,
    loads) scan a stored table instead of recomputing the chain. Without
    ``ranked`` the alerts come unordered, for consumers that join or group them.

    Bars without an ``adj_close`` column are judged by their other prices, and no stage
    returns one. ``scope`` names key columns, such as a run, within which everything is
    computed apart; they are returned too. ``by_day`` rolls the usable bars of a day up to
    one bar first. Consumers that read no alerts say so with ``detect=False``, which spares
    storing the detectors' windows; the alerts are then computed from the featured bars if read.
    """
    rows = chunk_rows or chunk_rows_of(raw.sparkSession) or DEFAULT_CHUNK_ROWS
    keys, adjusted = [*scope, "ticker"], "adj_close" in raw.columns
    require_adj_close = require_adj_close if adjusted else False
    absent = [] if adjusted else ["adj_close"]
    usable = usable_bars(raw, scope, first_by, require_adj_close)
    usable = day_bars(usable, [*keys, BUCKET]) if by_day else usable  # a day lies in one bucket
    clean_pos = capped_and_rounded(usable, scope)
    if stage_dir:
        clean_pos = write_table(clean_pos, os.path.join(stage_dir, "clean"))
    # stored featured bars carry the detectors' windows, which spares shuffling them again
    statistics = window_statistics(chunk_window(keys)) if stage_dir and detect else {}
    featured_pos = build_features_positioned(clean_pos, keys, require_adj_close, rows, statistics)
    if stage_dir:
        featured_pos = write_table(featured_pos, os.path.join(stage_dir, "featured"))
    featured = featured_pos.drop(POS, CHUNK, *statistics, *absent)
    if statistics:
        featured_pos = with_joined_statistics(featured_pos, keys, os.path.join(stage_dir, "featured-chunks"))
    alerts = find_anomalies(featured_pos, thresholds, keys, chunk_rows=rows, ranked=ranked)
    return ChainResult(
        clean=clean_pos.drop(POS, *absent),
        featured=featured,
        alerts=alerts.drop(*absent),
        positioned=(clean_pos, featured_pos),
    )

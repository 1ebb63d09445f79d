"""Skew-safe per-key sequences.

Per-ticker time-series windows ("the last 20 bars", "everything so far") are
naturally written as ``Window.partitionBy("ticker")``. That puts each ticker into
a single task, which breaks down when one ticker holds a large share of all
rows (an intraday ticker next to thousands of daily ones).

This module lays each key's rows out on a dense position axis and cuts that
axis into fixed-size chunks, so a window runs per ``(key, chunk)`` instead of
per key:

1. :func:`with_positions` gives every row its 0-based rank within its key. It
   counts rows per ``(key, bucket)`` (a partial aggregation), turns the counts
   into offsets with a window over that small table, and adds a ``row_number``
   within each bucket. Buckets are bounded slices of the order axis (a calendar
   month of bar time), so no task ever sees a whole hot key, and the table of
   counts stays far smaller than the rows even for one bar a day.
2. :func:`with_chunks` assigns ``chunk = pos div chunk_rows`` and copies the last
   ``halo`` rows of each chunk into the next one, flagged ``_halo``. A trailing
   frame of up to ``halo + 1`` rows evaluated per ``(key, chunk)`` is then exact
   for every non-halo row.
3. :func:`with_running_sums` computes cumulative sums from a key's first row:
   per-chunk totals (small) are prefix-summed and added to the in-chunk
   cumulative sum.
4. :func:`with_key_positions` closes the gaps that dropped rows leave: ranks within
   a chunk plus the counts of the chunks before it are dense positions again.

All steps are DataFrame operations; the only full shuffles are the bucket
exchange and the chunk exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POS = "_pos"
CHUNK = "_chunk"
HALO = "_halo"
BUCKET = "_bucket"

# Rows per chunk. A chunk is the unit of work of a per-key window; a million
# narrow bar rows is a comfortable task size, and keys with fewer rows form one
# chunk each.
DEFAULT_CHUNK_ROWS = 1_000_000


def month_bucket(order_col: str = "timestamp") -> Column:
    """The calendar month of ``order_col``: a bucket that is monotone in time and holds
    about 21 daily bars per key, or at most 2.7 million bars of one second."""
    return F.trunc(F.col(order_col), "MM")


def with_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    bucket: Column | None = None,
    bucket_aggs: Sequence[Column] = (),
    per_key=None,
    pos_col: str = POS,
) -> DataFrame:
    """Add ``pos_col``, the 0-based rank of each row within ``keys`` by ``order_col``.

    ``order_col`` must be unique within a key and never null; ``bucket`` must be
    non-decreasing in ``order_col``; rows that already carry ``_bucket`` keep it, and are not
    shuffled if they are laid out by it. ``bucket_aggs`` are extra aggregates
    computed per ``(key, bucket)`` in the same pass as the counts, and
    ``per_key`` an optional function that turns that small per-bucket table into
    per-key columns (with windows over ``keys``); those columns are attached to
    every row on the way, which saves a separate join on a possibly hot key.
    """
    keys = list(keys)
    bucket = month_bucket(order_col) if bucket is None else bucket
    rows = df if BUCKET in df.columns else df.withColumn(BUCKET, bucket)
    counts = rows.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"), *bucket_aggs)
    if per_key is not None:
        counts = per_key(counts)
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.drop(*[c for c in offsets.columns if c.startswith("_b_")])
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(order_col)
    return (
        rows.join(offsets, on=[*keys, BUCKET], how="inner")
        .withColumn(pos_col, F.col("_offset") + F.row_number().over(in_bucket) - 1)
        .drop("_offset", BUCKET)
    )


def with_key_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn ``_pos``, each row's 0-based rank within its ``(keys, _chunk)``, into its rank
    within ``keys``; ``_chunk`` is dropped. Only one row per key and chunk is joined."""
    keys = list(keys)
    rows = df.join(chunk_offsets(df, keys), on=[*keys, CHUNK]).withColumn(POS, F.col("_offset") + F.col(POS))
    return rows.select(*[c for c in df.columns if c != CHUNK])


def chunk_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``*keys, _chunk, _n, _offset``: the rows of each chunk, and those in the key's chunks
    before it. ``_pos`` is the rank within the chunk."""
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    counts = df.groupBy(*keys, CHUNK).agg((F.max(POS) + 1).alias("_n"))
    return counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))


def with_chunks(df: DataFrame, halo: int, chunk_rows: int = DEFAULT_CHUNK_ROWS, pos_col: str = POS) -> DataFrame:
    """Add ``_chunk`` and ``_halo``; the last ``halo`` rows of each chunk also
    appear in the next chunk with ``_halo = true``."""
    if not 0 <= halo < chunk_rows:
        raise ValueError(f"halo ({halo}) must be smaller than chunk_rows ({chunk_rows})")
    pos = F.col(pos_col)
    in_chunk = pos % chunk_rows
    copies = F.when(in_chunk >= chunk_rows - halo, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return (
        df.withColumn(HALO, F.explode(copies))
        .withColumn(CHUNK, F.floor(pos / chunk_rows).cast("long") + F.col(HALO).cast("long"))
    )


def with_lookahead(df: DataFrame, ahead: int, chunk_rows: int = DEFAULT_CHUNK_ROWS, pos_col: str = POS) -> DataFrame:
    """Like :func:`with_chunks`, for frames that look forward: the first ``ahead`` rows of
    each chunk also appear in the chunk before, with ``_halo = true``."""
    if not 0 <= ahead < chunk_rows:
        raise ValueError(f"ahead ({ahead}) must be smaller than chunk_rows ({chunk_rows})")
    pos = F.col(pos_col)
    copied = (pos % chunk_rows < ahead) & (pos >= chunk_rows)
    copies = F.when(copied, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return df.withColumn(HALO, F.explode(copies)).withColumn(
        CHUNK, F.floor(pos / chunk_rows).cast("long") - F.col(HALO).cast("long")
    )


def dealt_by(df: DataFrame, *columns: str) -> DataFrame:
    """Lay rows out by ``columns`` in as many tasks as the session has shuffle partitions.

    Without a number, adaptive execution merges partitions until there are hardly more tasks
    than cores. Windows cost much time per byte, so the cores would then wait for a second,
    mostly empty round of long tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def chunk_window(keys: Sequence[str], pos_col: str = POS):
    """The ordered window of a chunked key: exact for frames up to ``halo + 1`` rows."""
    return Window.partitionBy(*keys, CHUNK).orderBy(pos_col)


def with_running_sums(
    df: DataFrame, keys: Sequence[str], values: dict[str, Column], pos_col: str = POS
) -> DataFrame:
    """Add one column per entry of ``values``: the sum of that expression over the
    key's rows from its first up to the current one (``NULL`` terms skipped).

    ``df`` must come from :func:`with_chunks`. Halo rows receive the sums of the
    chunk they are copied into, which are meaningless; callers drop halo rows.
    """
    keys = list(keys)
    own = ~F.col(HALO)
    totals = (
        df.filter(own)
        .groupBy(*keys, CHUNK)
        .agg(*[F.sum(expr).alias(f"_t_{name}") for name, expr in values.items()])
    )
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(
        *keys,
        CHUNK,
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0.0)).alias(f"_b_{name}") for name in values],
    )
    running = chunk_window(keys, pos_col).rowsBetween(Window.unboundedPreceding, 0)
    out = dealt_by(df, *keys, CHUNK).join(bases, on=[*keys, CHUNK], how="left")
    sums = {name: F.col(f"_b_{name}") + F.sum(F.when(own, expr)).over(running) for name, expr in values.items()}
    return out.withColumns(sums).drop(*[f"_b_{name}" for name in values])


def with_running_max_before(df: DataFrame, keys: Sequence[str], value: str, out: str, pos_col: str = POS) -> DataFrame:
    """Add ``out``: the largest ``value`` over the key's earlier rows (``NULL`` on
    its first row). ``df`` must come from :func:`with_chunks` with any halo."""
    keys = list(keys)
    own = ~F.col(HALO)
    tops = df.filter(own).groupBy(*keys, CHUNK).agg(F.max(value).alias("_top"))
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    bases = tops.select(*keys, CHUNK, F.max("_top").over(before).alias("_base"))
    earlier = chunk_window(keys, pos_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(bases, on=[*keys, CHUNK], how="left")
        .withColumn(out, F.greatest(F.col("_base"), F.max(F.when(own, F.col(value))).over(earlier)))
        .drop("_base")
    )


# Session setting that overrides the chunk size, for tuning on a cluster or for
# exercising chunk boundaries on small data.
CHUNK_ROWS_SETTING = "barwise.sequence.chunkRows"


def chunk_rows_of(spark) -> int:
    value = spark.conf.get(CHUNK_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_CHUNK_ROWS

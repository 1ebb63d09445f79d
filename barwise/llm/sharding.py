"""Weighted rendezvous hashing of record keys over shards.

Each shard draws a score for a key from a hash of (key, shard); the largest
score takes the key. Scores do not depend on the other shards, so a new shard
takes over only the keys it wins and no key moves between the old ones. With
score ``-weight / ln(u)``, ``u`` uniform in (0, 1), a shard wins keys in
proportion to its weight.

Records also get a gapless slot within their shard. A shard is cut into hashed
bins; the bin counts, a table of bounded size, give each bin's first slot, and
rows are numbered within their bin, so no task sees a whole shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm.common import read_corpus

SHARDS = 24
RECORD_OVERHEAD = 8  # bytes a stored record takes besides its text


def rendezvous_shard(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``; weights are positive."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.col(key) if isinstance(key, str) else key
    scores = []
    for shard, weight in enumerate(weights):
        mixed = F.xxhash64(F.xxhash64(key, F.lit(shard)), F.lit(shard))
        u = (F.shiftrightunsigned(mixed, 11).cast("double") + 0.5) / float(2**53)
        scores.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def with_slots(df: DataFrame, shard_col: str, key_col: str, bins: int = 1024) -> DataFrame:
    """Add ``slot``: numbers from 0 without gaps within each shard.

    ``bins`` is how many pieces a shard is cut into; a piece is numbered by one
    task. Rows that share a key share a bin and are numbered in any order.
    """
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(F.col(key_col), F.lit("slot")), F.lit(bins)))
    before = Window.partitionBy(shard_col).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        binned.groupBy(shard_col, "_bin")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(shard_col, "_bin", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy(shard_col, "_bin").orderBy(key_col)
    return (
        binned.join(first, [shard_col, "_bin"])
        .withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
        .drop("_bin", "_first")
    )


def shard_documents(
    docs: DataFrame,
    weights: Sequence[float] = (1.0,) * SHARDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Place every record: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    The id and the shards decide the shard (``law`` is ``key``); ``grown_shard``
    is the shard after one more of average weight joins. A ``NULL`` text counts
    as empty, a ``NULL`` id is a key like any other, and repeated rows go to the
    same shard with a slot each. Only these narrow columns are shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    placed = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(id_col, weights).alias("shard"),
        rendezvous_shard(id_col, grown).alias("grown_shard"),
    )
    columns = ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    return with_slots(placed, "shard", "doc_id").select(*columns)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_documents(read_corpus(spark, tables_dir, "documents"))

"""Benchmark decontamination: find benchmark passages inside training texts.

A benchmark item is cut into windows of ten consecutive words; a shorter item is
one window. The window hashes form a set that travels with the plan. Each
document's word windows are hashed and looked up in its own row, so the
corpus is tokenised once and only hits leave the row. A hit carries its words,
which are then compared with the benchmark window itself.

The set is only used while it stays below ``MAX_HASH_SET`` windows. A larger
benchmark takes a shuffled join of window hashes instead, with equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import ascii_lower, read_corpus, stored

WINDOW_WORDS = 10
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_HASH_SET = 200_000


def words_of(text: str | Column) -> Column:
    """The words of a text after lower-casing A-Z; ``NULL`` has none."""
    return F.regexp_extract_all(F.coalesce(ascii_lower(text), F.lit("")), F.lit(WORD), F.lit(0))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``(item_id, width, words, hash)`` of every item's windows."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of("text").alias("all"))
    items = items.withColumn("width", F.least(F.size("all"), F.lit(width))).filter("width > 0")
    start = F.explode(F.sequence(F.lit(1), F.size("all") - F.col("width") + 1)).alias("start")
    window = F.slice("all", F.col("start"), F.col("width"))
    return (
        items.select("item_id", "all", "width", start)
        .select("item_id", "width", F.array_join(window, " ").alias("words"), F.xxhash64(window).alias("hash"))
        .distinct()
    )


def _candidates_by_set(rows: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Candidate hits per row, looked up in a hash set that is part of the plan."""
    found = []
    for width in widths:
        hashes = [r["hash"] for r in windows.filter(F.col("width") == width).select("hash").distinct().collect()]
        starts = f"if(size(words) >= {width}, sequence(1, size(words) - {width - 1}), array())"
        inside = ", ".join(f"{h}L" if h != -(2**63) else "bigint('-9223372036854775808')" for h in hashes)
        hits = f"filter({starts}, i -> xxhash64(slice(words, i, {width})) IN ({inside}))"
        found.append(
            f"transform({hits}, i -> struct(i AS start, {width} AS width, array_join(slice(words, i, {width}), ' ') AS words))"
        )
    every = F.expr(f"concat({', '.join(found)})") if found else F.expr("CAST(array() AS array<struct<start:int,width:int,words:string>>)")
    return rows.select("row", "id", "n_words", F.explode_outer(every).alias("hit"))


def _candidates_by_join(rows: DataFrame, windows: DataFrame, widths: list[int]) -> DataFrame:
    """Candidate hits through a join of all window hashes, for sets too large to ship.

    Only positions and hashes are joined; the words of a hit are then read from its own row.
    """
    rows = stored(rows, "document-words")
    every = [
        f"transform(if(size(words) >= {w}, sequence(1, size(words) - {w - 1}), array()), "
        f"i -> struct(i AS start, {w} AS width, xxhash64(slice(words, i, {w})) AS hash))"
        for w in widths
    ]
    starts = rows.select("row", F.inline(F.expr(f"concat({', '.join(every)})")))
    found = starts.join(windows.select("hash", "width").distinct(), ["hash", "width"])
    found = found.groupBy("row").agg(F.collect_list(F.struct("start", "width")).alias("found"))
    hits = F.expr(
        "transform(found, h -> struct(h.start AS start, h.width AS width, "
        "array_join(slice(words, h.start, h.width), ' ') AS words))"
    )
    return rows.join(found, "row", "left").select("row", "id", "n_words", F.explode_outer(hits).alias("hit"))


def _covered(spans: Column) -> Column:
    """How many positions the spans cover together; overlaps count once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total"))

    def add(acc: Column, span: Column) -> Column:
        end = span["start"] + span["width"]
        new = F.greatest(end - F.greatest(span["start"], acc["end"]), F.lit(0))
        return F.struct(F.greatest(end, acc["end"]).alias("end"), (acc["total"] + new).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda acc: acc["total"])


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = WINDOW_WORDS,
    max_hash_set: int = MAX_HASH_SET,
) -> DataFrame:
    """Benchmark words inside every document.

    Returns one row per input row: ``doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated, spans, item_ids``. ``n_hit`` counts the words inside any
    occurring window, ``spans`` lists those occurrences as word positions from 1.
    Texts that are ``NULL`` or hold no word have no hits, as documents or items;
    repeated items and rows are each judged as they are; an item without id
    marks words but is not counted.
    """
    windows = benchmark_windows(benchmark, width).cache()
    try:
        sizes = windows.groupBy("width").count().collect()  # at most `width` rows
        small = sum(r["count"] for r in sizes) <= max_hash_set
        widths = sorted(r["width"] for r in sizes)
        rows = docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), words_of(text_col).alias("words")
        ).withColumn("n_words", F.size("words").cast("long"))
        candidates = (_candidates_by_set if small or not widths else _candidates_by_join)(rows, windows, widths)
    finally:
        windows.unpersist()
    truth = benchmark_windows(benchmark, width).select("item_id", "words", F.lit(True).alias("real"))
    hits = candidates.withColumn("words", F.col("hit.words")).join(F.broadcast(truth) if small else truth, "words", "left")
    per_row = hits.groupBy("row", "id", "n_words").agg(
        F.collect_set(F.when(F.col("real"), F.struct("hit.start", "hit.width"))).alias("spans"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids"),
    )
    per_row = per_row.withColumn("n_hit", _covered(F.col("spans")))
    return per_row.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
        "item_ids",
    )


def without_spans(text: str | Column, spans: str | Column) -> Column:
    """A text without the words inside ``spans`` and the separators before them."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    spans = F.col(spans) if isinstance(spans, str) else spans
    word, other = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all(text, F.lit(f"{other}*{word}+"), F.lit(0))

    def hit(i: Column) -> Column:
        return F.exists(spans, lambda s: (i + 1 >= s["start"]) & (i + 1 < s["start"] + s["width"]))

    kept = F.filter(pieces, lambda _, i: ~hit(i))
    return F.concat(F.array_join(kept, ""), F.regexp_extract(text, f"({other}*)$", 1))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents quote the benchmark, and how much of it."""
    docs, benchmark = (read_corpus(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return contamination(docs, benchmark).drop("spans", "item_ids")

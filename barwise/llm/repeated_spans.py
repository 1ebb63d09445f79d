"""Removal of long strings that repeat across a corpus.

A byte goes if a string of ``LENGTH`` bytes around it also starts anywhere else. The
corpus is far too large for one suffix array, so it is first cut into pieces that can
be sorted on their own:

1. Every window of ``LENGTH`` bytes picks an anchor: the place in it whose next 32
   bytes hash lowest. Equal windows pick the same place, so a repeat can only be
   between windows of equal anchor content and equal distance to the anchor. The
   windows that share one anchor form a context, about 590 bytes of text.
2. Contexts that occur as a whole more than once are repeats at once. Contexts that
   share anchor content with a different one are gathered, aligned at the anchor.
3. Within such a group the suffix order is built column by column: each round inserts
   one symbol per context, from the right, and updates the order of all suffixes that
   begin in this column, which is the Burrows-Wheeler order of the collection, and the common
   prefixes of neighbours. A window repeats if a neighbour shares ``LENGTH`` bytes.

Contexts and groups move between the steps as shuffled or stored tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import read_corpus, slices, stored, utf8_values
from barwise.llm.shingles import MIX, mixed

LENGTH = 400
ANCHOR = 32
PAD = 0xFF  # no UTF-8 text holds this byte
GROUP_CONTEXTS = 100_000
ROUND_CONTEXTS = 20_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RUNS_TYPE = "array<struct<start:bigint,end:bigint>>"


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each place on."""
    size, values = 1, text.astype(np.uint64)
    while size < ANCHOR:
        values = values[:-size] * np.uint64(pow(int(MIX), size, 2**64)) + values[size:]
        values ^= values >> np.uint64(29)
        size *= 2
    return mixed(values)


def contexts(text: bytes) -> list[tuple[int, int, int, int]]:
    """``start, size, anchor place in the context, anchor hash`` of a text's contexts."""
    windows = len(text) - LENGTH + 1
    if windows < 1:
        return []
    hashes = _anchor_hashes(np.frombuffer(text, np.uint8))
    width = LENGTH - ANCHOR + 1
    # lowest hash, then first place, in one number; 30 bits of place cover 1 GB of text
    ranks = (hashes >> np.uint64(30) << np.uint64(30)) | np.arange(len(hashes), dtype=np.uint64)
    whole = -(-len(ranks) // width) * width
    padded = np.full(whole, np.iinfo(np.uint64).max)
    padded[: len(ranks)] = ranks
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    best = np.minimum(ahead[:windows], behind[width - 1 : width - 1 + windows])
    anchor = (best & np.uint64((1 << 30) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    sizes = np.diff(np.append(starts, windows)) - 1 + LENGTH
    anchors = anchor[starts]
    marks = hashes[anchors].view(np.int64)
    return list(zip(starts.tolist(), sizes.tolist(), (anchors - starts).tolist(), marks.tolist(), strict=True))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4_000_000):
        rows = []
        keys = (batch.column(i).to_pylist() for i in range(3))
        for doc_id, doc, row, text in zip(*keys, utf8_values(batch.column(3)), strict=True):
            for start, size, place, mark in contexts(text):
                digest = xxhash.xxh3_128_digest(text[start : start + size])
                rows.append((doc_id, doc, row, start, size, place, mark, digest))
        if rows:
            types = [batch.schema.field(0).type, *[pa.int64()] * 2, *[pa.int32()] * 3, pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "doc", "row", "start", "size", "place", "anchor", "context"]
            )


def repeated_windows(groups: np.ndarray, texts: list[bytes], places: np.ndarray) -> list[list[dict]]:
    """The parts of each context that repeat windows of another context of its group.

    ``groups`` is sorted. The contexts are aligned at ``places`` and read from the last
    column to the first.
    """
    count, left = len(texts), int(places.max())
    width = left + max(len(t) - p for t, p in zip(texts, places, strict=True))
    symbols = np.full((count, width), PAD, np.uint8)
    for row, (text, place) in enumerate(zip(texts, places, strict=True)):
        symbols[row, left - place : left - place + len(text)] = np.frombuffer(text, np.uint8)
    symbols = np.ascontiguousarray(symbols.T)
    repeats = np.zeros((width, count), bool)
    order, common = np.arange(count), np.zeros(count + 1, np.int32)
    inner = groups[1:] == groups[:-1]  # neighbours of one group; groups keep their places
    for column in range(width - 1, -1, -1):
        new = symbols[column][order]
        alike = inner & (new[1:] == new[:-1])
        if (inner & ~alike).any():
            by_symbol = np.argsort(groups * 256 + new, kind="stable")
            shared = np.minimum.reduceat(common, by_symbol + 1)[:-1]
            order, new = order[by_symbol], new[by_symbol]
            alike = inner & (new[1:] == new[:-1])
        else:
            shared = common[1:-1]
        common[1:-1] = np.where(alike & (new[1:] != PAD), shared + 1, 0)
        long = common >= LENGTH
        if long.any():
            repeats[column, order[long[:-1] | long[1:]]] = True
    return [runs_of(np.flatnonzero(repeats[:, row]) - left + places[row]) for row in range(count)]


def runs_of(windows: np.ndarray) -> list[dict]:
    """The bytes that windows beginning at these sorted places cover, as runs."""
    if not len(windows):
        return []
    breaks = np.flatnonzero(np.diff(windows) > 1)
    first, last = windows[np.append(0, breaks + 1)], windows[np.append(breaks, len(windows) - 1)]
    return [{"start": int(a), "end": int(b) + LENGTH} for a, b in zip(first, last, strict=True)]


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the groups in a partition, whose rows are sorted by anchor."""
    held: list[tuple] = []

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        anchors, digests, places, texts = zip(*rows, strict=True)
        groups = np.unique(np.array(anchors), return_inverse=True)[1].astype(np.int64)
        found = repeated_windows(groups, list(texts), np.array(places))
        kept = [(d, f) for d, f in zip(digests, found, strict=True) if f]
        columns = [pa.array([d for d, _ in kept], pa.binary()), pa.array([f for _, f in kept], RUNS)]
        return pa.RecordBatch.from_arrays(columns, ["context", "runs"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if len(held) >= ROUND_CONTEXTS and row[0] != held[-1][0]:
                yield flush(held)
                held = []
            held.append(row)
    if held:
        yield flush(held)


def _context_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 8_000_000):
        rows = [
            (c["anchor"], c["context"], c["place"], text[c["start"] : c["start"] + c["size"]])
            for text, wanted in zip(utf8_values(batch.column(0)), batch.column(1).to_pylist(), strict=True)
            for c in wanted
        ]
        types = (pa.int64(), pa.binary(), pa.int32(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "context", "place", "bytes"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100_000):
        for digest, text in zip(batch.column(1).to_pylist(), batch.column(3).to_pylist(), strict=True):
            starts = range(len(text) - LENGTH + 1)
            windows = [xxhash.xxh3_128_digest(text[s : s + LENGTH]) for s in starts]
            columns = [pa.array([digest] * len(starts), pa.binary()), pa.array(starts, pa.int64()), pa.array(windows, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["context", "start", "window"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for text, spans in zip(utf8_values(batch.column(1)), batch.column(2).to_pylist(), strict=True):
            runs: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(end, runs[-1][1])
                else:
                    runs.append([start, end])
            left, at = hashlib.sha256(), 0
            for start, end in runs:
                left.update(text[at:start])
                at = end
            left.update(text[at:])
            spans = [{"start": a, "end": b} for a, b in runs]
            rows.append((len(text), sum(b - a for a, b in runs), len(runs), left.hexdigest(), spans))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), RUNS)
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
        )


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_contexts: int = GROUP_CONTEXTS
) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans`` of every document.

    ``spans`` are the maximal removed runs as byte offsets, and ``kept_sha256`` digests what is
    left. Strings are judged on the input, do not cross documents and may overlap
    themselves. ``NULL`` counts as empty; texts under 400 bytes lose nothing; repeated
    rows are repeats of each other. An anchor with more than ``group_contexts`` contexts is
    resolved window by window in a grouped count, which no single task has to hold.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    schema = f"doc_id {id_type}, doc bigint, row bigint, start int, size int, place int, anchor bigint, context binary"
    placed = docs.select("doc_id", "doc", F.monotonically_increasing_id().alias("row"), "text").mapInArrow(_cut, schema)
    placed = stored(placed, "text-contexts")

    at = F.struct("row", "start", "doc", "size", "place")
    known = placed.groupBy("context", "anchor").agg(F.min(at).alias("at"), (F.min(at) != F.max(at)).alias("whole"))
    known = stored(known, "distinct-contexts")
    groups = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("settled"))
    groups = known.join(groups.filter("n > 1 AND NOT settled"), "anchor").select("at.*", "anchor", "context", "n")

    def texts_of(wanted: DataFrame) -> DataFrame:
        parts = F.collect_list(F.struct("start", "size", "place", "anchor", "context")).alias("wanted")
        texts = docs.join(wanted.groupBy("doc").agg(parts), "doc").select("text", "wanted")
        return texts.mapInArrow(_context_texts, "anchor bigint, context binary, place int, bytes binary")

    small = texts_of(groups.filter(F.col("n") <= group_contexts)).repartition("anchor")
    partly = small.sortWithinPartitions("anchor").mapInArrow(_sort_groups, f"context binary, runs {RUNS_TYPE}")
    large = groups.filter(F.col("n") > group_contexts)
    if not large.isEmpty():
        windows = texts_of(large).mapInArrow(_single_windows, "context binary, start bigint, window binary")
        windows = stored(windows.distinct(), "single-windows")
        twice = windows.groupBy("window").count().filter("count > 1")
        run = F.struct("start", (F.col("start") + LENGTH).alias("end"))
        found = windows.join(twice, "window").groupBy("context").agg(F.collect_list(run).alias("runs"))
        partly = partly.unionAll(found)

    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("start"), F.col("at.size").cast("bigint").alias("end")))
    repeats = known.filter("whole").select("context", everything.alias("runs"))
    repeats = repeats.unionAll(stored(partly, "repeated-windows").join(repeats, "context", "left_anti"))
    moved = F.transform(
        "runs", lambda r: F.struct((r["start"] + F.col("start")).alias("start"), (r["end"] + F.col("start")).alias("end"))
    )
    spans = placed.join(repeats, "context").groupBy("doc").agg(F.flatten(F.collect_set(moved)).alias("spans"))
    result = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return (
        docs.join(spans, "doc", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove, f"doc_id {id_type}, {result}, spans {RUNS_TYPE}")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when long repeated strings are removed, and where."""
    return repeated_spans(read_corpus(spark, tables_dir, "documents"))

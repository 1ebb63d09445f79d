"""Exact deduplication over a partitioned cuckoo-filter index.

Texts are equal when they are identical after lower-casing A-Z. Every text is
reduced to the SHA-256 digest of its normalised UTF-8 bytes. The digests are
dealt to index partitions, and each partition holds cuckoo filters over its
live digests, one after the other by first byte: two candidate buckets per digest, four slots each, a 16-bit
fingerprint per slot. The full digest is stored beside its fingerprint, so a
fingerprint hit is verified against the bucket's content, and a table that
overflows is rebuilt at twice the size from the stored keys.

One record per digest is live at any time. When a later record of the same text
wins, the old one is deleted from the index and the new one inserted.

Each map batch first merges its own copies, so a text that makes up a third of
the corpus sends one record per batch to its partition, not one per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import read_corpus, slices, stored, utf8_values

SLOTS = 4
MAX_KICKS = 200


@dataclass(slots=True)
class LiveText:
    """The live record of one text: its digest, the row that stays and the copies seen."""

    digest: bytes
    keep: tuple
    copies: int


class CuckooIndex:
    """A cuckoo filter whose slots also hold the records behind the fingerprints."""

    def __init__(self, buckets: int = 1024):
        self._resize(buckets)

    def __len__(self) -> int:
        return self._live

    def _resize(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = [0] * (buckets * SLOTS)
        self._records: list[LiveText | None] = [None] * (buckets * SLOTS)
        self._live = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self._mask)

    def _slot(self, digest: bytes) -> int:
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._prints[slot] == mark and self._records[slot].digest == digest:
                    return slot
        return -1

    def get(self, digest: bytes) -> LiveText | None:
        slot = self._slot(digest)
        return None if slot < 0 else self._records[slot]

    def delete(self, digest: bytes) -> LiveText | None:
        """Remove a digest and return its record; ``None`` when it is not live."""
        slot = self._slot(digest)
        if slot < 0:
            return None
        record, self._records[slot], self._prints[slot] = self._records[slot], None, 0
        self._live -= 1
        return record

    def insert(self, record: LiveText) -> None:
        """Add a digest that is not live yet."""
        mark, bucket, second = self._places(record.digest)
        for place in (bucket, second):
            if self._put(place, mark, record):
                return
        for kick in range(MAX_KICKS):
            slot = bucket * SLOTS + kick % SLOTS
            mark, self._prints[slot] = self._prints[slot], mark
            record, self._records[slot] = self._records[slot], record
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark, record):
                return
        everything = [*self.records(), record]
        self._resize(2 * (self._mask + 1))
        for item in everything:
            self.insert(item)

    def _put(self, bucket: int, mark: int, record: LiveText) -> bool:
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self._prints[slot]:
                self._prints[slot], self._records[slot] = mark, record
                self._live += 1
                return True
        return False

    def records(self) -> Iterator[LiveText]:
        return (r for r in self._records if r is not None)

    def add_copies(self, digest: bytes, keep: tuple, copies: int) -> None:
        """Count further copies of a text; the largest ``keep`` becomes the live record."""
        live = self.get(digest)
        if live is None:
            self.insert(LiveText(digest, keep, copies))
        elif keep > live.keep:
            self.delete(digest)
            self.insert(LiveText(digest, keep, copies + live.copies))
        else:
            live.copies += copies


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        digests = [hashlib.sha256(t.lower()).digest() for t in utf8_values(batch.column(2))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(digests, pa.binary())], ["doc_id", "row", "digest"]
        )


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One record per digest of each batch."""
    for batch in batches:
        best: dict[bytes, list] = {}
        for doc_id, row, digest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            keep = (doc_id is not None, doc_id, row)
            entry = best.setdefault(digest, [keep, 0])
            entry[1] += 1
            if keep > entry[0]:
                entry[0] = keep
        yield _records_batch(((d, k, n) for d, (k, n) in best.items()), batch.schema.field("doc_id").type)


def _records_batch(records, id_type: pa.DataType) -> pa.RecordBatch:
    digests, keeps, counts = zip(*records, strict=True) if (records := list(records)) else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(digests, pa.binary()),
            pa.array([k[1] for k in keeps], id_type),
            pa.array([k[2] for k in keeps], pa.int64()),
            pa.array(counts, pa.int64()),
        ],
        ["digest", "keep_id", "keep_row", "group_size"],
    )


def _index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The live record of every digest. The records come in order of their digests' first
    byte, and each byte has an index of its own, so one of 256 is in memory at a time."""
    index, byte, id_type = CuckooIndex(), None, None
    for batch in batches:
        id_type = batch.schema.field("keep_id").type
        for digest, doc_id, row, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest[0] != byte:
                if len(index):
                    yield _records_batch(((r.digest, r.keep, r.copies) for r in index.records()), id_type)
                index, byte = CuckooIndex(), digest[0]
            index.add_copies(digest, (doc_id is not None, doc_id, row), copies)
    if len(index):
        yield _records_batch(((r.digest, r.keep, r.copies) for r in index.records()), id_type)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest id is kept. ``NULL`` texts count as
    empty and are equal to each other; a ``NULL`` id is smaller than any other.
    When an id repeats, exactly one row of the group is still kept. Other input
    columns are ignored; an empty input gives an empty result.
    """
    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), text_col)
    digests = stored(
        rows.mapInArrow(_digest_batches, f"doc_id {id_type}, row bigint, digest binary"), "text-digests"
    )
    record = f"digest binary, keep_id {id_type}, keep_row bigint, group_size bigint"
    merged = digests.mapInArrow(_merge_batches, record).repartition("digest")
    index = merged.sortWithinPartitions(F.substring("digest", 1, 1)).mapInArrow(_index_partition, record)
    return digests.join(index, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy stays."""
    return exact_duplicates(read_corpus(spark, tables_dir, "documents"))

"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over all their words. The weight of a word grows with what
the labels say about it, but never falls below its plain TF-IDF weight. A
document's score is a vote of its nearest labelled examples by cosine, each weighted by
its closeness, put on a probability scale with a logistic curve fitted to votes on the
examples themselves (each left out of its own).

The examples sit in blocks of similar texts. Every block keeps the largest weight per
common term, which bounds what any example in it can score; a search opens only
blocks whose bound reaches the current k-th best, so it finds the same examples as a full scan.

Examples are a sample of at most ``MAX_EXAMPLES`` labelled documents, so the index
has a fixed size. Document frequencies cover all documents. A document that is an example
itself is scored without it, so its label has no say in its own score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.characters import CharacterTable
from barwise.llm.common import read_corpus, slices, stored
from barwise.llm.terms import term_counts

MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
BLOCK = 128
COMMON_SHARE = 1 / 16  # of the examples; terms in more of them are multiplied as a matrix
QUERIES = 32  # texts searched for at once
FREQUENT_SHARE = 1 / 1000  # of the documents; tasks know the frequency of such terms and of the examples' terms
HELD_OUT_FOLDS = 5
SLICE_BYTES = 4_000_000


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept out of learning: the fold of its id is 0."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % HELD_OUT_FOLDS == 0, F.lit(False))


@dataclass
class BlockMaxIndex:
    """Vectors of labelled examples, in blocks of ``BLOCK`` similar examples.

    Weights of common terms form a matrix, those of other terms lie in postings by term.
    """

    doc_ids: list
    labels: np.ndarray
    order: np.ndarray  # the example at each place of the blocks
    place: np.ndarray  # the place of each example
    column: np.ndarray  # of each term in the matrix, -1 for terms in postings
    common: np.ndarray
    block_max: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, doc_ids: Sequence, labels: Sequence[int], vectors: Sequence[dict[int, float]], terms: int):
        example = np.repeat(np.arange(len(vectors)), [len(v) for v in vectors])
        term = np.array([t for v in vectors for t in v], np.int64)
        weight = np.array([w for v in vectors for w in v.values()], np.float32)
        return cls.of_entries(doc_ids, labels, example, term, weight, terms)

    @classmethod
    def of_entries(cls, doc_ids: Sequence, labels: Sequence[int], example, term, weight, terms: int):
        """Build from parallel arrays of example, term and weight."""
        size = len(doc_ids)
        held = np.bincount(term, minlength=terms)
        frequent = np.flatnonzero(held > size * COMMON_SHARE)
        column = np.full(terms, -1, np.int32)
        column[frequent] = np.arange(len(frequent))
        inside = column[term] >= 0
        blocks = -(-size // BLOCK)
        common = np.zeros((blocks * BLOCK, len(frequent)), np.float32)
        common[example[inside], column[term[inside]]] = weight[inside]
        _, axes = np.linalg.eigh(common.T @ common)
        sides = common[:size] @ axes[:, ::-1][:, :8]
        sides = sides > np.median(sides, axis=0) if size else sides
        order = np.lexsort(sides.T[::-1]) if sides.size else np.arange(size)
        common[:size] = common[order]
        place = np.empty(size, np.int32)
        place[order] = np.arange(size)
        rare = np.flatnonzero(~inside)
        rare = rare[np.argsort(term[rare], kind="stable")]
        starts = np.concatenate([[0], np.cumsum(np.where(column < 0, held, 0))])
        block_max = common.reshape(blocks, BLOCK, len(frequent)).max(axis=1)
        postings = place[example[rare]], weight[rare].astype(np.float32)
        return cls(list(doc_ids), np.asarray(labels, float), order, place, column, common, block_max, starts, *postings)

    def _rare(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the terms in postings add to the score of each place."""
        first, size = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.places[at], np.repeat(weights, size) * self.weights[at], len(self.common))

    def nearest_of(self, vectors: Sequence[tuple[np.ndarray, np.ndarray]], k: int, without: Sequence[int] = ()):
        """``nearest`` for several vectors of terms and weights; ``without`` names an
        example to leave out for each, or -1."""
        if not self.doc_ids:
            return [(np.zeros(0, np.int64), np.zeros(0)) for _ in vectors]
        scores = np.zeros((len(vectors), len(self.common)), np.float32)
        queries = np.zeros((len(vectors), self.common.shape[1]), np.float32)
        for i, (terms, weights) in enumerate(vectors):
            column = self.column[terms]
            queries[i, column[column >= 0]] = weights[column >= 0]
            scores[i] = self._rare(terms[column < 0], weights[column < 0])
        scores[:, len(self.order) :] = -np.inf
        for row, example in enumerate(without):
            if example >= 0:
                scores[row, self.place[example]] = -np.inf
        blocks = scores.reshape(len(vectors), -1, BLOCK)
        bound = (blocks.max(axis=2) + queries @ self.block_max.T) * (1 + 1e-5) + 1e-6
        opened = np.zeros(bound.shape, bool)

        def open_blocks(wanted: np.ndarray) -> None:
            for b in np.flatnonzero(wanted.any(axis=0)):
                rows = np.flatnonzero(wanted[:, b])
                blocks[rows, b] += queries[rows] @ self.common[b * BLOCK : (b + 1) * BLOCK].T
            opened[wanted] = True

        first = np.zeros(bound.shape, bool)
        np.put_along_axis(first, np.argsort(-bound, axis=1)[:, : 1 + k // BLOCK * 2], True, axis=1)
        open_blocks(first)
        seen = np.where(opened[:, :, None], blocks, -np.inf).reshape(scores.shape)
        least = -np.partition(-seen, min(k, seen.shape[1]) - 1, axis=1)[:, min(k, seen.shape[1]) - 1]
        open_blocks((bound >= np.maximum(least, 1e-9)[:, None]) & ~opened)
        blocks[~opened] = -np.inf
        found = []
        for row in scores:
            best = np.argpartition(-row, k)[:k] if k < len(row) else np.arange(len(row))
            best = best[row[best] > 1e-9]
            best = best[np.lexsort((self.order[best], -row[best]))]
            found.append((self.order[best], row[best].astype(float)))
        return found

    def nearest(self, vector: dict[int, float], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of largest positive cosine and their cosines."""
        return self.nearest_of([(np.array(list(vector), np.int64), np.array(list(vector.values())))], k)[0]


@dataclass
class ToxicityModel:
    """The examples' ids and labels, and the calibration of their votes."""

    doc_ids: list
    labels: np.ndarray
    base_rate: float  # the toxic share of the examples
    slope: float = 1.0
    shift: float = 0.0

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """The share of toxic neighbours as log odds. Each counts by its cosine over its
        distance, so examples that hardly resemble the text leave it at the base rate."""
        weights = cosines / (1.05 - np.minimum(cosines, 1.0))
        share = (weights @ self.labels[near] + self.base_rate) / (weights.sum() + 1.0)
        share = min(max(share, 1e-4), 1 - 1e-4)
        return math.log(share / (1 - share))

    def calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Fit the logistic curve by Newton steps, with smoothed targets."""
        positive = labels.sum()
        if not 0 < positive < len(labels):
            return
        target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (len(labels) - positive + 2))
        x, beta = np.column_stack([votes, np.ones(len(votes))]), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
            beta = beta - np.linalg.solve(hessian, x.T @ (p - target) + 0.1 * (beta - [1.0, 0.0]))
        if beta[0] > 0:
            self.slope, self.shift = float(beta[0]), float(beta[1])

    def score(self, near: np.ndarray, cosines: np.ndarray) -> tuple[float, list[dict]]:
        """The probability that a text is toxic, and the nearest examples behind it."""
        if not len(near):
            return self.base_rate, []
        value = 1 / (1 + math.exp(-min(max(self.slope * self.vote(near, cosines) + self.shift, -30), 30)))
        evidence = [
            {"doc_id": self.doc_ids[e], "cosine": min(float(c), 1.0), "toxic": int(self.labels[e])}
            for e, c in zip(near[:3], cosines[:3], strict=True)
        ]
        return value, evidence


def _frequencies(characters: CharacterTable):
    """Per slice and term: the texts that hold it, the examples among them, and the toxic ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = characters.expanded()
        for batch in slices(batches, SLICE_BYTES):
            label = np.array([-1 if t is None else t for t in batch.column(1).to_pylist()])
            for run, text, term, _ in term_counts(batch.column(0).to_pylist(), table):
                order = np.argsort(term)
                of_text, term = label[run.start + text[order]], term[order]
                first = np.flatnonzero(np.diff(term, prepend=-1))
                held = (np.add.reduceat(x, first, dtype=np.int64) for x in (of_text > -2, of_text >= 0, of_text > 0))
                columns = [term[first], *held] if len(first) else [term] * 4
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["term", "n", "known", "toxic"])

    return count


def term_frequencies(docs: DataFrame, sample: DataFrame, characters: CharacterTable) -> DataFrame:
    """``term, n, known, toxic``: documents, examples and toxic examples with each term."""
    labelled = docs.join(F.broadcast(sample), "doc_id", "left").select("text", "toxic")
    counts = labelled.mapInArrow(_frequencies(characters), "term bigint, n bigint, known bigint, toxic bigint")
    return counts.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n", "known", "toxic")))


def label_factor(known: np.ndarray, toxic: np.ndarray, rate: float) -> np.ndarray:
    """How much more a term weighs for what the labels say about it: 1 plus the log of
    its likelihood ratio, so 1 for terms that are as often toxic as any."""
    if not 0 < rate < 1:
        return np.ones(len(known))
    clean = known - toxic
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.where(toxic > 0, toxic * np.log(toxic / known / rate), 0.0)
        ratio += np.where(clean > 0, clean * np.log(clean / known / (1 - rate)), 0.0)
    return 1 + np.log1p(np.maximum(ratio, 0))


def weighted_terms(texts: Sequence[str | None], table: tuple, terms: np.ndarray, weights: np.ndarray):
    """For each text: the numbers and weights of its terms among ``terms``, and its other
    terms with their counts."""
    for run, text, term, count in term_counts(texts, table):
        number = np.minimum(np.searchsorted(terms, term), max(len(terms) - 1, 0))
        known = terms[number] == term if len(terms) else np.zeros(len(term), bool)
        weight = (1 + np.log(count)) * np.where(known, weights[number], 0) if len(terms) else np.zeros(len(term))
        ends = np.searchsorted(text, np.arange(len(run) + 1))
        for start, end in zip(ends, ends[1:], strict=False):
            own = known[start:end]
            yield number[start:end][own], weight[start:end][own], term[start:end][~own], count[start:end][~own]


def _index(value: dict) -> BlockMaxIndex:
    """The index of broadcast examples, built once per worker in place of its entries."""
    if "index" not in value:
        value["index"] = BlockMaxIndex.of_entries(value["doc_ids"], value["labels"], *value.pop("entries"), value["terms"])
    return value["index"]


def fit(
    docs: DataFrame, sample: DataFrame, characters: CharacterTable, vocabulary: Broadcast
) -> tuple[ToxicityModel, Broadcast]:
    """The calibrated scorer and the vectors of the sampled examples."""
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = characters.expanded(), vocabulary.value
        for batch in slices(batches, SLICE_BYTES):
            found = [(t, w / math.sqrt(w @ w or 1)) for t, w, *_ in weighted_terms(batch.column(2).to_pylist(), table, *known)]
            lists = pa.array([t.astype(np.int32) for t, _ in found], pa.list_(pa.int32())), pa.array(
                [w.astype(np.float32) for _, w in found], pa.list_(pa.float32())
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *lists], ["doc_id", "toxic", "terms", "weights"])

    rows = docs.join(F.broadcast(sample), "doc_id").select("doc_id", "toxic", "text")
    rows = rows.mapInArrow(vectors, f"doc_id {id_type}, toxic int, terms array<int>, weights array<float>")
    rows = stored(rows, "toxicity-vectors")
    if rows.count() > sample.count():  # an id repeats: one of its texts is the example
        rows = stored(rows.dropDuplicates(["doc_id"]), "toxicity-vectors")
    table = rows.toArrow()
    doc_ids, labels = table["doc_id"].to_pylist(), np.array(table["toxic"].to_pylist(), float)
    lengths = np.concatenate([np.zeros(0, np.int64), *(np.diff(c.offsets.to_numpy()) for c in table["terms"].chunks)])
    entries = (
        np.repeat(np.arange(len(doc_ids), dtype=np.int32), lengths),
        np.concatenate([np.zeros(0, np.int32), *(c.flatten().to_numpy() for c in table["terms"].chunks)]),
        np.concatenate([np.zeros(0, np.float32), *(c.flatten().to_numpy() for c in table["weights"].chunks)]),
    )
    del table
    model = ToxicityModel(doc_ids, labels, (labels.sum() + 0.1) / (len(labels) + 1))
    terms, numbers = len(vocabulary.value[0]), {d: i for i, d in enumerate(doc_ids)}
    examples = spark.sparkContext.broadcast(
        {"doc_ids": doc_ids, "labels": labels, "entries": entries, "terms": terms, "numbers": numbers}
    )
    del entries

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value = examples.value
        index = _index(value)
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                ids, _, numbers, weights = (c.slice(start, QUERIES) for c in batch.columns)
                tested = [value["numbers"][d] for d in ids.to_pylist()]
                found = [(t.values.to_numpy(), w.values.to_numpy()) for t, w in zip(numbers, weights, strict=True)]
                votes = [model.vote(*n) if len(n[0]) else None for n in index.nearest_of(found, NEIGHBOURS, tested)]
                yield pa.RecordBatch.from_arrays([pa.array(tested), pa.array(votes, pa.float64())], ["id", "vote"])

    found = rows.mapInArrow(votes, "id bigint, vote double").filter("vote IS NOT NULL").orderBy("id").collect()
    model.calibrate(np.array([r["vote"] for r in found]), labels[np.array([r["id"] for r in found], np.int64)])
    return model, examples


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``doc_id, held_out, score, predicted, evidence`` of every document.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or
    0; other values are ignored). Only labels of documents that are not held out are
    learned from. ``evidence`` lists the nearest examples, a document's own row left out. A text that shares no term
    with an example, an empty or ``NULL`` one included, gets the toxic share of the
    examples. Repeated rows are scored each.
    """
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    sample = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample, characters = stored(sample, "toxicity-examples"), CharacterTable.of_unicode()
    total, toxic = sample.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    frequencies, documents = stored(term_frequencies(docs, sample, characters), "toxicity-terms"), docs.count()
    table = frequencies.filter((F.col("known") > 0) | (F.col("n") > documents * FREQUENT_SHARE)).toArrow()
    terms, n, known, in_toxic = (table[c].to_numpy() for c in ("term", "n", "known", "toxic"))
    weights = (np.log((1 + documents) / (1 + n)) + 1e-3) * label_factor(known, in_toxic, toxic / max(total, 1))
    order = np.argsort(terms)
    shared = spark.sparkContext.broadcast((terms[order], weights[order]))
    model, examples = fit(docs, sample, characters, shared)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, value = characters.expanded(), examples.value
        index = _index(value)
        for batch in slices(batches, SLICE_BYTES):
            texts = weighted_terms(batch.column(2).to_pylist(), table, *shared.value)
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                own = [value["numbers"].get(d, -1) for d in part.column(1).to_pylist()]
                found = [next(texts) for _ in own]
                squares = [float(w @ w) for _, w, *_ in found]
                vectors = [(t, w / math.sqrt(q or 1)) for (t, w, *_), q in zip(found, squares, strict=True)]
                near = index.nearest_of(vectors, NEIGHBOURS, own)
                others = [np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (2, 3)]
                ends = np.cumsum([0, *(len(f[2]) for f in found)]).astype(np.int32)
                pairs = pa.StructArray.from_arrays(list(map(pa.array, others)), ["term", "count"])
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:2],
                        pa.array(squares, pa.float64()),
                        pa.array([e for e, _ in near], pa.list_(pa.int64())),
                        pa.array([c for _, c in near], pa.list_(pa.float64())),
                        pa.ListArray.from_arrays(pa.array(ends), pairs),
                    ],
                    ["row", "doc_id", "square", "near", "cosines", "others"],
                )

    found = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        search,
        f"row bigint, doc_id {id_type}, square double, near array<bigint>, cosines array<double>, "
        "others array<struct<term:bigint,count:bigint>>",
    )
    found = stored(found, "toxicity-neighbours")
    for used in (shared, examples):
        used.destroy()
    # Terms that no example has lengthen a text's vector; so far its cosines leave them out.
    others = found.select("row", F.inline("others")).join(frequencies.filter("n > 1").select("term", "n"), "term", "left")
    idf = F.log((1 + documents) / (1 + F.coalesce("n", F.lit(1)))) + 1e-3
    others = others.groupBy("row").agg(F.sum(F.pow((1 + F.log("count")) * idf, 2)).alias("more"))
    part = F.sqrt(F.col("square") / (F.col("square") + F.coalesce("more", F.lit(0.0))))
    found = found.drop("others").join(others, "row", "left")
    found = found.select("doc_id", "near", F.transform("cosines", lambda c: c * part).alias("cosines"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            scored = [model.score(np.array(e, np.int64), np.array(c, float)) for e, c in pairs]
            near = pa.struct([("doc_id", batch.schema.field(0).type), ("cosine", pa.float64()), ("toxic", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([s for s, _ in scored], pa.float64()),
                    pa.array([e for _, e in scored], pa.list_(near)),
                ],
                ["doc_id", "score", "evidence"],
            )

    near = f"array<struct<doc_id:{id_type},cosine:double,toxic:int>>"
    scored = found.mapInArrow(score, f"doc_id {id_type}, score double, evidence {near}")
    return scored.select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, with the labelled examples behind the score."""
    return toxicity_scores(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))

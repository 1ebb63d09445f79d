"""Hard negatives: for an anchor and one of its positives, the rows of other labels that
are nearly, but not quite, as similar to the anchor as the positive is.

Vectors are scaled to integers, so scores are exact inner products. With one more
coordinate that brings all rows to the same length, a range of scores is a ring of
distances around the anchor, and a metric tree can search it.

Each node of the tree has several split points and gives every row to the nearest. It
stores how near and how far the rows of each branch are from all its split points. By the
triangle inequality, a branch whose range misses an anchor's ring holds nothing for it.
The leaves that remain are compared in full, so results equal those of a full scan.

The tree is made from a sample of bounded size and then holds all rows. Anchors are
searched in blocks of bounded size, each against all leaves.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import stored
from barwise.sinks.files import run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # percent of the positive's score that a negative may have
SAMPLE_ROWS = 4096  # rows that the tree is made from
SPLIT_POINTS = 8
LEAF_ROWS = 2048
BLOCK_ANCHORS = 4096
SCORED_PAIRS = 4_000_000  # scores held at once
NONE = np.iinfo(np.int64).min


def scaled(vector: str | Column, scale: float = SCALE) -> Column:
    """``floor(scale * x)`` of each component; ``NULL`` if any is ``NULL`` or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(column: pa.ListArray, kind: type = np.int64) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(kind, copy=False) if len(column) else np.zeros((0, 1), kind)


def on_sphere(vectors: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more coordinate, so that all have the squared length ``square``."""
    vectors = vectors.astype(float)
    rest = np.sqrt(np.maximum(square - (vectors * vectors).sum(axis=1), 0))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


@dataclass
class HyperplaneTree:
    """Nodes with their split points and what lies behind each: another node, or a leaf
    ``n`` as ``-1 - n``. ``near[v][j, i]`` and ``far[v][j, i]`` bound the distances of
    split point ``i`` of node ``v`` to the rows of branch ``j``."""

    points: list[np.ndarray] = field(default_factory=list)
    branches: list[list[int]] = field(default_factory=list)
    near: list[np.ndarray] = field(default_factory=list)
    far: list[np.ndarray] = field(default_factory=list)
    leaves: int = 0

    def grow(self, sample: np.ndarray, most: int) -> int:
        """Split a sample until no part has more than ``most`` rows."""
        chosen = [0] if len(sample) > most else []
        if chosen:
            gap = distances(sample, sample[:1])[:, 0]
            while len(chosen) < SPLIT_POINTS and gap.max() > 0:  # each as far as can be from those before
                chosen.append(int(gap.argmax()))
                gap = np.minimum(gap, distances(sample, sample[chosen[-1:]])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node, points = len(self.points), sample[chosen]
        self.points.append(points)
        self.branches.append([])
        self.near.append(np.full((len(points),) * 2, np.inf))
        self.far.append(np.full((len(points),) * 2, -np.inf))
        nearest = distances(sample, points).argmin(axis=1)
        self.branches[node] = [self.grow(sample[nearest == i], most) for i in range(len(points))]
        return node

    def place(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row; widens the stored ranges to hold it."""
        leaf = np.zeros(len(rows), np.int32)
        waiting = [(0, np.arange(len(rows)))] if self.points else []
        while waiting:
            node, at = waiting.pop()
            gap = distances(rows[at], self.points[node])
            nearest = gap.argmin(axis=1)
            for i, branch in enumerate(self.branches[node]):
                if (own := nearest == i).any():
                    self.near[node][i] = np.minimum(self.near[node][i], gap[own].min(axis=0))
                    self.far[node][i] = np.maximum(self.far[node][i], gap[own].max(axis=0))
                    if branch < 0:
                        leaf[at[own]] = -1 - branch
                    else:
                        waiting.append((branch, at[own]))
        return leaf

    def reached(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """For each leaf, the anchors whose ring between two distances may meet it."""
        found = np.zeros((self.leaves, len(anchors)), bool)
        waiting = [(0 if self.points else -1, np.flatnonzero(inner <= outer))]
        while waiting:
            node, at = waiting.pop()
            if node < 0:
                found[-1 - node, at] = True
                continue
            gap = distances(anchors[at], self.points[node])
            low = np.maximum(gap - outer[at, None], inner[at, None] - gap)
            high, slack = gap + outer[at, None], 1e-6 * (1 + gap)
            for i, branch in enumerate(self.branches[node]):
                meets = (low - slack <= self.far[node][i]) & (high + slack >= self.near[node][i])
                waiting.append((branch, at[meets.all(axis=1)]))
        return found


@dataclass
class Anchors:
    """A block of anchors with the score windows to fill: at most ``k`` rows each, of the
    anchor's own label or of any other."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lowest: np.ndarray  # by anchor and window
    highest: np.ndarray
    least: np.ndarray  # scores that are known to be reached k times
    k: int
    own_label: bool

    def __post_init__(self) -> None:
        self.scores = np.full((self.lowest.size, self.k), NONE)
        self.rows = np.full((self.lowest.size, self.k), NONE)

    def rings(self, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The anchors as points, and the distances between which their windows lie."""
        points = np.column_stack([self.vectors.astype(float), np.zeros(len(self.ids))])
        open_, total = self.least <= self.highest, (points * points).sum(axis=1) + square
        most = np.where(open_, self.highest, NONE).max(axis=1).astype(float)
        least = np.where(open_, self.least, np.iinfo(np.int64).max).min(axis=1).astype(float)
        inner, outer = (np.sqrt(np.maximum(total - 2 * score, 0)) for score in (most, least))
        return points, np.where(open_.any(axis=1), inner, np.inf), np.where(open_.any(axis=1), outer, 0)

    def compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, anchors: np.ndarray) -> None:
        """Offer rows to some of the anchors; each window keeps its best."""
        step = max(1, SCORED_PAIRS // max(len(anchors), 1))
        queries = self.vectors[anchors].astype(vectors.dtype).T
        for start in range(0, len(ids) if len(anchors) else 0, step):
            part = slice(start, start + step)
            scores = vectors[part] @ queries
            fits = (labels[part, None] == self.labels[anchors]) == self.own_label
            fits &= ids[part, None] != self.ids[anchors]
            for window in range(self.lowest.shape[1]):
                least, highest = (x[anchors, window].astype(scores.dtype) for x in (self.least, self.highest))
                inside = fits & (scores >= least) & (scores <= highest)
                row, anchor = np.nonzero(inside)
                if len(row):
                    cell = anchors[anchor] * self.lowest.shape[1] + window
                    self._keep(cell, scores[row, anchor].astype(np.int64), ids[part][row])

    def _keep(self, cell: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        touched = np.unique(cell)
        cell = np.concatenate([np.repeat(touched, self.k), cell])
        score = np.concatenate([self.scores[touched].ravel(), score])
        row = np.concatenate([self.rows[touched].ravel(), row])
        order = np.lexsort((row, ~score, cell))  # ~ turns the order around
        cell, score, row = cell[order], score[order], row[order]
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        rank = np.arange(len(cell)) - np.repeat(first, np.diff(first, append=len(cell)))
        best = rank < self.k
        self.scores[cell[best], rank[best]], self.rows[cell[best], rank[best]] = score[best], row[best]
        self.least = np.maximum(self.least, self.scores[:, -1].reshape(self.lowest.shape))

    def found(self) -> pa.RecordBatch:
        cell, rank = np.nonzero(self.scores != NONE)
        anchor, window = np.divmod(cell, self.lowest.shape[1])
        columns = self.ids[anchor], window, self.rows[cell, rank], self.scores[cell, rank]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "window", "vec_id", "score"])


@dataclass
class VectorIndex:
    """All rows, stored by leaf, with their tree."""

    rows: DataFrame  # leaf, vec_id, label, vector
    tree: HyperplaneTree
    sample: tuple[np.ndarray, np.ndarray, np.ndarray]
    square: float  # the squared length of the longest row
    kind: type  # of numbers that hold every score exactly

    @classmethod
    def build(cls, rows: DataFrame) -> VectorIndex:
        """Index ``vec_id, label, vector`` rows without ``NULL``. Shorter vectors are filled
        up with zeros."""
        square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
        count, square, shortest, longest = rows.agg(
            F.count("vec_id"), F.max(square), F.min(F.size("vector")), F.max(F.size("vector"))
        ).first()
        if count and shortest < longest:
            rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), longest - F.size("vector"))))
        square = square or 0.0
        kind = np.float32 if square < 1 << 24 else np.float64 if square < 1 << 53 else np.int64
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id", "label", "vector").limit(SAMPLE_ROWS).toArrow().combine_chunks()
        ids, labels = (sample[c].to_numpy() for c in ("vec_id", "label"))
        vectors = matrix(pa.concat_arrays(sample["vector"].chunks)) if count else np.zeros((0, 1), np.int64)
        tree = HyperplaneTree()
        tree.grow(on_sphere(vectors, square), max(SPLIT_POINTS, LEAF_ROWS * len(ids) // max(count, 1)))
        shared = rows.sparkSession.sparkContext.broadcast(vars(tree))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = HyperplaneTree(**shared.value)
            for batch in batches:
                leaf = known.place(on_sphere(matrix(batch.column(2)), square))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", *batch.schema.names])

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = HyperplaneTree(**shared.value)
            for batch in batches:
                known.place(on_sphere(matrix(batch.column(0)), square))
            for node, (near, far) in enumerate(zip(known.near, known.far, strict=True)):
                branch, point = np.nonzero(near <= far)
                columns = np.full(len(branch), node), branch, point, near[branch, point], far[branch, point]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "branch", "point", "near", "far"])

        kinds = "vec_id bigint, label bigint, vector array<bigint>"
        placed = rows.select("vec_id", "label", "vector").mapInArrow(place, f"leaf int, {kinds}")
        placed = placed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf", "vec_id")
        placed = stored(placed, "negatives-index")
        held = placed.select("vector").mapInArrow(ranges, "node bigint, branch bigint, point bigint, near double, far double")
        for r in held.groupBy("node", "branch", "point").agg(F.min("near"), F.max("far")).collect():
            tree.near[r[0]][r[1], r[2]], tree.far[r[0]][r[1], r[2]] = r[3], r[4]
        return cls(placed, tree, (ids, labels, vectors.astype(kind)), square, kind)

    def best(self, anchors: Anchors) -> DataFrame:
        """``anchor_id, window, vec_id, score, rank`` of the best rows in each window."""
        anchors.compare(*self.sample, np.arange(len(anchors.ids)))  # the sample's best bound what can count
        names = ("ids", "labels", "vectors", "lowest", "highest", "least", "k", "own_label")
        spark, square, kind = self.rows.sparkSession, self.square, self.kind
        shared = spark.sparkContext.broadcast((vars(self.tree), {n: getattr(anchors, n) for n in names}))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tree, block = HyperplaneTree(**shared.value[0]), Anchors(**shared.value[1])
            reached = tree.reached(*block.rings(square))
            for batch in batches:
                leaf, ids, labels = (batch.column(i).to_numpy() for i in range(3))
                vectors = matrix(batch.column(3), kind)
                edges = np.flatnonzero(np.diff(leaf, prepend=-1, append=-1))
                for start, end in zip(edges, edges[1:], strict=False):
                    part = slice(start, end)
                    block.compare(ids[part], labels[part], vectors[part], np.flatnonzero(reached[leaf[start]]))
            yield block.found()

        found = self.rows.mapInArrow(search, "anchor_id bigint, window bigint, vec_id bigint, score bigint")
        order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= anchors.k)


def _block(rows: pa.Table, index: VectorIndex, windows: Sequence[np.ndarray], k: int, own_label: bool) -> Anchors:
    ids, labels = (rows[c].to_numpy() for c in ("vec_id", "label"))
    vectors = matrix(pa.concat_arrays(rows["vector"].chunks), index.kind)
    return Anchors(ids, labels, vectors, *windows, windows[0].copy(), k, own_label)


def hard_negatives(vectors: DataFrame, is_anchor: Column, block_anchors: int = BLOCK_ANCHORS) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, an integer ``label`` and an integer ``vector`` (see
    :func:`scaled`); rows with a ``NULL`` in one of them take no part. The rows that
    ``is_anchor`` tells are anchors. An anchor's positives are the ``POSITIVES`` most
    similar other rows of its label. For each, the ``NEGATIVES`` most similar rows of other
    labels follow whose score is between ``LOWEST`` and ``HIGHEST`` percent of the
    positive's. Ties go to the smaller ``vec_id``. Rows that repeat a ``vec_id`` count each,
    but never for that id as an anchor, which is searched once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "vector", is_anchor.alias("is_anchor"))
    rows = stored(rows.na.drop(subset=["vec_id", "label", "vector"]), "negatives-rows")
    index = VectorIndex.build(rows)
    anchors = index.rows.join(rows.filter("is_anchor").select("vec_id").distinct(), "vec_id", "left_semi")
    anchors = stored(anchors.dropDuplicates(["vec_id"]), "negatives-anchors")
    blocks, folder = -(-anchors.count() // block_anchors), run_dir(spark, "negatives")
    for block in range(blocks):
        own = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        least, most = np.full((own.num_rows, 1), NONE), np.full((own.num_rows, 1), np.iinfo(np.int64).max)
        near = index.best(_block(own, index, (least, most), POSITIVES, True)).toArrow()
        place = {i: n for n, i in enumerate(own["vec_id"].to_pylist())}
        anchor = np.array([place[i] for i in near["anchor_id"].to_pylist()], np.int64)
        rank, score = near["rank"].to_numpy() - 1, near["score"].to_numpy()
        lowest = np.full((own.num_rows, POSITIVES), np.iinfo(np.int64).max)
        highest = np.full((own.num_rows, POSITIVES), NONE)
        lowest[anchor, rank], highest[anchor, rank] = -(-LOWEST * score // 100), HIGHEST * score // 100
        positives = pa.table({
            "anchor_id": near["anchor_id"], "window": pa.array(rank.astype(np.int64)),
            "positive_id": near["vec_id"], "positive_score": near["score"],
        })
        found = index.best(_block(own, index, (lowest, highest), NEGATIVES, False))
        found = found.join(F.broadcast(spark.createDataFrame(positives)), ["anchor_id", "window"])
        found.select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        ).write.mode("overwrite").parquet(f"{folder}/block={block}")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(f"{folder}/block=*") if blocks else spark.createDataFrame([], schema)

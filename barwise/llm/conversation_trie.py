"""The prefix trie of a table of conversations, one row per node.

Conversations that begin with the same turns share the nodes of those turns, which shows
what a cache of prefixes would save. Turns become 16-byte ids before anything is
shuffled, so texts are read once and never move. Equal conversations count as one with a
number of copies.

The distinct conversations are sorted by their ids and cut into shards, each holding all
conversations between two cuts. A task packs part of a shard into a double-array trie: the
child of state ``s`` by turn ``t`` is ``BASE[s] + t``, which holds if ``CHECK`` there says
``s``. Neighbouring tries share only the nodes along the cut between them. Each counts its
own part of those; a shared node is counted as a node where it occurs last, so their sums
are the node's values.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.common import stored

TRIE_TURNS = 200_000  # turns packed into one trie
MAX_SHARDS = 4096
CUT_TURNS = 256  # leading turns that tell where a shard begins
SAMPLES = 16  # conversations looked at for each cut

NODE = "conv_id bigint, depth bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns`` of each conversation: the ``id`` and UTF-8 ``bytes`` of its turns
    in order.

    ``turns`` has ``conv_id, turn, role, text``. A ``NULL`` turn number comes first, equal
    ones are ordered by id. A ``NULL`` role or text counts as empty, and rows without
    ``conv_id`` belong to no conversation. A conversation's ids must fit in a task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.struct(
            F.col("turn").isNotNull().alias("numbered"),
            "turn",
            name.alias("id"),
            F.octet_length(text).cast("bigint").alias("bytes"),
        ).alias("at"),
    )
    ordered = F.sort_array(F.collect_list("at"))
    return rows.groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["id"].alias("id"), t["bytes"].alias("bytes"))).alias("turns")
    )


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's ids, comma-joined. Rows come sorted by key and id; a
    key's ids stream through, however many it has."""
    key, digest = None, None
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_pylist()
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(ids)] if ids else []
        done = []
        for start, end in zip(edges, edges[1:], strict=False):
            joined = ",".join(map(str, ids[start:end])).encode()
            if keys[start] == key:
                digest.update(b"," + joined)
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = keys[start], hashlib.sha256(joined)
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends"])


def distinct_conversations(sequences: DataFrame) -> DataFrame:
    """``ids, sizes, copies, conv_id, ends`` of each distinct turn sequence: how many
    conversations have it, the least of them, and the digest of them all."""
    ids = F.transform("turns", lambda t: t["id"])
    rows = sequences.select("conv_id", ids.alias("ids"), F.transform("turns", lambda t: t["bytes"]).alias("sizes"))
    rows = stored(rows.withColumn("key", F.md5(F.array_join(F.transform("ids", F.hex), ""))), "trie-conversations")
    copies = rows.groupBy("key", "ids", "sizes").agg(F.count(F.lit(1)).alias("copies"), F.min("conv_id").alias("conv_id"))
    ordered = rows.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
    return copies.join(ordered.mapInArrow(_id_digests, "key string, ends string"), "key").drop("key")


class DoubleArrayTrie:
    """The trie of sorted distinct sequences of turns, in ``BASE`` and ``CHECK`` arrays
    over dense turn numbers. State 0 is the root."""

    def __init__(self, turns: int):
        self.turns = turns
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, -1, np.int64)
        self.free = np.ones(1, bool)
        self.free[0] = False
        self.hole = 1  # every state below is taken

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))
            self.free = np.append(self.free, np.ones(more, bool))

    def add_children(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give states their children, those of one parent together; returns the new states."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        for start, size in zip(first[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            self._place(parents[start], turns[start : start + size])
        alone = first[sizes == 1]
        self._reserve(self.hole + 1)
        holes = np.flatnonzero(self.free[self.hole :])[: len(alone)] + self.hole
        if len(holes) < len(alone):
            end = len(self.free)
            self._reserve(end + len(alone))
            holes = np.append(holes, np.arange(end, end + len(alone) - len(holes)))
        self.base[parents[alone]] = holes - turns[alone]
        self.check[holes], self.free[holes] = parents[alone], False
        if len(alone):
            self.hole = int(holes[-1]) + 1
        return self.base[parents] + turns

    def _place(self, parent: int, turns: np.ndarray) -> None:
        """Find a base at which all children of one state fall on free places."""
        least, most = int(turns.min()), int(turns.max())
        self._reserve(self.hole + most - least + 65)
        for place in np.flatnonzero(self.free[self.hole : self.hole + 64]) + self.hole:
            if self.free[place - least + turns].all():
                break
        else:  # behind all states taken so far
            place = len(self.free) - int(np.argmin(self.free[::-1]))
            self._reserve(place + most - least + 1)
        self.base[parent] = place - least
        self.check[place - least + turns], self.free[place - least + turns] = parent, False

    def step(self, states: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The states that follow by one turn each; -1 where there is none."""
        found = self.base[states] + turns
        inside = (found > 0) & (found < len(self.check))
        return np.where(inside & (self.check[np.where(inside, found, 0)] == states), found, -1)


def path_keys(ids: Sequence[bytes]) -> Iterator[bytes]:
    """A key for every prefix of a sequence, from the empty one on."""
    key = bytes(16)
    yield key
    for turn in ids:
        key = hashlib.blake2b(key + turn, digest_size=16).digest()
        yield key


def trie_nodes(
    ids: pa.ListArray, sizes: np.ndarray, copies: np.ndarray, least: np.ndarray, ends: Sequence[str],
    before: Sequence[bytes] | None, after: Sequence[bytes] | None,
) -> pa.RecordBatch:
    """The nodes of sorted distinct conversations, packed into one trie.

    ``before`` and ``after`` are the neighbouring conversations, or the cuts towards them.
    Nodes along them get a ``key`` and hold this trie's part of their values. A node below
    one of those has its key as ``parent_key``.
    """
    turns = ids.flatten().dictionary_encode()
    code, names = turns.indices.to_numpy(), turns.dictionary
    lengths = np.diff(ids.offsets.to_numpy()).astype(np.int64)
    first = np.cumsum(lengths) - lengths
    trie = DoubleArrayTrie(len(names))
    active, state = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    # By level: the states, their parents' places in the level above, the last turn's
    # bytes, the conversations' numbers and the least of them, and the one that ends there.
    levels = [(np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64), [copies.sum()], [least.min()])]
    final, node = [np.flatnonzero(lengths == 0)], np.zeros(len(lengths), np.int64)
    last = [np.zeros(len(final[0]), np.int64)]
    depth = 0
    while (longer := lengths[active] > depth).any():
        active, state, node = active[longer], state[longer], node[longer]
        at = first[active] + depth
        new = np.flatnonzero((np.diff(state, prepend=-1) != 0) | (np.diff(code[at], prepend=-1) != 0))
        trie.add_children(state[new], code[at][new])
        state, parent = trie.step(state, code[at]), node[new]
        node = np.repeat(np.arange(len(new)), np.diff(new, append=len(at)))
        reduced = np.add.reduceat(copies[active], new), np.minimum.reduceat(least[active], new)
        levels.append((state[new], parent, sizes[at][new], *reduced))
        depth += 1
        ended = lengths[active] == depth
        final.append(active[ended])
        last.append(node[ended])

    along = {*(before or ()), *(after or ())}
    numbers = {n: found for n in along if (found := names.index(n).as_py()) >= 0}

    def path(neighbour: Sequence[bytes] | None) -> dict[int, tuple[int, bytes]]:
        """The nodes along a neighbour by depth: the state and the prefix's key."""
        found, at = {}, 0
        for d, key in enumerate(path_keys(neighbour)) if neighbour is not None else ():
            if d:
                turn = numbers.get(neighbour[d - 1])
                at = -1 if turn is None else int(trie.step(np.array([at]), np.array([turn]))[0])
                if at < 0:
                    break
            found[d] = at, key
        return found

    started, continued = path(before), path(after)
    results, below = [], None
    for d in range(depth, -1, -1):
        states, parent, size, number, smallest = levels[d]
        number, smallest = np.asarray(number), np.asarray(smallest)
        closed = np.ones(len(states), bool)
        keys = {int(np.flatnonzero(states == s)[0]): k for s, k in (p[d] for p in (started, continued) if d in p)}
        if d in continued:
            closed[states == continued[d][0]] = False
        children, leaves, saved, inner = below if below else (np.zeros(len(states), np.int64),) * 4
        leaves = leaves + (closed & (inner == 0))
        saved = saved + number * size - closed * size
        digest = np.full(len(states), None, object)
        digest[last[d]] = [ends[i] for i in final[d]]
        results.append((d, smallest, number, children, leaves, saved, digest, parent, keys))
        if d:
            above = len(levels[d - 1][0])
            sums = [np.zeros(above, np.int64) for _ in range(4)]
            for total, value in zip(sums, (closed.astype(np.int64), leaves, saved, np.ones(len(parent), np.int64)), strict=True):
                np.add.at(total, parent, value)
            below = tuple(sums)
    columns = [[] for _ in range(10)]
    above_ids, above_keys = np.full(1, None, object), {}
    for d, smallest, number, children, leaves, saved, digest, parent, keys in reversed(results):
        key, parent_key = np.full(len(smallest), None, object), np.full(len(smallest), None, object)
        for i, k in keys.items():
            key[i] = k
        for i, k in above_keys.items():
            parent_key[parent == i] = k
        values = (smallest, np.full(len(smallest), d), number, children, leaves, saved, above_ids[parent], digest, key, parent_key)
        for column, value in zip(columns, values, strict=True):
            column.append(value)
        above_ids, above_keys = smallest.astype(object), keys
    kinds = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary()]
    names = [*NODE.replace(" bigint", "").split(", "), "parent_conv_id", "ends", "key", "parent_key"]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def _cuts(distinct: DataFrame, trie_turns: int) -> list[list[bytes]]:
    """Where shards begin: evenly spaced conversations of a random sample of bounded size."""
    spark = distinct.sparkSession
    total = distinct.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).first()[0]
    shards = min(MAX_SHARDS, max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // trie_turns))
    start = F.slice("ids", 1, CUT_TURNS).alias("start")
    sample = distinct.select(start, F.xxhash64("ids").alias("draw")).orderBy("draw", "start").limit(SAMPLES * shards)
    found = sorted([bytes(t) for t in r.start] for r in sample.select("start").collect())
    cuts = found[SAMPLES // 2 :: SAMPLES]
    return [c for i, c in enumerate(cuts) if c and (not i or c != cuts[i - 1])]


def prefix_trie(sequences: DataFrame, trie_turns: int = TRIE_TURNS) -> DataFrame:
    """The nodes of the trie of ``sequences`` (see :func:`turn_sequences`), the root included.

    A node stands for the conversations that start with its turns. Columns: ``conv_id``,
    the least of them; ``depth`` in turns; ``parent_conv_id``, the parent's ``conv_id``
    (``NULL`` for the root); ``n_convs``; ``n_children``; ``n_leaves``, the nodes without
    children in its subtree, itself included; ``saved_tokens``, the bytes that sharing saves
    in its subtree; ``ends_sha256``, the digest of the ids of conversations that end there.
    Without any conversation there is no node.
    """
    distinct = stored(distinct_conversations(sequences), "trie-distinct")
    spark = sequences.sparkSession
    cuts = _cuts(distinct, trie_turns)
    shared = spark.sparkContext.broadcast(cuts)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = pa.array([bisect_right(shared.value, ids) for ids in batch.column(0).to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], ["shard", *batch.schema.names])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tries of up to ``trie_turns`` turns, each built once its successor is known."""
        held: list[pa.RecordBatch] = []
        shard, turns, before = None, 0, None

        def built(after: list[bytes] | None) -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            _, ids, sizes, copies, least, ends = rows.columns
            numbers = sizes.flatten().to_numpy(), copies.to_numpy(), least.to_numpy()
            return trie_nodes(ids, *numbers, ends.to_pylist(), before, after)

        for batch in batches:
            start = 0
            shards, ids = batch.column(0).to_numpy(), batch.column(1)
            lengths = np.diff(ids.offsets.to_numpy())
            for row in range(batch.num_rows):
                if shards[row] != shard or turns >= trie_turns:
                    if row > start:
                        held.append(batch.slice(start, row - start))
                    same = shards[row] == shard
                    if held:
                        following = shared.value[shard] if shard < len(shared.value) else None
                        yield built(ids[row].as_py() if same else following)
                    before = held[-1].column(1)[-1].as_py() if same else None
                    if not same and shards[row]:
                        before = shared.value[shards[row] - 1]
                    held, turns, start, shard = [], 0, row, shards[row]
                turns += int(lengths[row]) + 1
            if batch.num_rows > start:
                held.append(batch.slice(start))
        if held:
            yield built(shared.value[shard] if shard < len(shared.value) else None)

    kinds = "ids array<binary>, sizes array<bigint>, copies bigint, conv_id bigint, ends string"
    dealt = distinct.select("ids", "sizes", "copies", "conv_id", "ends").mapInArrow(deal, f"shard int, {kinds}")
    dealt = dealt.repartition(len(cuts) + 1, "shard").sortWithinPartitions("shard", "ids")
    parts = dealt.mapInArrow(pack, f"{NODE}, parent_conv_id bigint, ends string, key binary, parent_key binary")
    parts = stored(parts, "trie-nodes")

    upper = parts.filter("key IS NOT NULL").groupBy("key", "parent_key", "depth")
    upper = upper.agg(F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"), *(F.sum(c).alias(c) for c in COUNTS))
    upper = stored(upper, "trie-upper-nodes")
    parents = upper.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))

    def result(nodes: DataFrame) -> DataFrame:
        ends: Column = F.coalesce("ends", F.lit(hashlib.sha256().hexdigest()))
        return nodes.select("conv_id", "depth", "parent_conv_id", *COUNTS, ends.alias("ends_sha256"))

    lower = parts.filter("key IS NULL")
    below = lower.filter("parent_key IS NOT NULL").drop("parent_conv_id")
    return (
        result(lower.filter("parent_key IS NULL"))
        .unionByName(result(below.join(parents, "parent_key")))
        .unionByName(result(upper.join(parents, "parent_key", "left")))
    )

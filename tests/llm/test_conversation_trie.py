"""The conversation trie against a dictionary of all prefixes, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from barwise.llm.conversation_trie import DoubleArrayTrie, prefix_trie, turn_sequences

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def nodes_of(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    found = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        found.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(found, key=str)


@pytest.mark.parametrize("trie_turns", [200_000, 30, 1])
def test_nodes_equal_those_of_all_prefixes(spark, trie_turns):
    rng, conversations = random.Random(6), {}
    for conv in range(400):
        turns = tuple(("user", rng.choice(["a", "bé", "c", ""])) for _ in range(rng.randrange(7)))
        conversations[conv] = turns if rng.random() < 0.6 else conversations.get(rng.randrange(9), turns)
    conversations[900] = conversations[901] = tuple(("user", "a") for _ in range(600))
    rows = [(c, n, r, t, "x") for c, turns in conversations.items() for n, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    sequences = turn_sequences(spark.createDataFrame(rows, SCHEMA))
    conversations = {c: t for c, t in conversations.items() if t}  # a conversation needs a row to be known
    found = sorted(map(tuple, prefix_trie(sequences, trie_turns).collect()), key=str)
    assert found == nodes_of(conversations)


def test_odd_turns_and_an_empty_table(spark):
    rows = [(1, 2, "user", "b"), (1, None, None, "first"), (2, 0, "", "first"), (2, 0, "", "first"), (None, 1, "user", "x")]
    found = prefix_trie(turn_sequences(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA))).collect()
    expected = nodes_of({1: (("", "first"), ("user", "b")), 2: (("", "first"), ("", "first"))})
    assert sorted(map(tuple, found), key=str) == expected
    assert prefix_trie(turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
    bare = spark.createDataFrame([(7, []), (8, [])], "conv_id long, turns array<struct<id:binary,bytes:bigint>>")
    assert [tuple(r)[:7] for r in prefix_trie(bare).collect()] == [(7, 0, None, 2, 0, 1, 0)]


def test_double_array_holds_exactly_what_was_added():
    rng, trie = np.random.default_rng(7), DoubleArrayTrie(500)
    states, edges = np.zeros(1, np.int64), {}
    for _ in range(5):
        pairs = sorted({(int(s), int(t)) for s in states for t in rng.integers(0, 500, rng.integers(1, 40))})
        parents, turns = np.array(pairs).T
        states = trie.add_children(parents, turns)
        edges.update(zip(pairs, states.tolist(), strict=True))
        states = rng.choice(states, min(len(states), 60), replace=False)
    assert len(set(edges.values())) == len(edges)
    every = np.array([(s, t) for s in {s for s, _ in edges} for t in range(500)])
    found = trie.step(*every.T)
    assert {(s, t): f for (s, t), f in zip(map(tuple, every.tolist()), found.tolist(), strict=True) if f >= 0} == edges

"""Token counts by greedy longest match in linear time.

A word is cut greedily into the longest vocabulary pieces: first a word-initial
piece, then continuation pieces. The automaton is a trie of both kinds with a
failure link per node. When no child fits the next character, the link leads to
the node for what is left after the pieces that are certain by then, and the node
knows how many pieces those are. Counting therefore reads each character once
and builds no piece. A word that cannot be cut counts as one unknown token.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import read_corpus, slices
from barwise.llm.pieces import SPACE, default_model, load_pieces

DEAD = -1
MAX_CACHED_WORDS = 500_000
MAX_CACHED_LENGTH = 32  # longer words rarely repeat and are counted each time


class LongestMatchCounter:
    """Counts greedy longest-match pieces of words."""

    def __init__(self, initial: Iterable[str], continuation: Iterable[str]):
        self._next: list[dict[str, int]] = [{}, {}]  # node 0 starts a word, node 1 continues it
        ends: set[int] = set()
        for root, pieces in ((0, initial), (1, continuation)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in self._next[node]:
                        self._next[node][char] = len(self._next)
                        self._next.append({})
                    node = self._next[node][char]
                ends.add(node)
        ends -= {0, 1}
        self._fail = [DEAD] * len(self._next)
        self._popped = [0] * len(self._next)
        queue = deque([0, 1])
        while queue:
            node = queue.popleft()
            for char, child in self._next[node].items():
                queue.append(child)
                if child in ends:
                    self._fail[child], self._popped[child] = 1, 1
                    continue
                back, popped = self._fail[node], self._popped[node]
                while back != DEAD and char not in self._next[back]:
                    popped += self._popped[back]
                    back = self._fail[back]
                if back != DEAD:
                    self._fail[child], self._popped[child] = self._next[back][char], popped

    def count(self, word: str) -> int:
        """How many pieces ``word`` has; 0 when it cannot be cut."""
        node, total = 0, 0
        for char in word:
            while char not in self._next[node]:
                total += self._popped[node]
                node = self._fail[node]
                if node == DEAD:
                    return 0
            node = self._next[node][char]
        while node > 1:
            total += self._popped[node]
            node = self._fail[node]
        return total if node == 1 else 0


class _WordCounts(dict):
    """Counts of the short words seen lately."""

    def __init__(self, counter: LongestMatchCounter):
        self._counter = counter

    def __missing__(self, word: str) -> int:
        count = self._counter.count(word)
        if len(word) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = count
        return count


def token_counts(
    docs: DataFrame, initial: list[str], continuation: list[str], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_tokens, n_unknown`` of every document.

    Words are runs without white space, in the case they are written in.
    ``n_tokens`` includes one token per unknown word. ``NULL`` and empty texts have
    no words; repeated rows are counted each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _WordCounts(LongestMatchCounter(initial, continuation))
        for batch in slices(batches):
            words, tokens, unknown = [], [], []
            for text in batch.column(1).to_pylist():
                of_words = [counts[w] for w in (text or "").split()]
                bad = of_words.count(0)
                words.append(len(of_words))
                tokens.append(sum(of_words) + bad)
                unknown.append(bad)
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in (words, tokens, unknown))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_tokens", "n_unknown"])

    rows = docs.select(F.col(id_col).alias("doc_id"), text_col)
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {id_type}, n_words bigint, n_tokens bigint, n_unknown bigint")


def word_pieces(model_file: str) -> tuple[list[str], list[str]]:
    """Word-initial and continuation pieces of a SentencePiece vocabulary."""
    table = load_pieces(model_file)
    plain = [p for i, p in enumerate(table.pieces) if i not in table.special]
    initial = [p[1:] for p in plain if p.startswith(SPACE) and p.strip(SPACE)]
    return initial, [p for p in plain if SPACE not in p]


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """How many tokens every document has, for batching and budgets."""
    initial, continuation = word_pieces(model_file or default_model())
    return token_counts(read_corpus(spark, tables_dir, "documents"), initial, continuation)

"""SentencePiece encoding and decoding as a shortest path through a transducer.

Three machines are compiled from a model and composed with each input:

* the normaliser writes a space as U+2581 and puts one before the text;
* the piece transducer reads characters and emits pieces, each at its cost; a
  character that no piece holds is read by an arc that emits its bytes;
* for models trained by merging (BPE), an acceptor over neighbouring pieces
  admits a pair only if no merge would have joined characters across its
  border. Of all ways to cut a text it leaves the one that merging produces.

The encoding is the shortest path in the tropical semiring (costs add along a
path, the least total wins). Where the acceptor applies, one path is left and the
search looks for it directly. Where no piece of the model crosses a border, such as
the one before a space or between a letter and a following mark, a text falls apart
into units that are composed one by one; results of recent units are reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import read_corpus, slices
from barwise.llm.pieces import SPACE, PieceTable, default_model, load_pieces

MAX_CACHED_UNITS = 400_000
MAX_CACHED_LENGTH = 64  # longer units seldom come again
MAX_CACHED_BORDERS = 500_000
NEVER = float("inf")


def normalise(text: str) -> str:
    """Spaces as U+2581, with one before a text that is not empty."""
    return SPACE + text.replace(" ", SPACE) if text else ""


class MergeBorders:
    """The acceptor over neighbouring pieces of a merge-trained vocabulary.

    ``cost[piece]`` orders the merges that make pieces, the least first. A border
    between two pieces is crossed if some tail of the left one and some head of
    the right one, both of which exist at one time while merging, form a piece that is
    merged before either is merged into its own piece.
    """

    def __init__(self, cost: dict[str, float]):
        self._cost = cost
        self._tails: dict[str, list[tuple[str, float]]] = {}
        self._heads: dict[str, list[tuple[str, float]]] = {}
        self._known: dict[tuple[str, str], bool] = {}
        for piece in sorted(cost, key=lambda p: (len(p) > 1, cost[p], len(p))):
            self._add(piece)

    def _add(self, piece: str) -> None:
        """Record through which merges a piece comes about."""
        made = self._cost[piece]
        tails, heads = [(piece, NEVER)], [(piece, NEVER)]
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in self._tails and right in self._heads and not self._crossed(left, right, made):
                tails += [(p, min(end, made)) for p, end in self._tails[right]]
                heads += [(p, min(end, made)) for p, end in self._heads[left]]
                break
        self._tails[piece], self._heads[piece] = tails, heads

    def _crossed(self, left: str, right: str, before: float = NEVER) -> bool:
        for tail, tail_ends in self._tails[left]:
            for head, head_ends in self._heads[right]:
                merged = self._cost.get(tail + head, NEVER)
                if merged < before and merged < tail_ends and merged <= head_ends:
                    return True
        return False

    def admits(self, left: str, right: str) -> bool:
        key = (left, right)
        known = self._known.get(key)
        if known is None:
            if len(self._known) >= MAX_CACHED_BORDERS:
                self._known.clear()
            known = self._known[key] = not self._crossed(left, right)
        return known


class PieceTransducer:
    """Encodes normalised text by the shortest path and decodes piece ids."""

    def __init__(self, table: PieceTable, merged: bool = True):
        self._ids = {p: i for i, p in enumerate(table.pieces) if i not in table.special}
        self._costs = {p: -table.scores[i] for p, i in self._ids.items()}
        self._byte_ids = table.byte_ids
        self._byte_cost = max(self._costs.values()) + 10.0  # dearer than any piece
        self._longest = max(map(len, self._ids))
        self._lengths = self._piece_lengths()
        self._units = self._unit_pattern()
        self._borders = MergeBorders(self._costs) if merged else None
        self._text = [p.encode() if i not in table.special else b"" for i, p in enumerate(table.pieces)]
        for byte, i in enumerate(table.byte_ids):
            self._text[i] = bytes([byte])

    def _piece_lengths(self) -> dict[str, tuple[int, ...]]:
        """The lengths of the pieces that can begin at a place, the longest first, by the
        up to three characters there."""
        found: dict[str, set[int]] = {}
        for piece in self._ids:
            for size in (1, 2, 3):
                found.setdefault(piece[:size], set())
            found[piece[:3]].add(len(piece))
        for start in sorted(found, key=len):
            found[start] |= found.get(start[:-1], set())
        return {start: tuple(sorted(lengths, reverse=True)) for start, lengths in found.items()}

    def _unit_pattern(self) -> re.Pattern:
        """Units that no piece reaches across: spaces and a word, or spaces, marks and the
        word after them. Characters that some piece joins to a later mark count as marks."""
        marks: set[str] = set()
        pairs = {pair for piece in self._ids for pair in zip(piece, piece[1:], strict=False)}
        if any(after == SPACE != before for before, after in pairs):
            return re.compile("(?s).+")

        def in_word(char: str) -> bool:
            return bool(re.match(r"\w", char)) and char not in marks

        while more := {a for a, b in pairs if in_word(a) and b != SPACE and not in_word(b)}:
            marks |= more
        listed = "".join(map(re.escape, sorted(marks | {"_"})))
        word, mark = rf"[^\W{listed}]", rf"(?:[^\w{SPACE}]|[{listed}])"
        return re.compile(f"{SPACE}*{word}+|{SPACE}*{mark}+{word}*|{SPACE}+")

    def units(self, text: str) -> list[str]:
        """Cut normalised text into units that are encoded on their own."""
        return self._units.findall(text)

    def encode_unit(self, unit: str) -> tuple[int, ...]:
        """Piece ids of the shortest path over one unit."""
        path = self._only_path(unit) if self._borders else self._least_path(unit)
        try:
            return tuple([self._ids[piece] for piece in path])
        except KeyError:  # some characters are read as bytes
            ids: list[int] = []
        for piece in path:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._byte_ids[b] for b in piece.encode()]
        return tuple(ids)

    def _only_path(self, unit: str) -> list[str]:
        """The path that the border acceptor leaves; all others cost infinity.

        Longer pieces are tried first. A position without a way on is never
        entered again, so the work stays linear in the unit's length.
        """
        size, costs, lengths, admits = len(unit), self._costs, self._lengths, self._borders.admits
        path: list[str] = []
        closed: set[int] = set()
        at, limit, last = 0, size, ""
        while at < size:
            for length in lengths.get(unit[at : at + 3]) or lengths.get(unit[at : at + 2]) or lengths.get(unit[at], ()):
                end = at + length
                if end <= limit and end not in closed:
                    piece = unit[at:end]
                    if piece in costs and (not last or admits(last, piece)):
                        path.append(piece)
                        at, limit, last = end, size, piece
                        break
            else:
                if unit[at] in costs:  # no way on from here
                    closed.add(at)
                    limit = at - 1
                    at -= len(path.pop())
                    last = path[-1] if path and path[-1] in costs else ""
                else:  # the byte arc
                    path.append(unit[at])
                    at, limit, last = at + 1, size, ""
        return path

    def _least_path(self, unit: str) -> list[str]:
        """The path of least total cost, where piece scores alone decide."""
        size = len(unit)
        cost, back = [0.0] + [NEVER] * size, [0] * (size + 1)
        for start in range(size):
            for end in range(start + 1, min(size, start + self._longest) + 1):
                step = self._costs.get(unit[start:end], self._byte_cost if end == start + 1 else NEVER)
                if cost[start] + step < cost[end]:
                    cost[end], back[end] = cost[start] + step, start
        path, at = [], size
        while at:
            path.append(unit[back[at] : at])
            at = back[at]
        return path[::-1]

    def decode(self, ids) -> str:
        """The text behind piece ids, without the leading space the normaliser adds."""
        text = b"".join([self._text[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


class _UnitIds(dict):
    """Encodings of the units seen lately."""

    def __init__(self, transducer: PieceTransducer):
        self._encode = transducer.encode_unit

    def __missing__(self, unit: str) -> tuple[int, ...]:
        ids = self._encode(unit)
        if len(unit) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED_UNITS:
                self.clear()
            self[unit] = ids
        return ids


@lru_cache(maxsize=1)
def _compiled(table: PieceTable, merged: bool) -> tuple[PieceTransducer, _UnitIds]:
    """The transducer of a model and its recent units, shared by all tasks that one
    Python worker runs."""
    transducer = PieceTransducer(table, merged)
    return transducer, _UnitIds(transducer)


def encode_documents(
    docs: DataFrame, table: PieceTable, merged: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_pieces, piece_ids, round_trip`` of every document.

    ``round_trip`` tells whether decoding the ids gives the text again; it is false
    only where a text holds U+2581 itself, which decodes to a space. ``merged`` says
    that the model was trained by merging; otherwise piece scores alone decide.
    ``NULL`` and empty texts have no pieces; repeated rows are encoded each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, units = _compiled(table, merged)
        for batch in slices(batches, 8_000_000):
            arrays, same = [], []
            for text in batch.column(1).to_pylist():
                ids = list(chain.from_iterable(map(units.__getitem__, transducer.units(normalise(text or "")))))
                same.append(transducer.decode(ids) == (text or ""))
                arrays.append(np.array(ids, np.int32))
            ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))
            sizes = pa.array(np.diff(ends).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, lists, pa.array(same)], ["doc_id", "n_pieces", "piece_ids", "round_trip"]
            )

    rows = docs.select(F.col(id_col).alias("doc_id"), text_col)
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {id_type}, n_pieces bigint, piece_ids array<int>, round_trip boolean")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document."""
    return encode_documents(read_corpus(spark, tables_dir, "documents"), load_pieces(model_file or default_model()))

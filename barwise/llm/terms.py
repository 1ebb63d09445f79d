"""Words of texts as hashed terms, counted for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from barwise.llm.characters import LETTER, NUMBER, code_points, in_pieces
from barwise.llm.shingles import MIX, mixed

TERM_BITS = 52
COUNTED_TEXTS = 1 << (63 - TERM_BITS)


def hashed_terms(texts: Sequence[str], table: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The text and the term of each lower-case word, in order."""
    _, kinds, lower = table
    codes, first_of_text = code_points(texts)
    kind = kinds[codes]
    inside = (kind == LETTER) | (kind == NUMBER)
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # every text ends outside a word
    start, size = edges[::2], edges[1::2] - edges[::2]
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = lower[codes[inside]].astype(np.uint64)
    first = np.cumsum(size) - size
    powers = np.cumprod(np.full(int(size.max()), MIX))
    letters *= powers[np.arange(len(letters)) - np.repeat(first, size)]
    words = mixed(np.add.reduceat(letters, first) + size.astype(np.uint64))
    text = np.searchsorted(first_of_text, start, side="right") - 1
    return text, (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def term_counts(
    texts: Sequence[str | None], table: tuple[np.ndarray, ...]
) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: which they are, and the text, term and count of each distinct term
    of a text, by text and term."""
    for begin in range(0, len(texts), COUNTED_TEXTS):
        run = range(begin, min(begin + COUNTED_TEXTS, len(texts)))
        keys = [np.zeros(0, np.int64)]
        for owners, _, parts in in_pieces([texts[i] for i in run]):
            text, term = hashed_terms(parts, table)
            keys.append(np.array(owners)[text] << TERM_BITS | term)
        every = np.concatenate(keys)
        every.sort()
        new = np.flatnonzero(np.diff(every, prepend=-1))
        yield run, every[new] >> TERM_BITS, every[new] & ((1 << TERM_BITS) - 1), np.diff(new, append=len(every))

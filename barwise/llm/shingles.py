"""Word shingles of texts as sets of 64-bit hashes, computed for whole batches."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums and remainders of them look random."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: Sequence[bytes], width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each UTF-8 text, sorted, one text after the other,
    and where each text's part begins and ends.

    A-Z are lower-cased and words are runs without ASCII white space. A text of fewer
    words than ``width`` has one shingle, its whole word sequence; one without words none.
    """
    words = [text.lower().split() for text in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for of_text in words for w in of_text]
    if not flat:  # also when there are no texts
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    hashes = pd.util.hash_array(np.array(flat, object), categorize=False)
    first = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(flat)) - first[owner]
    size = np.minimum(counts, width)
    starts = np.flatnonzero(place <= (counts - size)[owner])
    owner = owner[starts]
    value = size[owner].astype(np.uint64)
    for step in range(width):
        inside = step < size[owner]
        word = hashes[np.minimum(starts + step, len(flat) - 1)]
        value = np.where(inside, mixed(value * MIX + word), value)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    sizes = np.bincount(owner[new], minlength=len(texts))
    return value[new], np.concatenate([[0], np.cumsum(sizes)])

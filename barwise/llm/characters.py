"""Texts as arrays of code points, for work on whole batches at once."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

PIECE_CHARS = 1_000_000  # characters looked at at once
LETTER, MARK, NUMBER = 1, 2, 3  # kinds of code points; 0 is any other

# First code points of scripts; each reaches up to the next one. Letters before the
# first belong to no script of their own.
SCRIPT_STARTS = {
    "Latin": 0x0041, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590,
    "Arabic": 0x0600, "Syriac": 0x0700, "Arabic supplement": 0x0750, "Thaana": 0x0780, "N'Ko": 0x07C0,
    "Devanagari": 0x0900, "Bengali": 0x0980, "Gurmukhi": 0x0A00, "Gujarati": 0x0A80, "Oriya": 0x0B00,
    "Tamil": 0x0B80, "Telugu": 0x0C00, "Kannada": 0x0C80, "Malayalam": 0x0D00, "Sinhala": 0x0D80,
    "Thai": 0x0E00, "Lao": 0x0E80, "Tibetan": 0x0F00, "Myanmar": 0x1000, "Georgian": 0x10A0,
    "Hangul jamo": 0x1100, "Ethiopic": 0x1200, "Cherokee": 0x13A0, "Canadian": 0x1400, "Khmer": 0x1780,
    "Mongolian": 0x1800, "Latin extended": 0x1D00, "Greek extended": 0x1F00, "symbols": 0x2000,
    "kana": 0x3040, "Bopomofo": 0x3100, "Han": 0x3400, "Yi": 0xA000, "Hangul": 0xAC00, "others": 0xD7B0,
    "Han compatibility": 0xF900, "presentation forms": 0xFB00, "supplementary": 0x10000, "Han supplementary": 0x20000,
}
# Blocks that belong to a script named above.
SAME_SCRIPT = {
    "Arabic supplement": "Arabic", "Latin extended": "Latin", "Greek extended": "Greek", "Hangul jamo": "Hangul",
    "Han compatibility": "Han", "Han supplementary": "Han",
}


@dataclass
class CharacterTable:
    """What each code point is, as runs of equal values: its script (0: neither letter nor
    mark), its kind, and its lower case where that is another letter."""

    starts: np.ndarray
    scripts: np.ndarray
    kinds: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def of_unicode(cls) -> CharacterTable:
        scripts = list(SCRIPT_STARTS)
        numbers = np.array([0, *(1 + scripts.index(SAME_SCRIPT.get(n, n)) for n in scripts)], np.uint8)
        points = np.arange(sys.maxunicode + 1)
        names = {"L": LETTER, "M": MARK, "N": NUMBER}
        kinds = np.array([names.get(unicodedata.category(chr(c))[0], 0) for c in points], np.uint8)
        kinds[ord("_")] = NUMBER
        script = numbers[np.searchsorted(list(SCRIPT_STARTS.values()), points, side="right")]
        script[(kinds != LETTER) & (kinds != MARK)] = 0
        new = np.flatnonzero(np.diff(script * 4 + kinds, prepend=-1))
        letters = points[kinds == LETTER].tolist()
        pairs = [(c, ord(low)) for c in letters if len(low := chr(c).lower()) == 1 and ord(low) != c]
        return cls(new, script[new], kinds[new], *np.array(pairs).T)

    def expanded(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Script, kind and lower case by code point."""
        sizes = np.diff(self.starts, append=sys.maxunicode + 1)
        lower = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        lower[self.upper] = self.lower
        return np.repeat(self.scripts, sizes), np.repeat(self.kinds, sizes), lower


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[tuple[int, str]]:
    """Cut a long text after a word, or within one that is itself longer than ``size``."""
    start = 0
    while len(text) - start > size:
        end = start + size
        while end > start and text[end - 1].isalpha():
            end -= 1
        end = end if end > start else start + size
        yield start, text[start:end]
        start = end
    yield start, text[start:]


def in_pieces(texts: Sequence[str | None]) -> Iterator[tuple[list[int], list[int], list[str]]]:
    """Groups of pieces of bounded size: each piece's text, its offset there, and itself."""
    owners, offsets, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for offset, part in pieces(text or ""):
            owners.append(i)
            offsets.append(offset)
            parts.append(part)
            size += len(part)
            if size >= PIECE_CHARS:
                yield owners, offsets, parts
                owners, offsets, parts, size = [], [], [], 0
    if parts:
        yield owners, offsets, parts


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of texts, a line feed after each, and where each text begins."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    return codes, np.cumsum(sizes) - sizes

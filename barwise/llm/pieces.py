"""Access to a SentencePiece model file.

The model is read once on the driver. Its pieces, a table bounded by the
vocabulary size, travel to the tasks with the function that uses them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

SPACE = "▁"  # stands for a space inside pieces
MODEL_NAME = "piece_bpe_32k.model"


@dataclass(frozen=True)
class PieceTable:
    """Pieces with their scores by id; ``byte_ids[b]`` is the piece of byte ``b``."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    special: frozenset[int]


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)


def load_pieces(model_file: str) -> PieceTable:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    byte_ids = sorted((int(model.id_to_piece(i)[1:-1], 16), i) for i in ids if model.is_byte(i))
    special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    return PieceTable(
        tuple(model.id_to_piece(i) for i in ids),
        tuple(model.get_score(i) for i in ids),
        tuple(i for _, i in byte_ids),
        special,
    )

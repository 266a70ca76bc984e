"""Load a SentencePiece BPE model's pieces and merges as lookup tables that can be sent to tasks."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import sentencepiece

SPACE_MARK = "▁"
NO_PIECE = -1

_NORMALISATION_PROBE = "  A\tb  ﬁ Ａ\n"


class Vocabulary(NamedTuple):
    """BPE lookup tables. `pairs` holds `left * size + right` keys and `merged` their merged IDs.

    Two characters that do not form a piece but are adjacent in a longer one map to `NO_PIECE`.
    No merge can span a character pair that is not listed.
    """

    spellings: list[bytes]
    ranks: np.ndarray
    characters: dict[int, int]
    byte_pieces: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    separator: int

    @property
    def size(self) -> int:
        return len(self.spellings)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Load a BPE model with byte fallback from a file on the machine that submits the job.

    Models that normalise text are rejected because their tokenisation cannot be lossless.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    size = model.get_piece_size()
    byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    piece_to_id = {
        model.id_to_piece(i).replace(SPACE_MARK, " "): i
        for i in range(size)
        if not any(check(i) for check in special_checks)
    }
    if not all(map(model.is_byte, byte_pieces)):
        raise ValueError(f"{model_file} has no byte fallback.")
    if (
        model.normalize(_NORMALISATION_PROBE).replace(SPACE_MARK, " ")
        != f" {_NORMALISATION_PROBE}"
    ):
        raise ValueError(
            f"{model_file} must only put a space before a text, not normalise it."
        )
    if any(" " in piece.lstrip(" ") for piece in piece_to_id):
        raise ValueError(f"{model_file} has pieces that span several words.")

    id_to_bytes = [b""] * size
    for piece, piece_id in piece_to_id.items():
        id_to_bytes[piece_id] = piece.encode()
    for byte, piece_id in enumerate(byte_pieces):
        id_to_bytes[piece_id] = bytes([byte])

    merges = {pair: NO_PIECE for piece in piece_to_id for pair in pairwise(piece)}
    for piece, piece_id in piece_to_id.items():
        merges.update(
            {(piece[:split], piece[split:]): piece_id for split in range(1, len(piece))}
        )
    pairs = {
        piece_to_id[left] * size + piece_to_id[right]: piece_id
        for (left, right), piece_id in merges.items()
        if left in piece_to_id and right in piece_to_id
    }
    return Vocabulary(
        spellings=id_to_bytes,
        ranks=np.unique(
            [-model.get_score(i) for i in range(size)], return_inverse=True
        )[1],
        characters={
            ord(piece): piece_id
            for piece, piece_id in piece_to_id.items()
            if len(piece) == 1
        },
        byte_pieces=np.array(byte_pieces),
        pairs=np.array(list(pairs)),
        merged=np.array(list(pairs.values())),
        separator=model.unk_id(),
    )

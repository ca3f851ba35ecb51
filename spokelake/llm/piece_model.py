"""Load a SentencePiece BPE vocabulary into flat lookup arrays."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from spokelake.llm.arrays import find_sorted

SPACE_MARK = "▁"
NO_MERGE = np.iinfo(np.int32).max

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Any normalization other than replacing spaces with `SPACE_MARK` would alter this text.
_NORMALIZATION_PROBE = " A  \t\nﬁＡé  "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary, with a merge rule for each pair of pieces that concatenate to a piece.

    `surfaces`, `is_byte` and `is_word_start` are indexed by piece id. `character_ids` is indexed
    by code point and ends with a -1 sentinel for unknown characters. `ranks` and `merged` are
    aligned with the sorted `pairs`, and end with a sentinel for pairs without a merge rule.
    """

    surfaces: pa.LargeBinaryArray
    is_byte: np.ndarray
    is_word_start: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    begin_id: int
    end_id: int

    def rules(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rule index for each pair of piece ids, or -1 if there is none."""
        return find_sorted(self.pairs, left.astype(np.int64) << 32 | right)


def load_piece_model(path: str | Path | None = None) -> PieceModel:
    """Load a model file, by default `DEFAULT_MODEL_FILE` in the `$TOKENIZER_DIR` directory.

    It must be a BPE model with byte fallback and no normalization other than a leading space.
    The sentencepiece library is only used to read the file; executors do not need it.
    """
    path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=str(path))
    all_ids = range(processor.get_piece_size())
    special_token_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
    )
    vocab = {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in all_ids
        if not any(check(piece_id) for check in special_token_checks)
    }
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    _validate_model(processor, vocab, byte_ids)

    surfaces = [
        processor.decode([i]).encode() if processor.is_unknown(i) else b""
        for i in all_ids
    ]
    for value, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([value])
    for piece, piece_id in vocab.items():
        surfaces[piece_id] = piece.encode()

    code_point_to_id = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    merge_rules = sorted(
        (vocab[piece[:split_index]] << 32 | vocab[piece[split_index:]], piece_id)
        for piece, piece_id in vocab.items()
        for split_index in range(1, len(piece))
        if piece[:split_index] in vocab and piece[split_index:] in vocab
    )
    pairs, merged_ids = np.array(merge_rules, np.int64).T.copy()
    # Pieces with equal scores share a rank, so that the leftmost pair merges first on ties.
    _, rank_by_id = np.unique(
        [-processor.get_score(i) for i in all_ids], return_inverse=True
    )
    return PieceModel(
        surfaces=pa.array(surfaces, pa.large_binary()),
        is_byte=np.isin(all_ids, byte_ids),
        is_word_start=np.isin(
            all_ids, [i for piece, i in vocab.items() if piece[0] == " "]
        ),
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        pairs=pairs,
        ranks=np.append(rank_by_id[merged_ids], NO_MERGE),
        merged=np.append(merged_ids, -1).astype(np.int32),
        begin_id=processor.bos_id(),
        end_id=processor.eos_id(),
    )


def _validate_model(
    processor: SentencePieceProcessor, vocab: dict[str, int], byte_ids: list[int]
) -> None:
    if not all(processor.is_byte(piece_id) for piece_id in byte_ids):
        raise ValueError("The model has no byte fallback")
    expected_normalized = f" {_NORMALIZATION_PROBE}".replace(" ", SPACE_MARK)
    if processor.normalize(_NORMALIZATION_PROBE) != expected_normalized:
        raise ValueError("The model normalizes text, or does not put a space before it")
    if any(" " in piece.lstrip(" ") for piece in vocab):
        raise ValueError("The model has pieces that span words")
    if not set("".join(vocab)) <= vocab.keys():
        raise ValueError(
            "The model has pieces whose characters are not pieces themselves"
        )

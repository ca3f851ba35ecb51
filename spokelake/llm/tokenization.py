"""SentencePiece encoding and decoding of text columns, matching the library's output exactly.

No shuffle is needed. Tasks process batches of a few megabytes and encode each distinct word once
per batch.
"""

from __future__ import annotations

import re
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokelake.llm.arrays import (
    to_list_array,
    to_binary_array,
    from_list_array,
    from_binary_array,
    lengths_to_offsets,
    segment_sums,
)
from spokelake.llm.frames import with_arrow_columns, to_valid_utf8
from spokelake.llm.piece_merging import merge_words
from spokelake.llm.piece_model import SPACE_MARK, PieceModel

_BATCH_BYTES = 3 << 20


def encode(
    df: DataFrame,
    model: PieceModel,
    text: str = "text",
    begin: bool = False,
    end: bool = True,
) -> DataFrame:
    """Add an `ids` column with each text's token ids, optionally including the BOS and EOS ids.

    Null text is treated as empty and gets only those special ids. Invalid UTF-8 becomes U+FFFD.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [encode_texts(model, texts.to_pylist(), begin, end)]

    return with_arrow_columns(
        df, [to_valid_utf8(text)], encode_batch, "ids array<int>", size=_BATCH_BYTES
    )


def decode(df: DataFrame, model: PieceModel, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text for each list of token ids.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped.
    """
    return with_arrow_columns(
        df, [col(ids)], lambda id_lists: [decode_ids(model, id_lists)], "decoded string"
    )


def round_trip(
    df: DataFrame,
    model: PieceModel,
    text: str = "text",
    begin: bool = False,
    end: bool = True,
) -> DataFrame:
    """Run `encode` then `decode` in one Python worker, to show what a model will be trained on."""

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        ids = encode_texts(model, texts.to_pylist(), begin, end)
        return [ids, decode_ids(model, ids)]

    added_schema = "ids array<int>, decoded string"
    return with_arrow_columns(
        df, [to_valid_utf8(text)], round_trip_batch, added_schema, size=_BATCH_BYTES
    )


def encode_texts(
    model: PieceModel, texts: list[bytes], begin: bool, end: bool
) -> pa.ListArray:
    """Encode each UTF-8 text as a list of token ids."""
    normalized = [
        b" " + text.replace(SPACE_MARK.encode(), b" ") if text else b""
        for text in texts
    ]
    data = b"".join(normalized)
    text_offsets = lengths_to_offsets([len(text) for text in normalized])

    # A word is a run of spaces plus everything up to the next space. Pieces never span two words.
    is_space = np.frombuffer(data, np.uint8) == 0x20
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)

    words = to_binary_array(data, word_offsets).dictionary_encode()
    ids, lengths = from_list_array(
        _encode_words(model, words.dictionary).take(words.indices)
    )
    ids = ids.to_numpy()
    offsets = lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)]
    if begin:
        ids = np.insert(ids, offsets[:-1], model.begin_id)
        offsets = offsets + np.arange(len(offsets))
    if end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + np.arange(len(offsets))
    return to_list_array(ids, offsets)


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.StringArray:
    """Decode each list of token ids, stripping the leading space added during encoding."""
    ids, lengths = from_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    in_vocab = (ids >= 0) & (ids < len(model.surfaces))
    ids = ids[in_vocab]
    offsets = lengths_to_offsets(segment_sums(in_vocab, lengths_to_offsets(lengths)))
    data, starts = from_binary_array(model.surfaces.take(ids))

    # A token that decodes to nothing, such as EOS, still interrupts a byte-fallback character.
    breaks_byte_run = np.append(
        (starts[1:-1] == starts[:-2]) & model.is_byte[ids[1:]], False
    )
    first_nonempty = np.searchsorted(starts, starts[offsets[:-1]], side="right") - 1
    texts = []
    for (lo, hi), first_token in zip(
        pairwise(offsets.tolist()), first_nonempty.tolist()
    ):
        text = data[starts[lo] : starts[hi]].decode(errors="replace")
        if "�" in text or breaks_byte_run[lo:hi].any():
            text = _decode_with_byte_fallback(model, ids[lo:hi])
        texts.append(
            text[1:] if text and model.is_word_start[ids[first_token]] else text
        )
    return pa.array(texts, pa.string())


def _encode_words(model: PieceModel, words: pa.LargeBinaryArray) -> pa.ListArray:
    data, offsets = from_binary_array(words)
    byte_values = np.frombuffer(data, np.uint8)
    character_starts = np.flatnonzero(byte_values & 0xC0 != 0x80)
    code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    symbols = model.character_ids.take(code_points, mode="clip")

    id_at_byte = np.full(len(data), -1, np.int32)
    lengths = np.diff(np.searchsorted(character_starts, offsets))
    id_at_byte[character_starts] = merge_words(model, symbols, lengths)
    is_unknown = np.repeat(symbols < 0, np.diff(character_starts, append=len(data)))
    id_at_byte[is_unknown] = model.byte_ids[byte_values[is_unknown]]

    token_starts = np.flatnonzero(id_at_byte >= 0)
    return to_list_array(
        id_at_byte[token_starts], np.searchsorted(token_starts, offsets)
    )


def _decode_with_byte_fallback(model: PieceModel, ids: np.ndarray) -> str:
    """Decode each run of byte tokens separately, replacing every invalid byte with one U+FFFD."""
    tokens = zip(model.is_byte[ids].tolist(), model.surfaces.take(ids).to_pylist())
    runs = (
        b"".join(surface for _, surface in run)
        for _, run in groupby(tokens, lambda t: t[0])
    )
    escaped = "".join(run.decode(errors="surrogateescape") for run in runs)
    return re.sub(r"[\udc80-\udcff]", "�", escaped)

"""Test encoding and decoding against the sentencepiece library."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from spokelake.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from spokelake.llm.tokenization import (
    decode,
    decode_ids,
    encode,
    encode_texts,
    round_trip,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    make_rows_with_ids,
    prose,
    collect_records,
)

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
fragments = st.sampled_from(
    [" ", "  ", "▁", "\n", "the", "in", "aa", "<s>", "<0x41>", "�", "="]
)


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )


@hypothesis_settings
@given(
    st.lists(
        st.lists(fragments | st.text(max_size=4)).map("".join), min_size=1, max_size=4
    )
)
def test_encode_texts_matches_sentencepiece(model, library, texts):
    ids = encode_texts(model, [text.encode() for text in texts], begin=True, end=False)
    assert ids.to_pylist() == [library.encode(text, add_bos=True) for text in texts]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 280) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decode_ids_matches_sentencepiece(model, library, id_lists):
    texts = decode_ids(model, pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(ids) or "" for ids in id_lists]


def test_document_round_trip_matches_sentencepiece(spark, model, library):
    rng = Random(7)
    text_without_spaces = "".join(prose(rng, 3000).split())
    long_texts = [" " * 500, text_without_spaces, prose(rng, 99_000)]
    rows = make_rows_with_ids([prose(rng, 50, "de"), *EDGE_CASE_TEXTS, *long_texts])
    corpus_df = documents(spark, rows)
    for round_trip_df in (
        round_trip(corpus_df, model),
        decode(encode(corpus_df, model), model),
    ):
        results = collect_records(round_trip_df)
        assert len(results) == len(rows)
        for row in results:
            assert row["ids"] == library.encode(row["text"] or "", add_eos=True)
            assert row["decoded"] == library.decode(row["ids"])


def test_decode_skips_null_and_out_of_range_ids(model, library):
    id_lists = pa.array(
        [None, [None, -1, *library.encode("a"), 32_000]], pa.list_(pa.int32())
    )
    assert decode_ids(model, id_lists).to_pylist() == ["", "a"]


def test_empty_input_returns_no_rows(spark, model):
    assert collect_records(round_trip(documents(spark, []), model)) == []

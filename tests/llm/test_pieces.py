import base64
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from gridbook.llm.batches import to_code_points
from gridbook.llm.pieces import (
    LANE_CHARACTERS,
    PieceEncoder,
    ViterbiSearch,
    decode_pieces,
    encode_pieces,
)
from gridbook.llm.queries import PIECE_MODEL, piece_encodings
from gridbook.llm.vocabulary import resolve_vocabulary_path
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    make_edge_case_texts,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

# Synthetic texts without spaces: a base64 payload, random CJK ideographs, and concatenated edge-case fragments.
TEXTS_WITHOUT_SPACES = [
    base64.b64encode(random.Random(0).randbytes(60_000)).decode(),
    "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5200), k=40_000))),
    "".join(make_edge_case_texts(300)).replace(" ", ""),
]


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def test_edge_case_encodings_match_sentencepiece_and_round_trip(spark, path, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "many words.\n" * 60_000,
        "ab" * 3_000,
        " " * 500,
        *make_edge_case_texts(1000),
    ]
    documents_df = add_conflicting_columns(
        create_small_df(
            spark, [(text, 1) for text in texts], "text string, token_ids int"
        )
    )
    rows = check_and_drop_conflicting_columns(
        decode_pieces(encode_pieces(documents_df.coalesce(2), path), path)
    )
    assert (rows[0].token_ids, rows[0].n_tokens, rows[0].decoded) == (None, 0, None)
    assert [row.token_ids for row in rows[1:]] == library.encode(texts[1:])
    assert [row.decoded for row in rows[1:]] == [
        text.replace("▁", " ") for text in texts[1:]
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, path, library):
    rng = np.random.default_rng(0)
    id_sequences = [
        rng.integers(0, upper_bound, rng.integers(0, 9)).tolist()
        for upper_bound in [5, 300, 32_000] * 100
    ]
    token_ids_df = create_small_df(
        spark,
        [(ids,) for ids in [*id_sequences, [None, -1, 32_000]]],
        "token_ids array<int>",
    )
    decoded = [row.decoded for row in decode_pieces(token_ids_df, path).collect()]
    assert decoded == [library.decode(ids) or "" for ids in [*id_sequences, [0, 0, 0]]]


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_unigram_model_selects_highest_scoring_segmentation(path, byte_fallback):
    # Reuse the vocabulary with synthetic scores, quantized so that their sums are exact in float32.
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(path).read_bytes())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model.trainer_spec.UNIGRAM,
        byte_fallback,
    )
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -round(8 * math.log(piece_id + 2)) / 8
        if piece.type == piece.BYTE and not byte_fallback:
            piece.type = piece.CONTROL
    texts = make_edge_case_texts(1000) + TEXTS_WITHOUT_SPACES
    serialized_model = model.SerializeToString()
    expected = SentencePieceProcessor(model_proto=serialized_model).encode(texts)
    assert (
        PieceEncoder(serialized_model).encode(pa.array(texts)).to_pylist() == expected
    )


def test_viterbi_window_stays_bounded_for_long_text(path):
    encoder = PieceEncoder(Path(path).read_bytes())
    search = ViterbiSearch(
        encoder, *to_code_points(pa.array(["nowordendsanywhereinthis" * 200]))
    )
    assert max(len(search.window) for _ in search.run()) <= 3 * encoder.longest


def test_long_words_are_encoded_in_bounded_chunks(path, library):
    encoder = PieceEncoder(Path(path).read_bytes())
    texts = pa.array(TEXTS_WITHOUT_SPACES)
    assert np.diff(encoder.lanes(*to_code_points(texts))).max() < 2 * LANE_CHARACTERS
    assert encoder.encode(texts).to_pylist() == library.encode(TEXTS_WITHOUT_SPACES)


def test_handles_empty_input(spark, path):
    assert (
        decode_pieces(
            encode_pieces(create_small_df(spark, [], "text string"), path), path
        ).collect()
        == []
    )


def test_piece_encodings_on_sample_data(spark, sample_dir, sample_documents, library):
    actual = {
        row.doc_id: (row.token_ids, row.round_trip)
        for row in piece_encodings(spark, str(sample_dir)).collect()
    }
    assert actual == {
        row["doc_id"]: (library.encode(row["text"]), True) for row in sample_documents
    }

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridbook.llm.language import identify_language, is_identified, train_language_model
from gridbook.llm.queries import predicted_languages
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    make_edge_case_texts,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TEXTS = {
    "de": ["die katze sitzt auf der matte und schläft", "der hund und die katze", "z"],
    "en": ["the cat sits on the mat and sleeps", "abracadabra, the other cat"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(lang, text) for lang, texts in TEXTS.items() for text in texts] * 2
    edge_case_rows = [(None, "unlabelled"), ("fr", None), ("es", "")]
    return train_language_model(
        add_conflicting_columns(
            create_small_df(spark, rows + edge_case_rows, LABELLED_SCHEMA)
        ),
        order=3,
    )


def reference_ppm_bits(training_texts, text, order):
    """Compute the code length in bits using PPM-C with exclusion, one byte and one context at a time."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for end, byte in enumerate(data):
            for context_length in range(min(order, end) + 1):
                context_counts[data[end - context_length : end]][byte] += 1
    data, bits = text.encode(), 0.0
    for end, byte in enumerate(data):
        excluded = set()
        for context_length in reversed(range(min(order, end) + 1)):
            counts = context_counts.get(data[end - context_length : end], {})
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            if counts:
                bits -= math.log2(counts.get(byte, len(counts)) / total)
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        "the cat",
        "",
        "die katze schläft",
        "z",
        "abra" * 50,
        *make_edge_case_texts(50),
    ]
    expected = [
        [reference_ppm_bits(TEXTS[lang], text, model.order) for lang in TEXTS]
        for text in texts
    ]
    assert list(model.trees) == list(TEXTS)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected, rtol=1e-9)


@pytest.mark.parametrize("context", [b"", b"the", b"xyz", b"xca"])
def test_next_byte_probabilities_sum_to_one(model, context):
    lengths = model.code_lengths(
        pa.array([context, *(context + bytes([byte]) for byte in range(256))])
    )
    np.testing.assert_allclose(np.exp2(lengths[0] - lengths[1:]).sum(axis=0), 1)


def test_handles_edge_case_texts(spark, model):
    expected = {
        None: "und",
        "": "und",
        "12 + 34": "und",
        "the cat " * 700_000: "en",
        "die katze": "de",
    }
    texts = [*expected, "die katze", "中文" * 30]
    documents_df = add_conflicting_columns(
        create_small_df(
            spark, [(text, "old") for text in texts], "text string, score string"
        )
    )
    rows = check_and_drop_conflicting_columns(
        identify_language(documents_df, model).withColumn("sure", is_identified())
    )
    assert [row.lang_pred for row in rows[:-1]] == [*expected.values(), "de"]
    assert [row.sure for row in rows] == [False, False, False, True, True, True, False]
    assert all(0 <= row.score <= 1 for row in rows)
    assert identify_language(documents_df.limit(0), model).collect() == []


def test_handles_tied_scores_and_empty_training_set(spark):
    same_text_df = create_small_df(
        spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA
    )
    assert identify_language(same_text_df, train_language_model(same_text_df)).first()[
        2:4
    ] == ("a", 0.5)
    assert identify_language(
        same_text_df, train_language_model(same_text_df.limit(0))
    ).first()[2:] == ("und", 0.0, None)


def test_small_model_respects_node_limit(spark, sample_dir):
    documents_df = spark.read.parquet(str(sample_dir / "documents.parquet"))
    small_model = train_language_model(
        documents_df, sample_bytes=50_000, max_nodes=8_000
    )
    assert sum(
        len(tree.nodes) for tree in small_model.trees.values()
    ) <= 8_000 + 256 * len(small_model.trees)
    assert (
        identify_language(documents_df, small_model).where("lang = lang_pred").count()
        > 0.95 * documents_df.count()
    )


def test_held_out_accuracy(spark, sample_dir, sample_documents):
    labels = {row["doc_id"]: row["lang"] for row in sample_documents}
    rows = predicted_languages(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )

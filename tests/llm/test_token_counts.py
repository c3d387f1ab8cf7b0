import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridbook.errors import GridbookError
from gridbook.llm.queries import WORD_TOKENIZER, token_counts
from gridbook.llm.token_counts import count_tokens, longest_prefix, prefix_token_count
from gridbook.llm.vocabulary import resolve_vocabulary_path
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    make_edge_case_texts,
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


@pytest.fixture(scope="module")
def encoded_length():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_token_counts_match_reference_tokenizer(spark, encoded_length):
    texts = [*make_edge_case_texts(600), "They're <|endoftext|>done", "abc" * 400]
    documents_df = create_small_df(
        spark, [(text,) for text in texts], "text string"
    ).coalesce(2)
    counts_df = count_tokens(
        documents_df, resolve_vocabulary_path(WORD_TOKENIZER), 5, keep_table=True
    )
    prefix_tokens = F.col("prefix_tokens")
    for row in counts_df.withColumns(
        {
            "at_9": prefix_token_count(prefix_tokens, 9),
            "in_5": longest_prefix(prefix_tokens, 5),
        }
    ).collect():
        expected = [
            encoded_length(row.text[:length]) for length in range(len(row.text) + 1)
        ]
        max_prefix_length = max(
            length for length, count in enumerate(expected) if count <= 5
        )
        assert row.prefix_tokens == expected, row.text
        assert (row.n_tokens, row.fit_chars, row.fit_tokens) == (
            expected[-1],
            max_prefix_length,
            expected[max_prefix_length],
        )
        assert (row.at_9, row.in_5) == (encoded_length(row.text[:9]), max_prefix_length)


def test_handles_edge_case_rows(spark, encoded_length):
    multi_script_text = " ".join(
        f"a{chr(code_point)}b"
        for code_point in range(1, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        None,
        "",
        " \n",
        "twice",
        "twice",
        "many words. " * 60_000,
        "z" * 30_000,
        multi_script_text,
    ]
    documents_df = add_conflicting_columns(
        create_small_df(
            spark, [(text, "old") for text in texts], "text string, n_tokens string"
        )
    )
    counts_df = count_tokens(
        documents_df.coalesce(2), resolve_vocabulary_path(WORD_TOKENIZER), 10
    )
    assert [row.n_tokens for row in check_and_drop_conflicting_columns(counts_df)] == [
        encoded_length(text) for text in texts
    ]


def test_handles_empty_input(spark):
    assert (
        count_tokens(
            create_small_df(spark, [], "text string"),
            resolve_vocabulary_path(WORD_TOKENIZER),
            0,
        ).collect()
        == []
    )


def test_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(GridbookError, match="drops white space"):
        count_tokens(
            create_small_df(spark, [], "text string"),
            resolve_vocabulary_path("byte_bpe_50k.json"),
            10,
        )


def test_token_counts_on_sample_data(
    spark, sample_dir, sample_documents, encoded_length
):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    rows = token_counts(spark, str(sample_dir)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        num_tokens = encoded_length(texts[row.doc_id])
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (
            len(text.encode()),
            num_tokens,
            num_tokens > 2048,
        )
        assert (
            not row.over_limit
            or encoded_length(text[: row.fit_chars]) == row.fit_tokens <= 2048
        )

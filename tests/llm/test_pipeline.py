import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from gridbook.llm.queries import PIECE_MODEL
from gridbook.llm.vocabulary import resolve_vocabulary_path
from gridbook.operators.rows import create_small_df
from gridbook.paths import SharedPath
from gridbook.workspace import get_shared_folder, stage
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, epoch string"
COOKIE_NOTICE = "this site stores cookies"


def make_unique_text(text_id, num_terms=60):
    """Generate synthetic text that shares no shingles with the text for any other ID."""
    return " ".join(f"the word{text_id}n{i}" for i in range(num_terms))


@pytest.fixture(scope="module")
def results(spark):
    """Chain the pipeline stages and return their output rows, keyed by stage name."""
    rows = [
        (
            doc_id,
            f"{make_unique_text(doc_id)}\n{COOKIE_NOTICE}",
            "en",
            f"site{doc_id if doc_id < 12 else 0}",
        )
        for doc_id in range(40)
    ]
    rows += [
        (50, None, "en", "site1"),
        (51, "", None, None),
        (52, "1 2 3", "en", "site1"),
        (53, COOKIE_NOTICE, "en", "site2"),
    ]
    rows += [
        (60, make_unique_text(1), "en", "site3"),
        (61, make_unique_text(2, 59), "en", "site4"),
        rows[3],
    ]
    rows += [
        (None, make_unique_text(70), None, None),
        (71, make_unique_text(71, 3000), "en", "site0"),
    ]
    documents_df = add_conflicting_columns(
        create_small_df(
            spark, [(*row, None, "mine", "mine") for row in rows], DOCUMENT_SCHEMA
        )
    )
    rows_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        input_df = documents_df
        documents_df = stage(transform(spark, documents_df, ""))
        assert stage_name == "encoding" or documents_df.dtypes == input_df.dtypes
        rows_by_stage[stage_name] = check_and_drop_conflicting_columns(documents_df)
        assert all(
            row.score == row.epoch == "mine" for row in rows_by_stage[stage_name]
        )
    return rows_by_stage


def test_each_filter_drops_only_expected_rows(results):
    clean_ids = [*range(40), None, 71]
    expected = {
        "language_id": [*clean_ids, 3, 53, 60, 61],
        "line_dedup": [*clean_ids, 3, 60, 61],
        "near_dedup": clean_ids,
    }
    for stage_name, doc_ids in expected.items():
        assert sorted((row.doc_id for row in results[stage_name]), key=str) == sorted(
            doc_ids, key=str
        )
    assert all(
        COOKIE_NOTICE not in row.text and row.n_chars == len(row.text)
        for row in results["line_dedup"]
    )


def test_upsamples_small_sources_and_encodes_all_mixed_rows(results):
    assert [row.doc_id for row in results["mixing"]].count(5) == 2
    tokenizer = SentencePieceProcessor(model_file=resolve_vocabulary_path(PIECE_MODEL))
    expected = tokenizer.encode([row.text for row in results["mixing"]])
    assert sorted(row.token_ids for row in results["encoding"]) == sorted(expected)


def test_handles_empty_corpus_and_cleans_up_intermediate_outputs(spark, tmp_path):
    create_small_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    remaining_prefixes = {
        name.partition("-")[0]
        for name in SharedPath(spark, get_shared_folder(spark)).names()
    }
    assert remaining_prefixes & dict(corpus_pipeline.STAGES).keys() == {"encoding"}

"""Test the query entry points on tables with nulls, duplicate rows and extra columns. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from gridbook.llm import queries
from gridbook.operators.rows import create_small_df

# Column names that also appear in the other tables or in the query results.
EXTRA_COLUMNS = (
    *(
        "doc_id",
        "text",
        "url",
        "bad",
        "host",
        "rule",
        "verdict",
        "held_out",
        "score",
        "kept",
        "component_id",
    ),
    *(
        "n_tokens",
        "epoch",
        "shard",
        "slot",
        "size",
        "token_ids",
        "removed_lines",
        "n_shingles",
        "count",
        "draw",
    ),
)
TABLES = {
    "documents": (
        "doc_id bigint, text string, lang string, source string",
        [
            (1, "one small text", "en", "a"),
            (2, "", "en", None),
            (3, None, None, "a"),
            (None, "no name", None, "a"),
        ],
    ),
    "pages": (
        "page_id bigint, url string",
        [(1, "https://a.example.net/1"), (2, None), (None, "no address")],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(1, 0, None), (2, None, None), (None, 1, 0)],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>, label int",
        [(1, [1.0, 0.0], 1), (None, None, None)],
    ),
}
ROW_PRESERVING_QUERIES = {
    "url_verdicts": "pages",
    "predicted_languages": "documents",
    "embedding_groups": "embeddings",
    "token_counts": "documents",
    "shard_slots": "documents",
    "piece_encodings": "documents",
    "cleaned_texts": "documents",
    "near_duplicate_groups": "documents",
}


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, (schema, rows) in TABLES.items():
        df = create_small_df(spark, rows * 2, schema)
        df = df.withColumns(
            {
                column: F.array(F.lit(column))
                for column in EXTRA_COLUMNS
                if column not in df.columns
            }
        )
        df.coalesce(1).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("name, table", ROW_PRESERVING_QUERIES.items())
def test_returns_one_output_row_per_input_row(spark, odd_dir, name, table):
    rows = getattr(queries, name)(spark, odd_dir).collect()
    assert Counter(row[0] for row in rows) == Counter(
        row[0] for row in TABLES[table][1] * 2
    )


def test_source_mix_excludes_null_and_empty_texts(spark, odd_dir):
    assert {row.doc_id for row in queries.source_mix(spark, odd_dir).collect()} == {
        1,
        None,
    }

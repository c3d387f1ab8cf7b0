import duckdb

from gridbook.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from gridbook.llm.queries import CLEANED_TEXTS_SQL, cleaned_texts
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

DOCUMENT_SCHEMA = "source string, text string"


def test_handles_edge_case_rows(spark):
    cases = [
        ("a", "Accept cookies\nown\n\nboth", "own\n\nboth", 1),
        ("a", "Accept cookies\nown\n\nboth", "own\n\nboth", 1),
        ("b", "both\r\n\n  Accept cookies\r\n", "both\r\n\n", 1),
        ("", "\nAccept cookies", "", 1),
        (None, "both\nAccept cookies\naccept cookies", "both\naccept cookies", 1),
        ("a", "Accept cookies", "", 1),
        ("a", "own\nAccept cookies\n" * 50_000, "own\n" * 50_000, 50_000),
        ("c", "", "", 0),
        ("d", None, None, 0),
    ]
    documents_df = add_conflicting_columns(
        create_small_df(spark, [case[:2] for case in cases], DOCUMENT_SCHEMA)
    )
    rows = check_and_drop_conflicting_columns(
        remove_boilerplate(documents_df, min_sites=3)
    )
    assert_rows_equal(
        [(row.source, row.text, row.removed_lines) for row in rows],
        [(case[0], *case[2:]) for case in cases],
    )


def test_low_precision_sketch_uses_exact_counts_near_threshold(spark):
    lines_df = spark.range(1, 700).selectExpr(
        "id AS line", "explode(sequence(1000 * id + 1, 1001 * id)) AS site"
    )
    rows = find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=200, sketch_bits=7
    ).collect()
    assert sorted(row.line for row in rows) == list(range(200, 700))
    assert all(row.sites == row.line for row in rows if row.exact)
    assert any(row.sites != row.line for row in rows if not row.exact)


def test_handles_empty_input(spark):
    assert remove_boilerplate(create_small_df(spark, [], DOCUMENT_SCHEMA)).count() == 0


def test_cleaned_texts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir / 'documents.parquet'}'"
        )
        expected = connection.sql(CLEANED_TEXTS_SQL).fetchall()
    assert any(removed_lines for _, _, removed_lines in expected)
    assert_rows_equal(cleaned_texts(spark, str(sample_dir)), expected)

"""Test streaming recovery when a micro-batch fails partway through and Spark replays it."""

from contextlib import nullcontext
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from gridbook.errors import GridbookError
from gridbook.jobs.load_files import FILE_LOG_TABLE, read_quarantine
from gridbook.operators.rows import create_small_df
from gridbook.streaming import current_totals, feeds
from gridbook.streaming.loads import load_arriving_files
from gridbook.streaming.replay import Feed, replay
from gridbook.streaming.runner import STATE_STORE_PROVIDER_KEY, Run
from tests.support.compare import assert_rows_equal
from tests.support.documents import SPECS, make_files_df, make_full_export
from tests.support.failures import crashing_write


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory and runs a query, optionally after a failed attempt."""

    def run_job(df, start_query, failure=None):
        df.write.mode("append").parquet(str(tmp_path / "feed"))
        stream_df = spark.readStream.schema(df.schema).parquet(str(tmp_path / "feed"))
        runner = Run(tmp_path / "checkpoint")
        with failure or nullcontext(), (
            pytest.raises(StreamingQueryException) if failure else nullcontext()
        ):
            start_query(stream_df, runner).awaitTermination()
        start_query(stream_df, runner).awaitTermination()

    return run_job


def test_feed_emits_ordered_batches_despite_tied_timestamps(spark):
    df = spark.range(9, 0, -1).selectExpr(
        "id", "timestamp_ntz'2025-01-01 00:00:00.5' AS received_at"
    )
    feed = Feed.of_rows(df, arrival=["received_at", "id"])
    batches = []
    writer = feed.stream().writeStream.foreachBatch(
        lambda batch_df, _: batches.append({r.id for r in batch_df.collect()})
    )
    replay(lambda runner: runner.start(spark, writer), feed)
    assert batches == [{1, 2, 3}, {4, 5, 6}, {7, 8, 9}]


def test_file_batch_replay_is_idempotent(spark, database, deliver):
    files_df = make_files_df(
        spark,
        [
            *make_full_export("late", "a"),
            *make_full_export("early", "a"),
            ("notes.txt", ""),
        ],
    )
    files_df = files_df.selectExpr(
        "*", "make_timestamp_ntz(2025, 1, 9 - int(file_id), 0, 0, 0) AS received_at"
    )
    failure = crashing_write("append", FILE_LOG_TABLE.name, afterwards=True)
    deliver(
        files_df,
        lambda stream_df, runner: load_arriving_files(
            stream_df, SPECS, database, runner
        ),
        failure,
    )
    assert_rows_equal(database.read("Owner"), [(1, "early")])
    assert (database.read("Move").count(), read_quarantine(database).count()) == (2, 1)


def test_deduplication_state_persists_across_replay(spark, database, deliver):
    def start_query(stream_df, runner):
        return feeds.store_distinct(stream_df, database, "once", runner)

    schema = "key string, value int"
    deliver(
        create_small_df(spark, [("a", 1), (None, None)], schema),
        start_query,
        crashing_write("append", "once", afterwards=True),
    )
    deliver(
        create_small_df(spark, [("A", 1), ("a", 1), (None, None)], schema), start_query
    )
    assert_rows_equal(database.read("once"), [("a", 1), ("A", 1), (None, None)])
    assert spark.conf.get(STATE_STORE_PROVIDER_KEY, None) is None


def test_stream_to_existing_table_without_checkpoint_raises(spark, database, deliver):
    df = database.save("once", spark.range(1))
    with pytest.raises(GridbookError, match="checkpoint"):
        deliver(
            df,
            lambda stream_df, runner: feeds.store_distinct(
                stream_df, database, "once", runner
            ),
        )


def test_totals_retract_superseded_rows_without_precision_loss(
    spark, database, deliver, monkeypatch
):
    monkeypatch.setattr(current_totals, "LARGE_JOURNAL_BYTES", 0)

    def make_versions_df(*rows):
        schema = "row_id int, unit_no string, updated_at timestamp_ntz, municipality_key string, gross_kw float"
        rows_with_dates = [(*row, date(2020, 1, 1), None) for row in rows]
        return create_small_df(
            spark,
            rows_with_dates,
            f"{schema}, commissioned_on date, decommissioned_on date",
        )

    def start_query(stream_df, runner):
        return replace(feeds.MUNICIPALITY_POWER, compact_every=1).start(
            stream_df, database, runner
        )

    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2025, 1, 1)
    table = feeds.MUNICIPALITY_POWER.name
    deliver(
        make_versions_df(
            (1, "a", old_ts, "x", 1e30),
            (2, "b", new_ts, "x", 0.25),
            (3, "c", None, "y", 4.0),
        ),
        start_query,
    )
    deliver(
        make_versions_df((4, "a", new_ts, "x", 1.0), (5, "b", old_ts, "x", 9.0)),
        start_query,
        crashing_write("replace", table),
    )
    deliver(
        make_versions_df((6, "c", None, None, None)),
        start_query,
        crashing_write("replace", table, afterwards=True),
    )
    assert_rows_equal(
        feeds.read_power_per_municipality(database), [("x", 2, 1.25), (None, 1, 0.0)]
    )


def test_assignments_keep_one_row_per_operator_and_restore_max_after_retraction(
    spark, database, deliver
):
    def make_changes_df(*rows):
        schema = "unit_no string, new_grid_operator_no string, changed_at int"
        return create_small_df(spark, rows, schema).selectExpr(
            "*", "0 AS registered_at"
        )

    def start_query(stream_df, runner):
        return feeds.OPERATOR_ASSIGNMENTS.start(stream_df, database, runner)

    table = feeds.OPERATOR_ASSIGNMENTS.name
    deliver(
        make_changes_df(
            ("a", "x", 1),
            ("b", "x", 2),
            ("c", "x", 3),
            ("d", None, 4),
            ("e", None, None),
        ),
        start_query,
    )
    deliver(
        make_changes_df(("c", "y", 5), ("d", "y", 6)),
        start_query,
        crashing_write("replace", table),
    )
    assert_rows_equal(database.read(table), [("x", 2, 2), ("y", 2, 6), (None, 1, None)])

"""Exactly-once database sinks. Writes are keyed by batch ID, so replaying a batch is idempotent."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridbook.database import Database, TableDefinition
from gridbook.errors import GridbookError
from gridbook.paths import SharedPath
from gridbook.streaming.runner import Run

# Streams prune superseded table versions, but retain the most recent ones for slow readers.
RETAINED_VERSIONS = 10


def batch_name(batch_id: int) -> str:
    return f"stream-{batch_id:010d}"


def ensure_sink_table(
    database: Database, name: str, df: DataFrame, runner: Run
) -> None:
    """Create the sink table for the streaming ``df``, unless the same stream has already created it.

    Fail if the table has batches but the checkpoint is empty: batch IDs would restart at 0, and new
    batches would be mistaken for replays.
    """
    database.create(TableDefinition.of_frame(name, df))
    if (
        database.batches(name)
        and not SharedPath(database.spark, runner.checkpoint).names()
    ):
        raise GridbookError(
            f"table {name} was not written by the stream with the checkpoint {runner.checkpoint}"
        )


def append_to_table(
    df: DataFrame, database: Database, name: str, runner: Run
) -> StreamingQuery:
    """Append a stream to table ``name``."""
    return _start_sink(df, database, name, runner, "append", database.append)


def replace_table(
    aggregate_df: DataFrame, database: Database, name: str, runner: Run
) -> StreamingQuery:
    """Overwrite table ``name`` on each batch with the result of a low-cardinality streaming aggregation."""
    return _start_sink(
        aggregate_df, database, name, runner, "complete", database.replace
    )


def _start_sink(
    df: DataFrame,
    database: Database,
    name: str,
    runner: Run,
    mode: str,
    write: Callable[[str, DataFrame, str], None],
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_name(batch_id) in database.batches(name):
            # The rows are already written, but Spark only commits a batch's state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write(name, batch_df, batch_name(batch_id))
            database.prune(RETAINED_VERSIONS)

    ensure_sink_table(database, name, df, runner)
    return runner.start(
        database.spark, df.writeStream.outputMode(mode).foreachBatch(write_batch)
    )

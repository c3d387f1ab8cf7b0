"""Backfill support: replay stored rows through a streaming job in batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridbook.functions.sql import case_when, literal
from gridbook.streaming.runner import Run
from gridbook.workspace import new_folder

NUM_SPLIT_CANDIDATES = 1000
STATE_PARTITION_BYTES = 256 << 20


class Feed:
    """A file source whose ``delivery=<n>`` partitions are staged in ``waiting`` until moved to ``watched``."""

    def __init__(
        self, spark: SparkSession, deliveries: int, schema: StructType | None = None
    ):
        self.spark = spark
        self.deliveries = deliveries
        self.schema = schema
        feed_dir = new_folder(spark, "feed")
        self.waiting = feed_dir / "waiting"
        self.watched = feed_dir / "watched"
        self.watched.make_folder()
        feed_dir.remove_at_exit()

    @classmethod
    def of_rows(
        cls, df: DataFrame, arrival: Sequence[str] = (), deliveries: int = 3
    ) -> Feed:
        """Create a feed by writing all rows of ``df``, unchanged, to Parquet partitioned by delivery."""
        feed = cls(df.sparkSession, deliveries, df.schema)
        feed.divided(df, arrival).write.partitionBy("delivery").parquet(
            str(feed.waiting)
        )
        return feed

    def divided(self, df: DataFrame, arrival: Sequence[str] = ()) -> DataFrame:
        """Add a ``delivery`` column by range partitioning on the ``arrival`` columns, or round-robin without them.

        Range boundaries are sampled from those columns alone, so the full rows are not shuffled.
        """
        if not arrival:
            return df.selectExpr(
                "*", f"monotonically_increasing_id() % {self.deliveries} AS delivery"
            )
        sample_df = (
            df.select(*arrival)
            .orderBy(F.xxhash64(*arrival))
            .limit(NUM_SPLIT_CANDIDATES)
            .orderBy(*arrival)
        )
        samples = sample_df.selectExpr(
            *(f"CAST({column} AS string)" for column in arrival)
        ).collect()

        def before_boundary_expr(delivery_no: int) -> str:
            boundary = zip(
                samples[len(samples) * delivery_no // self.deliveries],
                dict(sample_df.dtypes).values(),
            )
            return f"({', '.join(arrival)}) < ({', '.join(f'CAST({literal(value)} AS {dtype})' for value, dtype in boundary)})"

        branches = [
            (before_boundary_expr(i + 1), str(i))
            for i in range(self.deliveries - 1)
            if samples
        ]
        return df.selectExpr(
            "*",
            f"{case_when(branches, otherwise=str(self.deliveries - 1))} AS delivery",
        )

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(
            str(self.watched), recursiveFileLookup=True
        )

    def deliver(self, delivery_no: int) -> None:
        partition_dir = self.waiting / f"delivery={delivery_no}"
        if partition_dir.exists():
            partition_dir.move_to(self.watched / f"delivery-{delivery_no}")


def replay(start_query: Callable[[Run], StreamingQuery], *feeds: Feed) -> None:
    """After each delivery, start the query from its checkpoint and process all available data."""
    spark = feeds[0].spark
    feed_bytes = sum(feed.waiting.size() for feed in feeds)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, feed_bytes // STATE_PARTITION_BYTES
    )
    runner = Run(new_folder(spark, "stream"), state_partitions=num_partitions)
    for delivery_no in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(delivery_no)
        start_query(runner).awaitTermination()

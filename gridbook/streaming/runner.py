"""Configure and start streaming queries."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State never expires because late rows must not be dropped, so store it on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Run:
    """Starts a query from a checkpoint location. It triggers every ``interval``, or uses ``availableNow`` if unset.

    Spark fixes the number of ``state_partitions`` on the first run; it defaults to the number of shuffle partitions.
    """

    checkpoint: object
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer``, using the RocksDB state store unless the session configures another provider."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = {
            key: spark.conf.get(key, None) or value
            for key, value in ROCKSDB_STATE_SETTINGS.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session configuration when it starts.
        with _QUERY_START_LOCK, _override_conf(spark, settings):
            return (
                writer.option("checkpointLocation", str(self.checkpoint))
                .trigger(**trigger)
                .start()
            )


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import logging
import operator
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridbook.errors import GridbookError
from gridbook.paths import SharedPath

log = logging.getLogger(__name__)

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise GridbookError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="gridbook-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique path in the shared directory."""
    return SharedPath(spark, get_shared_folder(spark)).unique_child(purpose)


def output_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Return a unique path in the shared directory for persistent output, logging it so the output can be found."""
    output_dir = new_folder(spark, purpose)
    log.info("writing to %s", output_dir)
    return output_dir


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[SharedPath]:
    """Create a temporary directory and delete it when the context exits."""
    scratch_dir = new_folder(spark, "scratch")
    scratch_dir.make_folder()
    try:
        yield scratch_dir
    finally:
        scratch_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so that it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, scratch_dir: SharedPath | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back. The files are deleted with ``scratch_dir``, or at exit without one.

    This costs more than ``materialize``, but enables column pruning and lets Spark plan joins using the
    actual size. Use it where size estimates are unreliable: after unpacking files, and in iterative joins.
    """
    spark = df.sparkSession
    staging_dir = (
        scratch_dir.unique_child("stage") if scratch_dir else new_folder(spark, "stage")
    )
    df.write.parquet(str(staging_dir))
    if scratch_dir is None:
        staging_dir.remove_at_exit()
    return spark.read.schema(df.schema).parquet(str(staging_dir))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent ``steps`` concurrently and return their results. If one fails, the others still complete."""
    return map_concurrently(spark, operator.call, steps)

"""List folders on the executors. Unlike Spark's file sources, this also finds empty files."""

from collections.abc import Iterable, Iterator

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession

from gridbook.operators.rows import flat_map_rows, create_small_df, union_all
from gridbook.paths import SharedPath
from gridbook.sources.zip_access import resolve_file_system
from gridbook.workspace import materialize

ENTRY_SCHEMA = "path string, modified_at timestamp, file_bytes bigint, named boolean"

# Target amount of XML per parsing task.
BYTES_PER_TASK = 64 << 20
MAX_TASKS = 200_000


def find_files(
    spark: SparkSession, paths: str | Iterable[str], recursive: bool = True
) -> DataFrame:
    """List the given files and the non-hidden files in the given folders as ``ENTRY_SCHEMA`` rows.

    ``named`` is true for files passed directly in ``paths``. Folders at the same depth are listed
    in parallel, and no entries are collected to the driver.
    """
    input_paths = [paths] if isinstance(paths, str) else paths
    folders = create_small_df(
        spark, {(str(SharedPath(spark, path)),) for path in input_paths}, "path string"
    )
    levels = []
    while not levels or recursive and not folders.isEmpty():
        repartitioned = (
            folders.repartition(spark.sparkContext.defaultParallelism)
            if levels
            else folders
        )
        levels.append(
            materialize(
                flat_map_rows(
                    repartitioned, _list_entries, ["path"], ENTRY_SCHEMA, carry=[]
                )
            )
        )
        folders = levels[-1].where("file_bytes IS NULL")
    return union_all(levels).where("file_bytes IS NOT NULL")


def estimate_parse_tasks(documents: DataFrame, size_column: str) -> int:
    """Estimate the number of tasks needed to parse ``documents`` from the byte counts in ``size_column``."""
    xml_bytes = documents.selectExpr(
        f"coalesce(sum(CAST({size_column} AS double)), 0)"
    ).first()[0]
    return max(
        documents.sparkSession.sparkContext.defaultParallelism,
        min(int(xml_bytes / BYTES_PER_TASK), MAX_TASKS),
    )


def _list_entries(uri: str) -> Iterator[tuple]:
    file_system, path = resolve_file_system(uri)
    path_info = file_system.get_file_info(path)
    for entry in (
        [path_info]
        if path_info.is_file
        else file_system.get_file_info(FileSelector(path))
    ):
        if path_info.is_file or not entry.base_name.startswith(("_", ".")):
            # Truncate to Hadoop's millisecond precision so the timestamp matches what a streaming source reports.
            metadata = (
                (entry.mtime_ns // 1_000_000 * 1000, entry.size)
                if entry.is_file
                else (None, None)
            )
            yield uri + entry.path[len(path) :], *metadata, path_info.is_file

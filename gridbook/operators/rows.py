"""Helpers to create, flat-map, repartition and union DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

ROWS_PER_BATCH = 4096

# This character is illegal in XML, even when escaped, so it is a safe delimiter for strings parsed from XML.
SEPARATOR = "\x1f"


def _to_arrow_arrays(
    rows: Sequence[tuple], arrow_types: Sequence[pa.DataType]
) -> list[pa.Array]:
    columns = zip(*rows) if rows else [()] * len(arrow_types)
    return [
        pa.array(values, arrow_type) for values, arrow_type in zip(columns, arrow_types)
    ]


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, so Spark knows its size and starts no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return spark.createDataFrame(
        pa.table(_to_arrow_arrays(list(rows), arrow_schema.types), schema=arrow_schema),
        spark_schema,
    )


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    arguments: Sequence[str],
    schema: str,
    carry: Sequence[str],
    texts: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``func`` with each row's SQL ``arguments`` and emit the tuples it yields as rows of ``schema``.

    The ``carry`` columns are passed through as leading columns without leaving Arrow. Output is streamed in
    small batches while ``func`` is still running, so one input row may produce any number of output rows.

    ``texts`` names additional string columns. Each tuple packs them into its last element, each terminated by
    ``SEPARATOR`` and empty for null, which is far cheaper than a Python object per column.
    """
    added_schema = StructType.fromDDL(schema)
    packed_fields = [StructField(name, StringType()) for name in texts or ()]
    output_schema = StructType(
        [df.schema[name] for name in carry] + added_schema.fields + packed_fields
    )
    arrow_types = [pa.int32(), *to_arrow_schema(added_schema).types, pa.string()]
    output_names = output_schema.names
    num_passthrough = len(carry)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (row_index, *row)
                for row_index, values in enumerate(
                    zip(*batch.columns[num_passthrough:])
                )
                for row in func(*(value.as_py() for value in values))
            )
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                row_indices, *columns = _to_arrow_arrays(chunk, arrow_types)
                if texts is not None:
                    columns[-1:] = _split_packed_strings(columns[-1], len(texts))
                passthrough_columns = [
                    column.take(row_indices)
                    for column in batch.columns[:num_passthrough]
                ]
                yield pa.RecordBatch.from_arrays(
                    passthrough_columns + columns, output_names
                )

    argument_exprs = [
        f"{argument} AS _argument_{i}" for i, argument in enumerate(arguments)
    ]
    return df.selectExpr(*carry, *argument_exprs).mapInArrow(
        flat_map_batches, output_schema
    )


def _split_packed_strings(packed: pa.Array, num_columns: int) -> list[pa.Array]:
    values = pc.split_pattern(
        packed.fill_null(SEPARATOR * num_columns), SEPARATOR
    ).flatten()
    indices_by_column = np.arange(len(values)).reshape(len(packed), num_columns + 1).T
    is_empty = pc.binary_length(values).to_numpy() == 0
    return [
        values.take(pa.array(indices, mask=is_empty[indices]))
        for indices in indices_by_column[:num_columns]
    ]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan whose splits would leave at least half of the cores idle. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_cores < 2 * num_splits <= 4 * num_cores:
        # Files are split by bytes, so with few row groups most splits are empty. This check reads no column data.
        num_splits = df.select().selectExpr("spark_partition_id()").distinct().count()
    return df.repartition(num_cores) if 2 * num_splits <= num_cores else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

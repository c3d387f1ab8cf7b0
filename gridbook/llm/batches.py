"""Utilities for processing Arrow batches of text within Spark tasks, using bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless already configured. Spark's default suits small rows."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to slices of its input column.

    ``batch_fn`` is broadcast along with any model it holds, and deserialized once per Python worker. Any state
    it caches is therefore shared by all tasks on that worker.
    """
    limit_arrow_batch_size(spark)
    broadcast_state = spark.sparkContext.broadcast(
        {"packed": cloudpickle.dumps(batch_fn)}
    )

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_cache = broadcast_state.value
        if "function" not in worker_cache:
            worker_cache["function"] = pickle.loads(worker_cache["packed"])
        for batch in batches:
            yield from map(worker_cache["function"], iter_slices(batch))

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters, which would run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``SLICE_BYTES`` text bytes or list elements, never splitting a value."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]


def flatten_to_numpy(
    values: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into one ``dtype`` array and n + 1 offsets. Nulls are treated as empty."""
    _, offsets, data = (
        filled := values.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    items = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return items, (offsets - offsets[0]) // items.itemsize


def packed(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``items`` into one binary value per pair of adjacent ``offsets``. The inverse of ``flatten_to_numpy``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 texts into a flat array of code points and the offsets that delimit each text."""
    data, offsets = flatten_to_numpy(texts)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    return code_points, np.searchsorted(find_character_offsets(data), offsets)


def find_character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each character in UTF-8 ``data``, followed by the end offset."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))


def map_words(
    data: np.ndarray,
    offsets: np.ndarray,
    split_positions: np.ndarray,
    map_fn: Callable[[pa.Array], pa.Array],
    dtype: type,
) -> tuple[np.ndarray, np.ndarray]:
    """Split flattened texts into words before ``split_positions``, apply ``map_fn`` and concatenate the results.

    ``map_fn`` receives each distinct word once and returns a packed ``dtype`` array for it. Returns the flattened
    results and the offsets that delimit each text.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_positions] = is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = packed(data, word_offsets).dictionary_encode()
    items, item_offsets = flatten_to_numpy(
        map_fn(words.dictionary).take(words.indices), dtype
    )
    return items, item_offsets[np.searchsorted(word_offsets, offsets)]

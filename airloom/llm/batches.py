"""Helpers for processing Arrow batches of text in slices to limit task memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_SLICE_SIZE = 2 << 20


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = _SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes or elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        row_offsets = lengths_to_offsets(length_func(values).fill_null(0).to_numpy())[
            :-1
        ]
        slice_starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1)).tolist()
        for start, stop in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, stop - start)


def map_arrow_column(
    df: DataFrame, input_col: str, output_ddl: str, func: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Replace ``input_col`` with the result of ``func``, declared as ``"name type"``. Other columns are kept."""
    (field,) = StructType.fromDDL(output_ddl)
    df = df.drop(field.name)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_col):
            yield batch.append_column(field.name, func(batch[input_col])).drop_columns(
                input_col
            )

    return df.mapInArrow(
        convert_batches, StructType([*df.drop(input_col).schema, field])
    )


def broadcast_with_worker_cache(
    spark: SparkSession, data: object, factory: Callable[[object], Callable]
) -> Callable:
    """Return a task function that lazily builds and calls ``factory(data)``. ``data`` must fit in a broadcast.

    Python workers retain broadcasts across tasks, so the built function and its caches are reused too.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def call_cached(*args):
        if "function" not in broadcast.value:
            broadcast.value["function"] = factory(broadcast.value["data"])
        return broadcast.value["function"](*args)

    return call_cached


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment: lengths ``[3, 2]`` give ``[0, 1, 2, 0, 1]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), np.result_type(values, np.int64))
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets of each string."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split non-null strings on ASCII whitespace and return the flattened words and the offsets of each string."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )

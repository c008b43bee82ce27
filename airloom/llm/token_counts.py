"""Count tokens per document in flat, unindexed token files delimited by an end-of-document ID.

Files are split into blocks that are searched for the delimiter independently. A document can span many blocks,
so a prefix scan over per-block aggregates then gives each block the number of documents that ended before it
and the end offset of the last one.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence, struct

from airloom.llm.task_files import RangeReader
from airloom.session import get_partition_count
from airloom.sources.scratch import materialize

_BLOCKS_PER_TASK = 64
_BLOCKS_PER_STRETCH = 4096


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per document in the files at ``path``, which contain only token IDs of a NumPy ``dtype``.

    Each row has the ``file``, the zero-based ``ordinal`` within it, the ``start`` token offset, and ``n_tokens``
    excluding ``end_id``. Consecutive end IDs delimit an empty document. Tokens after a file's last end ID form a
    document with ``terminated`` set to false. Empty files yield no rows, and a trailing partial token is ignored.
    """
    token_dtype = np.dtype(dtype)
    if not np.iinfo(token_dtype).min <= end_id <= np.iinfo(token_dtype).max:
        raise ValueError(f"the end id {end_id} does not fit in {dtype}")
    # binaryFile only lists the files as long as the content column is not selected.
    files_df = spark.read.format("binaryFile").load(path)
    blocks_df = (
        files_df.selectExpr(
            "_metadata.file_path AS file", f"length DIV {token_dtype.itemsize} AS size"
        )
        .filter(col("size") > 0)
        .withColumn(
            "block", explode(sequence(lit(0), expr(f"(size - 1) DIV {block_tokens}")))
        )
    )

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RangeReader()
        for batch in batches:
            for uri, size, block in zip(*batch.to_pydict().values()):
                file, offset = unquote(uri), block * block_tokens
                data = reader.read(
                    file,
                    offset * token_dtype.itemsize,
                    min(block_tokens, size - offset) * token_dtype.itemsize,
                )
                yield _find_document_ends(
                    np.frombuffer(data, token_dtype) == end_id,
                    file,
                    block,
                    offset,
                    size,
                )

    n_partitions = max(
        get_partition_count(spark), blocks_df.count() // _BLOCKS_PER_TASK
    )
    schema = (
        "file string, block long, place long, start long, end long, terminated boolean"
    )
    ends_df = materialize(
        blocks_df.repartition(n_partitions).mapInArrow(scan_blocks, schema)
    )
    start = coalesce("start", col("end_before") + 1, lit(0))
    return ends_df.join(
        materialize(_compute_block_prefixes(ends_df)), ["file", "block"]
    ).select(
        "file",
        (col("n_before") + col("place")).alias("ordinal"),
        start.alias("start"),
        (col("end") - start).alias("n_tokens"),
        "terminated",
    )


def _find_document_ends(
    is_end: np.ndarray, file: str, block: int, offset: int, size: int
) -> pa.RecordBatch:
    """Return the documents that end in a block. The first one's start offset is null and is resolved later."""
    ends = offset + np.flatnonzero(is_end)
    if offset + len(is_end) == size and not is_end[-1]:
        ends = np.append(ends, size)
    indices = np.arange(len(ends))
    starts = pa.array(np.roll(ends, 1) + 1, mask=indices == 0)
    columns = [
        pa.repeat(file, len(ends)),
        np.full(len(ends), block),
        indices,
        starts,
        ends,
        ends < size,
    ]
    return pa.record_batch(
        columns, ["file", "block", "place", "start", "end", "terminated"]
    )


def _compute_block_prefixes(ends_df: DataFrame) -> DataFrame:
    """Return the number of document ends before each block and the offset of the last one.

    The prefix scan runs within groups of blocks (``stretch``), then across groups, so no task handles a whole huge file.
    """

    def exclusive_scan(
        stats_df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        count = coalesce(F.sum("n_ends").over(window), lit(0))
        prefix = struct(
            count.alias("n_ends"), F.max("last_end").over(window).alias("last_end")
        )
        return stats_df.select(
            *partition_cols, order_col, prefix.alias(f"before_{order_col}")
        )

    block_stats_df = (
        ends_df.groupBy("file", "block")
        .agg(F.count("*").alias("n_ends"), F.max("end").alias("last_end"))
        .withColumn("stretch", expr(f"block DIV {_BLOCKS_PER_STRETCH}"))
    )
    group_stats_df = block_stats_df.groupBy("file", "stretch").agg(
        F.sum("n_ends").alias("n_ends"), F.max("last_end").alias("last_end")
    )
    return (
        exclusive_scan(block_stats_df, ["file", "stretch"], "block")
        .join(exclusive_scan(group_stats_df, ["file"], "stretch"), ["file", "stretch"])
        .selectExpr(
            "file",
            "block",
            "before_stretch.n_ends + before_block.n_ends AS n_before",
            "greatest(before_stretch.last_end, before_block.last_end) AS end_before",
        )
    )

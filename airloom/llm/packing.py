"""Pack documents into as few training sequences as possible, splitting only those longer than a sequence.

Bin packing uses only the piece lengths. Pieces are hash-partitioned into shards, so each shard has a similar
length distribution regardless of corpus order or source. Swaps concentrate a shard's unused capacity in its
least-filled sequence, and the pieces of those sequences are then repacked together.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from airloom.llm.batches import (
    lengths_to_offsets,
    broadcast_with_worker_cache,
    segment_positions,
    slice_batches,
    segment_sums,
)
from airloom.llm.bin_search import best_fit_decreasing, improve_packing
from airloom.llm.columns import sanitize_text
from airloom.llm.tokenizing import tokenizers_encoder
from airloom.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096
_ID_TYPE = np.dtype("<u4")


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_token_id``, and split into ``capacity``-token pieces plus a remainder.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset in the document, its ``length``,
    and its ``ids`` as little-endian 32-bit integers. Null or empty text yields only the EOS token. Each row is a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    encoder = broadcast_with_worker_cache(
        documents.sparkSession,
        Path(tokenizer_path).read_text("utf-8"),
        tokenizers_encoder,
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield _build_piece_batch(
                batch["doc_id"], encoder(batch["text"]), eos_token_id, capacity
            )

    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_token_id: int, capacity: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    token_ids = np.insert(
        encoded.values.to_numpy().astype(_ID_TYPE), offsets[1:], eos_token_id
    )
    n_tokens = np.diff(offsets) + 1
    n_pieces = -(-n_tokens // capacity)
    row_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
    piece_indices = segment_positions(n_pieces)
    lengths = np.minimum(n_tokens[row_indices] - piece_indices * capacity, capacity)
    byte_offsets = (lengths_to_offsets(lengths) * _ID_TYPE.itemsize).astype(np.int32)
    serialized_ids = pa.Array.from_buffers(
        pa.binary(),
        len(row_indices),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)],
    )
    columns = [
        doc_ids.take(row_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
        serialized_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def pack_sequences(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    shard_size: int = 50_000,
    max_sweeps: int = 20,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and ``offset``. Sequences have no gaps.

    All rows and their other columns are preserved, and duplicates are packed separately. Rows whose length is null,
    below 1 or above ``capacity`` get null assignments. Each task holds the lengths of about ``shard_size`` rows.
    """
    rows = pieces.drop("sequence_id", "offset").select(struct("*").alias("row"))
    indexed = materialize(rows.withColumn("item", monotonically_increasing_id()))
    pending = indexed.select("item", "row.length").filter(
        col("length").between(1, capacity)
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_sweeps)

    round_results = []
    n_shards = -(-pending.count() // shard_size) or 1
    while True:
        shards = pending.withColumn(
            "shard",
            pmod(xxhash64("item", lit(len(round_results))), n_shards).cast("int"),
        )
        packed = materialize(
            shards.repartitionById(n_shards, "shard")
            .groupBy("shard")
            .applyInArrow(
                pack_shard,
                "item long, length long, sequence_id long, offset long, in_emptiest boolean",
            )
        )
        if n_shards == 1:
            assignments = reduce(DataFrame.union, round_results, packed)
            return indexed.join(assignments, "item", "left").select(
                "row.*", "sequence_id", "offset"
            )
        round_results.append(packed.filter(~col("in_emptiest")))
        pending = packed.filter("in_emptiest").select("item", "length")
        n_shards = min(-(-pending.count() // shard_size), n_shards // 2)


def _pack_shard(shard: pa.Table, capacity: int, max_sweeps: int) -> pa.Table:
    """Pack one shard. Each sequence takes the id of its first item, which is unique across shards."""
    shard = shard.sort_by([("length", "ascending"), ("item", "ascending")])
    bins = improve_packing(
        best_fit_decreasing(shard["length"].to_numpy().tolist(), capacity),
        capacity,
        max_sweeps,
    )
    item_counts = np.array([len(bin_items) for bin_items in bins])
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    item_ids = np.empty_like(lengths)
    item_ids[np.argsort(lengths, kind="stable")] = shard["item"].to_numpy()
    bin_offsets = lengths_to_offsets(item_counts)
    starts = lengths_to_offsets(lengths)[:-1]
    first_indices = np.repeat(bin_offsets[:-1], item_counts)
    in_emptiest = (
        first_indices == bin_offsets[segment_sums(lengths, bin_offsets).argmin()]
    )
    columns = [
        item_ids,
        lengths,
        item_ids[first_indices],
        starts - starts[first_indices],
        in_emptiest,
    ]
    return pa.table(columns, ["item", "length", "sequence_id", "offset", "in_emptiest"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` for an attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id")))
    return (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
            sorted_pieces.alias("parts"),
        )
        .select(
            "sequence_id",
            "ids",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )

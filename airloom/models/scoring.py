"""Batch scoring of feature rows with stored forests.

Rows and forests are cogrouped by key. This avoids both broadcasting the models, which would not scale with
the network, and duplicating a model on every row through a join. A single hour of rows is far smaller than
the forests, so hourly scoring broadcasts the rows instead.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airloom.domain import MODEL_INPUTS, SERIES_KEY, SERIES_HOUR_KEY
from airloom.models.trees import Forest
from airloom.operators.features import input_vector
from airloom.sources.scratch import materialize

_ROWS_PER_SHARD = 50_000
# A feature row is about 300 bytes, so this many rows are safe to broadcast.
MAX_BROADCAST_ROWS = 500_000


def predict(
    features: DataFrame,
    forests: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    carry: Sequence[str] = (),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Score each feature row with the single forest that matches on ``keys``; unmatched rows are dropped.

    Returns the series key, ``ts``, the passthrough columns in ``carry``, ``model_id``, ``y_real`` and ``y_pred``.
    """
    columns = [*SERIES_HOUR_KEY, *carry]
    rows = features.select(
        *dict.fromkeys([*columns, *keys]),
        col("valor").alias("y_real"),
        input_vector(inputs).alias("features"),
    )

    def score_group(group: pa.Table, forest: Forest) -> dict:
        return {name: group[name] for name in [*columns, "y_real"]} | {
            "y_pred": forest.predict(column_to_matrix(group))
        }

    schema = f"{rows.select(*columns, 'y_real').schema.toDDL()}, y_pred double"
    return apply_forests(rows, forests, keys, score_group, schema).select(
        *columns, "model_id", "y_real", "y_pred"
    )


def predict_with_broadcast(
    features: DataFrame,
    forests: DataFrame,
    carry: Sequence[str] = (),
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Score by series like ``predict``, but avoid shuffling the forests when the rows are few enough to broadcast."""
    features = materialize(
        features.select(*SERIES_HOUR_KEY, *carry, "valor", *MODEL_INPUTS)
    )
    if features.count() > max_broadcast_rows:
        return predict(features, forests, carry=carry)
    hour = struct("ts", *carry, col("valor").alias("y_real")).alias("hour")
    rows = features.groupBy(*SERIES_KEY).agg(
        collect_list(struct(hour, input_vector().alias("features"))).alias("rows")
    )
    parts = forests.join(broadcast(rows), SERIES_KEY).select(
        *SERIES_KEY, "model_id", "rows.hour", "rows.features", "forest"
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            forest = Forest.from_arrow(part["forest"])
            predictions = forest.predict(
                column_to_matrix(pa.table({"features": part["features"].flatten()}))
            )
            scored = part.drop_columns(["features", "forest"]).append_column(
                "y_pred", pa.array([predictions])
            )
            yield scored.append_column("n_trees", pa.array([len(forest.sizes)]))

    schema = f"{parts.drop('features', 'forest').schema.toNullable().toDDL()}, y_pred array<double>, n_trees bigint"
    return (
        parts.mapInArrow(score_batches, schema)
        .select(
            *SERIES_KEY, "model_id", "n_trees", inline(arrays_zip("hour", "y_pred"))
        )
        .groupBy(*SERIES_KEY, "hour", "model_id")
        .agg(weighted_mean_prediction().alias("y_pred"))
        .select(*SERIES_KEY, "model_id", "hour.*", "y_pred")
        .select(*SERIES_HOUR_KEY, *carry, "model_id", "y_real", "y_pred")
    )


def weighted_mean_prediction() -> Column:
    """Return an aggregate that averages ``y_pred`` over a forest's parts, weighted by ``n_trees``."""
    y_pred = col("y_pred")
    mean = F.sum(y_pred * col("n_trees")) / F.sum("n_trees")
    return least(greatest(mean, F.min(y_pred)), F.max(y_pred))


def predict_with_single_model(features: DataFrame, forest: DataFrame) -> DataFrame:
    """Score all rows with a single model by replicating it to each shard of the rows."""
    n_shards = features.count() // _ROWS_PER_SHARD + 1
    n_partitions = min(n_shards, features.sparkSession.sparkContext.defaultParallelism)
    # Replicate the model in two stages so that no single task has to produce every copy.
    replicas = (
        forest.withColumn("maker", explode(sequence(lit(0), lit(n_partitions - 1))))
        .repartitionById(n_partitions, "maker")
        .withColumn(
            "shard",
            explode(
                sequence(
                    col("maker").cast("bigint"), lit(n_shards - 1), lit(n_partitions)
                )
            ),
        )
    )
    return predict(
        features.withColumn("shard", pmod(xxhash64(*SERIES_HOUR_KEY), n_shards)),
        replicas,
        ["shard"],
    )


def apply_forests(
    df: DataFrame,
    forests: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, Forest], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each key's rows and forest. It must return the ``schema`` columns; ``model_id`` is appended."""
    result_type = StructType.fromDDL(f"{schema}, model_id bigint").toNullable()
    arrow_schema = to_arrow_schema(result_type)

    def apply_to_group(group: pa.Table, parts: pa.Table) -> pa.Table:
        if not group.num_rows or not parts.num_rows:
            return arrow_schema.empty_table()
        forest = Forest.from_arrow(parts.sort_by("part")["forest"].combine_chunks())
        result = pa.table(func(group, forest))
        return result.append_column(
            "model_id", pa.repeat(parts["model_id"][0], len(result))
        ).cast(arrow_schema)

    # Alias the columns to avoid ambiguous references when both sides derive from the same table.
    columns = dict.fromkeys([*keys, "model_id", "part", "forest"])
    aliased_forests = forests.select(*[col(name).alias(name) for name in columns])
    return (
        df.groupBy(*keys)
        .cogroup(aliased_forests.groupBy(*keys))
        .applyInArrow(apply_to_group, result_type)
    )


def column_to_matrix(table: pa.Table, column: str = "features") -> np.ndarray:
    """Convert a column of equal-length arrays to a 2D NumPy array."""
    return (
        table[column]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(table), -1)
    )

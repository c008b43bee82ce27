"""Selection of the active model for each series. Selection uses only model metadata, not the trees."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    flatten,
    lit,
    nvl2,
    raise_error,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from airloom.domain import MODEL_INPUTS, SERIES_KEY, SERIES_HOUR_KEY
from airloom.functions.times import ceil_hour
from airloom.models.trees import FOREST_TYPE, LEAF
from airloom.operators.keys import last_row_per_key

MODEL_KEY = [*SERIES_KEY, "model_id"]

PUBLISHED = "published"
LOCAL = "local"
RETRAINED = "retrained"


def select_preferred_models(models: DataFrame) -> DataFrame:
    """Select one model per series, preferring locally trained over published models, then the newest."""
    return last_row_per_key(models, SERIES_KEY, *_precedence())


def active_models(models: DataFrame) -> DataFrame:
    """Return each series' newest local model from a table of model files, falling back to the newest published one."""
    return select_preferred_models(_filter_valid_origins(models).drop("trees"))


def get_forests(models: DataFrame, selected: DataFrame | None = None) -> DataFrame:
    """Convert all model files, or only the ``selected`` ones, to the flat ``Forest`` layout used for scoring."""

    def get_feature_index(node: Column) -> Column:
        position = array_position(lit(MODEL_INPUTS), node.feature)
        unknown_feature_error = raise_error(
            concat(lit("a stored tree tests the unknown input "), node.feature)
        )
        return (
            when(node.feature.isNull(), LEAF)
            .when(position > 0, position - 1)
            .otherwise(unknown_feature_error)
        )

    nodes = flatten("trees")
    forest = struct(
        transform("trees", size),
        transform(nodes, get_feature_index),
        transform(
            nodes, lambda node: nvl2(node.feature, node.threshold, node.leaf_value)
        ),
        transform(nodes, lambda node: zeroifnull(node.left_node)),
        transform(nodes, lambda node: zeroifnull(node.right_node)),
    )
    model_files = (
        models if selected is None else models.join(selected, MODEL_KEY, "left_semi")
    )
    return model_files.select(
        *MODEL_KEY, lit(0).alias("part"), forest.cast(FOREST_TYPE).alias("forest")
    )


def active_forests(models: DataFrame) -> DataFrame:
    """Return the forests of the ``active_models``."""
    return get_forests(models, active_models(models))


def with_deployed_model(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add the ``model_id`` that was active at each hourly row's ``ts``; rows that predate every model are dropped.

    This as-of join is implemented with a union and a window: models are reduced to one per hour and unioned
    with the rows, then the highest-precedence model so far is forward-filled.
    """
    deployments = (
        _filter_valid_origins(models)
        .withColumn("ts", ceil_hour(col("saved_at")))
        .groupBy(*SERIES_HOUR_KEY)
        .agg(F.max(struct(*_precedence())).alias("arrival"))
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("ts")
    return (
        df.unionByName(deployments, allowMissingColumns=True)
        .withColumn("model_id", F.max("arrival").over(series_window)["model_id"])
        .filter(col("arrival").isNull() & col("model_id").isNotNull())
        .drop("arrival")
    )


def _filter_valid_origins(models: DataFrame) -> DataFrame:
    return models.filter(col("origin").isin(LOCAL, PUBLISHED))


def _precedence() -> list[Column | str]:
    return [(col("origin") != PUBLISHED).alias("own"), "saved_at", "model_id"]

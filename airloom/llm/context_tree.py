"""Byte-level context-tree weighting, computed from counts with DataFrame operations.

Follows Willems, Shtarkov and Tjalkens, "The context-tree weighting method: basic properties" (1995).
A byte is encoded as eight binary decisions, each conditioned on the preceding bits. Every decision has a context
tree: the root has an empty context, and each level adds one preceding byte. A node's weighted probability is the
mean of its Krichevsky-Trofimov (KT) estimate and the product over its children, giving a mixture of all prunings.

These probabilities depend only on counts, not on the order of the text. The trees are therefore built with one
aggregation per level, and prediction uses the fixed weights learned from the training text.

A *gram* packs a byte and its ``depth`` preceding bytes into one integer, with the most recent byte least significant.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    exp,
    explode,
    getbit,
    greatest,
    lit,
    log,
    log10,
    log1p,
    sequence,
    shiftright,
    when,
)

from airloom.sources.scratch import materialize

MAX_DEPTH = 6
_NODE_KEY = ["context", "decision"]


def byte_probabilities(grams: DataFrame, depth: int) -> DataFrame:
    """Compute ``log10_p`` of the last byte of each distinct ``gram`` from the training counts in ``n_train``.

    Grams unseen in training are passed with ``n_train`` set to 0 and are scored like any other.
    """
    byte = col("gram").bitwiseAND(255) + 256
    decisions = grams.withColumn("bits_left", explode(sequence(lit(0), lit(7)))).select(
        "gram",
        "n_train",
        shiftright("gram", 8).alias("context"),
        call_function("shiftright", byte, col("bits_left") + 1)
        .cast("int")
        .alias("decision"),
        (getbit("gram", "bits_left") == 1).alias("bit"),
    )
    levels = _compute_node_weights(decisions, depth)
    probability = when(col("bit"), col("p_one")).otherwise(col("p_zero"))
    predictions = decisions.join(_mix_probabilities(levels), _NODE_KEY)
    return predictions.groupBy("gram").agg(F.sum(log10(probability)).alias("log10_p"))


def _compute_node_weights(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return one DataFrame per tree level, root first, with each node's bit counts and stopping log odds."""
    bit, count = col("bit"), col("n_train")
    leaves = decisions.groupBy(*_NODE_KEY).agg(
        F.sum(when(bit, 0).otherwise(count)).alias("zeros"),
        F.sum(when(bit, count).otherwise(0)).alias("ones"),
    )
    log_kt = _log_kt_estimate(col("zeros"), col("ones"))
    levels = [
        materialize(leaves).withColumns(
            {"log_weighted": log_kt, "log_odds": lit(math.inf)}
        )
    ]
    for _ in range(depth):
        parents = (
            levels[0]
            .groupBy(
                _truncate_context(depth - len(levels)).alias("context"), "decision"
            )
            .agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("children"),
            )
            .withColumn("log_odds", log_kt - col("children"))
        )
        logit = col("log_odds")
        log_mean = (
            col("children")
            + greatest(logit, lit(0.0))
            + log1p(exp(-F.abs(logit)))
            - math.log(2)
        )
        levels.insert(0, materialize(parents).withColumn("log_weighted", log_mean))
    return levels


def _mix_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute bit probabilities at each leaf, weighting each node by its stop probability times the remaining mass."""
    p_stop = 1 / (1 + exp(-col("log_odds")))
    p_continue = 1 / (1 + exp("log_odds"))
    weight_per_count = col("left") * p_stop / (col("zeros") + col("ones") + 1)
    mixture_cols = [
        (col("p_zero") + weight_per_count * (col("zeros") + 0.5)).alias("p_zero"),
        (col("p_one") + weight_per_count * (col("ones") + 0.5)).alias("p_one"),
        (col("left") * p_continue).alias("left"),
    ]
    initial_cols = {"p_zero": lit(0.0), "p_one": lit(0.0), "left": lit(1.0)}
    mixture = levels[0].withColumns(initial_cols).select(*_NODE_KEY, *mixture_cols)
    for parent_depth, level in enumerate(levels[1:]):
        # A node has at most 256 children, so this join has no hot keys.
        children = level.withColumn("parent", _truncate_context(parent_depth))
        parents = mixture.withColumnRenamed("context", "parent")
        mixture = children.join(parents, ["parent", "decision"]).select(
            *_NODE_KEY, *mixture_cols
        )
    return mixture


def _truncate_context(n_bytes: int) -> Column:
    return col("context").bitwiseAND(lit(256**n_bytes - 1).cast("long"))


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given bit counts."""
    estimate = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )
    return when(zeros + ones == 0, 0.0).otherwise(estimate)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 8``, where it is accurate to about 11 digits."""
    z = x + 8
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = math.prod([x + i for i in range(1, 8)], start=x)
    return (
        (z - 0.5) * log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )

"""Learn an ordered list of interpretable rules by sequential covering.

Follows Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994). Each rule is grown on two thirds of
the examples, one threshold condition at a time, and pruned on the held-out third. The examples it covers
are then removed, and the next rule is learned from the rest.

Each step is a single aggregation over all examples. Values are rounded to two significant digits, so a histogram
has at most 90 bins per feature and order of magnitude, regardless of the number of examples.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    format_string,
    lit,
    pmod,
    when,
    xxhash64,
)

from airloom.sources.scratch import materialize


@dataclass(frozen=True)
class Condition:
    """A threshold predicate (``>`` or ``<=``) on a feature column. Null values never match."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:g}"

    def holds(self) -> Column:
        return (col(self.statistic) > self.threshold).eqNullSafe(self.above)


Conjunction = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rejection rules in evaluation order. A row that matches no rule is accepted."""

    rules: tuple[Conjunction, ...] = ()

    def first_match(self) -> Column:
        """Build a ``CASE`` expression that returns the description of the first matching rule, or null."""
        case = when(lit(False), lit(""))
        for rule in self.rules:
            case = case.when(_rule_predicate(rule), " AND ".join(map(str, rule)))
        return case


def learn_decision_list(
    labelled: DataFrame,
    feature_cols: Sequence[str],
    is_bad: Column,
    min_precision: float = 0.8,
    min_support: int = 2,
    max_rules: int = 12,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules over numeric feature columns that reject rows labelled as bad.

    Training stops at the first rule that rejects fewer than ``min_support`` bad rows, or whose precision is below
    ``min_precision`` overall or on the holdout set. Rows with a null or NaN label or feature are ignored, and
    empty input produces no rules. The result is independent of row order and partitioning.
    """
    examples = materialize(
        labelled.select(
            *map(_round_to_two_significant_digits, feature_cols),
            is_bad.alias("_is_bad"),
        )
        .dropna()
        .groupBy(*feature_cols)
        .agg(
            count_if("_is_bad").alias("_bad"), count_if(~col("_is_bad")).alias("_good")
        )
        .withColumn("_held_back", pmod(xxhash64(*feature_cols), 3) == 0)
        .hint("rebalance")
    )
    rules = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter(~col("_held_back")), feature_cols, max_conditions
        )
        rule = unpruned_rule and _prune_rule(
            examples, unpruned_rule, min_precision, min_support
        )
        if not rule:
            break
        rules.append(rule)
        examples = examples.filter(~_rule_predicate(rule))
    return DecisionList(tuple(rules))


def _round_to_two_significant_digits(name: str) -> Column:
    return (
        format_string("%.1e", col(name).cast("double")).try_cast("double").alias(name)
    )


def _rule_predicate(rule: Conjunction) -> Column:
    return reduce(operator.and_, [condition.holds() for condition in rule], lit(True))


def _grow_rule(
    examples: DataFrame, feature_cols: Sequence[str], max_conditions: int
) -> Conjunction:
    """Greedily add conditions by information gain until only bad examples match or no split improves precision."""
    rule = ()
    while len(rule) < max_conditions:
        histogram = (
            examples.filter(_rule_predicate(rule))
            .unpivot(["_bad", "_good"], list(feature_cols), "statistic", "value")
            .groupBy("statistic", "value")
            .agg(F.sum("_bad").alias("bad"), F.sum("_good").alias("good"))
            .collect()
        )
        bins_by_feature = groupby(sorted(histogram), key=lambda row: row.statistic)
        splits = [split for _, bins in bins_by_feature for split in _splits(list(bins))]
        if not splits:
            break
        best_split = max(splits, key=lambda split: (split.gain, split.margin))
        rule += (best_split.condition,)
        if not best_split.n_good:
            break
    return rule


@dataclass(frozen=True)
class _Split:
    condition: Condition
    gain: float
    margin: float
    n_good: int


def _splits(bins: list[Row]) -> Iterator[_Split]:
    """Yield the splits on one feature that improve precision, using midpoints of adjacent values as thresholds."""
    all_bad = sum(row.bad for row in bins)
    all_good = sum(row.good for row in bins)
    bad_below = good_below = 0
    for low, high in pairwise(bins):
        bad_below = bad_below + low.bad
        good_below = good_below + low.good
        threshold = float(f"{(low.value + high.value) / 2:.3g}")
        margin = (high.value - low.value) / (abs(high.value) + abs(low.value))
        for above, n_bad, n_good in (False, bad_below, good_below), (
            True,
            all_bad - bad_below,
            all_good - good_below,
        ):
            if n_bad * all_good > n_good * all_bad and math.isfinite(threshold):
                gain = n_bad * math.log2(
                    n_bad / (n_bad + n_good) * (all_bad + all_good) / all_bad
                )
                yield _Split(
                    Condition(low.statistic, above, threshold), gain, margin, n_good
                )


def _prune_rule(
    examples: DataFrame, rule: Conjunction, min_precision: float, min_support: int
) -> Conjunction:
    """Return the rule prefix with the best holdout score among those meeting the precision and support minimums.

    Ties are broken in favour of the shortest prefix.
    """
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]

    def count_labels(predicate: Column) -> list[Column]:
        return [
            F.sum(when(predicate, col(name)).otherwise(0)) for name in ("_bad", "_good")
        ]

    counts = examples.agg(
        *[
            array(
                *count_labels(_rule_predicate(prefix)),
                *count_labels(_rule_predicate(prefix) & col("_held_back")),
            )
            for prefix in prefixes
        ]
    ).first()
    scores = {
        prefix: (holdout_bad + 1) / (holdout_bad + holdout_good + 2)
        for prefix, (n_bad, n_good, holdout_bad, holdout_good) in zip(prefixes, counts)
        if n_bad >= max(min_support, min_precision * (n_bad + n_good))
        and holdout_bad >= min_precision * (holdout_bad + holdout_good)
    }
    return max(scores, key=scores.get, default=())

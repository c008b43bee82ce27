"""Column predicates for filtering rows."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def all_non_negative(columns: Iterable[str]) -> Column:
    """Return true where all columns are non-negative. Nulls do not satisfy the predicate."""
    return all_of(col(name) >= 0 for name in columns)


def matches_glob(text: Column, pattern: str) -> Column:
    """Return true where the entire string matches a glob pattern. Only the ``*`` wildcard is supported."""
    return text.like(
        pattern.translate(
            str.maketrans({"*": "%", "%": r"\%", "_": r"\_", "\\": r"\\"})
        )
    )

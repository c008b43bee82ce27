"""Reference implementations of the queries in DuckDB SQL. The tests compare each query with its reference.

Each file is named after the result it computes, and may select from the input tables or from other files by name.
The statements favour obvious correctness over performance, so they use all-pairs joins that the library must avoid.
"""

import re
from importlib import resources

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> set[str]:
    """Return the names of the available reference statements."""
    files = resources.files(__name__).iterdir()
    return {
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    }


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement, inlining its dependencies as common table expressions."""
    available_names = names()
    sql_by_relation: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = (
            resources.files(__name__)
            .joinpath(f"{relation}.sql")
            .read_text(encoding="utf-8")
        )
        for dependency in _RELATION_PATTERN.findall(sql):
            if dependency in available_names and dependency not in sql_by_relation:
                add_cte(dependency)
        sql_by_relation[relation] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in sql_by_relation.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"

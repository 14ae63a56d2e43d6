"""Reference definitions of each query in plain DuckDB SQL.

The files in each package's ``sql`` folder are short, unoptimized definitions that serve as the
specification for the Spark code; the tests compare the two. A definition selects from the input
tables and from other definitions by name. Writing ``{name}`` instead inlines that definition as a
subquery, in which the including file's CTEs shadow tables of the same name.
"""

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path


@cache
def load_definitions() -> dict[str, str]:
    """Load the SQL text of every definition, keyed by name."""
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_statement(name: str, outer_names: Collection[str] = ()) -> str:
    """Build a definition's SQL statement with its dependencies as CTEs.

    Dependencies in ``outer_names`` are resolved from the enclosing scope instead.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = load_definitions()[cte_name]
        local_ctes = set(re.findall(r"(\w+) AS \(", sql))
        for dependency in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if dependency in load_definitions() and dependency not in {
                *ctes,
                *local_ctes,
                *outer_names,
            }:
                add_cte(dependency)
        ctes[cte_name] = re.sub(
            r"\{([a-z_]+)\}",
            lambda match: f"({build_statement(match[1], local_ctes)})",
            sql,
        )

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"

"""Helpers for building columns from Spark SQL expression strings.

A SQL string reaches the JVM in one call, whereas the same expression built from Column operators
costs several calls per operator. For tables with sixty metrics that adds seconds of planning
time, so the library uses SQL strings throughout.
"""

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Euclid's algorithm needs at most this many iterations for two 64-bit integers.
_MAX_GCD_ITERATIONS = 92


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return a column for each SQL expression, aliased to its keyword, for use in ``select`` and ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping braces so Spark does not substitute ``${...}``."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def sql_array_literal(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL array literal, typed as ``array<string>`` even when empty."""
    return f"CAST(array({', '.join(map(sql_literal, values))}) AS array<string>)"


def is_between_dates(column: str, start: date | None, end: date | None) -> str:
    """Return an inclusive date range predicate, or ``false`` if a bound is None (as for an empty dataset)."""
    return (
        f"{column} BETWEEN DATE '{start}' AND DATE '{end}'"
        if start and end
        else "false"
    )


def array_gcd(numbers: str) -> str:
    """Return SQL for the greatest common divisor of an array of positive bigints."""
    pairwise_gcd = f"""aggregate(
        sequence(1, {_MAX_GCD_ITERATIONS}), named_struct('a', n, 'b', so_far),
        (pair, step) -> if(pair.b = 0, pair, named_struct('a', pair.b, 'b', pair.a % pair.b))
    ).a"""
    return f"""CASE
        WHEN forall({numbers}, n -> n % array_min({numbers}) = 0) THEN array_min({numbers})
        ELSE aggregate({numbers}, 0L, (so_far, n) -> {pairwise_gcd})
    END"""

"""Entity resolution for building units that have no registry number.

A deed repeats each unit once per land piece of its parcel, so apparent duplicates may be one unit
or several. For each disposition and parcel, the number of units is the greatest common divisor of
the line counts per land piece. If that equals the number of distinct descriptions, each description
is one unit; otherwise the n-th occurrence of a description on each piece is treated as the same unit.
"""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import array_gcd, aliased_exprs
from deedworks.functions.values import EMPTY_UNIT_KEY
from deedworks.operators.groups import PartialAggGroupStrategy, WindowGroupStrategy

IS_UNNUMBERED_UNIT = f"idloc_reel IS NULL AND unit_key != {EMPTY_UNIT_KEY}"

_GROUP_KEYS = ("block_start", "file_rank", "no_disposition", "idpar")

# Synthetic ids are longer than the 12-character registry ids, so the two can never collide.
_SYNTHETIC_ID_EXPR = "concat(left(idpar, 5), '-file', file_rank, '-line', unit_line)"


def resolve_unnumbered_units(
    lines: DataFrame, max_block_lines: int, skew_threshold: int
) -> DataFrame:
    """Return the lines with an unnumbered unit, adding the unit's first line number as ``unit_line``.

    Blocks of more than ``skew_threshold`` lines are resolved without shuffling them into a single task.
    """
    candidates = lines.filter(IS_UNNUMBERED_UNIT)
    small_blocks = candidates.filter(f"block_lines <= {skew_threshold}").repartition(
        "block_start", "file_rank"
    )
    resolved = _with_unit_line(small_blocks, WindowGroupStrategy())
    if max_block_lines > skew_threshold:
        large_blocks = candidates.filter(f"block_lines > {skew_threshold}")
        resolved = resolved.unionByName(
            _with_unit_line(large_blocks, PartialAggGroupStrategy(span=skew_threshold))
        )
    return resolved


def _with_unit_line(
    lines: DataFrame, strategy: WindowGroupStrategy | PartialAggGroupStrategy
) -> DataFrame:
    lines = strategy.number(
        lines, [*_GROUP_KEYS, "land_key", "unit_key"], "no_ligne", "repeat_no"
    )
    lines = strategy.attach(
        lines,
        [*_GROUP_KEYS, "land_key"],
        land_lines="count(*)",
        first_of_land="min(no_ligne)",
    )
    lines = strategy.attach(
        lines, [*_GROUP_KEYS, "unit_key", "repeat_no"], first_of_repeat="min(no_ligne)"
    )
    lines = strategy.attach(
        lines, [*_GROUP_KEYS, "unit_key"], first_of_key="min(no_ligne)"
    )
    lines = strategy.attach(
        lines,
        _GROUP_KEYS,
        land_counts="collect_set(land_lines)",
        n_unit_keys="count_if(no_ligne = first_of_key)",
    )
    lines = lines.selectExpr(
        "* EXCEPT (land_counts)", f"{array_gcd('land_counts')} AS land_gcd"
    )
    return lines.selectExpr(
        "*", "if(land_gcd = n_unit_keys, first_of_key, first_of_repeat) AS unit_line"
    )


def with_unit_ids(lines: DataFrame, resolved: DataFrame) -> DataFrame:
    """Add ``idloc`` to all ``lines``: the registry id, a synthetic id, or null if the line has no unit."""
    other_lines = lines.filter(f"NOT ({IS_UNNUMBERED_UNIT})").selectExpr(
        "*", "bigint(NULL) AS unit_line", "idloc_reel AS idloc"
    )
    return other_lines.union(
        resolved.selectExpr(
            *lines.columns, "unit_line", f"{_SYNTHETIC_ID_EXPR} AS idloc"
        )
    )


def find_duplicate_risks(resolved: DataFrame) -> DataFrame:
    """Return groups of unnumbered lines with duplicate unit descriptions, and how each was resolved."""
    group_stats = resolved.groupBy(*_GROUP_KEYS, "file_name").agg(
        *aliased_exprs(
            n_lines="count(*)",
            n_unit_keys="max(n_unit_keys)",
            n_land_keys="count_if(no_ligne = first_of_land)",
            land_gcd="max(land_gcd)",
            n_units="count_if(no_ligne = unit_line)",
        )
    )
    pattern_expr = """CASE
        WHEN land_gcd = n_unit_keys THEN 'cross_product'
        WHEN n_land_keys = 1 THEN 'one_land_use'
        ELSE 'numbered'
    END"""
    return group_stats.filter("n_lines > n_unit_keys").selectExpr(
        "file_name",
        "block_start",
        "no_disposition",
        "idpar",
        "n_lines",
        "n_unit_keys",
        "n_land_keys",
        "land_gcd",
        "n_lines div land_gcd AS n_land_pieces",
        f"{pattern_expr} AS pattern",
        "n_units",
    )

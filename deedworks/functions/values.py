"""Derive numeric values, date parts, land classes and composite keys from a line's source fields."""

from pyspark.sql import DataFrame

from deedworks.fields import ADDRESS_FIELDS, LAND_FIELDS, SLOTS, UNIT_FIELDS
from deedworks.functions.expressions import aliased_exprs

# Maps land-use codes, written as SQL LIKE patterns, to the thirteen land classes.
LAND_CLASSES = {
    "T%": 1,
    "P%": 2,
    "VE": 3,
    "VI": 4,
    "B%": 5,
    "L%": 6,
    "CA": 7,
    "E": 8,
    "J": 9,
    "AB": 10,
    "AG": 11,
    "CH": 12,
    "S": 13,
}

# The unit key of a line with no building unit.
EMPTY_UNIT_KEY = "'$$'"


def is_decimal(expr: str) -> str:
    """Return SQL that checks whether ``expr`` is a number with at most two decimals after a comma or point."""
    return rf"{expr} RLIKE r'\A-?[0-9]{{1,13}}(?:[.,][0-9]{{1,2}})?\z'"


def parse_decimal(expr: str) -> str:
    """Return SQL that casts ``expr`` to a decimal, or to null if it fails ``is_decimal``."""
    return f"if({is_decimal(expr)}, try_cast(replace({expr}, ',', '.') AS decimal(18, 2)), NULL)"


def _build_composite_key(fields: tuple[str, ...]) -> str:
    parts = ", ".join(f"coalesce(string({field}), '')" for field in fields)
    return f"concat_ws('$', {parts})"


PRICE = parse_decimal("valeur_fonciere")
ADDRESS_KEY = _build_composite_key(ADDRESS_FIELDS)
LAND_KEY = _build_composite_key(LAND_FIELDS)
UNIT_KEY = _build_composite_key(UNIT_FIELDS)


def with_derived_columns(lines_df: DataFrame) -> DataFrame:
    """Add the price, lot areas, year, month, open data flag, land class and the address, land and unit keys."""
    when_clauses = " ".join(
        f"WHEN nature_culture LIKE '{pattern}' THEN {class_id}"
        for pattern, class_id in LAND_CLASSES.items()
    )
    derived_columns = aliased_exprs(
        price=PRICE,
        **{f"area_{slot}": parse_decimal(f"carrez_{slot}") for slot in SLOTS},
        anneemut="year(date_mutation)",
        moismut="month(date_mutation)",
        opendata="code_service_ch IS NULL OR reference_document IS NULL",
        address_key=ADDRESS_KEY,
        land_key=LAND_KEY,
        unit_key=UNIT_KEY,
        nodcnt=f"CASE {when_clauses} END",
    )
    return lines_df.select("*", *derived_columns)

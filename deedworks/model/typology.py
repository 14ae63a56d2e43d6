"""Property type hierarchy and the rules that classify each sale into a leaf type."""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import (
    sql_literal,
    sql_array_literal,
    aliased_exprs,
)

LEVELS = range(1, 6)

SINGLE_HOUSE, SINGLE_FLAT = "111", "121"

# The sale nature and tax articles that classify bare land as a building plot.
BUILDING_PLOT_NATURE = "Vente terrain à bâtir"
BUILDING_PLOT_ARTICLES = ("1594D*2", "257-7-1*3", "278 sexies I.1", "691bis", "1594OGA")

_IS_HOUSES_ONLY = "nblocmai > 0 AND nblocapt = 0 AND nblocact = 0"
_IS_FLATS_ONLY = "nblocapt > 0 AND nblocmai = 0 AND nblocact = 0"
_IS_OUTBUILDINGS_ONLY = "nblocdep > 0 AND nblocmai + nblocapt + nblocact = 0"

# The land classes summed into each area column used to classify bare land.
_LAND_CLASSES_BY_AREA = {
    "plot_area": (10,),
    "worked_area": (7, 9, 11, 12, 13),
    "leisure_area": (9, 11),
    "quarry_area": (7,),
    "railway_area": (12,),
    "country_area": (1, 2, 3, 4, 5, 6, 8),
    "vine_area": (4,),
    "orchard_area": (3,),
    "field_area": (1, 2),
    "farm_area": (1, 2, 3, 4),
    "wood_area": (5,),
    "heath_area": (6, 8),
}

# Type code to SQL condition, for built property and bare land. The first matching rule applies.
_BUILT_TYPE_RULES = {
    "102": "nbvolmut > 0",
    "101": "nblocmut = 0",
    "110": f"{_IS_HOUSES_ONLY} AND nblocmai = 1 AND sbati < 9",
    SINGLE_HOUSE: f"{_IS_HOUSES_ONLY} AND nblocmai = 1",
    "112": _IS_HOUSES_ONLY,
    SINGLE_FLAT: f"{_IS_FLATS_ONLY} AND nblocapt = 1 AND sbati > 9",
    "122": f"{_IS_FLATS_ONLY} AND nblocapt = 2",
    "120": _IS_FLATS_ONLY,
    "131": f"{_IS_OUTBUILDINGS_ONLY} AND nblocdep = 1",
    "132": _IS_OUTBUILDINGS_ONLY,
    "14": "nblocact > 0 AND nblocmai + nblocapt = 0",
    "151": "nblocmai > 0 AND nblocapt > 0 AND nblocact = 0",
    "152": "nblocact > 0",
    "PROBLEME": "true",
}
_LAND_TYPE_RULES = {
    "21": f"""plot_area > 0 OR libnatmut = {sql_literal(BUILDING_PLOT_NATURE)}
        OR arrays_overlap(l_artcgi, {sql_array_literal(BUILDING_PLOT_ARTICLES)})""",
    "221": "worked_area = sterr AND leisure_area = sterr",
    "222": "worked_area = sterr AND quarry_area = sterr",
    "223": "worked_area = sterr AND railway_area = sterr",
    "229": "worked_area = sterr",
    "20": "country_area != sterr",
    "2311": "100 * vine_area >= 25 * sterr",
    "2312": "100 * orchard_area >= 35 * sterr",
    "2313": "100 * field_area >= 40 * sterr",
    "2319": "100 * farm_area >= 40 * sterr",
    "232": "100 * wood_area > 60 * sterr",
    "233": "100 * heath_area > 60 * sterr",
    "239": "true",
}


def _case_when_expr(rules: dict[str, str]) -> str:
    return f"CASE {' '.join(f'WHEN {condition} THEN {sql_literal(code)}' for code, condition in rules.items())} END"


IS_BUILT = "(nblocmut > 0 OR nbvolmut > 0 OR vefa)"
BUILT_TYPE_EXPR = _case_when_expr(_BUILT_TYPE_RULES)
LAND_TYPE_EXPR = _case_when_expr(_LAND_TYPE_RULES)
_PROPERTY_TYPE_EXPR = f"if({IS_BUILT}, {BUILT_TYPE_EXPR}, {LAND_TYPE_EXPR})"


def with_property_type(
    wide_sales: DataFrame, type_expr: str = _PROPERTY_TYPE_EXPR
) -> DataFrame:
    """Add the property type ``codtypbien`` to sales that have article, volume, unit and land measures."""
    area_exprs = {
        name: " + ".join(
            f"get(l_dcnt, {land_class - 1})" for land_class in land_classes
        )
        for name, land_classes in _LAND_CLASSES_BY_AREA.items()
    }
    type_column = f"{type_expr} AS codtypbien"
    return wide_sales.select("*", *aliased_exprs(**area_exprs)).selectExpr(
        f"* EXCEPT ({', '.join(area_exprs)})", type_column
    )


def code_prefixes_expr(code: str) -> str:
    """Return SQL for the array of all prefixes of a type code, from the empty string to the full code."""
    return f"transform(sequence(0, length({code})), n -> left({code}, n))"


def flatten_hierarchy(property_types: DataFrame) -> DataFrame:
    """Return one row per leaf type, with the code and label at each of the five hierarchy levels."""
    inner_nodes = (
        property_types.selectExpr(
            "codtypbien", f"explode({code_prefixes_expr('codtypbien')}) AS prefix"
        )
        .filter("prefix != codtypbien")
        .selectExpr("prefix AS codtypbien")
    )
    leaves = property_types.join(inner_nodes, "codtypbien", "anti")
    columns = ["codtypbien", "libtypbien"]
    for level in LEVELS:
        code_col = f"niv{level}"
        label_col = f"libniv{level}"
        labels = property_types.selectExpr(
            f"codtypbien AS {code_col}", f"libtypbien AS {label_col}"
        )
        leaves = leaves.selectExpr("*", f"left(codtypbien, {level}) AS {code_col}")
        leaves = leaves.join(labels, code_col, "left")
        columns += [code_col, label_col]
    return leaves.selectExpr(*columns)

"""Aggregate child rows into measures per sale or sale parcel.

Rows are deduplicated before they are counted, which avoids the row expansion caused by
multiple DISTINCT aggregates. Array columns are computed only when the caller selects them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedworks.functions.expressions import (
    sql_literal,
    sql_array_literal,
    aliased_exprs,
)
from deedworks.functions.values import LAND_CLASSES
from deedworks.model.entities import SALE_KEY, SALE_PARCEL_KEY, total_price_expr
from deedworks.operators.joins import null_safe_join
from deedworks.operators.shards import get_shard_keys

# The sale nature and tax articles that mark a sale as off-plan.
OFF_PLAN_NATURE = "Vente en l'état futur d'achèvement"
OFF_PLAN_ARTICLES = ("1594FQA*2", "257-7-1*2", "296-1-a-*2", "296-1-b-*2")

HOUSE, FLAT, OUTBUILDING, BUSINESS = 1, 2, 3, 4

# Bands for the main room count; a null count matches no band.
_ROOM_BANDS = {1: "<= 1", 2: "= 2", 3: "= 3", 4: "= 4", 5: ">= 5"}

# Land classes by group: developed land, farmland, and heath and quarries.
_LAND_GROUPS = {
    "dcntsol": (9, 10, 11, 12, 13),
    "dcntagri": (1, 2, 3, 4),
    "dcntnat": (6, 7),
}

_EMPTY_STRING_ARRAY = sql_array_literal([])


@dataclass(frozen=True)
class Rollup:
    """Aggregated measures with at most one row per sale, plus default values for sales with no row."""

    rows: DataFrame
    defaults: dict[str, str]


def with_rollups(sales: DataFrame, *rollups: Rollup) -> DataFrame:
    """Left-join ``rollups`` to ``sales`` and fill nulls with defaults; all inputs are already partitioned by sale."""
    columns, defaults, join_keys = sales.columns, {}, get_shard_keys(sales, SALE_KEY)
    for rollup in rollups:
        sales = sales.join(rollup.rows, join_keys, "left")
        columns += rollup.rows.columns[len(join_keys) :]
        defaults |= rollup.defaults
    coalesce_exprs = {
        name: f"coalesce({name}, {value}) AS {name}" for name, value in defaults.items()
    }
    return sales.selectExpr(*(coalesce_exprs.get(name, name) for name in columns))


def _aggregate_per_sale(
    rows: DataFrame, measures: dict[str, str], **defaults: str
) -> Rollup:
    """Aggregate ``measures`` per sale; each defaults to 0 for sales with no rows unless set in ``defaults``."""
    totals = rows.groupBy(*get_shard_keys(rows, SALE_KEY)).agg(
        *aliased_exprs(**measures)
    )
    return Rollup(totals, dict.fromkeys(measures, "0") | defaults)


def build_article_rollup(articles: DataFrame) -> Rollup:
    """Count each sale's tax articles and collect their codes, ordered by position."""
    sorted_codes_expr = "sort_array(collect_list(struct(ordarticgi, artcgi))).artcgi"
    return _aggregate_per_sale(
        articles,
        {"nbartcgi": "count(*)", "l_artcgi": sorted_codes_expr},
        l_artcgi=_EMPTY_STRING_ARRAY,
    )


def with_off_plan(sales: DataFrame) -> DataFrame:
    """Add the ``vefa`` flag, true when the sale nature or tax articles indicate an off-plan sale."""
    has_off_plan_nature = f"libnatmut <=> {sql_literal(OFF_PLAN_NATURE)}"
    has_off_plan_article = (
        f"arrays_overlap(l_artcgi, {sql_array_literal(OFF_PLAN_ARTICLES)})"
    )
    return sales.selectExpr(
        "*", f"{has_off_plan_nature} OR {has_off_plan_article} AS vefa"
    )


def build_disposition_rollup(dispositions: DataFrame) -> Rollup:
    """Compute each sale's total price, disposition count and lot count."""
    measures = {
        "valeurfonc": total_price_expr("valeurfonc"),
        "nbdispo": "count(*)",
        "nblot": "sum(nblot)",
    }
    return _aggregate_per_sale(dispositions, measures, valeurfonc="NULL")


def parcels_of_sales(rows: DataFrame, sold: str, **flags: str) -> DataFrame:
    """Return one row per sale and parcel, with ``sold`` and each flag true if any row meets its condition."""
    conditions = {"sold": sold, **flags}
    flag_aggs = {
        name: f"bool_or({condition})" for name, condition in conditions.items()
    }
    return rows.groupBy(*SALE_KEY, "idpar").agg(*aliased_exprs(**flag_aggs))


def build_parcel_rollup(
    sale_parcels: DataFrame, parcels: DataFrame | None = None
) -> Rollup:
    """Count and list each sale's communes, cadastral sections and parcels from the ``parcels_of_sales`` output.

    ``nbcomm`` counts distinct commune codes from the parcel table, so it is included only if ``parcels`` is
    provided or ``sale_parcels`` already has that table's ``codcomm`` column.
    """
    sections_expr = "collect_set(substr(idpar, 9, 2))"
    measures = {
        "l_codinsee": "sort_array(collect_set(left(idpar, 5)))",
        "nbsection": f"bigint(size({sections_expr}))",
        "l_section": f"sort_array({sections_expr})",
        "nbpar": "count(*)",
        "l_idpar": "sort_array(collect_list(idpar))",
        "nbparmut": "count_if(sold)",
        "l_idparmut": "sort_array(collect_list(if(sold, idpar, NULL)))",
    }
    if parcels is not None:
        sale_parcels = null_safe_join(
            sale_parcels, parcels.select("idpar", "codcomm"), ["idpar"]
        )
    if "codcomm" in sale_parcels.columns:
        measures = {"nbcomm": "bigint(size(collect_set(codcomm)))", **measures}
    return Rollup(
        sale_parcels.groupBy(*get_shard_keys(sale_parcels, SALE_KEY)).agg(
            *aliased_exprs(**measures)
        ),
        {},
    )


def build_volume_rollup(volumes: DataFrame) -> Rollup:
    """Count the volumes in each sale."""
    return _aggregate_per_sale(volumes, {"nbvolmut": "count(*)"})


def _land_area_expr(condition: str, reweight: bool) -> str:
    """Return an expression that sums the area of the land rows matching ``condition``.

    ``sterr`` already includes all identical subdivisions. The published model multiplies by their count
    a second time; ``reweight=False`` gives the physical area instead.
    """
    area = "nbsufidt * sterr" if reweight else "sterr"
    return f"coalesce(sum(if({condition}, {area}, NULL)), 0)"


def land_rollup(
    sale_parcels: DataFrame, land: DataFrame, reweight: bool = True
) -> Rollup:
    """Compute each sale's subdivision count and land areas by class, using each parcel's first disposition only."""
    first_dispositions = sale_parcels.groupBy(
        *get_shard_keys(sale_parcels, SALE_KEY), "idpar"
    ).agg(F.min("no_disposition").alias("no_disposition"))
    return build_land_totals(
        null_safe_join(land, first_dispositions, SALE_PARCEL_KEY, "semi"), reweight
    )


def build_land_totals(land: DataFrame, reweight: bool = True) -> Rollup:
    """Like ``land_rollup``, for land rows already filtered to each parcel's first disposition."""
    class_area_exprs = (
        _land_area_expr(f"nodcnt = {code}", reweight) for code in LAND_CLASSES.values()
    )
    measures = {
        "nbsuf": "count(*)",
        "sterr": _land_area_expr("true", reweight),
        "l_dcnt": f"array({', '.join(class_area_exprs)})",
    }
    return _aggregate_per_sale(
        land, measures, l_dcnt=f"array_repeat(0L, {len(LAND_CLASSES)})"
    )


def with_land_surfaces(
    sale_parcels: DataFrame, land: DataFrame, reweight: bool = True
) -> DataFrame:
    """Add land areas by class and group to each sale parcel, plus ``parcvendue`` (true if it has land rows)."""
    class_columns = {code: f"dcnt{code:02d}" for code in LAND_CLASSES.values()}
    area_exprs = {
        name: _land_area_expr(f"nodcnt = {code}", reweight)
        for code, name in class_columns.items()
    }
    group_exprs = {
        name: " + ".join(class_columns[code] for code in class_codes)
        for name, class_codes in _LAND_GROUPS.items()
    }
    join_keys = ["iddispopar"] if "iddispopar" in land.columns else SALE_PARCEL_KEY
    joined = null_safe_join(
        sale_parcels,
        land.groupBy(*get_shard_keys(land, join_keys)).agg(
            *aliased_exprs(**area_exprs)
        ),
        join_keys,
    )
    return joined.selectExpr(
        *sale_parcels.columns,
        "dcnt01 IS NOT NULL AS parcvendue",
        *(f"coalesce({name}, 0) AS {name}" for name in area_exprs),
        *(f"coalesce({total}, 0) AS {name}" for name, total in group_exprs.items()),
    )


def _build_unit_measures() -> dict[str, str]:
    type_codes = {"mai": HOUSE, "apt": FLAT, "dep": OUTBUILDING, "act": BUSINESS}
    type_conditions = {
        unit_type: f"codtyploc = {code}" for unit_type, code in type_codes.items()
    }
    band_conditions = {
        f"{unit_type}{band}pp": f"{type_conditions[unit_type]} AND nbpprinc {comparison}"
        for unit_type in ("apt", "mai")
        for band, comparison in _ROOM_BANDS.items()
    }

    def built_area_expr(condition: str) -> str:
        return f"coalesce(sum(if({condition}, sbati, NULL)), 0)"

    return {
        "nblocmut": "count(*)",
        "l_idlocmut": "sort_array(collect_list(idloc))",
        **{
            f"nbloc{unit_type}": f"count_if({condition})"
            for unit_type, condition in type_conditions.items()
        },
        **{
            f"nb{band}": f"count_if({condition})"
            for band, condition in band_conditions.items()
        },
        "sbati": built_area_expr("true"),
        **{
            f"sbat{unit_type}": built_area_expr(type_conditions[unit_type])
            for unit_type in ("mai", "apt", "act")
        },
        **{
            f"s{band}": built_area_expr(condition)
            for band, condition in band_conditions.items()
        },
    }


UNIT_MEASURES = _build_unit_measures()
UNIT_TOTALS = {
    name: UNIT_MEASURES[name]
    for name in ("nblocmut", "nblocmai", "nblocapt", "nblocdep", "nblocact", "sbati")
}


def unit_rollup(
    sale_units: DataFrame, measures: dict[str, str] = UNIT_MEASURES
) -> Rollup:
    """Compute each sale's unit counts and built areas by type and room count; pass ``measures`` for a subset."""
    defaults = {"l_idlocmut": _EMPTY_STRING_ARRAY} if "l_idlocmut" in measures else {}
    return _aggregate_per_sale(sale_units, measures, **defaults)

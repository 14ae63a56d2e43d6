"""Sale counts and turnover by location, year and property type."""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.model.entities import priced_sales
from deedworks.model.rollups import with_rollups
from deedworks.model.sales_model import SalesModel
from deedworks.model.typology import code_prefixes_expr
from deedworks.operators.groups import top_n_per_group, over_clause
from deedworks.operators.joins import null_safe_join
from deedworks.operators.medians import compute_exact_medians
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage

_DEPARTMENT_YEAR_KEYS = ("coddep", "anneemut")
_TURNOVER_AGG = "CAST(sum(valeurfonc) AS decimal(28, 2))"


def add_national_rows(df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own ``coddep`` and once with ``coddep`` set to ALL."""
    return df.selectExpr("explode(array(coddep, 'ALL')) AS coddep", "* EXCEPT (coddep)")


def aggregate_commune_markets(model: SalesModel) -> DataFrame:
    """Aggregate sale counts, turnover, median price and units and area sold by year and each sale's first commune."""
    priced = priced_sales(model.lines, codinsee="left(idpar, 5)")
    sales = with_rollups(priced, model.unit_rollup(), model.land_rollup())
    group_keys = ("codinsee", "anneemut")
    measures = {
        "n_houses": "nblocmai",
        "n_flats": "nblocapt",
        "built_area": "sbati",
        "land_area": "sterr",
    }
    markets = compute_exact_medians(
        stage(sales.select(*group_keys, "valeurfonc", *measures.values()), "sales"),
        group_keys,
        "valeurfonc",
        "median_price",
        n_sales="count(*)",
        n_priced="count(valeurfonc)",
        total_price=_TURNOVER_AGG,
        **{name: f"sum({column})" for name, column in measures.items()},
    )
    return markets.select(
        *group_keys, "n_sales", "n_priced", "total_price", "median_price", *measures
    )


def aggregate_by_property_type(
    typed_sales: DataFrame, property_types: DataFrame
) -> DataFrame:
    """Roll up sale counts and turnover through the property type hierarchy, by department and nationally.

    Sales are pre-aggregated by leaf type, so only those totals are exploded to ancestor types and national rows.
    """
    leaf_totals = typed_sales.groupBy(*_DEPARTMENT_YEAR_KEYS, "codtypbien").agg(
        *aliased_exprs(n_sales="count(*)", valeurfonc="sum(valeurfonc)")
    )
    exploded_totals = (
        add_national_rows(leaf_totals)
        .selectExpr(
            "*", f"sum(n_sales) {over_clause(_DEPARTMENT_YEAR_KEYS)} AS all_sales"
        )
        .selectExpr(
            "* EXCEPT (codtypbien)",
            f"explode({code_prefixes_expr('codtypbien')}) AS codtypbien",
        )
        .join(broadcast_if_small(property_types), "codtypbien")
    )
    return exploded_totals.groupBy(
        *_DEPARTMENT_YEAR_KEYS, "codtypbien", "libtypbien"
    ).agg(
        *aliased_exprs(
            depth="length(codtypbien)",
            n_sales="sum(n_sales)",
            total_price=_TURNOVER_AGG,
            share="sum(n_sales) / max(all_sales)",
        )
    )


def compute_land_prices(bare_land_sales: DataFrame) -> DataFrame:
    """Compute the mean and exact median price per square metre of bare land by department, year and type."""
    group_keys = (*_DEPARTMENT_YEAR_KEYS, "codtypbien")
    valid_sales = bare_land_sales.filter("valeurfonc > 0 AND sterr > 0")
    return compute_exact_medians(
        stage(valid_sales.select(*group_keys, "valeurfonc", "sterr"), "land-sales"),
        group_keys,
        "double(valeurfonc) / sterr",
        "median_price_m2",
        n_sales="count(*)",
        total_area="sum(sterr)",
        total_price=_TURNOVER_AGG,
        mean_price_m2="double(sum(valeurfonc)) / sum(sterr)",
    )


def get_top_sales_by_price(model: SalesModel, n: int = 10) -> DataFrame:
    """Return the top ``n`` sales by price per department and year, with parcel and unit counts and turnover share."""
    priced = model.priced_sales.filter("valeurfonc > 0")
    priced = stage(
        priced.select(*_DEPARTMENT_YEAR_KEYS, "idmutinvar", "valeurfonc"),
        "priced-sales",
    )
    top_sales = top_n_per_group(
        priced, _DEPARTMENT_YEAR_KEYS, "valeurfonc DESC, idmutinvar", n
    )
    turnover = priced.groupBy(*_DEPARTMENT_YEAR_KEYS).agg(
        *aliased_exprs(turnover="double(sum(valeurfonc))")
    )
    top_with_turnover = stage(
        top_sales.join(turnover, list(_DEPARTMENT_YEAR_KEYS)), "leaders"
    )

    assets = model.identified_lines.select("idmutinvar", "idpar", "idloc")
    lines = null_safe_join(
        assets, broadcast_if_small(top_with_turnover), ["idmutinvar"], "inner"
    )
    return lines.groupBy(
        *_DEPARTMENT_YEAR_KEYS, "place", "idmutinvar", "valeurfonc"
    ).agg(
        *aliased_exprs(
            nbpar="count(DISTINCT idpar)",
            nblocmut="count(DISTINCT idloc)",
            turnover_share="double(valeurfonc) / max(turnover)",
        )
    )

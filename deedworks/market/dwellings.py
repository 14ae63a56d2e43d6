"""Single-dwelling sales (exactly one house or flat), the only ones with a meaningful price per square metre."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.functions.expressions import aliased_exprs
from deedworks.model import rollups
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.model.typology import BUILT_TYPE_EXPR, SINGLE_FLAT, SINGLE_HOUSE
from deedworks.operators.groups import over_clause

DWELLING_DETAIL = Detail.PRICES | Detail.UNITS | Detail.VOLUMES

_DWELLING_AGG = f"""max(if(
    codtyploc IN ({rollups.HOUSE}, {rollups.FLAT}),
    struct(idpar, idloc_reel, nbpprinc AS rooms, sbati AS area), NULL))"""


def get_dwelling_sales(model: SalesModel, with_land: bool = False) -> DataFrame:
    """Return one row per priced single-dwelling sale with a known area, including sales at nominal prices.

    The model requires ``DWELLING_DETAIL``, plus ``Detail.LAND`` if ``with_land`` is set to add ``land_area``.
    """
    unit_rollup = model.unit_rollup(rollups.UNIT_TOTALS | {"dwelling": _DWELLING_AGG})
    volume_sale_ids = (
        model.lines.filter("no_volume IS NOT NULL").select("idmutinvar").distinct()
    )
    single_dwellings = (
        unit_rollup.rows.join(volume_sale_ids, "idmutinvar", "anti")
        .selectExpr("*", "0 AS nbvolmut")
        .filter(
            f"{BUILT_TYPE_EXPR} IN ('{SINGLE_HOUSE}', '{SINGLE_FLAT}') AND dwelling.area > 0"
        )
    )
    sales = single_dwellings.join(
        model.priced_sales.filter("valeurfonc > 0"), "idmutinvar"
    )
    if with_land:
        sales = rollups.with_rollups(sales, model.land_rollup())
    return sales.selectExpr(
        "idmutinvar",
        "if(nblocmai = 1, 'house', 'flat') AS kind",
        "coddep",
        "left(dwelling.idpar, 5) AS codinsee",
        "dwelling.idpar",
        "dwelling.idloc_reel",
        "datemut",
        "anneemut",
        "dwelling.rooms",
        "dwelling.area",
        *(["sterr AS land_area"] if with_land else []),
        "valeurfonc AS price",
        "double(valeurfonc) / dwelling.area AS price_m2",
    )


def read_dwellings(
    spark: SparkSession, data_dir: str, with_land: bool = False
) -> DataFrame:
    """Read the ``deed_lines`` table from ``data_dir`` and return its single-dwelling sales."""
    detail = DWELLING_DETAIL | Detail.LAND if with_land else DWELLING_DETAIL
    return get_dwelling_sales(
        SalesModel.from_folder(spark, data_dir, detail), with_land
    )


def build_resale_pairs(dwellings: DataFrame) -> DataFrame:
    """Pair each sale of a dwelling that has a registry unit ID with that dwelling's previous sale.

    Sales are deduplicated per dwelling and day, which also limits each window partition to one row per date.
    """
    daily_sales = (
        dwellings.filter("idloc_reel IS NOT NULL")
        .groupBy("idloc_reel", "datemut")
        .agg(
            *aliased_exprs(sale="min(struct(idmutinvar, coddep, datemut, price, area))")
        )
    )
    paired = daily_sales.selectExpr(
        "*", f"lag(sale) {over_clause(['idloc_reel'], 'datemut')} AS previous"
    )
    return paired.filter("previous IS NOT NULL").selectExpr(
        "sale.idmutinvar",
        "idloc_reel",
        "sale.coddep",
        "datemut",
        "sale.price",
        "previous.idmutinvar AS previous_sale",
        "previous.datemut AS previous_date",
        "previous.price AS previous_price",
        "datediff(datemut, previous.datemut) AS days_held",
        "double(sale.price) / double(previous.price) AS price_ratio",
        "sale.area = previous.area AS same_area",
    )

"""Queries that compute the model's intermediate steps and tables from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.fields import STAGED_LINE_FIELDS
from deedworks.functions.codes import (
    extract_department,
    filter_with_department,
    with_normalized_codes,
    with_department,
    with_parcel_codes,
)
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.values import with_derived_columns
from deedworks.model import entities, rollups
from deedworks.model.blocks import rebuild_blocks
from deedworks.model.entities import DISPOSITION_KEY, SALE_KEY, SALE_PARCEL_KEY
from deedworks.model.kept_lines import select_lines
from deedworks.model.linked_lines import SaleShards
from deedworks.model.precedence import rank_files
from deedworks.model.sales_model import Detail, SalesModel
from deedworks.model.tables import TABLES
from deedworks.model.typology import BUILT_TYPE_EXPR, IS_BUILT, flatten_hierarchy
from deedworks.model.units import find_duplicate_risks
from deedworks.operators.concurrency import map_concurrently
from deedworks.operators.numbering import with_dense_ids
from deedworks.operators.shards import SHARD_COLUMN, Shards
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import COMPACT_CODEC, stage
from deedworks.sources.tables import read_table

_WITHOUT_SOURCE_FIELDS = f"* EXCEPT ({', '.join(list(STAGED_LINE_FIELDS)[2:])})"


def file_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's profile and load rank: registry extracts first, then newest first."""
    return rank_files(read_table(spark, data_dir, "deed_lines"))


def line_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's padded codes and its commune, parcel and registry unit identifiers."""
    lines = with_normalized_codes(
        with_department(read_table(spark, data_dir, "deed_lines"))
    )
    return lines.selectExpr(_WITHOUT_SOURCE_FIELDS)


def line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's price, lot areas, period, land class and comparison keys."""
    return with_derived_columns(read_table(spark, data_dir, "deed_lines")).selectExpr(
        _WITHOUT_SOURCE_FIELDS
    )


def sale_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line that has a department to the first line of its sale block."""
    lines = read_table(spark, data_dir, "deed_lines")
    labelled = rebuild_blocks(lines, fingerprints=False).label(
        filter_with_department(lines), "block_start"
    )
    return labelled.selectExpr(
        "file_name",
        "no_ligne",
        "coddep",
        "no_ligne = block_start AS opens",
        "block_start",
    )


def block_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale block with the fingerprint that identifies it across files."""
    blocks = rebuild_blocks(read_table(spark, data_dir, "deed_lines"))
    return blocks.table().select(
        "file_name", "block_start", "coddep", "n_lines", "idopendata"
    )


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines not superseded by a higher-priority file, with their sale ids."""
    selection = select_lines(read_table(spark, data_dir, "deed_lines"))
    return selection.kept(
        [
            "file_name",
            "no_ligne",
            "coddep",
            "file_rank",
            "block_start",
            "idopendata",
            "idmutinvar",
        ]
    )


def unit_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved unit id for each kept line that describes a unit."""
    lines = SalesModel.from_folder(spark, data_dir, Detail.UNITS).unit_lines
    return lines.select(
        "file_name", "no_ligne", "idmutinvar", "idloc_reel", "unit_line", "idloc"
    )


def duplicate_unit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale parcels where possible duplicate unit lines could be miscounted, and the outcome."""
    return find_duplicate_risks(
        SalesModel.from_folder(spark, data_dir, Detail.UNITS).unnumbered_unit_lines
    )


def sale_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale, with attributes from its first line."""
    return SalesModel.from_folder(
        spark, data_dir, Detail.NATURES, read_once=True
    ).table("mutation")


def sale_article_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale and known tax article that it cites."""
    return SalesModel.from_folder(spark, data_dir, Detail.ARTICLES).table(
        "mutation_article_cgi"
    )


def disposition_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's dispositions, with their prices and co-ownership lot counts."""
    return SalesModel.from_folder(spark, data_dir, Detail.PRICES | Detail.LOTS).table(
        "disposition"
    )


def parcel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all distinct parcels referenced by sales.

    This does not require rebuilding sales. A block is only superseded by an earlier one with the same
    parcels, so the first line that references a parcel is always kept.
    """
    lines = read_table(spark, data_dir, "deed_lines")
    ranked = with_parcel_codes(filter_with_department(lines)).join(
        broadcast_if_small(rank_files(lines)), "file_name"
    )
    return entities.parcels(ranked).selectExpr(*TABLES["parcelle"].columns)


def sale_parcel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each disposition's parcels, with the sale date and parcel codes."""
    return SalesModel.from_folder(spark, data_dir).table("disposition_parcelle")


def address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses, deduplicated by exact match."""
    return SalesModel.from_folder(
        spark, data_dir, Detail.ADDRESSES, read_once=True
    ).table("adresse")


def unit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the building units sold, removing the duplicates caused by land subdivisions."""
    units = SalesModel.from_folder(spark, data_dir, Detail.UNITS).table("local")
    return units.drop("anneemut", "moismut")


def volume_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volumes sold."""
    return SalesModel.from_folder(spark, data_dir, Detail.VOLUMES).table("volume")


def land_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale parcel's land subdivisions, removing the duplicates caused by units."""
    return SalesModel.from_folder(spark, data_dir, Detail.LAND).table("suf")


def lot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-ownership lots sold, each linked to its sale parcel and unit."""
    model = SalesModel.from_folder(spark, data_dir, Detail.LOTS | Detail.UNITS)
    return model.table("lot").drop("idloc")


def address_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale parcels and units linked to each address."""
    model = SaleShards(
        SalesModel.from_folder(spark, data_dir, Detail.ADDRESSES | Detail.UNITS)
    ).gathered()
    unit_links = model.table("adresse_local").selectExpr(
        "'unit' AS kind", "* EXCEPT (idloc)"
    )
    parcel_links = model.table("adresse_dispoparc").selectExpr("'parcel' AS kind", "*")
    return unit_links.unionByName(parcel_links, allowMissingColumns=True)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each kept line with dense surrogate keys for its sale, disposition, parcel, sale parcel and address."""
    lines = SalesModel.from_folder(spark, data_dir, Detail.ADDRESSES).lines
    return with_dense_ids(
        lines.select("file_name", "no_ligne", *SALE_PARCEL_KEY, "address_key"),
        idmutation=SALE_KEY,
        iddispo=DISPOSITION_KEY,
        idparcelle=["idpar"],
        iddispopar=SALE_PARCEL_KEY,
        idadresse=["address_key"],
    )


def parcel_land_surfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale parcel's land area for the thirteen land classes and three class groups."""
    model = SalesModel.from_folder(spark, data_dir, Detail.LAND)
    sale_parcels = model.rows("disposition_parcelle").select(*SALE_PARCEL_KEY)
    return rollups.with_land_surfaces(sale_parcels, model.rows("suf")).drop(
        "parcvendue"
    )


def sale_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's nature, tax articles, off-plan flag, price, and disposition and lot counts."""
    detail = Detail.NATURES | Detail.ARTICLES | Detail.PRICES | Detail.LOTS
    model = SalesModel.from_folder(spark, data_dir, detail)
    sales = model.sales_with_articles().select(
        *SALE_KEY, "libnatmut", "nbartcgi", "l_artcgi", "vefa"
    )
    return rollups.with_rollups(
        sales, rollups.build_disposition_rollup(model.rows("disposition"))
    )


def sale_parcel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sale's communes, cadastral sections, parcels and volumes."""
    model = SalesModel.from_folder(spark, data_dir, Detail.VOLUMES)
    parcel_rollup = rollups.build_parcel_rollup(
        model.parcels_of_sales, model.rows("parcelle")
    )
    return rollups.with_rollups(
        parcel_rollup.rows, rollups.build_volume_rollup(model.rows("volume"))
    )


def sale_land_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sale's land by class, counting each parcel once across dispositions."""
    model = SalesModel.from_folder(spark, data_dir, Detail.LAND)
    return rollups.with_rollups(model.sales.select(*SALE_KEY), model.land_rollup())


def sale_unit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sale's units and built areas by type and room count."""
    model = SalesModel.from_folder(spark, data_dir, Detail.UNITS)
    return rollups.with_rollups(
        model.sales.select(*SALE_KEY), model.unit_rollup(rollups.UNIT_MEASURES)
    )


def typology_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the property type hierarchy to one row per leaf, with its five levels."""
    return flatten_hierarchy(read_table(spark, data_dir, "property_types"))


def built_sale_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type of each sale that includes an existing or off-plan building."""
    model = SalesModel.from_folder(spark, data_dir, Detail.TYPES & ~Detail.LAND)
    return (
        model.sales_with_buildings()
        .filter(IS_BUILT)
        .selectExpr(*SALE_KEY, f"{BUILT_TYPE_EXPR} AS codtypbien")
    )


def land_sale_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property type of each bare land sale."""
    model = SalesModel.from_folder(spark, data_dir, Detail.TYPES & ~Detail.UNITS)
    return model.bare_land_sales().select(*SALE_KEY, "codtypbien")

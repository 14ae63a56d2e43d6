"""Schemas and readers for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.fields import INBOX_LINE_FIELDS, STAGED_LINE_FIELDS, to_ddl_schema
from deedworks.sources.filesystem import escape_glob

SCHEMAS = {
    "deed_lines": to_ddl_schema(STAGED_LINE_FIELDS),
    "inbox_lines": to_ddl_schema(INBOX_LINE_FIELDS),
    "parcel_shapes": "idpar string, srid int, geomloc binary, geompar binary",
    "tax_articles": "artcgi string, libartcgi string",
    "land_uses": "natcult string, libnatcult string",
    "special_land_uses": "natcultspe string, libnatcusp string",
    "sale_natures": "idnatmut bigint, libnatmut string",
    "unit_types": "codtyploc int, libtyploc string",
    "property_types": "codtypbien string, libtypbien string",
    "field_dictionary": "field_name string, field_no int, field_type string, field_note string",
    "lookup_lines": "file_name string, line_text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table at ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several input tables into a dict keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}

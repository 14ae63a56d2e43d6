"""Extracts: regional subsets of deliveries, new deeds, and sales by commune."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from deedworks.functions.codes import (
    DEED_ID,
    extract_department,
    zero_pad,
    with_normalized_codes,
    with_department,
)
from deedworks.functions.delimited import field_at, join_fields
from deedworks.functions.expressions import (
    is_between_dates,
    sql_literal,
    sql_array_literal,
    aliased_exprs,
)
from deedworks.model.blocks import CHUNK_LINES
from deedworks.operators.groups import PartialAggGroupStrategy
from deedworks.operators.joins import anti_join
from deedworks.sources.deliveries import CheckedFolder
from deedworks.sources.store import TableStore
from deedworks.sources.text_files import write_text_files

COMMUNE_SALES_TABLE = "commune_sales"


def write_regional_extracts(
    deliveries: CheckedFolder, departments: Sequence[str], output_dir: str
) -> None:
    """Write each valid delivery filtered to ``departments``, preserving its header and line order.

    Codes are compared as delivered, without padding. ``a.txt`` filtered to 22 and 29 becomes ``a_d22-29.txt``.
    """
    in_region = f"array_contains({sql_array_literal(departments)}, {field_at('fields', 'code_departement')})"
    suffix = sql_literal(f"_d{'-'.join(departments)}.txt")
    extracts_df = (
        deliveries.valid_text()
        .filter(f"no_ligne = 0 OR {in_region}")
        .selectExpr(
            f"concat(left(file_name, length(file_name) - 4), {suffix}) AS file_name",
            "no_ligne",
            f"if(no_ligne = 0, line_text, {join_fields('fields')}) AS line_text",
        )
    )
    write_text_files(extracts_df, output_dir, "no_ligne", deliveries.encoded_names)


def get_new_deed_lines(
    staged_lines_df: DataFrame, stored_sales_df: DataFrame
) -> DataFrame:
    """Return the registry lines whose deed is not in ``stored_sales_df``, with normalized codes.

    Lines with a unit type get a ``unit_no``: their row number within the deed and file.
    """
    deeds_df = staged_lines_df.selectExpr("*", f"{DEED_ID} AS idmutinvar").filter(
        "idmutinvar IS NOT NULL"
    )
    new_df = anti_join(deeds_df, stored_sales_df, ["idmutinvar"])
    numbered_df = PartialAggGroupStrategy(CHUNK_LINES).number(
        new_df, ["idmutinvar", "file_name"], "no_ligne", "place"
    )
    unit_no_expr = (
        f"if(code_type_local IS NULL, NULL, {zero_pad('string(place)', 5)}) AS unit_no"
    )
    return with_normalized_codes(with_department(numbered_df)).selectExpr(
        "* EXCEPT (place)", unit_no_expr
    )


def store_commune_sales(
    store: TableStore, typed_sales_df: DataFrame, sale_parcels_df: DataFrame
) -> None:
    """Write each sale, with its price and property type, once per commune in which it has parcels.

    The table is partitioned by the commune's department and sorted by commune and date, so
    ``read_commune_sales`` reads a single partition and skips most of its data.
    """
    parcels_df = sale_parcels_df.selectExpr("*", "left(idpar, 5) AS codinsee")
    parcel_lists_df = parcels_df.groupBy("idmutinvar", "codinsee").agg(
        *aliased_exprs(parcels="sort_array(collect_list(idpar))")
    )
    shared_flags_df = parcels_df.groupBy("idmutinvar").agg(
        *aliased_exprs(shared="min(codinsee) < max(codinsee)")
    )
    output_df = parcel_lists_df.join(
        typed_sales_df.join(shared_flags_df, "idmutinvar"), "idmutinvar"
    ).selectExpr(
        "codinsee",
        "idmutinvar",
        "datemut",
        "libnatmut",
        "valeurfonc",
        "codtypbien",
        "parcels",
        "shared",
        f"{extract_department('codinsee')} AS coddep",
    )
    store.replace(
        COMMUNE_SALES_TABLE,
        output_df,
        divide_by="coddep",
        sort_by=["codinsee", "datemut"],
    )


def read_commune_sales(
    store: TableStore, codinsee: str, start_date: date, end_date: date
) -> DataFrame:
    """Read the published sales with parcels in a commune between two dates, inclusive."""
    commune_literal = sql_literal(codinsee)
    in_commune = f"coddep = {extract_department(commune_literal)} AND codinsee = {commune_literal}"
    return (
        store.read(COMMUNE_SALES_TABLE)
        .filter(in_commune)
        .filter(is_between_dates("datemut", start_date, end_date))
    )

"""Detect conflicts among kept lines, which the load silently resolves by using the first line."""

from pyspark.sql import DataFrame

from deedworks.fields import ARTICLE_FIELDS
from deedworks.functions.expressions import aliased_exprs
from deedworks.geo.shapes import join_geometries
from deedworks.model.entities import DISPOSITION_KEY, SALE_PARCEL_KEY, get_first_line
from deedworks.model.kept_lines import IS_OPEN_DATA_SALE
from deedworks.model.sales_model import SalesModel
from deedworks.operators.joins import null_safe_join, union_all
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage


def find_conflicting_keys(lines_df: DataFrame) -> DataFrame:
    """Find sale, address, unit and article keys whose lines have conflicting values."""
    articles_expr = f"array({', '.join(ARTICLE_FIELDS)})"
    articles_df = lines_df.selectExpr(
        "*", f"posexplode({articles_expr}) AS (slot, article)"
    )
    return union_all(
        [
            _count_variants(
                lines_df,
                "sale",
                "idmutinvar",
                ["idopendata", "date_mutation", "nature_mutation", "coddep"],
            ),
            _count_variants(lines_df, "address", "address_key", ["coddep"]),
            _count_variants(
                lines_df, "unit", "concat(idmutinvar, '/', idloc_reel)", ["unit_key"]
            ),
            _count_variants(
                articles_df,
                "article",
                "concat(idmutinvar, '/', article)",
                ["slot"],
                counts_as_line=f"array_position({articles_expr}, article) = slot + 1",
            ),
        ]
    )


def _count_variants(
    df: DataFrame,
    rule: str,
    key_expr: str,
    variant_cols: list[str],
    counts_as_line: str = "true",
) -> DataFrame:
    keyed_df = df.selectExpr(
        f"{key_expr} AS key_text", *variant_cols, f"{counts_as_line} AS counts_as_line"
    )
    return (
        keyed_df.filter("key_text IS NOT NULL")
        .groupBy("key_text", *variant_cols)
        .agg(*aliased_exprs(n_lines="count_if(counts_as_line)"))
        .groupBy("key_text")
        .agg(*aliased_exprs(n_variants="count(*)", n_lines="sum(n_lines)"))
        .filter("n_variants > 1")
        .selectExpr(f"'{rule}' AS rule", "*")
    )


def find_conflicting_prices(lines_df: DataFrame) -> DataFrame:
    """Find dispositions with multiple prices, reporting the loaded price and whether the first batch has a conflict."""
    flags_df = lines_df.groupBy(*DISPOSITION_KEY).agg(
        *aliased_exprs(differs="min(price) < max(price)")
    )
    conflicts_df = stage(
        null_safe_join(lines_df, flags_df.filter("differs"), DISPOSITION_KEY, "semi"),
        "disputed",
    )
    file_counts_df = conflicts_df.groupBy(*DISPOSITION_KEY).agg(
        *aliased_exprs(n_files="count(DISTINCT file_rank)")
    )
    batch_prices_df = (
        get_first_line(conflicts_df, [*DISPOSITION_KEY, "price"])
        .groupBy(*DISPOSITION_KEY, "file_rank", "coddep")
        .agg(
            *aliased_exprs(
                new_prices="count(price)",
                min_price="min(price)",
                max_price="max(price)",
                first_price="min_by(price, no_ligne)",
            )
        )
    )
    prices_df = batch_prices_df.groupBy(*DISPOSITION_KEY).agg(
        *aliased_exprs(
            n_prices="sum(new_prices)",
            min_price="min(min_price)",
            max_price="max(max_price)",
            loaded_price="min_by(first_price, struct(file_rank, coddep))",
            in_first_batch="min_by(new_prices, struct(file_rank, coddep)) > 1",
        )
    )
    return null_safe_join(prices_df, file_counts_df, DISPOSITION_KEY).selectExpr(
        "* EXCEPT (in_first_batch)", "in_first_batch"
    )


def find_likely_duplicate_sales(model: SalesModel) -> DataFrame:
    """Find open-data sales with the same date and parcels as a sale from an earlier file.

    A correction changes a block's fingerprint, so the load treats it as a new sale. Parcel sets are
    compared by size, min, max and a 128-bit checksum to avoid collecting them.
    The few candidate matches are then verified parcel by parcel.
    """
    signature_expr = """struct(
        count(*) AS size, min(idpar) AS least, max(idpar) AS greatest,
        bit_xor(xxhash64(1, idpar)) AS check_1, bit_xor(xxhash64(2, idpar)) AS check_2)"""
    signatures_df = model.parcels_of_sales.groupBy("idmutinvar").agg(
        *aliased_exprs(parcel_set=signature_expr)
    )
    files_df = broadcast_if_small(model.files.select("file_rank", "file_name"))
    sales_df = stage(
        model.priced_sales.join(signatures_df, "idmutinvar").join(
            files_df, "file_rank"
        ),
        "sales",
    )
    match_keys = ["datemut", "parcel_set"]
    originals_df = get_first_line(
        sales_df,
        match_keys,
        "idmutinvar",
        "file_name",
        "valeurfonc",
        last_rank="max(file_rank)",
    )
    repeated_df = originals_df.filter("last_rank > file_rank").selectExpr(
        *match_keys,
        "idmutinvar AS original",
        "file_name AS original_file",
        "valeurfonc AS original_price",
    )
    candidates_df = null_safe_join(
        sales_df.filter(IS_OPEN_DATA_SALE), repeated_df, match_keys, "inner"
    )
    candidates_df = candidates_df.filter("file_name != original_file").selectExpr(
        "idmutinvar",
        "original",
        "file_name",
        "original_file",
        "valeurfonc AS price",
        "original_price",
    )
    candidates_df = stage(candidates_df, "doubles")
    parcels_df = model.parcels_of_sales.select("idmutinvar", "idpar")
    # Both sets have the same size, so they are equal unless the original is missing one of the candidate's parcels.
    expected_df = null_safe_join(
        parcels_df,
        candidates_df.select("idmutinvar", "original"),
        ["idmutinvar"],
        "inner",
    )
    unmatched_df = null_safe_join(
        expected_df, parcels_df.toDF("original", "idpar"), ["original", "idpar"], "anti"
    )
    return null_safe_join(
        candidates_df, unmatched_df.select("idmutinvar"), ["idmutinvar"], "anti"
    )


def find_area_mismatches(
    land_df: DataFrame, geometries_df: DataFrame, tolerance: float = 0.25
) -> DataFrame:
    """Find sale parcels whose declared land area differs from the geometry's by more than a relative ``tolerance``."""
    declared_df = land_df.groupBy(*SALE_PARCEL_KEY).agg(
        *aliased_exprs(declared_area="sum(sterr)")
    )
    areas_df = join_geometries(declared_df, geometries_df, "area AS drawn_area")
    return areas_df.filter(
        f"abs(declared_area - drawn_area) > {tolerance}D * if(drawn_area > 0, drawn_area, NULL)"
    ).selectExpr(
        *SALE_PARCEL_KEY,
        "declared_area",
        "drawn_area",
        "declared_area / drawn_area AS ratio",
    )

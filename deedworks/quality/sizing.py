"""Single-pass estimates over raw deliveries, used to size a load before running it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from deedworks.functions.codes import (
    filter_with_department,
    with_normalized_codes,
    with_parcel_codes,
)
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.values import with_derived_columns
from deedworks.market.turnover import add_national_rows

# 2**14 registers give a standard error of 0.8%, and low cardinalities are nearly exact.
_HLL_LG_CONFIG_K = 14

_ASSET_COLUMNS = {
    "n_parcels": "idpar",
    "n_units": "idloc_reel",
    "n_addresses": "address_key",
}

# Number of intermediate groups that map-side sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def estimate_distinct_assets(lines: DataFrame) -> DataFrame:
    """Estimate distinct parcel, unit and address counts per department and year, and in total.

    Totals (department ALL, null year) merge the HyperLogLog sketches of the department-year groups,
    so each line is read and hashed only once.
    """
    sketches = {
        name: f"hll_sketch_agg({key}, {_HLL_LG_CONFIG_K})"
        for name, key in _ASSET_COLUMNS.items()
    }
    enriched = with_derived_columns(
        with_normalized_codes(filter_with_department(lines))
    )
    by_department_year = enriched.groupBy("coddep", "anneemut").agg(
        *aliased_exprs(n_lines="count(*)", **sketches)
    )
    all_levels = add_national_rows(by_department_year).selectExpr(
        "* EXCEPT (anneemut)", "explode(array(anneemut, NULL)) AS anneemut"
    )
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in _ASSET_COLUMNS
    }
    return all_levels.groupBy("coddep", "anneemut").agg(
        *aliased_exprs(n_lines="sum(n_lines)", **estimates)
    )


def find_frequent_parcels(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the parcels whose estimated line count exceeds ``min_share`` of all lines.

    A frequent-items sketch tracking m parcels has an error of at most 3.5 / m of all lines. It is sized
    to keep that below a quarter of ``min_share``. Only sketches are shuffled, never parcel rows.
    """
    max_items = round(14 / min_share)
    partial_sketches = (
        with_parcel_codes(filter_with_department(lines))
        .groupBy(expr(f"spark_partition_id() & {_MERGE_GROUPS - 1}"))
        .agg(
            *aliased_exprs(
                n_lines="count(*)",
                sketch=f"approx_top_k_accumulate(idpar, {max_items})",
            )
        )
    )
    # Group by a constant key: unlike a global aggregate, it is never evaluated on empty input.
    merged = partial_sketches.groupBy(lit(True)).agg(
        *aliased_exprs(
            total_lines="sum(n_lines)",
            sketch=f"approx_top_k_combine(sketch, {max_items})",
        )
    )
    top_parcels = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_items})) AS (idpar, n_lines)",
        "total_lines",
    )
    return top_parcels.filter(f"n_lines > {min_share} * total_lines")

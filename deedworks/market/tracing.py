"""Record linkage of houses and flats across sales without the registry unit ID.

Within a parcel and unit type, the match key is the dwelling's first co-ownership lot, which is stable
across renovations, falling back to its built area. Dwellings sold together can share a match key.
Deeds tend to list them in the same order, so they are matched by occurrence number (``twin``).
"""

from pyspark.sql import DataFrame

from deedworks.functions.codes import extract_department
from deedworks.functions.expressions import aliased_exprs
from deedworks.model.blocks import CHUNK_LINES
from deedworks.model.linked_lines import SaleShards
from deedworks.model.rollups import FLAT, HOUSE
from deedworks.model.sales_model import SalesModel
from deedworks.operators.groups import (
    PartialAggGroupStrategy,
    WindowGroupStrategy,
    over_clause,
)
from deedworks.operators.joins import null_safe_join
from deedworks.operators.shards import SHARD_COLUMN, Shards, get_shard_keys
from deedworks.operators.staging import COMPACT_CODEC, stage
from deedworks.sources.store import TableStore

SCORES_TABLE = "dwelling_trace_scores"


def match_dwellings(model: SalesModel) -> DataFrame:
    """Return each house or flat sold with its ``dwelling`` ID, sale count and previous sale date."""
    model = SaleShards(model).gathered()
    units = model.table("local").filter(f"codtyploc IN ({HOUSE}, {FLAT})")
    line_keys = ["file_name", "no_ligne"]
    match_key_expr = "coalesce('lot ' || nullif(trim(LEADING '0 ' FROM lot_1), ''), 'area ' || sbati, 'rooms ' || nbpprinc)"
    keyed_units = units.join(
        model.lines.select(*line_keys, "lot_1"), line_keys
    ).selectExpr(
        *line_keys,
        "idmutinvar",
        "no_disposition",
        "idpar",
        "codtyploc",
        "idloc_reel",
        "datemut",
        f"{match_key_expr} AS mark",
    )
    partition_keys = [
        "idmutinvar",
        "file_name",
        "no_disposition",
        "idpar",
        "codtyploc",
        "mark",
    ]
    strategy = (
        WindowGroupStrategy()
        if SHARD_COLUMN in model.lines.columns
        else PartialAggGroupStrategy(CHUNK_LINES)
    )
    numbered_units = strategy.number(keyed_units, partition_keys, "no_ligne", "twin")
    matches = numbered_units.selectExpr(
        "*", "concat_ws('/', idpar, codtyploc, mark, twin) AS dwelling"
    )
    matches = stage(matches, "dwellings", COMPACT_CODEC)
    matches = Shards.by_department(
        matches, extract_department("dwelling"), "dwelling"
    ).deal(matches)
    dwelling_keys = get_shard_keys(matches, ["dwelling"])

    # Each sale has one date, so daily distinct counts are additive. This limits each window to one row per date.
    daily_counts = matches.groupBy(*dwelling_keys, "datemut").agg(
        *aliased_exprs(sales="count(DISTINCT idmutinvar)")
    )
    history = daily_counts.selectExpr(
        *dwelling_keys,
        "datemut",
        f"sum(sales) {over_clause(dwelling_keys)} AS n_sales",
        f"lag(datemut) {over_clause(dwelling_keys, 'datemut')} AS previous_date",
    )
    return null_safe_join(matches, history, ["dwelling", "datemut"]).select(
        *line_keys,
        "idmutinvar",
        "idpar",
        "codtyploc",
        "idloc_reel",
        "dwelling",
        "n_sales",
        "previous_date",
    )


def compute_match_scores(matches: DataFrame) -> DataFrame:
    """Return one row of pairwise precision and recall, using registry unit IDs as ground truth.

    Only pairs from different sales where both units have a registry ID are evaluated. Pair counts
    are derived from group sizes, so the pairs are never materialized.
    """
    keys_by_kind = {
        "true": "idloc_reel, NULL",
        "found": "NULL, dwelling",
        "right": "idloc_reel, dwelling",
    }
    stack_args = ", ".join(f"'{name}', {key}" for name, key in keys_by_kind.items())
    stacked = matches.filter("idloc_reel IS NOT NULL").selectExpr(
        "idmutinvar",
        "idpar",
        "codtyploc",
        f"stack({len(keys_by_kind)}, {stack_args}) AS (kind, number, dwelling)",
    )
    group_keys = ["kind", "idpar", "codtyploc", "number", "dwelling"]
    counts_per_sale = stacked.groupBy(*group_keys, "idmutinvar").agg(
        *aliased_exprs(n="count(*)")
    )
    pair_counts = counts_per_sale.groupBy(*group_keys).agg(
        *aliased_exprs(pairs="(sum(n) * sum(n) - sum(n * n)) div 2")
    )
    totals = pair_counts.agg(
        *aliased_exprs(
            **{
                f"n_{name}": f"coalesce(sum(if(kind = '{name}', pairs, 0)), 0)"
                for name in keys_by_kind
            }
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(n_right, n_true) AS recall",
        "try_divide(n_right, n_found) AS precision",
    )


def publish_dwelling_matches(store: TableStore, model: SalesModel) -> DataFrame:
    """Publish the dwelling matches together with their scores and return the stored matches."""
    store.replace("dwelling_traces", match_dwellings(model))
    matches = store.read("dwelling_traces")
    store.replace(SCORES_TABLE, compute_match_scores(matches))
    store.publish()
    return matches

"""Co-locate deduplicated lines by sale and add the surrogate keys of the entities they describe.

Joining the tables to each other shuffles each one several times. Instead, the lines are shuffled once and ids are
assigned within each shard. Every sale-scoped table is then an aggregation of those lines, with no shuffle or join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.model.entities import LOAD_ORDER, SALE_KEY, UNIT_KEY, WANTED_IN
from deedworks.model.kept_lines import MAY_SPAN_DEPARTMENTS
from deedworks.model.sales_model import SalesModel
from deedworks.model.tables import TABLES, get_inherited_columns
from deedworks.operators.buckets import stage_buckets
from deedworks.operators.groups import over_cumulative_rows, over_clause
from deedworks.operators.joins import null_safe_join
from deedworks.operators.shards import SHARD_COLUMN, Shards
from deedworks.operators.sizes import broadcast_if_small, is_small
from deedworks.operators.staging import COMPACT_CODEC, stage

# Parent tables whose rows belong to a single sale, and those shared across sales.
SALE_SCOPED_TABLES = ("local", "disposition_parcelle", "disposition", "mutation")
CROSS_SALE_TABLES = ("parcelle", "adresse")


class SaleShards:
    """Partitions a model's sales into ``shards``; sharding is disabled if any sale is too large for one task.

    When sharded, each line of ``model`` has its sale's department (``home``) and its target shard.
    """

    def __init__(self, model: SalesModel):
        sales = (
            model.lines.filter(MAY_SPAN_DEPARTMENTS)
            .groupBy(*SALE_KEY)
            .agg(
                *aliased_exprs(
                    home="min(struct(file_rank, coddep)).coddep",
                    spans="min(coddep) != max(coddep)",
                )
            )
        )
        multi_department_sales = stage(
            sales.filter("spans").drop("spans"), "spanning-sales", COMPACT_CODEC
        )
        lines = null_safe_join(
            model.lines, broadcast_if_small(multi_department_sales), SALE_KEY
        )
        lines = lines.selectExpr("* EXCEPT (home)", "coalesce(home, coddep) AS home")
        if not is_small(multi_department_sales):
            lines = stage(lines, "lines-with-homes", COMPACT_CODEC)
        self.shards = Shards.by_department(lines, "home", "idmutinvar", weight=2)
        self.model = model
        if self.shards.count:
            self.model = model.over(
                lines.selectExpr("*", f"{self.shards.number} AS {WANTED_IN}")
            )

    def gathered(self) -> SalesModel:
        """Return the model with lines co-located by sale, for tables without ids. Requires ``Detail.UNITS``."""
        return (
            self.model.over(self._staged(_with_first_line_values(self._dealt())))
            if self.shards.count
            else self.model
        )

    def linked(
        self, shared_tables: Mapping[str, DataFrame], first_ids: Mapping[str, int]
    ) -> SalesModel:
        """Return the model with foreign keys added to its lines.

        ``shared_tables`` holds the rows that ``model`` produces for ``CROSS_SALE_TABLES``, with ids assigned. The
        ``SALE_SCOPED_TABLES`` listed in ``first_ids`` are assigned consecutive ids here, starting at the given id.
        """
        lines = _with_first_line_values(_assign_shard_local_ids(self._dealt()))
        parcel_columns = get_inherited_columns(
            TABLES["disposition_parcelle"], with_ids=True
        )["parcelle"]
        parents = {
            "idpar": shared_tables["parcelle"].select(
                "idpar", *parcel_columns, WANTED_IN
            ),
            "address_key": shared_tables["adresse"].selectExpr(
                "idadrinvar AS address_key", "idadresse", WANTED_IN
            ),
        }
        for join_key, parent in parents.items():
            sharded_parent = self.shards.deal(parent, f"explode({WANTED_IN})").drop(
                WANTED_IN
            )
            lines = null_safe_join(
                lines, sharded_parent.hint("shuffle_hash"), [join_key]
            )
        return self.model.over(_assign_global_ids(self._staged(lines), first_ids))

    def _dealt(self) -> DataFrame:
        return self.shards.deal(self.model.identified_lines, WANTED_IN).drop(WANTED_IN)

    def _staged(self, lines: DataFrame) -> DataFrame:
        unused_columns = (
            "no_voie",
            "b_t_q",
            "type_de_voie",
            "code_voie",
            "voie",
            "codepostal",
            "commune",
        )
        unused_columns += ("block_start", "block_lines", "unit_key", "unit_line")
        # Shards are hashed into buckets; the extra buckets reduce collisions.
        return stage_buckets(
            lines.drop(*unused_columns), SHARD_COLUMN, 2 * self.shards.count - 1
        )


def _assign_shard_local_ids(lines: DataFrame) -> DataFrame:
    """Add ids that start at 1 in each shard and increment on each new key. Lines without a unit get a null unit id."""
    order = ", ".join(["home", *UNIT_KEY])
    tables = [TABLES[name] for name in SALE_SCOPED_TABLES]
    keys = {table.id: f"struct({', '.join(table.key)})" for table in tables}
    new_key_flags = {
        name: f"NOT {key} <=> lag({key}) {over_clause([SHARD_COLUMN], order)}"
        for name, key in keys.items()
    }
    new_key_flags["iddispoloc"] += " AND idloc IS NOT NULL"
    id_exprs = {
        name: f"count_if({name}) {over_cumulative_rows([SHARD_COLUMN], order)}"
        for name in keys
    }
    id_exprs["iddispoloc"] = f"if(idloc IS NULL, NULL, {id_exprs['iddispoloc']})"
    return lines.select("*", *aliased_exprs(**new_key_flags)).select(
        *lines.columns, *aliased_exprs(**id_exprs)
    )


def _with_first_line_values(lines: DataFrame) -> DataFrame:
    """Add the date from each sale's first line, and the file name and line number of each unit's first line."""
    first_unit_line = f"min(if(idloc IS NULL, NULL, struct({LOAD_ORDER}, file_name))) {over_clause([SHARD_COLUMN, 'home', *UNIT_KEY])}"
    first_sale_line = f"min(struct({LOAD_ORDER}, date_mutation)) {over_clause([SHARD_COLUMN, 'home', *SALE_KEY])}"
    return (
        lines.selectExpr("*", f"{first_unit_line} AS _unit")
        .selectExpr(
            "* EXCEPT (_unit)",
            "_unit.file_name AS unit_file",
            "_unit.no_ligne AS unit_ligne",
        )
        .selectExpr("*", f"({first_sale_line}).date_mutation AS sale_date")
    )


def _assign_global_ids(lines: DataFrame, first_ids: Mapping[str, int]) -> DataFrame:
    """Convert shard-local ids to consecutive global ids by joining a table of per-shard offsets."""
    first_id_by_column = {
        TABLES[name].id: first_id for name, first_id in first_ids.items()
    }
    id_counts = lines.groupBy(SHARD_COLUMN).agg(
        *aliased_exprs(
            **{column: f"coalesce(max({column}), 0)" for column in first_id_by_column}
        )
    )
    offsets = id_counts.selectExpr(
        SHARD_COLUMN,
        *(
            f"{first_id - 1}L + sum({c}) OVER (ORDER BY {SHARD_COLUMN}) - {c} AS _{c}"
            for c, first_id in first_id_by_column.items()
        ),
    )
    other_columns = lines.drop(
        *(TABLES[name].id for name in SALE_SCOPED_TABLES)
    ).columns
    with_offsets = lines.join(
        broadcast_if_small(stage(offsets, "offsets")), SHARD_COLUMN, "left"
    )
    return with_offsets.selectExpr(
        *other_columns,
        *(f"_{column} + {column} AS {column}" for column in first_id_by_column),
    )

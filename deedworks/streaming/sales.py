"""Streaming jobs for sales. Blocks span consecutive lines, so each batch must contain complete files."""

from pyspark.sql import DataFrame, SparkSession

from deedworks.fields import REGISTRY_FIELDS, select_staged_fields
from deedworks.functions.codes import DEED_ID
from deedworks.functions.expressions import aliased_exprs
from deedworks.model.blocks import BLOCK_FIELDS, CHUNK_LINES, rebuild_blocks
from deedworks.model.entities import SALE_DETAIL_COLUMNS, build_sales_from_first_lines
from deedworks.model.kept_lines import FINGERPRINT_KEY, IS_OPEN_DATA_SALE
from deedworks.model.precedence import PRECEDENCE_COLUMNS, profile_files
from deedworks.model.tables import TABLES
from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.groups import PartialAggGroupStrategy, WindowGroupStrategy
from deedworks.operators.joins import anti_join, null_safe_join, semi_join
from deedworks.operators.shards import SHARD_COLUMN, Shards, get_shard_keys
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage
from deedworks.sources.store import TableStore
from deedworks.streaming.history import (
    AppendOnlyTable,
    department_year_shard_expr,
    hash_bucket_expr,
)
from deedworks.streaming.job import StreamJob
from deedworks.streaming.replay import get_file_arrivals
from deedworks.streaming.upserts import UpsertTable

# An open-data sale has one department and date. A registry deed can span several, so shard it by office and
# deed number. Numbers start with the registration year, so even a nationwide batch reads few series buckets.
_OFFICE_BUCKET_EXPR = hash_bucket_expr("substring_index(idmutinvar, '_', 1)", 8)
_SERIES_BUCKET_EXPR = hash_bucket_expr("left(substring_index(idmutinvar, '_', -1), 4)")
_SALE_SHARD_EXPR = f"if({IS_OPEN_DATA_SALE}, {department_year_shard_expr('date_mutation')}, concat({_OFFICE_BUCKET_EXPR}, '_', {_SERIES_BUCKET_EXPR}))"


class NewBlocks(StreamJob):
    """Append-only feed of rebuilt sales, deduplicated by fingerprint and taken from the first file to arrive."""

    fields = select_staged_fields("received_at", *BLOCK_FIELDS)
    # Blocks with the same fingerprint have the same date, so sharding by date keeps duplicates together.
    feed = AppendOnlyTable(
        "new_blocks", department_year_shard_expr("datemut"), "datemut"
    )
    histories = (feed,)

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        blocks = null_safe_join(
            rebuild_blocks(batch).table(), get_file_arrivals(batch), ["file_name"]
        )
        earliest_expr = "min(struct(arrival, file_name, block_start, n_lines, datemut))"
        earliest_blocks = blocks.groupBy(*FINGERPRINT_KEY).agg(
            *aliased_exprs(block=earliest_expr)
        )
        candidates = stage(
            earliest_blocks.select("coddep", "idopendata", "block.*").drop("arrival"),
            "blocks",
        )
        self.feed.add(
            store,
            anti_join(candidates, self.feed.near(store, candidates), FINGERPRINT_KEY),
        )

    def result(self, store: TableStore) -> DataFrame:
        return store.read(self.feed.name).drop("shard")


class SaleUpsert(StreamJob):
    """Incrementally maintain the sale table, independently of file arrival order.

    Each line that starts a sale within a block segment is a candidate (a row in the ``offers`` tables).
    It stays active until a higher-precedence file contains the same fingerprint. A batch recomputes only
    the sales with an added or superseded candidate: each is upserted from its best active candidate, or
    deleted if none remains. Candidates are stored twice, sharded by block and by sale, so that each
    lookup is a single scan of a few shards.
    """

    fields = select_staged_fields(*BLOCK_FIELDS, *REGISTRY_FIELDS)
    columns = TABLES["mutation"].columns
    by_block = AppendOnlyTable(
        "offers_by_block", department_year_shard_expr("date_mutation"), "date_mutation"
    )
    by_sale = AppendOnlyTable("offers_by_sale", _SALE_SHARD_EXPR, "idmutinvar")
    histories = (by_block, by_sale)
    sales = UpsertTable("mutation", ["idmutinvar"])

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        target: str,
        sale_natures: DataFrame,
    ):
        super().__init__(spark, landing_dir, target)
        self.sale_natures = sale_natures

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        incoming = stage(_offers(batch), "offers")
        existing = semi_join(
            self.by_block.near(store, incoming), incoming, FINGERPRINT_KEY
        )
        candidates = incoming.selectExpr("*", "true AS stands").union(
            stage(existing, "rivals").selectExpr("*", "false")
        )
        shards = Shards.by_department(candidates, "coddep", "idopendata")
        candidates = shards.deal(candidates)
        strategy = (
            WindowGroupStrategy()
            if shards.count
            else PartialAggGroupStrategy(CHUNK_LINES)
        )
        ranked = strategy.attach(
            candidates,
            get_shard_keys(candidates, FINGERPRINT_KEY),
            best="max(precedence)",
        )
        # Keep only the changes: incoming candidates with the highest precedence and superseded existing ones.
        updates = stage(
            ranked.filter("stands = (precedence = best)").drop("best", SHARD_COLUMN),
            "moves",
        )
        history = self.by_sale.near(store, updates)
        run_concurrently(
            store.spark,
            lambda: self.by_block.add(
                store,
                updates.filter("stands").drop("stands"),
                gathered=bool(shards.count),
            ),
            lambda: self.by_sale.add(store, updates),
            lambda: self._decide(store, updates, history),
        )

    def _decide(
        self, store: TableStore, updates: DataFrame, history: DataFrame
    ) -> None:
        """Upsert each sale in ``updates`` from its best active candidate, or delete it if none remains."""
        shards = Shards.by_key(history.union(updates), "idmutinvar")
        candidates = shards.deal(
            semi_join(history, updates, ["idmutinvar"]).union(updates)
        )
        sale_keys = get_shard_keys(candidates, ["idmutinvar"])
        first_line_expr = f"struct(coddep, no_ligne, {', '.join(SALE_DETAIL_COLUMNS)})"
        active_precedence = "if(line IS NULL, NULL, precedence)"
        best_candidates = (
            candidates.groupBy(*sale_keys, "precedence", *FINGERPRINT_KEY)
            .agg(
                *aliased_exprs(
                    line=f"if(bool_and(stands), min({first_line_expr}), NULL)"
                )
            )
            .groupBy(*sale_keys, "precedence")
            .agg(*aliased_exprs(line="min(line)"))
            .groupBy(*sale_keys)
            .agg(
                *aliased_exprs(
                    line=f"max_by(line, {active_precedence})",
                    file_name=f"max({active_precedence}).file_name",
                )
            )
        )
        changes = build_sales_from_first_lines(
            best_candidates.select("idmutinvar", "file_name", "line.*"),
            self.sale_natures,
        )
        self.sales.merge(
            store, changes.selectExpr(*self.columns), delete_if="coddep IS NULL"
        )

    def result(self, store: TableStore) -> DataFrame:
        return self.sales.read(store)


def _offers(lines: DataFrame) -> DataFrame:
    tracked_fields = [field for field in SALE_DETAIL_COLUMNS if field != "idopendata"]
    profiles = profile_files(lines).selectExpr(
        "file_name", f"struct({', '.join(PRECEDENCE_COLUMNS)}) AS precedence"
    )
    blocks, file_precedence = run_concurrently(
        lines.sparkSession,
        lambda: rebuild_blocks(lines, watched=tracked_fields),
        lambda: stage(profiles, "files"),
    )
    first_lines = blocks.pieces.selectExpr(
        "file_name", *FINGERPRINT_KEY, "inline(changes)"
    )
    return null_safe_join(
        first_lines, broadcast_if_small(file_precedence), ["file_name"]
    ).selectExpr(
        f"coalesce({DEED_ID}, idopendata) AS idmutinvar",
        "coddep",
        "no_ligne",
        *SALE_DETAIL_COLUMNS,
        "precedence",
    )

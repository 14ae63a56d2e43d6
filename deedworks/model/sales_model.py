"""Sales model built from staged deed lines as DataFrames, with no dependency on a persisted model."""

from collections.abc import Mapping
from copy import copy
from enum import Flag, auto
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from deedworks.fields import ARTICLE_FIELDS, LAND_FIELDS, LOT_FIELDS, SLOTS, UNIT_FIELDS
from deedworks.model import entities, rollups
from deedworks.model.blocks import CHUNK_LINES
from deedworks.model.entities import (
    SALE_KEY,
    SALE_DETAIL_COLUMNS,
    SALE_PARCEL_KEY,
    UNIT_KEY,
)
from deedworks.model.kept_lines import IS_OPEN_DATA_SALE, select_lines
from deedworks.model.tables import TABLES, get_inherited_columns
from deedworks.model.typology import LAND_TYPE_EXPR, with_property_type
from deedworks.model.units import resolve_unnumbered_units, with_unit_ids
from deedworks.operators.buckets import stage_buckets
from deedworks.operators.groups import WindowGroupStrategy
from deedworks.operators.joins import null_safe_join
from deedworks.operators.shards import SHARD_COLUMN, Shards
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import COMPACT_CODEC, stage
from deedworks.sources.tables import read_table, read_tables


class Detail(Flag):
    """Column groups a job needs in addition to the base sale, parcel, location and date columns."""

    NONE = 0
    NATURES = auto()
    PRICES = auto()
    LOTS = auto()
    ARTICLES = auto()
    ADDRESSES = auto()
    UNITS = auto()
    VOLUMES = auto()
    LAND = auto()
    TYPES = NATURES | ARTICLES | UNITS | VOLUMES | LAND
    ALL = TYPES | PRICES | LOTS | ADDRESSES


_BASE_COLUMNS = (
    "file_name",
    "no_ligne",
    "file_rank",
    "coddep",
    *SALE_PARCEL_KEY,
    "date_mutation",
    "nature_culture IS NOT NULL AS has_land",
    f"coalesce({', '.join(UNIT_FIELDS)}) IS NOT NULL OR identifiant_local IS NOT NULL AS has_unit",
)
_COLUMNS_BY_DETAIL = {
    Detail.NATURES: SALE_DETAIL_COLUMNS,
    Detail.PRICES: ("price",),
    Detail.LOTS: ("nombre_de_lots", *LOT_FIELDS, *(f"area_{slot}" for slot in SLOTS)),
    Detail.ARTICLES: ARTICLE_FIELDS,
    Detail.ADDRESSES: (
        "address_key",
        "no_voie",
        "b_t_q",
        "type_de_voie",
        "code_voie",
        "voie",
        "codepostal",
        "commune",
    ),
    Detail.UNITS: (
        "block_start",
        "block_lines",
        "idloc_reel",
        "identifiant_local",
        "type_local",
        "unit_key",
        "land_key",
        *UNIT_FIELDS,
    ),
    Detail.VOLUMES: ("no_volume",),
    Detail.LAND: ("land_key", "nodcnt", *LAND_FIELDS),
}
_LOOKUPS_BY_DETAIL = {Detail.NATURES: "sale_natures", Detail.ARTICLES: "tax_articles"}


class SalesModel:
    """Entities, base tables and sale measures derived from staged lines.

    The constructor reconstructs and deduplicates the sales once, then stages the deduplicated lines
    with only the columns required by ``detail``. Everything else is a lazy plan over those lines.
    Jobs that scan them only once can pass ``read_once`` to skip staging.

    ``lookups`` must contain ``sale_natures`` for natures and ``tax_articles`` for articles.
    ``loaded_blocks`` and ``first_rank`` support incremental loads; see ``select_lines``.
    """

    def __init__(
        self,
        staged_lines: DataFrame,
        lookups: Mapping[str, DataFrame] | None = None,
        detail: Detail = Detail.ALL,
        *,
        read_once: bool = False,
        loaded_blocks: DataFrame | None = None,
        first_rank: int = 1,
        chunk_lines: int = CHUNK_LINES,
    ):
        selection = select_lines(staged_lines, loaded_blocks, first_rank, chunk_lines)
        detail_columns = (
            column for flag in detail for column in _COLUMNS_BY_DETAIL[flag]
        )
        lines = selection.kept(list(dict.fromkeys([*_BASE_COLUMNS, *detail_columns])))
        self.lines = lines if read_once else stage(lines, "kept-lines", COMPACT_CODEC)
        self._undealt, self._in_buckets = self.lines, None
        self.files = selection.files
        self.lookups = lookups or {}
        self._longest_block = selection.longest_block
        self._chunk_lines = chunk_lines

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        data_dir: str,
        detail: Detail = Detail.NONE,
        *,
        read_once: bool = False,
    ) -> "SalesModel":
        """Build a model from the ``deed_lines`` table in ``data_dir``."""
        lookups = read_tables(
            spark,
            data_dir,
            *(_LOOKUPS_BY_DETAIL[d] for d in detail if d in _LOOKUPS_BY_DETAIL),
        )
        return cls(
            read_table(spark, data_dir, "deed_lines"),
            lookups,
            detail,
            read_once=read_once,
        )

    def over(self, lines: DataFrame) -> "SalesModel":
        """Return a copy backed by ``lines``, which must be the same rows, repartitioned or with extra columns."""
        model = copy(self)
        for name, member in vars(SalesModel).items():
            if isinstance(member, cached_property):
                vars(model).pop(name, None)
        model.lines, model._undealt = lines, (
            self._undealt if SHARD_COLUMN in lines.columns else lines
        )
        return model

    def bucketed(self) -> "SalesModel":
        """Return a model bucketed by sale, so sale measures are aggregated and joined without a shuffle.

        Requires ``Detail.UNITS``. Returns this model unchanged if any sale is too large for one task.
        """
        num_buckets = Shards.by_key(self.lines, "idmutinvar").count
        if not num_buckets:
            return self
        lines = self.identified_lines.drop(
            "block_start", "block_lines", "unit_key", "unit_line"
        )
        model = self.over(
            stage_buckets(
                lines.repartition(num_buckets, "idmutinvar"), "idmutinvar", num_buckets
            )
        )
        model._in_buckets = model.lines
        return model

    @cached_property
    def unnumbered_unit_lines(self) -> DataFrame:
        """Lines whose unit has no registry number, with the entity resolution columns added."""
        return resolve_unnumbered_units(
            self.lines, self._longest_block, self._chunk_lines
        )

    def resolve_units_once(self) -> None:
        """Stage the resolved unit lines to avoid recomputing them when deriving several tables."""
        resolved = self.unnumbered_unit_lines.selectExpr(
            *self.lines.columns, "unit_line"
        )
        self.unnumbered_unit_lines = stage(resolved, "unit-lines", COMPACT_CODEC)

    @cached_property
    def identified_lines(self) -> DataFrame:
        """All deduplicated lines, with the unit id ``idloc``."""
        return (
            self.lines
            if "idloc" in self.lines.columns
            else with_unit_ids(self.lines, self.unnumbered_unit_lines)
        )

    @cached_property
    def unit_lines(self) -> DataFrame:
        """The deduplicated lines that describe a unit."""
        return self.identified_lines.filter("idloc IS NOT NULL")

    @cached_property
    def sales(self) -> DataFrame:
        """One row per sale with its department and date."""
        return entities.sales(self.lines)

    @cached_property
    def priced_sales(self) -> DataFrame:
        """One row per sale with its department, date, first line and price."""
        return entities.priced_sales(self.lines)

    @cached_property
    def parcels_of_sales(self) -> DataFrame:
        """One row per sale and parcel, with the ``sold`` (has land) and ``has_unit`` flags."""
        return rollups.parcels_of_sales(
            self.lines, sold="has_land", has_unit="has_unit"
        )

    def rows(self, table_name: str) -> DataFrame:
        """Build a base table's rows without the columns inherited from parent tables."""
        lines = self.lines
        builders = {
            "mutation": lambda: entities.build_sales(
                lines, self.lookups["sale_natures"]
            ),
            "mutation_article_cgi": lambda: entities.build_articles(
                entities.extract_article_citations(lines), self.lookups["tax_articles"]
            ),
            "disposition": lambda: entities.build_dispositions(lines),
            "parcelle": lambda: entities.parcels(self._undealt),
            "disposition_parcelle": lambda: entities.build_sale_parcels(lines),
            "adresse": lambda: entities.build_addresses(self._undealt),
            "local": lambda: entities.build_units(self.unit_lines),
            "volume": lambda: entities.build_volumes(lines),
            "suf": lambda: entities.build_land(lines),
            "lot": lambda: entities.build_lots(lines, self.identified_lines),
            "adresse_dispoparc": lambda: entities.build_address_links(
                lines, SALE_PARCEL_KEY
            ),
            "adresse_local": lambda: entities.build_address_links(
                self.unit_lines, UNIT_KEY
            ),
        }
        return builders[table_name]()

    def table(self, name: str) -> DataFrame:
        """Build a base table, joining its parents on natural keys to add inherited columns."""
        df, inherited = self.rows(name), get_inherited_columns(
            TABLES[name], with_ids=False
        )
        if SHARD_COLUMN in df.columns and TABLES[name].lies_with_sale:
            df = entities.with_sale_department_and_date(df)
            inherited = {
                parent: columns
                for parent, columns in inherited.items()
                if parent not in ("mutation", "local")
            }
        for parent, columns in inherited.items():
            parent_df = self.sales if parent == "mutation" else self.rows(parent)
            join_keys = TABLES[parent].key
            df = null_safe_join(
                df, parent_df.selectExpr(*join_keys, *columns), join_keys
            )
        return df.selectExpr(*TABLES[name].columns)

    def land_rollup(self) -> rollups.Rollup:
        """Aggregate land pieces and areas per sale."""
        if self.lines is not self._in_buckets:
            return rollups.land_rollup(self.lines, self.rows("suf"))
        lines = WindowGroupStrategy().attach(
            self.lines, [*SALE_KEY, "idpar"], first_clause="min(no_disposition)"
        )
        return rollups.build_land_totals(
            entities.build_land(lines.filter("no_disposition <=> first_clause"))
        )

    def unit_rollup(
        self, measures: dict[str, str] = rollups.UNIT_TOTALS
    ) -> rollups.Rollup:
        """Aggregate unit measures per sale; defaults to counts by type and built area."""
        return rollups.unit_rollup(
            entities.build_sale_units_from_lines(self.unit_lines), measures
        )

    def sales_with_articles(self) -> DataFrame:
        """Return the sale table with each sale's tax articles and off-plan flag."""
        article_rollup = rollups.build_article_rollup(self.rows("mutation_article_cgi"))
        return rollups.with_off_plan(
            rollups.with_rollups(self.table("mutation"), article_rollup)
        )

    def sales_with_buildings(self) -> DataFrame:
        """Extend ``sales_with_articles`` with the measures that distinguish built property from bare land."""
        volume_rollup = rollups.build_volume_rollup(self.rows("volume"))
        return rollups.with_rollups(
            self.sales_with_articles(), volume_rollup, self.unit_rollup()
        )

    def typed_sales(self) -> DataFrame:
        """Extend ``sales_with_buildings`` with land measures and the property type ``codtypbien``."""
        return with_property_type(
            rollups.with_rollups(self.sales_with_buildings(), self.land_rollup())
        )

    def bare_land_sales(self) -> DataFrame:
        """Return sales that have no existing or off-plan building, with land measures and ``codtypbien``.

        A unit or volume on any line excludes the sale, so unit resolution is not needed.
        """
        first_lines = entities.get_first_line(
            self.lines,
            SALE_KEY,
            *SALE_DETAIL_COLUMNS,
            built="bool_or(has_unit OR no_volume IS NOT NULL)",
        )
        sales = entities.build_sales_from_first_lines(
            first_lines.filter("NOT built"), self.lookups["sale_natures"]
        )
        sales = sales.select(*SALE_KEY, "coddep", "anneemut", "libnatmut")
        sales_with_articles = rollups.with_rollups(
            sales, rollups.build_article_rollup(self.rows("mutation_article_cgi"))
        )
        bare_sales = stage(
            rollups.with_off_plan(sales_with_articles).filter("NOT vefa"), "bare-sales"
        )
        lines = null_safe_join(
            self.lines,
            broadcast_if_small(bare_sales.select(*SALE_KEY)),
            SALE_KEY,
            "semi",
        )
        land_rollup = rollups.land_rollup(lines, entities.build_land(lines))
        return with_property_type(
            rollups.with_rollups(bare_sales, land_rollup), LAND_TYPE_EXPR
        )

    def with_sale(self, df: DataFrame, *columns: str) -> DataFrame:
        """Left join ``columns`` from ``sales`` onto ``df`` by sale key."""
        return null_safe_join(df, self.sales.select(*SALE_KEY, *columns), SALE_KEY)

    def dated_lines(self) -> DataFrame:
        """Add the sale date ``datemut`` to each line. Only deeds with inconsistent dates are looked up by join."""
        deed_lines = self.lines.filter(f"({IS_OPEN_DATA_SALE}) IS NOT TRUE")
        has_single_date = "count(date_mutation) = count(*) AND min(date_mutation) = max(date_mutation)"
        date_overrides = entities.get_first_line(
            deed_lines, SALE_KEY, "date_mutation AS datemut", one_date=has_single_date
        ).filter("NOT one_date")
        date_overrides = stage(
            date_overrides.select(*SALE_KEY, "datemut", "one_date"),
            "redated-sales",
            COMPACT_CODEC,
        )
        return null_safe_join(
            self.lines, broadcast_if_small(date_overrides), SALE_KEY
        ).selectExpr(
            *self.lines.columns,
            "if(one_date IS NULL, date_mutation, datemut) AS datemut",
        )

    def with_price(self, sales: DataFrame) -> DataFrame:
        """Add the price ``valeurfonc`` to a DataFrame with one row per sale."""
        return sales.join(
            self.priced_sales.select("idmutinvar", "valeurfonc"), "idmutinvar", "left"
        )

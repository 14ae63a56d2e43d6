"""Build entities from deduplicated lines: sales, dispositions, parcels, addresses, units, land and lots.

Conflicts are resolved by taking the earliest line in load order. Each function does this with an aggregation,
so map-side partial aggregation reduces hot keys before the shuffle; windows run only over aggregated rows.
Each row's ``load_step`` holds the file rank and department of its earliest source line.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedworks.fields import ARTICLE_FIELDS, LOT_FIELDS, REGISTRY_FIELDS, SLOTS
from deedworks.functions.expressions import array_gcd, aliased_exprs
from deedworks.operators.groups import over_clause
from deedworks.operators.joins import null_safe_join
from deedworks.operators.shards import SHARD_COLUMN, get_shard_keys
from deedworks.operators.sizes import broadcast_if_small

SALE_KEY = ("idmutinvar",)
DISPOSITION_KEY = (*SALE_KEY, "no_disposition")
SALE_PARCEL_KEY = (*DISPOSITION_KEY, "idpar")
UNIT_KEY = (*SALE_PARCEL_KEY, "idloc")

# Columns that a sale takes from its first line, in addition to the department.
SALE_DETAIL_COLUMNS = (
    "idopendata",
    "date_mutation",
    "nature_mutation",
    *REGISTRY_FIELDS,
)

LOAD_ORDER = "file_rank, coddep, no_ligne"

# A line's target shard; for a parcel or address, all shards whose lines reference it.
WANTED_IN = "wanted_in"

# Optional link columns, by the key that determines them. Aggregations on that key pass them through.
_PASSTHROUGH_COLUMNS = {
    SALE_KEY: ("idmutation", "home", "sale_date"),
    DISPOSITION_KEY: ("iddispo",),
    SALE_PARCEL_KEY: (
        "iddispopar",
        "idparcelle",
        "codcomm",
        "prefsect",
        "nosect",
        "noplan",
    ),
    UNIT_KEY: ("iddispoloc", "unit_file", "unit_ligne"),
    ("address_key",): ("idadresse",),
}

_STEP_STRUCT = "struct(file_rank, coddep)"
_LOAD_STEP = f"{_STEP_STRUCT} AS load_step"
_SALE_DATE_EXPRS = (
    "date_mutation AS datemut",
    "year(date_mutation) AS anneemut",
    "month(date_mutation) AS moismut",
)

# Order-preserving integer encoding of a load step: the file rank, then one byte per department code character.
_STEP_NUMBER_EXPR = """shiftleft(bigint(file_rank), 24)
    + shiftleft(ascii(coddep), 16) + shiftleft(ascii(substr(coddep, 2)), 8) + ascii(substr(coddep, 3))"""
_MIN_NUMBERED_STEP_AGG = """struct(
    int(shiftright(min(step_no), 24)) AS file_rank,
    concat(
        chr(shiftright(min(step_no), 16) & 255), chr(shiftright(min(step_no), 8) & 255),
        if((min(step_no) & 255) = 0, '', chr(min(step_no) & 255))
    ) AS coddep)"""

# Sort order of a sale's dispositions and parcels, with null disposition numbers last.
_SALE_PARCEL_ORDER = "no_disposition IS NULL, no_disposition, idpar"

_UNIT_ATTRIBUTES = {
    "codtyploc": "code_type_local",
    "libtyploc": "type_local",
    "nbpprinc": "nombre_pieces_principales",
    "sbati": "bigint(surface_reelle_bati)",
}


def _aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Group ``rows`` by ``keys`` and compute ``aggregates``, keeping any passthrough columns for those keys."""
    passthrough = {
        c: f"first({c})"
        for key, columns in _PASSTHROUGH_COLUMNS.items()
        if set(key) <= set(keys)
        for c in columns
    }
    passthrough[WANTED_IN] = f"collect_set({WANTED_IN})"
    present = {
        column: sql for column, sql in passthrough.items() if column in rows.columns
    }
    return rows.groupBy(*get_shard_keys(rows, keys)).agg(
        *aliased_exprs(**aggregates, **present)
    )


def get_first_line(
    lines: DataFrame, keys: Sequence[str], *columns: str, **aggregates: str
) -> DataFrame:
    """Return the position and ``columns`` of the earliest line per key, plus any extra ``aggregates``."""
    first_line_expr = f"min(struct({', '.join([LOAD_ORDER, *columns])}))"
    aggregated = _aggregate_by_key(lines, keys, line=first_line_expr, **aggregates)
    return aggregated.selectExpr(
        *("line.*" if column == "line" else column for column in aggregated.columns)
    )


def with_step_numbers(lines: DataFrame, departments: Sequence[str]) -> DataFrame:
    """Add ``step_no`` if all of the lines' ``departments`` are printable ASCII.

    Spark hash-aggregates a numeric min, but sorts all rows twice for a struct min. Both give the same load steps.
    """
    if all(code.isascii() and code.isprintable() for code in departments):
        return lines.selectExpr("*", f"{_STEP_NUMBER_EXPR} AS step_no")
    return lines


def _min_step_expr(lines: DataFrame) -> str:
    """Return the aggregate expression for the earliest load step."""
    return (
        _MIN_NUMBERED_STEP_AGG if "step_no" in lines.columns else f"min({_STEP_STRUCT})"
    )


def _get_first_line_with_step(
    lines: DataFrame, keys: Sequence[str], *columns: str, **aggregates: str
) -> DataFrame:
    """Return the result of ``get_first_line`` with that line's ``load_step`` added."""
    if "step_no" in lines.columns:
        return get_first_line(
            lines, keys, *columns, **aggregates, load_step=_min_step_expr(lines)
        )
    return get_first_line(lines, keys, *columns, **aggregates).selectExpr(
        "*", _LOAD_STEP
    )


def get_distinct_rows(lines: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns``, each with its earliest load step."""
    return _aggregate_by_key(lines, columns, load_step=_min_step_expr(lines))


def sales(lines: DataFrame) -> DataFrame:
    """Return one row per sale with its department and date."""
    return _get_first_line_with_step(lines, SALE_KEY, "date_mutation").selectExpr(
        *SALE_KEY, "coddep", *_SALE_DATE_EXPRS, "load_step"
    )


def with_sale_department_and_date(rows: DataFrame) -> DataFrame:
    """Set the department and date columns from the sale-level ``home`` and ``sale_date`` columns."""
    date_exprs = {
        "datemut": "sale_date",
        "anneemut": "year(sale_date)",
        "moismut": "month(sale_date)",
    }
    return rows.drop("coddep", *date_exprs).select(
        "*", *aliased_exprs(coddep="home", **date_exprs)
    )


def priced_sales(lines: DataFrame, **min_exprs: str) -> DataFrame:
    """Like ``sales``, with the first line's position, the total price and the minimum of each of ``min_exprs``."""
    line_aggs = {name: f"min({expr})" for name, expr in min_exprs.items()}
    disposition_aggs = {name: f"min({name})" for name in min_exprs}
    dispositions = get_first_line(
        lines, DISPOSITION_KEY, "date_mutation", "price", **line_aggs
    )
    first_lines = get_first_line(
        dispositions,
        SALE_KEY,
        "date_mutation",
        valeurfonc=total_price_expr("price"),
        **disposition_aggs,
    )
    return first_lines.selectExpr("* EXCEPT (date_mutation)", *_SALE_DATE_EXPRS)


def total_price_expr(disposition_price: str) -> str:
    """Return the aggregate expression that sums disposition prices into a sale price."""
    return f"CAST(sum({disposition_price}) AS decimal(18, 2))"


def build_sales_from_first_lines(
    first_lines: DataFrame, sale_natures: DataFrame
) -> DataFrame:
    """Build sale rows from each sale's first line; natures missing from the lookup table are left null."""
    natures = sale_natures.selectExpr(
        "idnatmut", "libnatmut", "libnatmut AS nature_mutation"
    )
    return first_lines.join(
        broadcast_if_small(natures), "nature_mutation", "left"
    ).selectExpr(
        "*",
        "code_service_ch AS codservch",
        "reference_document AS refdoc",
        *_SALE_DATE_EXPRS,
    )


def build_sales(lines: DataFrame, sale_natures: DataFrame) -> DataFrame:
    """Return one row per sale with its fingerprint, nature, registry codes, department and date."""
    first_lines = get_first_line(lines, SALE_KEY, *SALE_DETAIL_COLUMNS).selectExpr(
        "*", _LOAD_STEP
    )
    return build_sales_from_first_lines(first_lines, sale_natures)


def extract_article_citations(lines: DataFrame) -> DataFrame:
    """Return the tax articles cited per sale and position, from the first batch that populates that position."""
    slots = lines.selectExpr(
        "*", f"posexplode(array({', '.join(ARTICLE_FIELDS)})) AS (slot, artcgi)"
    )
    non_null_slots = slots.filter("artcgi IS NOT NULL").selectExpr(
        "*", "slot + 1 AS ordarticgi"
    )
    citations = get_distinct_rows(non_null_slots, *SALE_KEY, "ordarticgi", "artcgi")
    return _filter_to_first_batch(citations, [*SALE_KEY, "ordarticgi"])


def build_articles(citations: DataFrame, tax_articles: DataFrame) -> DataFrame:
    """Return one row per sale and known tax article in ``citations``, keeping the lowest position."""
    deduplicated = _aggregate_by_key(
        citations,
        [*SALE_KEY, "artcgi"],
        ordarticgi="min(ordarticgi)",
        load_step="min(load_step)",
    )
    return deduplicated.join(broadcast_if_small(tax_articles), "artcgi")


def build_dispositions(lines: DataFrame) -> DataFrame:
    """Return one row per disposition (a priced clause of a sale), with the lot count from its first batch."""
    dispositions = _get_first_line_with_step(
        lines, DISPOSITION_KEY, "price AS valeurfonc"
    )
    # Unlike a join, the union costs nothing when callers don't select the lot count.
    unioned = dispositions.unionByName(_count_lots(lines), allowMissingColumns=True)
    batch_window = over_clause(
        get_shard_keys(unioned, [*DISPOSITION_KEY, "file_rank", "coddep"])
    )
    with_lot_counts = unioned.selectExpr(
        "* EXCEPT (nblot)", f"coalesce(max(nblot) {batch_window}, 0) AS nblot"
    )
    return with_lot_counts.filter("load_step IS NOT NULL")


def _count_lots(lines: DataFrame) -> DataFrame:
    """Count lots per disposition and batch.

    Listed lots are counted once per parcel. If a line declares more lots than there are lot columns,
    its declared count is used instead of the lots it lists.
    """
    overflow_condition = f"nombre_de_lots > {len(LOT_FIELDS)}"
    exploded_lots = (
        lines.filter("nombre_de_lots != 0")
        .selectExpr("*", f"posexplode(array({', '.join(LOT_FIELDS)})) AS (slot, nolot)")
        .filter("slot = 0 OR nolot IS NOT NULL")
    )
    per_lot = exploded_lots.groupBy(
        *get_shard_keys(lines, SALE_PARCEL_KEY), "file_rank", "coddep", "nolot"
    ).agg(
        *aliased_exprs(
            declared=f"sum(if(slot = 0 AND {overflow_condition}, nombre_de_lots, 0))",
            among_declared=f"bool_or({overflow_condition})",
        )
    )
    return per_lot.groupBy(
        *get_shard_keys(lines, DISPOSITION_KEY), "file_rank", "coddep"
    ).agg(
        *aliased_exprs(
            nblot="sum(declared) + count_if(nolot IS NOT NULL AND NOT among_declared)"
        )
    )


def parcels(lines: DataFrame) -> DataFrame:
    """Return one row per parcel, with its identifier split into components."""
    return get_distinct_rows(lines, "idpar").select(
        "*",
        *aliased_exprs(
            coddep="load_step.coddep",
            codcomm="substr(left(idpar, 5), length(load_step.coddep) + 1)",
            prefsect="substr(idpar, 6, 3)",
            nosect="substr(idpar, 9, 2)",
            noplan="substr(idpar, 11, 4)",
        ),
    )


def build_sale_parcels(lines: DataFrame) -> DataFrame:
    """Return one row per disposition and parcel."""
    return get_distinct_rows(lines, *SALE_PARCEL_KEY).selectExpr(
        "*", "left(idpar, 5) AS codinsee"
    )


def build_addresses(lines: DataFrame) -> DataFrame:
    """Return one row per address, deduplicated by exact match."""
    address_columns = (
        "no_voie AS novoie",
        "b_t_q AS btq",
        "type_de_voie AS typvoie",
        "code_voie AS codvoie",
        "voie",
        "codepostal",
        "commune",
    )
    return _get_first_line_with_step(
        lines, ["address_key"], *address_columns
    ).selectExpr("*", "address_key AS idadrinvar")


def build_address_links(lines: DataFrame, parent_key: Sequence[str]) -> DataFrame:
    """Return the distinct addresses of each sale parcel or unit, identified by ``parent_key``."""
    return get_distinct_rows(lines, *parent_key, "address_key").withColumnRenamed(
        "address_key", "idadrinvar"
    )


def build_units(unit_lines: DataFrame) -> DataFrame:
    """Return one row per sale parcel and unit, with each attribute's first non-null value in the first batch."""
    id_columns = ("file_name", "identifiant_local AS identloc")
    first_lines = _get_first_line_with_step(
        unit_lines,
        [*UNIT_KEY, "idloc_reel"],
        *id_columns,
        **_first_non_null_attribute_exprs(),
    )
    return first_lines.drop("file_rank", "coddep")


def deduplicate_sale_units(units: DataFrame) -> DataFrame:
    """Deduplicate ``units`` by sale and unit, keeping the first row ordered by disposition, then parcel."""
    columns = ", ".join(["idpar", "idloc_reel", *_UNIT_ATTRIBUTES])
    keys = get_shard_keys(units, [*SALE_KEY, "idloc"])
    deduplicated = units.groupBy(*keys).agg(
        *aliased_exprs(unit=f"min_by(struct({columns}), struct({_SALE_PARCEL_ORDER}))")
    )
    return deduplicated.select(*keys, "unit.*")


def build_sale_units_from_lines(unit_lines: DataFrame) -> DataFrame:
    """Return the same rows as ``deduplicate_sale_units(build_units(unit_lines))``, in one shuffle instead of two."""
    aggregates = aliased_exprs(
        idpar=f"min(struct({_SALE_PARCEL_ORDER})).idpar",
        **_first_non_null_attribute_exprs(_SALE_PARCEL_ORDER),
    )
    return unit_lines.groupBy(*SALE_KEY, "idloc", "idloc_reel").agg(*aggregates)


def _first_non_null_attribute_exprs(*order_by: str) -> dict[str, str]:
    """Return aggregates for each attribute's first non-null value in the first batch, sorting by ``order_by`` first."""
    batch_order = ", ".join([*order_by, "file_rank", "coddep"])
    return {
        name: f"min_by({field}, struct({batch_order}, {field} IS NULL, no_ligne))"
        for name, field in _UNIT_ATTRIBUTES.items()
    }


def build_volumes(lines: DataFrame) -> DataFrame:
    """Return one row per sale parcel and volume."""
    volumes = get_distinct_rows(
        lines.filter("no_volume IS NOT NULL"), *SALE_PARCEL_KEY, "no_volume"
    )
    return volumes.withColumnRenamed("no_volume", "novolume")


def build_land(lines: DataFrame) -> DataFrame:
    """Return one row per sale parcel and distinct land subdivision, from the parcel's first batch with land.

    The source repeats each subdivision once per unit on the parcel. Dividing the line counts by their greatest
    common divisor removes those duplicates and leaves the number of truly identical subdivisions.
    """
    subdivisions = _aggregate_by_key(
        lines.filter("has_land"),
        [*SALE_PARCEL_KEY, "file_rank", "coddep", "land_key"],
        n_lines="count(*)",
        area="max(surface_terrain)",
        nodcnt="min_by(nodcnt, no_ligne)",
        natcult="min_by(nature_culture, no_ligne)",
        natcultspe="min_by(nature_culture_speciale, no_ligne)",
    ).selectExpr("* EXCEPT (file_rank, coddep)", _LOAD_STEP)
    with_counts = (
        _filter_to_first_batch(subdivisions, SALE_PARCEL_KEY)
        .selectExpr(
            "*",
            f"collect_set(n_lines) {over_clause(get_shard_keys(subdivisions, SALE_PARCEL_KEY))} AS counts",
        )
        .selectExpr("*", f"n_lines div {array_gcd('counts')} AS nbsufidt")
    )
    return with_counts.selectExpr(
        "*", "land_key AS idsufinvar", "area * nbsufidt AS sterr"
    )


def build_lots(lines: DataFrame, lines_with_units: DataFrame) -> DataFrame:
    """Return one row per lot, floor area and unit, from the first batch that contains the lot."""
    lot_key = [*SALE_PARCEL_KEY, "nolot"]
    variants = get_distinct_rows(
        _explode_lots(lines_with_units), *lot_key, "scarrez", "idloc"
    )
    if SHARD_COLUMN in variants.columns:
        return _filter_to_first_batch(variants, lot_key)
    first_steps = get_distinct_rows(_explode_lots(lines), *lot_key)
    return null_safe_join(variants, first_steps, [*lot_key, "load_step"], "semi")


def _explode_lots(lines: DataFrame) -> DataFrame:
    lot_structs = ", ".join(
        f"struct(lot_{slot} AS nolot, area_{slot} AS scarrez)" for slot in SLOTS
    )
    with_lots = lines.filter(
        " OR ".join(f"{field} IS NOT NULL" for field in LOT_FIELDS)
    )
    return with_lots.selectExpr("*", f"inline(array({lot_structs}))").filter(
        "nolot IS NOT NULL"
    )


def _filter_to_first_batch(aggregated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows with the earliest ``load_step`` in each group."""
    with_first_step = aggregated.selectExpr(
        "*",
        f"min(load_step) {over_clause(get_shard_keys(aggregated, keys))} AS first_step",
    )
    return with_first_step.filter("load_step = first_step").drop("first_step")

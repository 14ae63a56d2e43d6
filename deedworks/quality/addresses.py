"""Resolve address variants to canonical addresses so that sales can be tracked by place.

Variants match if they share commune, street code, street type, house number and letter, and have similar
street names. Each is compared only with the most frequent variant in its group, avoiding pairwise
comparison. A missing street type or code is imputed if there is only one candidate within the commune.
A variant with no street name or code cannot be matched and forms its own group.
"""

from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.model.entities import get_first_line
from deedworks.model.sales_model import SalesModel
from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage

# French accented uppercase letters and their unaccented equivalents.
_ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝŸ"
_UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUYY"

# Names match if their edit distance is at most min(2, longer length / 5), or one is a whole-word prefix of the other.
_IS_SIMILAR_STREET = """
    levenshtein(street, usual) <= least(2, greatest(length(street), length(usual)) div 5)
    OR startswith(street, usual || ' ') OR startswith(usual, street || ' ')"""

# Street types that deliveries sometimes spell out, mapped to the registry's abbreviations.
_STREET_TYPE_ABBREVIATIONS = {
    "ALLEE": "ALL",
    "AVENUE": "AV",
    "BOULEVARD": "BD",
    "CHEMIN": "CHE",
    "IMPASSE": "IMP",
    "PLACE": "PL",
    "ROUTE": "RTE",
}

_STREET_NUMBER_KEYS = ("codinsee", "street_id", "kind", "no_voie", "letter")


def normalize_text_expr(text: str) -> str:
    """Return SQL that uppercases ``text``, strips accents and collapses punctuation to spaces; null if empty."""
    unaccented_expr = rf"regexp_replace(translate(upper({text}), '{_ACCENTED}', '{_UNACCENTED}'), r'\p{{M}}', '')"
    return rf"nullif(trim(regexp_replace({unaccented_expr}, r'[^\p{{L}}\p{{N}}]+', ' ')), '')"


def resolve_canonical_addresses(lines_df: DataFrame) -> DataFrame:
    """Map each ``address_key`` in the kept lines to a ``place_id``, the key of its most frequent variant."""
    address_cols = (
        "left(idpar, 5) AS codinsee",
        "no_voie",
        "b_t_q",
        "type_de_voie",
        "code_voie",
        "voie",
    )
    variants_df = get_first_line(
        lines_df, ["address_key"], *address_cols, n_lines="count(*)"
    ).select(
        "address_key",
        "codinsee",
        "no_voie",
        *aliased_exprs(
            letter=normalize_text_expr("b_t_q"),
            code=f"lpad({normalize_text_expr('code_voie')}, greatest(4, length(trim(code_voie))), '0')",
            kind=normalize_text_expr("type_de_voie"),
            street=normalize_text_expr("voie"),
            preference="struct(voie IS NULL AS unnamed, -n_lines AS rarity, address_key)",
        ),
    )
    variants_df = stage(
        variants_df.replace(_STREET_TYPE_ABBREVIATIONS, subset="kind"), "spellings"
    )
    street_id_expr = "coalesce(code, concat('name:', street), concat('key:', address_key)) AS street_id"
    imputed_df = stage(
        _impute_street_fields(variants_df).selectExpr(
            "* EXCEPT (code)", street_id_expr
        ),
        "doors",
    )

    top_names_df = imputed_df.groupBy(*_STREET_NUMBER_KEYS).agg(
        *aliased_exprs(usual="min_by(street, preference)")
    )
    resolved_df = null_safe_join(
        imputed_df, top_names_df, _STREET_NUMBER_KEYS
    ).selectExpr(
        *_STREET_NUMBER_KEYS,
        "address_key",
        "preference",
        f"if(street IS NULL OR {_IS_SIMILAR_STREET}, usual, street) AS street",
    )
    resolved_df = stage(resolved_df, "places")
    place_keys = [*_STREET_NUMBER_KEYS, "street"]
    places_df = resolved_df.groupBy(*place_keys).agg(
        *aliased_exprs(place_id="min(preference).address_key", n_variants="count(*)")
    )
    return null_safe_join(resolved_df, places_df, place_keys).select(
        "address_key", "place_id", "codinsee", "street", "n_variants"
    )


def _impute_street_fields(variants_df: DataFrame) -> DataFrame:
    """Impute missing street types and codes, once per distinct street rather than per address."""
    variants_df = variants_df.selectExpr(
        "*", "struct(codinsee, code, kind, street) AS given"
    )
    streets_df = stage(
        variants_df.select("given").distinct().select("given", "given.*"), "streets"
    )
    streets_df = _fill_from_group(streets_df, "kind", ["codinsee", "code"])
    streets_df = _fill_from_group(streets_df, "kind", ["codinsee", "street"])
    streets_df = _fill_from_group(streets_df, "code", ["codinsee", "kind", "street"])
    return (
        variants_df.drop("code", "kind")
        .join(streets_df.select("given", "code", "kind"), "given")
        .drop("given")
    )


def _fill_from_group(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Fill nulls in ``column`` where the ``keys`` group has one distinct value and its last key is not null."""
    agg_exprs = aliased_exprs(
        agreed=f"if(min({column}) = max({column}), min({column}), NULL)"
    )
    fill_values_df = df.filter(f"{keys[-1]} IS NOT NULL").groupBy(*keys).agg(*agg_exprs)
    select_exprs = (
        f"* EXCEPT ({column}, agreed)",
        f"coalesce({column}, agreed) AS {column}",
    )
    return stage(
        null_safe_join(df, fill_values_df, keys).selectExpr(*select_exprs), "spellings"
    )


def aggregate_sales_by_place(model: SalesModel) -> DataFrame:
    """Return each address variant with its place and that place's sale count and first and last sale dates."""
    places_df, dated_lines_df = run_concurrently(
        model.lines.sparkSession,
        lambda: stage(resolve_canonical_addresses(model.lines), "addresses"),
        model.dated_lines,
    )
    sales_by_place = dated_lines_df.join(
        places_df.select("address_key", "place_id"), "address_key"
    ).groupBy("place_id")
    sales_by_place = sales_by_place.agg(
        *aliased_exprs(
            n_sales="count(DISTINCT idmutinvar)",
            first_date="min(datemut)",
            last_date="max(datemut)",
        )
    )
    return null_safe_join(places_df, sales_by_place, ["place_id"]).withColumnRenamed(
        "address_key", "idadrinvar"
    )

"""Profile deliveries, track changes between them, and report the load outcome of their lines."""

import re
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame

from deedworks.fields import ARTICLE_FIELDS, REGISTRY_FIELDS
from deedworks.functions.codes import (
    DEED_ID,
    filter_with_department,
    with_normalized_codes,
    with_department,
)
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.values import is_decimal, with_derived_columns
from deedworks.model.blocks import rebuild_blocks
from deedworks.model.kept_lines import select_lines
from deedworks.operators.groups import over_clause
from deedworks.operators.joins import null_safe_join, union_all
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import stage
from deedworks.sources.dictionary import DeclaredField, read_dictionary

# Maps each lookup table to its code column and the source fields that reference it.
_CODED_FIELDS = {
    "sale_natures": ("libnatmut", ("nature_mutation",)),
    "tax_articles": ("artcgi", ARTICLE_FIELDS),
    "land_uses": ("natcult", ("nature_culture",)),
    "special_land_uses": ("natcultspe", ("nature_culture_speciale",)),
    "unit_types": ("codtyploc", ("code_type_local",)),
}

# Columns that determine whether two lines of a deed are equal, regardless of source formatting.
_CONTENT_COLUMNS = (
    "date_mutation",
    "no_disposition",
    "idpar",
    "price",
    "unit_key",
    "land_key",
)

# Whole-stage codegen is limited to 100 values per aggregation. Each pass reads only its own columns.
_FIELDS_PER_PASS = 22


def count_line_outcomes(lines_df: DataFrame) -> DataFrame:
    """Count lines per file and department: loaded into that or another department, superseded, or unassigned."""
    assigned_df = select_lines(lines_df).lines.selectExpr(
        "file_name",
        "file_rank",
        "coddep AS line_coddep",
        "if(kept, idmutinvar, NULL) AS idmutinvar",
    )
    counts_df = stage(assigned_df.groupBy(*assigned_df.columns).count(), "sale-shares")
    sale_depts = counts_df.filter("idmutinvar IS NOT NULL").groupBy("idmutinvar")
    sale_depts = sale_depts.agg(
        *aliased_exprs(sale_coddep="min(struct(file_rank, line_coddep)).line_coddep")
    )
    no_dept_df = (
        lines_df.filter("code_departement IS NULL").groupBy("file_name").count()
    )
    routed_df = null_safe_join(counts_df, sale_depts, ["idmutinvar"]).unionByName(
        no_dept_df, allowMissingColumns=True
    )
    outcome_expr = """CASE
        WHEN line_coddep IS NULL THEN 'no_department'
        WHEN sale_coddep IS NULL THEN 'superseded'
        WHEN sale_coddep = line_coddep THEN 'home'
        ELSE 'elsewhere'
    END"""
    return routed_df.groupBy("file_name", "line_coddep", "sale_coddep").agg(
        *aliased_exprs(
            outcome=outcome_expr, n_lines="sum(count)", n_sales="count(idmutinvar)"
        )
    )


def profile_fields(lines_df: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    """Count nulls and values that are too long or invalid for the declared type, per file and source field.

    Fields are profiled together in wide aggregations, so only the one result row per file is unpivoted.
    """
    schema = (
        "field_name string, n_lines bigint, n_null bigint, n_bad bigint, max_length int"
    )
    metric_exprs = [
        _field_metrics_expr(field) for field in read_dictionary(dictionary_df)
    ]
    profiles_df = union_all(
        lines_df.groupBy("file_name").agg(
            *aliased_exprs(fields=f"array({', '.join(batch)})::array<struct<{schema}>>")
        )
        for batch in list(batched(metric_exprs, _FIELDS_PER_PASS)) or [()]
    )
    return profiles_df.selectExpr("file_name", "inline(fields)")


def _field_metrics_expr(field: DeclaredField) -> str:
    text = f"string({field.name})"
    is_invalid = "false"
    max_length = "int(NULL)"
    if varchar_match := re.fullmatch(r"varchar\((\d+)\)", field.declared_type):
        is_invalid = f"length({text}) > {varchar_match[1]}"
        max_length = f"max(length({text}))"
    elif field.declared_type == "numeric":
        is_invalid = f"NOT {is_decimal(text)}"
    return f"struct('{field.name}', count(*), count(*) - count({field.name}), count_if({is_invalid}), {max_length})"


def find_unknown_codes(
    lines_df: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Find codes in the deliveries that are missing from the given lookup tables, with usage statistics."""
    known_df = union_all(
        lookup_df.selectExpr(
            f"'{name}' AS lookup", f"string({_CODED_FIELDS[name][0]}) AS code"
        )
        for name, lookup_df in lookups.items()
    )
    stack_args = []
    for name in lookups:
        fields = _CODED_FIELDS[name][1]
        for index, field in enumerate(fields):
            is_duplicate = " OR ".join(
                ["false", *(f"{field} = {other}" for other in fields[:index])]
            )
            stack_args.append(f"'{name}', if({is_duplicate}, NULL, string({field}))")
    codes_df = lines_df.selectExpr(
        "file_name",
        "date_mutation",
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (lookup, code)",
    )
    unknown_df = codes_df.filter("code IS NOT NULL").join(
        broadcast_if_small(known_df), ["lookup", "code"], "anti"
    )
    return unknown_df.groupBy("lookup", "code").agg(
        *aliased_exprs(
            n_lines="count(*)",
            n_files="count(DISTINCT file_name)",
            first_date="min(date_mutation)",
            last_date="max(date_mutation)",
        )
    )


def diff_deed_versions(lines_df: DataFrame) -> DataFrame:
    """Count the distinct lines added and removed in each version of a registry deed since the previous one."""
    registry_df = lines_df.selectExpr("*", f"{DEED_ID} AS idmutinvar").filter(
        "code_service_ch IS NOT NULL AND reference_document IS NOT NULL"
    )
    version_keys = ["idmutinvar", "file_name"]
    contents = with_derived_columns(
        with_normalized_codes(with_department(registry_df))
    ).groupBy(*version_keys, *_CONTENT_COLUMNS)
    contents = stage(
        contents.agg(*aliased_exprs(n_lines="count(*)", arrival="min(received_at)")),
        "contents",
    )

    window_clause = over_clause(["idmutinvar"], "arrival, file_name")
    agg_exprs = aliased_exprs(
        n_lines="sum(n_lines)", n_contents="count(*)", arrival="min(arrival)"
    )
    window_exprs = aliased_exprs(
        version=f"row_number() {window_clause}",
        previous_file=f"lag(file_name) {window_clause}",
        previous_contents=f"lag(n_contents, 1, 0) {window_clause}",
    )
    versions_df = stage(
        contents.groupBy(*version_keys).agg(*agg_exprs).select("*", *window_exprs),
        "versions",
    )

    resent_df = contents.join(
        versions_df.filter("version > 1").select(*version_keys, "previous_file"),
        version_keys,
    )
    previous_df = contents.withColumnRenamed("file_name", "previous_file")
    unchanged_df = null_safe_join(
        resent_df,
        previous_df,
        ["idmutinvar", "previous_file", *_CONTENT_COLUMNS],
        "semi",
    )
    diff_df = versions_df.join(
        unchanged_df.groupBy(*version_keys).count(), version_keys, "left"
    ).selectExpr(
        "idmutinvar",
        "version",
        "file_name",
        "n_lines",
        "n_contents - coalesce(count, 0) AS n_added",
        "previous_contents - coalesce(count, 0) AS n_removed",
    )
    change_expr = "CASE WHEN version = 1 THEN 'first' WHEN n_added + n_removed = 0 THEN 'same' ELSE 'revised' END"
    return diff_df.selectExpr("*", f"{change_expr} AS change")


def compute_block_accuracy(lines_df: DataFrame) -> DataFrame:
    """Count the actual deeds that block reconstruction splits or merges, per registry extract and department."""
    blocks = rebuild_blocks(lines_df, fingerprints=False)
    labelled_df = blocks.label(
        filter_with_department(lines_df), "block_start", "n_lines AS block_lines"
    )
    deed_keys = ("file_name", "coddep", *REGISTRY_FIELDS)
    deeds_df = (
        labelled_df.filter(f"{DEED_ID} IS NOT NULL")
        .groupBy(*deed_keys, "block_start", "block_lines")
        .count()
        .groupBy(*deed_keys)
        .agg(
            *aliased_exprs(split="count(*) > 1", merged="bool_or(count < block_lines)")
        )
    )
    exact_count_expr = "count_if(NOT split AND NOT merged)"
    return deeds_df.groupBy("file_name", "coddep").agg(
        *aliased_exprs(
            n_deeds="count(*)",
            n_split="count_if(split)",
            n_merged="count_if(merged)",
            n_exact=exact_count_expr,
            exact_share=f"{exact_count_expr} / count(*)",
        )
    )

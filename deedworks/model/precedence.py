"""Determine the file load order, which decides which version of a duplicated sale is kept."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from deedworks.functions.codes import DEPARTMENT
from deedworks.functions.expressions import aliased_exprs
from deedworks.operators.numbering import assign_sorted_row_numbers

# Files are ranked by these columns in descending order: registry extracts first, then newer files.
PRECEDENCE_COLUMNS = ("registry", "max_date", "file_name")


def profile_files(lines: DataFrame) -> DataFrame:
    """Return each file's line count, departments, latest date and whether its first line has registry codes."""
    has_registry_codes = (
        "code_service_ch IS NOT NULL AND reference_document IS NOT NULL"
    )
    per_department = lines.groupBy("file_name", "code_departement").agg(
        *aliased_exprs(
            first_line="min(no_ligne)",
            first_coded_line=f"min(if({has_registry_codes}, no_ligne, NULL))",
            n_lines="count(*)",
            max_date="max(date_mutation)",
        )
    )
    return per_department.groupBy("file_name").agg(
        *aliased_exprs(
            registry="min(first_line) <=> min(first_coded_line)",
            n_lines="sum(n_lines)",
            departments=f"sort_array(collect_set({DEPARTMENT}))",
            max_date="max(max_date)",
        )
    )


def rank_files(lines: DataFrame, first_rank: int = 1) -> DataFrame:
    """Return file profiles with a consecutive ``file_rank``; the lowest rank is loaded first and takes precedence."""
    order = [desc(column) for column in PRECEDENCE_COLUMNS]
    ranked = assign_sorted_row_numbers(
        profile_files(lines), order, "file_rank", first_rank
    )
    return ranked.selectExpr("* EXCEPT (file_rank)", "int(file_rank) AS file_rank")

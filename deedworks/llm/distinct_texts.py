"""A corpus deduplicated by exact text, for operators that make multiple passes over the texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.documents import ROW_KEY, select_texts
from deedworks.operators.buckets import read_buckets, write_buckets
from deedworks.operators.numbering import assign_sorted_row_numbers
from deedworks.operators.staging import new_scratch_path

TEXT_DIGEST = "unhex(sha2(text, 256))"

_SCHEMA = "digest binary, text string, doc_id bigint, copies bigint, row_key string"


class DistinctTexts:
    """Distinct texts, staged in buckets so that results can be joined to them without shuffling the text.

    ``index`` has one narrow row per text: its ``digest``, its number of ``copies``, the ``doc_id`` and
    ``row_key`` of its first occurrence, and ``text_no``, a row number ordered by that id.
    Null ids sort last, and ties between texts with the same id are broken by digest.
    """

    def __init__(self, docs: DataFrame):
        spark = docs.sparkSession
        grouped = select_texts(docs).groupBy(F.expr(TEXT_DIGEST).alias("digest"))
        texts = grouped.agg(
            *aliased_exprs(text="first(text)", doc_id="min(doc_id)", copies="count(*)")
        )
        path = new_scratch_path(spark, "texts")
        num_buckets = write_buckets(
            texts.selectExpr("*", f"{ROW_KEY} AS row_key"), "digest", path
        )
        bucketed = read_buckets(spark, path, _SCHEMA, "digest", num_buckets)
        self._texts = bucketed.select("digest", "text")
        self.index = assign_sorted_row_numbers(
            bucketed.drop("text"), [asc_nulls_last("doc_id"), "digest"], "text_no"
        )

    def texts(self, results: DataFrame | None = None, how: str = "inner") -> DataFrame:
        """Return ``text_no``, ``copies`` and ``text`` per text, optionally joined to ``results`` on ``text_no``."""
        df = self.index.select("text_no", "digest", "copies")
        if results is not None:
            df = df.join(results, "text_no", how)
        return df.join(self._texts.hint("merge"), "digest").drop("digest")


def collect_per_text(df: DataFrame, **exprs: str) -> DataFrame:
    """Collect each expression into a list per ``text_no``. List sizes are bounded by the length of the text."""
    aggregations = {name: f"collect_list({expr})" for name, expr in exprs.items()}
    return (
        df.repartition("text_no").groupBy("text_no").agg(*aliased_exprs(**aggregations))
    )

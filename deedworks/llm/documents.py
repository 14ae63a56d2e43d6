"""Corpus table readers, plus SQL expressions and join helpers shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedworks.operators.joins import null_safe_join
from deedworks.sources.filesystem import escape_glob

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

# Surrogate key that distinguishes rows even when ids are null or duplicated. It is never null, and documents
# with the same text but different ids get different keys, so joins on it are not skewed.
ROW_KEY = "concat_ws(':', doc_id, xxhash64(coalesce(text, '')))"

_NUM_SALTS = 256


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus stored as ``<data_dir>/documents.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/documents.parquet"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdicts stored as ``<data_dir>/labels.parquet``: ``quality`` 0 or 1 for some ``doc_id``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/labels.parquet"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns from ``<data_dir>/conversations.parquet``."""
    return spark.read.parquet(escape_glob(f"{data_dir}/conversations.parquet"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def sql_let(body: str, **bindings: str) -> str:
    """Build a SQL expression that evaluates ``body`` with let bindings; later bindings may reference earlier ones.

    Each binding is evaluated once, whereas a column that Spark inlines into a lambda is re-evaluated
    for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``right`` to ``left``, salting on ``salt_by`` to spread skewed keys across tasks.

    A ``right`` row is replicated only for the salts that occur with its key, so rare keys cost no more than
    in a plain join. ``left`` is read twice and should be staged.
    """
    salted = left.selectExpr("*", f"pmod(xxhash64({salt_by}), {_NUM_SALTS}) AS _salt")
    replicated = null_safe_join(
        salted.select(*keys, "_salt").distinct(), right, keys, "inner"
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def filter_by_row_keys(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one document per ``row_key`` in ``row_keys``, keeping the first in sort order if several share a key."""
    keyed = docs.selectExpr(*DOCUMENT_COLUMNS, f"{ROW_KEY} AS row_key")
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(*reversed(DOCUMENT_COLUMNS))
    )
    matched = keyed.join(row_keys.select("row_key"), "row_key", "semi")
    return (
        matched.withColumn("place", row_number)
        .filter("place = 1")
        .select(*DOCUMENT_COLUMNS)
    )

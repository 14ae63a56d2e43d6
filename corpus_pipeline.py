"""Pipeline that turns a raw corpus into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages but the
last return the five document columns and drop any others. Null text is treated as empty, nulls in other
columns are passed through, and empty input produces empty output. Texts are never truncated, regardless
of length. When deduplication keeps one row per group, null ids sort last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from deedworks.llm.documents import (
    DOCUMENT_COLUMNS,
    filter_by_row_keys,
    read_documents,
    read_labels,
)
from deedworks.llm.exact_dedup import find_exact_duplicates
from deedworks.llm.jaccard_join import cluster_near_duplicates
from deedworks.llm.packing import chunk_documents, pack_pieces
from deedworks.llm.queries import END_ID, PACKING_VOCABULARY
from deedworks.llm.resampling import resample_by_labels
from deedworks.llm.sanitise import sanitise_documents
from deedworks.llm.tokenizing import get_vocabulary_path
from deedworks.operators.staging import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample in favour of documents like those labelled good; duplicate rows are kept or dropped together."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return docs.filter(resample_by_labels(docs, read_labels(spark, sf_dir)).accepts)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return filter_by_row_keys(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicate texts."""
    return filter_by_row_keys(
        docs, cluster_near_duplicates(docs, count_links=False).filter("kept")
    )


def mask_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and sensitive terms in every row, and recompute ``n_chars``."""
    masked_df = sanitise_documents(docs.select(*DOCUMENT_COLUMNS))
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into checksummed chunks of token ids and pack them into 4,096-token sequences."""
    chunks_df = chunk_documents(docs, get_vocabulary_path(PACKING_VOCABULARY), END_ID)
    return pack_pieces(chunks_df).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", mask_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs

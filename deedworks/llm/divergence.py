"""Measure how far each source's term distribution diverges from its language's and from every other source's.

Tasks count terms with Arrow compute kernels and hash-partition their partial counts by term into shards,
serialized as compressed Arrow tables. Even a very large language or source is spread over all shards,
and each shard holds all counts for its terms. The chi-square divergence is a sum over terms, so each
merged shard computes a partial sum. All arithmetic is on integers, and results do not depend on the sharding.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import (
    counts_to_offsets,
    flatten_bytes,
    hash_ranges,
    split_batches,
)
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.groups import (
    repartition_round_robin,
    top_n_per_group,
    over_clause,
)
from deedworks.operators.staging import stage

MIN_DOCS, TOP_TERMS = 3, 200

# Matches runs of non-letter ASCII characters.
_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

_SLICE_BYTES = 4 << 20
_PENDING_ROWS = 1 << 19
_TERM_KEYS = ["source", "term"]


@with_scratch_cleanup
def compute_source_divergence(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    shards: int | None = None,
) -> DataFrame:
    """For each ``lang`` and ``source``, rank the other sources by divergence and list its most overrepresented terms.

    For each source, and each language overall, the V terms retained by ``count_terms`` get a weight in parts
    per billion, p = 1 + floor(10^9 (count + 1) / (N + V)), where N is the total term count. Given a reference
    weight q, a term contributes floor((p - q)^2 / q). Output rows have an ``item``, a ``value`` and a ``part``:

    - pair: every other source in the language, with the sum over all V terms, or 0 if there are no terms;
    - term: the ``top_terms`` that occur in the source and have a higher weight there than in the language.

    ``rank`` starts at 1 within each source and part, ordered by descending value and then by the item's bytes.
    A null language, source or text is treated as an empty string, and sources without terms are still compared.
    Ids are ignored, so every row counts as a document, including duplicates. Empty input returns no rows.
    """
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = count_terms(docs, min_docs, shards)

    def compare_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare_shard(pa.Table.from_batches(batches), top_terms)

    # Replicate each language's denominators to every shard, in the count column of rows with a null term.
    all_shards_expr = f"explode(sequence(0, {shards - 1})) AS shard"
    denominators = _compute_denominators(docs, counts).selectExpr(
        "*", all_shards_expr, "string(NULL) AS term"
    )
    grouped = repartition_round_robin(
        counts.unionByName(denominators), "shard", shards
    ).groupBy("shard", "lang")
    partials = stage(
        grouped.applyInArrow(
            compare_sources,
            "lang string, source string, part string, item string, value bigint",
        ),
        "shares",
    )
    rank_keys = ["lang", "source", "part"]
    order_by = "value DESC, item"
    pairs = (
        partials.filter("part = 'pair'")
        .groupBy(*rank_keys, "item")
        .agg(*aliased_exprs(value="sum(value)"))
    )
    pairs = pairs.selectExpr(
        "*", f"row_number() {over_clause(rank_keys, order_by)} AS rank"
    )
    # Each shard emits its top terms. Take a salted top-N first so that no task ranks all candidates of a source.
    candidates = partials.filter("part = 'term'").selectExpr(
        "*", f"pmod(xxhash64(item), {math.isqrt(shards)}) AS heat"
    )
    top_per_salt = top_n_per_group(
        candidates, [*rank_keys, "heat"], order_by, top_terms
    ).select(*partials.columns)
    return pairs.union(top_n_per_group(top_per_salt, rank_keys, order_by, top_terms))


@with_scratch_cleanup
def count_terms(docs: DataFrame, min_docs: int, shards: int) -> DataFrame:
    """Return the ``count`` of each ``term`` per ``lang`` and ``source``; language totals have a null source.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. It is retained if it occurs
    in at least ``min_docs`` documents of the language. A task holds one ``shard`` of one language at a time.
    """

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tables = (
            pa.ipc.open_stream(blob.as_buffer()).read_all()
            for batch in batches
            for blob in batch["counts"]
        )
        frequent_terms = _filter_by_min_docs(_merge_partial_counts(tables), min_docs)
        return iter(
            _with_constant_columns(
                frequent_terms, shard=key[0], lang=key[1]
            ).to_batches(1 << 16)
        )

    partial_counts = _prepare_documents(docs).mapInArrow(
        partial(_count_partition, shards), "shard int, lang string, counts binary"
    )
    grouped = repartition_round_robin(partial_counts, "shard", shards).groupBy(
        "shard", "lang"
    )
    return grouped.applyInArrow(
        merge_shard, "shard int, lang string, source string, term string, count bigint"
    )


def compute_scaled_weights(counts: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    """Compute 1 + floor(10^9 (count + 1) / denominator) by long division, exact up to 9 * 10^15 words."""
    weights, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, denominators)
        weights = 1000 * weights + digits
    return weights + 1


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return docs.select(
        *aliased_exprs(
            **{
                name: f"coalesce(string({name}), '')"
                for name in ("lang", "source", "text")
            }
        )
    )


def _compute_denominators(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Return N + V as ``count`` for each source in ``docs``, and for each language with a null source."""
    groups = _prepare_documents(docs).selectExpr(
        "lang", "explode(array(source, NULL)) AS source", "bigint(NULL) AS count"
    )
    grouped = groups.union(counts.select(*groups.columns)).groupBy("lang", "source")
    vocab_size_expr = f"max(terms) {over_clause(['lang'])}"
    return grouped.agg(
        *aliased_exprs(words="coalesce(sum(count), 0)", terms="count(count)")
    ).selectExpr("lang", "source", f"greatest(words + {vocab_size_expr}, 1) AS count")


def _count_partition(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in split_batches(batches, _SLICE_BYTES):
        pending.append(_count_slice(batch))
        if sum(map(len, pending)) >= _PENDING_ROWS:
            yield from _dealt(pending, shards)
            pending = []
    yield from _dealt(pending, shards)


def _count_slice(batch: pa.RecordBatch) -> pa.Table:
    """Compute term frequency (``count``) and document frequency (``docs``) per language, source and term."""
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(batch["text"]).cast(pa.binary()), _SEPARATORS
    )
    terms, langs, sources = map(
        pc.dictionary_encode, (tokens.flatten(), batch["lang"], batch["source"])
    )
    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens).cast(pa.int32()), "term": terms.indices}
    )
    doc_terms = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    doc_terms = doc_terms.filter(
        pc.not_equal(doc_terms["term"], terms.dictionary.index(b""))
    )
    codes = {
        name: column.indices.take(doc_terms["row"])
        for name, column in (("lang", langs), ("source", sources))
    }
    ones = np.ones(len(doc_terms), np.int64)
    encoded = _sum_counts(
        [
            pa.table(
                codes
                | {
                    "term": doc_terms["term"],
                    "count": doc_terms["count_all"],
                    "docs": ones,
                }
            )
        ]
    )
    decoded = {
        name: column.dictionary.take(encoded[name])
        for name, column in zip(("lang", *_TERM_KEYS), (langs, sources, terms))
    }
    return pa.table(decoded | {"count": encoded["count"], "docs": encoded["docs"]})


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    """Concatenate the tables and sum the last two columns, grouping by all other columns."""
    combined = pa.concat_tables(tables)
    *keys, count_col, docs_col = combined.column_names
    sums = combined.group_by(keys, use_threads=False).aggregate(
        [(count_col, "sum"), (docs_col, "sum")]
    )
    return sums.select([*keys, f"{count_col}_sum", f"{docs_col}_sum"]).rename_columns(
        combined.column_names
    )


def _dealt(pending: list[pa.Table], shards: int) -> Iterator[pa.RecordBatch]:
    """Hash-partition counts by term into one row per shard and language, with ``counts`` as compressed Arrow IPC."""
    if not sum(map(len, pending)):
        return
    (counts,) = _sum_counts(pending).combine_chunks().to_batches()
    data, offsets = flatten_bytes(counts["term"])
    shard_ids = (
        hash_ranges(data, offsets[:-1], offsets[1:]) % np.uint64(shards)
    ).astype(np.int32)
    partition_keys = (
        pc.dictionary_encode(counts["lang"]).indices.to_numpy().astype(np.int64)
        * shards
        + shard_ids
    )
    order = np.argsort(partition_keys, kind="stable")
    starts = np.flatnonzero(np.diff(partition_keys[order], prepend=-1))
    sorted_counts = counts.drop_columns("lang").take(order)
    payloads = []
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for start, end in pairwise([*starts, len(order)]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, sorted_counts.schema, options=options) as stream:
            stream.write_batch(sorted_counts[start:end])
        payloads.append(sink.getvalue().to_pybytes())
    first_rows = order[starts]
    yield pa.record_batch(
        {
            "shard": shard_ids[first_rows],
            "lang": counts["lang"].take(first_rows),
            "counts": payloads,
        }
    )


def _merge_partial_counts(partial_counts: Iterable[pa.Table]) -> pa.Table:
    """Sum partial counts incrementally, so that the buffer never grows much larger than the result."""
    tables, buffered_rows = [], 0
    for table in partial_counts:
        tables.append(table)
        buffered_rows += len(table)
        if buffered_rows > max(len(tables[0]), _PENDING_ROWS):
            tables, buffered_rows = [_sum_counts(tables)], 0
    return _sum_counts(tables)


def _filter_by_min_docs(counts: pa.Table, min_docs: int) -> pa.Table:
    totals = _sum_counts([counts.drop_columns("source")])
    totals = totals.filter(pc.greater_equal(totals["docs"], min_docs))
    source_counts = counts.filter(
        pc.is_in(counts["term"], totals["term"].combine_chunks())
    )
    combined = pa.concat_tables(
        [
            source_counts,
            _with_constant_columns(totals, source=pa.scalar(None, pa.string())),
        ]
    )
    terms = combined["term"].combine_chunks().view(pa.string())
    return pa.table(
        {"source": combined["source"], "term": terms, "count": combined["count"]}
    )


def _with_constant_columns(table: pa.Table, **values: pa.Scalar | str) -> pa.Table:
    constants = {name: pa.repeat(value, len(table)) for name, value in values.items()}
    return pa.table(constants | dict(zip(table.column_names, table.columns)))


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare_shard(shard: pa.Table, top_terms: int) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial divergences from the other sources, and its top terms in this shard.

    Avoids materializing a term-by-source matrix. Each source is first compared with the others as if all their
    counts were zero, which needs only its distinct weights. The result is then corrected for their nonzero counts.
    """
    groups = shard.filter(pc.is_null(shard["term"])).sort_by("source")
    source_names = groups["source"].combine_chunks()
    denominators = groups["count"].to_numpy()
    entries = shard.filter(pc.is_valid(shard["term"]))
    entries = entries.append_column(
        "owner", pc.index_in(entries["source"], source_names)
    ).sort_by("owner")
    group_ids = entries["owner"].to_numpy()
    terms = entries["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()
    offsets = np.searchsorted(group_ids, np.arange(len(source_names) + 1))
    weights = compute_scaled_weights(
        entries["count"].to_numpy(), denominators[group_ids]
    )
    unseen_weights = compute_scaled_weights(0, denominators)

    def densify_weights(group_id: int) -> tuple[np.ndarray, np.ndarray]:
        group_slice = slice(offsets[group_id], offsets[group_id + 1])
        dense = np.full(len(terms.dictionary), unseen_weights[group_id])
        dense[term_ids[group_slice]] = weights[group_slice]
        return term_ids[group_slice], dense

    # The language-level group has a null source, so it sorts last.
    source_ids, (_, lang_weights), entry_unseen_weights = (
        np.arange(len(source_names) - 1),
        densify_weights(len(source_names) - 1),
        unseen_weights[group_ids],
    )
    for source_id in source_ids:
        observed_terms, source_weights = densify_weights(source_id)
        aligned_weights = source_weights[term_ids]
        corrections = np.diff(
            counts_to_offsets(
                _chi_square(aligned_weights, weights)
                - _chi_square(aligned_weights, entry_unseen_weights)
            )[offsets]
        )
        distinct_weights, frequencies = np.unique(source_weights, return_counts=True)
        divergences = corrections + frequencies @ _chi_square(
            distinct_weights[:, None], unseen_weights
        )
        other_ids = np.delete(source_ids, source_id)
        overrepresented = observed_terms[
            source_weights[observed_terms] > lang_weights[observed_terms]
        ]
        term_scores = pa.table(
            {
                "item": terms.dictionary.take(overrepresented),
                "value": _chi_square(source_weights, lang_weights)[overrepresented],
            }
        )
        parts = {
            "pair": pa.table(
                {"item": source_names.take(other_ids), "value": divergences[other_ids]}
            ),
            "term": term_scores.sort_by(
                [("value", "descending"), ("item", "ascending")]
            )[:top_terms],
        }
        for part, table in parts.items():
            yield from _with_constant_columns(
                table, lang=shard["lang"][0], source=source_names[source_id], part=part
            ).to_batches()

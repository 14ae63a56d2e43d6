"""Jaccard similarity join on the word n-gram sets of documents, using MinHash LSH banding.

Texts whose signatures match in any band are candidates. Candidate pairs are never materialized, since
the row count would be quadratic for a large group of near duplicates. Instead each text is assigned to a
*block* of bounded size, mostly with its own group, and is replicated as a probe to the other blocks with
which it shares a band. A task takes one block and a bounded batch of probes and compares their full n-gram
sets as a matrix product. Every candidate pair is compared in exactly one task, and no bucket is capped.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.batches import (
    GOLDEN_RATIO_64,
    WordBatch,
    expand_counts,
    mix64,
    split_batches,
)
from deedworks.llm.distinct_texts import TEXT_DIGEST, DistinctTexts
from deedworks.llm.documents import ROW_KEY, salted_left_join, select_texts
from deedworks.llm.workspace import with_scratch_cleanup
from deedworks.operators.components import connected_components
from deedworks.operators.joins import null_safe_join
from deedworks.operators.staging import stage, stage_with_metrics

_MAX_MATRIX_CELLS = 1 << 22
_SUMMARY_SCHEMA = "text_no bigint, links bigint, root bigint"

# Groups with at least this many blocks justify an extra pass that may avoid cross-block comparisons.
_PROBED_BLOCKS = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts are linked if the Jaccard similarity of their ``words``-grams is at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. A block holds about ``block_texts`` texts or ``block_grams`` n-grams, whichever
    limit is reached first.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_texts: int = 512
    block_grams: int = 1 << 19

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) that reach the recall with the most rows per band, minimizing false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
        for rows_per_band in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** num_bands >= self.recall:
                    return num_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


@with_scratch_cleanup
def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id``, ``n_links``, ``class_size``, ``kept`` and ``row_key`` for each input row.

    ``n_links`` counts the other rows that are similar to this one, including exact duplicates. A cluster
    is a connected component of the links; ``class_id`` is its smallest id, and that row is ``kept``. A text
    shorter than an n-gram counts as one n-gram, so texts without words form one cluster. Null ids sort
    last, different texts with the same id are ordered by their SHA-256, and duplicate rows are linked
    to each other and get the same result.

    Texts very similar to the leader of a large group are linked without pairwise comparison.
    With ``count_links=False`` the clusters are the same, but ``n_links`` is omitted. Texts already known
    to be connected then need no comparison, so the cost is linear even for a loosely similar group.
    """
    corpus = DistinctTexts(docs)
    blocks = _CandidateBlocks(corpus, similarity)
    prepass_summaries = (
        blocks.link_cores() if count_links else blocks.connect_large_families()
    )
    summaries = stage(blocks.compare(_summary, _SUMMARY_SCHEMA), "links")
    if prepass_summaries is not None:
        summaries = summaries.union(prepass_summaries)
    linked = stage(
        summaries.groupBy("text_no").agg(
            *aliased_exprs(links="sum(links)", node="string(min(root))")
        ),
        "linked",
    )
    # Each task has already merged its local components, so only texts linked in several tasks add edges.
    edges = summaries.join(linked, "text_no").selectExpr(
        "string(root) AS a", "node AS b"
    )
    labelled = salted_left_join(
        linked, connected_components(edges), ["node"], "text_no"
    )
    texts = corpus.index.join(labelled, "text_no", "left").selectExpr(
        *corpus.index.columns,
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(bigint(component), bigint(node), text_no) AS class",
    )
    texts = stage(texts, "classes")
    clusters = texts.groupBy("class").agg(
        *aliased_exprs(
            class_id="min(doc_id)",
            class_size="sum(copies)",
            kept_key="min_by(row_key, text_no)",
        )
    )
    assignments = salted_left_join(
        texts.select("digest", "n_links", "class"), clusters, ["class"], "digest"
    )
    rows = select_texts(docs).selectExpr(
        "doc_id", f"{ROW_KEY} AS row_key", f"{TEXT_DIGEST} AS digest"
    )
    return salted_left_join(
        stage(rows, "digests"), assignments, ["digest"], "row_key"
    ).selectExpr(
        "doc_id",
        "class_id",
        *["n_links"] * count_links,
        "class_size",
        "row_key = kept_key AS kept",
        "row_key",
    )


@with_scratch_cleanup
def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and the ``jaccard`` similarity for each similar pair of distinct texts.

    A text is identified by the smallest id among its exact duplicates. The output is quadratic in the
    size of a group of near duplicates, which ``cluster_near_duplicates`` avoids.
    """
    corpus = DistinctTexts(docs)
    pairs = _CandidateBlocks(corpus, similarity).compare(
        _build_pair_table, "left_no bigint, right_no bigint, jaccard double"
    )
    for side in ("left", "right"):
        pairs = null_safe_join(
            pairs,
            corpus.index.selectExpr(f"text_no AS {side}_no", f"doc_id AS {side}_id"),
            [f"{side}_no"],
        )
    return pairs.select("left_id", "right_id", "jaccard")


class _CandidateBlocks:
    """Assigns each text that shares an LSH band with another text to a ``home`` block.

    A text's ``leader`` is the smallest ``text_no`` across all its buckets, and texts with the same leader
    form a group (family). A negative leader marks a group whose texts are known to be connected.
    """

    def __init__(self, corpus: DistinctTexts, similarity: SimilarityConfig):
        self._corpus = corpus
        self._similarity = similarity
        signatures = corpus.texts().mapInArrow(
            partial(_minhash_partition, similarity),
            "text_no bigint, grams bigint, bands array<bigint>",
        )
        min_weight = math.ceil(similarity.block_grams / similarity.block_texts)
        banded = stage(signatures, "signatures").selectExpr(
            "text_no",
            f"greatest(grams, {min_weight}) AS weight",
            "explode(bands) AS band",
        )
        buckets = (
            banded.groupBy("band")
            .agg(*aliased_exprs(leader="min(text_no)", texts="count(*)"))
            .filter("texts > 1")
        )
        self._members = stage(
            null_safe_join(banded, buckets.drop("texts"), ["band"], "inner"), "members"
        )
        self._any_connected = False
        self._settle(
            self._members.groupBy("text_no", "weight").agg(
                *aliased_exprs(leader="min(leader)")
            )
        )

    def connect_large_families(self) -> DataFrame | None:
        """Compare each large group with its leader and return link summaries, or None if no group is large."""
        summaries = self._scout(0, _summary, _SUMMARY_SCHEMA)
        if summaries is None:
            return None
        connected = summaries.selectExpr(
            "text_no", "root AS leader", "-root AS connected"
        ).distinct()
        self._set_apart(self._homes.join(connected, ["text_no", "leader"], "left"))
        return summaries

    def link_cores(self) -> DataFrame | None:
        """Return summaries of the cross-block links in each large group's core, or None if no group is large.

        The core is the set of texts within half the maximum distance of the leader. Jaccard distance is a
        metric, so by the triangle inequality any two core texts are linked.
        """
        near_leader = self._scout(
            1, _find_close_block_members, "text_no bigint, copies bigint"
        )
        if near_leader is None:
            return None
        flagged = self._homes.join(near_leader, "text_no", "left")
        self._set_apart(
            flagged.selectExpr("*", "if(copies IS NULL, NULL, -leader) AS connected")
        )
        core = self._homes.join(near_leader, "text_no").select(
            "text_no", "leader", "home.block", "copies"
        )
        block_totals = core.groupBy("leader", "block").agg(
            *aliased_exprs(in_block="sum(copies)", first="min(text_no)")
        )
        core_totals = block_totals.groupBy("leader").agg(
            *aliased_exprs(in_core="sum(in_block)", root="min(first)")
        )
        with_totals = core.select("text_no", "block").join(
            null_safe_join(block_totals, core_totals, ["leader"]), "block"
        )
        return with_totals.selectExpr("text_no", "in_core - in_block AS links", "root")

    def compare(
        self, compare_fn: Callable[[pa.Table, SimilarityConfig], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``compare_fn`` to each block together with each batch (``party``) of its probes."""
        probes = stage(self._visits(), "visits")
        probe_loads = probes.groupBy("block").agg(*aliased_exprs(crowd="sum(weight)"))
        batched_probes = null_safe_join(probes, probe_loads, ["block"]).selectExpr(
            "text_no",
            "block",
            f"pmod(xxhash64(1, text_no), {self._parts('crowd')}) AS party",
            "false AS resident",
        )
        batch_ids_expr = f"sequence(0L, {self._parts('coalesce(crowd, 1)')} - 1)"
        block_members = null_safe_join(
            self._homes.select("text_no", "home.block"), probe_loads, ["block"]
        ).selectExpr(
            "text_no",
            "block",
            f"explode({batch_ids_expr}) AS party",
            "true AS resident",
        )
        return self._meet(block_members.union(batched_probes), compare_fn, schema)

    def _scout(
        self,
        batch_id: int,
        compare_fn: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: str,
    ) -> DataFrame | None:
        """Apply ``compare_fn`` to each block of a large group, with its leader as the only probe in batch ``batch_id``."""
        min_load = _PROBED_BLOCKS * self._similarity.block_grams
        if self._largest_load < min_load:
            return None
        large_groups = self._homes.filter(f"home.load >= {min_load}")
        block_members = large_groups.selectExpr(
            "text_no", "home.block", f"{batch_id}L AS party", "true AS resident"
        )
        leaders = large_groups.selectExpr(
            "leader", "home.block", f"{batch_id}L", "false"
        ).distinct()
        return stage(
            self._meet(block_members.union(leaders), compare_fn, schema), "scouted"
        )

    def _set_apart(self, block_assignments: DataFrame) -> None:
        """Move texts with a non-null ``connected`` leader into a separate group and reassign blocks."""
        self._any_connected = True
        self._settle(
            block_assignments.selectExpr(
                "text_no", "weight", "coalesce(connected, leader) AS leader"
            )
        )

    def _settle(self, group_members: DataFrame) -> None:
        group_members = stage(group_members, "followers")
        group_loads = group_members.groupBy("leader").agg(
            *aliased_exprs(load="sum(weight)")
        )
        block_expr = (
            f"xxhash64(leader, pmod(xxhash64(0, text_no), {self._parts('load')}))"
        )
        block_assignments = salted_left_join(
            group_members, group_loads, ["leader"], "text_no"
        ).selectExpr(
            "text_no",
            "weight",
            "leader",
            f"struct(load, {block_expr} AS block) AS home",
        )
        self._homes, metrics = stage_with_metrics(
            block_assignments, "homes", largest="coalesce(max(home.load), 0)"
        )
        self._largest_load = metrics["largest"]

    def _visits(self) -> DataFrame:
        """Return the other blocks that each text must probe.

        The text from the smaller group is the probe, so an outlier candidate never replicates a large group.
        """
        members = self._members.select("text_no", "band").join(self._homes, "text_no")
        targets = members.selectExpr(
            "band", "leader AS host_leader", "home AS host"
        ).distinct()
        join_keys = ["band"]
        if self._any_connected:
            targets = null_safe_join(
                members.select("band", "leader").distinct(), targets, join_keys, "inner"
            )
            targets = targets.filter("leader > 0 OR leader != host_leader")
            join_keys = ["band", "leader"]
        probes = null_safe_join(members, targets, join_keys, "inner").filter(
            "host > home"
        )
        return probes.select("text_no", "weight", "host.block").distinct()

    def _meet(
        self,
        task_assignments: DataFrame,
        compare_fn: Callable[[pa.Table, SimilarityConfig], pa.Table],
        schema: str,
    ) -> DataFrame:
        similarity = self._similarity

        def compare_block(meeting: pa.Table) -> pa.Table:
            return compare_fn(meeting, similarity)

        return (
            self._corpus.texts(task_assignments)
            .groupBy("block", "party")
            .applyInArrow(compare_block, schema)
        )

    def _parts(self, load: str) -> str:
        return f"ceil({load} / {self._similarity.block_grams})"


def _hash_ngrams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and 64-bit hash of every n-gram. Each text has at least one."""
    words = WordBatch(texts)
    row_idx, positions = expand_counts(np.maximum(words.counts - length + 1, 1))
    return row_idx, words.hash_runs(
        words.bounds[row_idx] + positions, np.minimum(words.counts, length)[row_idx]
    )


def _minhash_partition(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_bands, rows_per_band = similarity.banding()
    seeds = mix64(
        np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    )
    multipliers = (seeds.astype(np.uint32) | 1).reshape(num_bands, rows_per_band)
    for batch in split_batches(batches, 1 << 19):
        row_idx, ngram_hashes = _hash_ngrams(batch["text"], similarity.words)
        row_starts = np.searchsorted(row_idx, np.arange(len(batch)))
        hashes32 = ngram_hashes.astype(np.uint32)
        band_keys = np.repeat(seeds[:num_bands, None], len(batch), axis=1)
        for row_multipliers in multipliers.T:
            band_keys = mix64(
                band_keys
                + np.stack(
                    [
                        np.minimum.reduceat(hashes32 * m, row_starts)
                        for m in row_multipliers
                    ]
                )
            )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * num_bands
        signatures = pa.ListArray.from_arrays(
            offsets, band_keys.T.ravel().view(np.int64)
        )
        yield pa.record_batch(
            {
                "text_no": batch["text_no"],
                "grams": np.bincount(row_idx),
                "bands": signatures,
            }
        )


def _find_links(
    meeting: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both row indices and the Jaccard similarity of each link.

    Pairs of block members (``resident`` rows) are only reported for probe batch 0, so they are counted once.
    """
    num_texts = len(meeting)
    is_member = meeting["resident"].to_numpy()
    members = np.flatnonzero(is_member)
    row_chunks, hash_chunks, row_offset = [], [], 0
    for batch in split_batches(meeting.to_batches()):
        row_idx, ngram_hashes = _hash_ngrams(batch["text"], similarity.words)
        row_chunks.append(row_offset + row_idx)
        hash_chunks.append(ngram_hashes)
        row_offset += len(batch)
    codes = (
        pa.array(np.concatenate(hash_chunks))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    entries = np.sort(codes * num_texts + np.concatenate(row_chunks))
    ngram_idx, row_idx = np.divmod(
        entries[np.diff(entries, prepend=-1) != 0], num_texts
    )
    set_sizes = np.bincount(row_idx, minlength=num_texts)

    # Only n-grams that a block member shares with another text can contribute to an intersection.
    is_shared = (np.bincount(ngram_idx) > 1) & (
        np.bincount(ngram_idx, is_member[row_idx]) > 0
    )
    col_idx = (np.cumsum(is_shared) - 1)[ngram_idx[is_shared[ngram_idx]]]
    row_idx = row_idx[is_shared[ngram_idx]]
    intersections = np.zeros((len(members), num_texts))
    num_cols = is_shared.sum()
    chunk_width = max(_MAX_MATRIX_CELLS // num_texts, 1)
    for start in range(0, num_cols, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros(
            (num_texts, min(chunk_width, num_cols - start)), np.float32
        )
        incidence[row_idx[chunk], col_idx[chunk] - start] = 1
        intersections += incidence[members] @ incidence.T

    jaccard = intersections / (set_sizes[members, None] + set_sizes - intersections)
    pair_mask = ~is_member | (
        (meeting["party"][0].as_py() == 0) & (members[:, None] < np.arange(num_texts))
    )
    left, right = np.nonzero(pair_mask & (jaccard >= similarity.threshold))
    return members[left], right, jaccard[left, right]


def _build_pair_table(meeting: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    left, right, jaccard = _find_links(meeting, similarity)
    endpoints = np.sort(meeting["text_no"].to_numpy()[np.stack([left, right])], axis=0)
    return pa.table(
        {"left_no": endpoints[0], "right_no": endpoints[1], "jaccard": jaccard}
    )


def _find_close_block_members(
    meeting: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    """Return the block members within half the maximum Jaccard distance of the single probe."""
    close_rows, _, _ = _find_links(
        meeting, replace(similarity, threshold=(1 + similarity.threshold) / 2)
    )
    return meeting.select(["text_no", "copies"]).take(close_rows)


def _summary(meeting: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return each linked text's count of linked rows in this task and the smallest ``text_no`` in its local component."""
    meeting = meeting.sort_by("text_no")
    left, right, _ = _find_links(meeting, similarity)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    link_counts = np.bincount(
        src, meeting["copies"].to_numpy()[dst], len(meeting)
    ).astype(np.int64)
    root = np.arange(len(meeting))
    while (root[src] != root[dst]).any():
        np.minimum.at(root, src, root[dst])
        root = root[root]
    text_nos = meeting["text_no"].to_numpy()
    has_links = link_counts > 0
    return pa.table(
        {
            "text_no": text_nos[has_links],
            "links": link_counts[has_links],
            "root": text_nos[root[has_links]],
        }
    )

"""Build a trie of conversation prefixes to measure the savings from prefix sharing in training or serving.

Each turn is encoded as a fixed-width big-endian id and each conversation as the concatenation of its turn
ids, so no text is shuffled. The keys are deduplicated, sorted and split into runs of bounded size regardless
of prefix boundaries, so even a prefix shared by a third of all conversations causes no skew. Each run is
loaded into an adaptive radix tree, whose turn-aligned depths are the trie's nodes.

Each tree also receives the keys immediately before and after its run. They identify the few nodes that span
multiple trees, so that each tree can compute partial counts that sum to the correct totals.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from deedworks.functions.expressions import aliased_exprs
from deedworks.llm.radix_tree import RadixTree
from deedworks.operators.joins import null_safe_join
from deedworks.operators.numbering import assign_sorted_row_numbers
from deedworks.operators.staging import stage

KEYS_PER_TREE = 1024

# A turn id is 128 bits of the SHA-256 of its role and text, followed by the 32-bit text length in code points.
_DIGEST_BYTES, _SIZE_BYTES = 16, 4
TURN_ID = f"""unhex(concat(
    left(sha2(concat_ws(':', hex(coalesce(role, '')), coalesce(text, '')), 256), {2 * _DIGEST_BYTES}),
    lpad(hex(coalesce(length(text), 0)), {2 * _SIZE_BYTES}, '0')))"""

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_NODE_SCHEMA = pa.schema(
    dict.fromkeys(("node_id", "parent_id", "turn_id"), pa.binary())
    | dict.fromkeys(
        ("conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "tree"), pa.int64()
    )
    | {"divided": pa.bool_()}
)

# The conversations ending at a node are collected in ranges of 2 ** 14 consecutive ids.
_ID_RANGE_BITS = 14


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie. ``nodes`` has one row per distinct prefix of turns, including the empty root.

    A node's members are the conversations that start with its prefix, and its subtree includes itself. Columns:

    - ``node_id``, ``parent_id`` and ``depth``; ``turn_id``, the ``TURN_ID`` of its last turn;
    - ``conv_id``, its smallest member id, and ``parent_conv_id``; the root's parent and turn columns are null;
    - ``n_convs``, ``n_children``, and ``n_leaves``, the number of leaves in its subtree;
    - ``saved_tokens``, the code points saved in its subtree by storing each node's text once.

    ``endings`` maps each ``conv_id`` to the ``node_id`` of its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tree_keys: int = KEYS_PER_TREE,
) -> PrefixTrie:
    """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Turns are ordered by number, nulls first, with ties broken by turn id. Duplicate rows count as repeated
    turns, a null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Ids found only
    in ``conversations`` are conversations without turns. Empty input produces no nodes, not even a root.
    Texts may have any length; each conversation is stored in one row at 20 bytes per turn.
    """
    paths = stage(_build_path_keys(turns, conversations), "paths")
    distinct = paths.groupBy("key").agg(
        *aliased_exprs(conv_id="min(conv_id)", copies="count(*)")
    )
    trees = f"array_distinct(transform(sequence(place - 1, place + 1), near -> greatest(near, 0) div {tree_keys}))"
    assigned = assign_sorted_row_numbers(
        distinct, ["key"], "place", first=0
    ).selectExpr("*", f"explode({trees}) AS tree")
    runs = assigned.selectExpr(
        "tree", "key", "conv_id", "copies", f"place div {tree_keys} - tree AS side"
    )
    partials = stage(
        runs.groupBy("tree").applyInArrow(
            _count_tree, from_arrow_schema(_PARTIAL_NODE_SCHEMA)
        ),
        "nodes",
    )
    node_id = f"unhex(left(sha2(key, 256), {2 * _DIGEST_BYTES})) AS node_id"
    return PrefixTrie(
        _merge_partial_nodes(partials), paths.selectExpr("conv_id", node_id)
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids of conversations ending there.

    Partial SHA-256 hashes can't be merged, so each node's id list is built in parallel by id range, and a
    single task streams the ranges through the hash in constant memory.
    """
    id_ranges = trie.endings.groupBy(
        "node_id", *aliased_exprs(stretch=f"shiftright(conv_id, {_ID_RANGE_BITS})")
    ).agg(
        *aliased_exprs(
            ids="array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
        )
    )
    sorted_ranges = id_ranges.repartition("node_id").sortWithinPartitions(
        "node_id", "stretch"
    )
    digests = sorted_ranges.mapInArrow(
        _stream_digests, "node_id binary, ends_sha256 string"
    )
    return trie.nodes.join(digests, "node_id", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _build_path_keys(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each ``conv_id`` with its ``key``, the ordered concatenation of its turn ids."""
    turn_ids = turns.selectExpr(
        "bigint(conv_id) AS conv_id", f"struct(turn, {TURN_ID} AS id) AS step"
    )
    if conversations is not None:
        turn_ids = turn_ids.union(conversations.selectExpr("bigint(conv_id)", "NULL"))
    key = "unhex(array_join(transform(sort_array(collect_list(step)), each -> hex(each.id)), ''))"
    return (
        turn_ids.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(*aliased_exprs(key=key))
    )


def _merge_partial_nodes(partials: DataFrame) -> DataFrame:
    """Merge nodes that span trees. Their children join to them per tree, so even the root is not a hot key."""
    split = partials.where("divided").drop("divided")
    complete = partials.where("NOT divided").drop("divided")
    aggs = {
        name: f"{'sum' if name in _SUM_COLUMNS else 'min'}({name})"
        for name in split.columns
        if name != "node_id"
    }
    merged = stage(
        split.groupBy("node_id").agg(*aliased_exprs(**aggs)), "divided-nodes"
    )
    parents = null_safe_join(
        split.select("tree", "node_id"),
        merged.select("node_id", "conv_id"),
        ["node_id"],
        "inner",
    )
    unresolved = (
        complete.where("parent_conv_id IS NULL")
        .unionByName(merged)
        .drop("parent_conv_id")
    )
    resolved = unresolved.join(
        parents.toDF("tree", "parent_id", "parent_conv_id"),
        ["tree", "parent_id"],
        "left",
    )
    return (
        complete.where("parent_conv_id IS NOT NULL").unionByName(resolved).drop("tree")
    )


class _Share:
    """One tree's partial aggregates for a node. Only the tree with the node's first key counts the node itself."""

    def __init__(
        self,
        tree: int,
        parent: "_Share | None",
        turn_id: bytes,
        ending: dict[str, Any] | None,
    ):
        self.hasher = parent.hasher.copy() if parent else hashlib.sha256()
        self.hasher.update(turn_id)
        self.tree, self.turn_id, self.node_id = (
            tree,
            turn_id or None,
            self.hasher.digest()[:_DIGEST_BYTES],
        )
        self.parent_id, self.depth = (
            (parent.node_id, parent.depth + 1) if parent else (None, 0)
        )
        self.size = int.from_bytes(turn_id[_DIGEST_BYTES:])
        side = ending["side"] if ending else None
        self.divided = bool(side)
        self.begun_earlier = side == -1
        self.conv_id, self.n_convs = (
            (ending["conv_id"], ending["copies"]) if side == 0 else (None, 0)
        )
        self.parent_conv_id = None
        self.n_children = self.n_leaves = self.saved_tokens = 0
        self.children: list[_Share] = []
        if parent:
            parent.children.append(self)

    def gather(self) -> None:
        """Aggregate the children's counts into this node. Must be called on the children first."""
        for child in self.children:
            self.divided |= child.divided
            self.begun_earlier |= child.begun_earlier
            if child.n_convs:
                self.conv_id = (
                    min(self.conv_id, child.conv_id) if self.n_convs else child.conv_id
                )
                self.n_convs += child.n_convs
                self.n_children += not child.begun_earlier
                self.n_leaves += child.n_leaves
                self.saved_tokens += child.saved_tokens
        self.n_leaves += not self.children
        self.saved_tokens += (self.n_convs - (not self.begun_earlier)) * self.size
        for child in () if self.divided else self.children:
            child.parent_conv_id = self.conv_id


def _count_tree(run: pa.Table) -> pa.Table:
    tree_id = run["tree"][0].as_py()
    tree = RadixTree((row["key"], row) for row in run.to_pylist())
    nodes, path = [], []
    for depth, turn_id, terminal_row in tree.aligned(_DIGEST_BYTES + _SIZE_BYTES):
        nodes.append(
            _Share(tree_id, path[depth - 1] if depth else None, turn_id, terminal_row)
        )
        path[depth:] = nodes[-1:]
    for node in reversed(nodes):
        node.gather()
    return pa.Table.from_pylist(
        [vars(node) for node in nodes if node.n_convs], _PARTIAL_NODE_SCHEMA
    )


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    id_ranges = (
        pair
        for batch in batches
        for pair in zip(batch["node_id"].to_pylist(), batch["ids"].to_pylist())
    )

    def iter_digests() -> Iterator[dict]:
        for node_id, node_ranges in groupby(id_ranges, itemgetter(0)):
            hasher = hashlib.sha256(next(node_ranges)[1].encode())
            for _, ids in node_ranges:
                hasher.update(f",{ids}".encode())
            yield {"node_id": node_id, "ends_sha256": hasher.hexdigest()}

    return (
        pa.RecordBatch.from_pylist(list(rows))
        for rows in batched(iter_digests(), 10_000)
    )

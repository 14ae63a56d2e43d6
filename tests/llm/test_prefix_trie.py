"""The radix tree and the trie of conversation prefixes. All chat turns are made up for the test."""

import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from deedworks.llm import prefix_trie
from deedworks.llm.documents import read_conversations
from deedworks.llm.prefix_trie import TURN_ID, build_trie, with_ending_digests
from deedworks.llm.radix_tree import RadixTree
from tests.llm.brute_force import sha256
from tests.llm.corpora import assert_rows_equal

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def make_turns_df(spark, rows):
    turns = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns.withColumns(
        dict.fromkeys(["key", "step", "tree", "depth", "place", "each"], lit("clash"))
    )


def reference_prefix_trie(rows, turnless=()) -> list[tuple]:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        role, text = role or "", text or ""
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (
                    turn is not None,
                    turn or 0,
                    sha256(f"{role.encode().hex().upper()}:{text}"),
                    text,
                )
            )
    paths = {
        conv_id: tuple(entry[2:] for entry in sorted(turns))
        for conv_id, turns in turns_by_conv.items()
    }
    convs_by_node = defaultdict(list)
    children = defaultdict(set)
    subtrees = defaultdict(list)
    for conv_id, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            convs_by_node[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    for node in convs_by_node:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    return [
        (
            conv_ids[0],
            len(node),
            convs_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[descendant] for descendant in subtrees[node]),
            sum(
                (len(convs_by_node[descendant]) - 1) * len(descendant[-1][1])
                for descendant in subtrees[node]
                if descendant
            ),
            sha256(
                ",".join(str(conv_id) for conv_id in conv_ids if paths[conv_id] == node)
            ),
        )
        for node, conv_ids in convs_by_node.items()
    ]


@pytest.mark.parametrize(
    ("children", "capacity"),
    [(1, 4), (4, 4), (5, 16), (16, 16), (17, 48), (49, 256), (256, 256)],
)
def test_node_uses_smallest_layout_that_fits_children(children, capacity):
    keys = [
        bytes([byte]) for byte in random.Random(children).sample(range(256), children)
    ]
    tree = RadixTree((key, key) for key in keys * 2)
    assert tree.root.children.capacity == capacity
    assert [value for *_, value in tree.aligned(1)] == [None, *sorted(keys)]


def test_tree_compresses_paths_and_skips_unaligned_prefixes():
    tree = RadixTree([(b"aabbcx", 1), (b"aabbcy", 2)])
    (compressed_node,) = tree.root.children.ordered()
    assert [
        compressed_node.prefix,
        *(leaf.prefix for leaf in compressed_node.children.ordered()),
    ] == [b"aabbc", b"x", b"y"]
    assert list(tree.aligned(2))[1:] == [
        (1, b"aa", None),
        (2, b"bb", None),
        (3, b"cx", 1),
        (3, b"cy", 2),
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 256, 257]) | st.integers(0, 65535), max_size=5),
        max_size=80,
    )
)
def test_tree_yields_each_aligned_prefix_once_in_order(sequences):
    keys = {
        b"".join(symbol.to_bytes(2) for symbol in symbols): symbols
        for symbols in sequences
    }
    prefixes = sorted(
        {b"", *(key[:end] for key in keys for end in range(2, len(key) + 1, 2))}
    )
    assert list(RadixTree(keys.items()).aligned(2)) == [
        (len(p) // 2, p[-2:], keys.get(p)) for p in prefixes
    ]


@pytest.mark.parametrize("tree_keys", [1, 7, 1024])
def test_nodes_match_brute_force_regardless_of_keys_per_tree(spark, tree_keys):
    rng = random.Random(1)
    messages = [
        ("user", "hi"),
        ("user", "hé 😀"),
        ("bot", "hi"),
        ("use", "rhi"),
        (None, None),
        ("", ""),
    ]
    rows = [
        (conv_id, turn, *rng.choices(messages, [9, 3, 2, 1, 1, 1])[0])
        for conv_id in range(-150_000, 150_000, 1000)
        for turn in rng.sample(range(9), rng.randint(1, 6))
    ]
    rows += [
        (1, None, "system", "a" * 300_000),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [
        (2, 5, "system", "a" * 300_000),
        (None, 0, "user", "lost"),
        (2**63 - 1, None, None, "x"),
    ]
    conv_ids = spark.createDataFrame(
        [(1,), (3,), (3,), (10,), (None,)], "conv_id bigint"
    )
    trie = build_trie(make_turns_df(spark, rows), conv_ids, tree_keys)
    assert_rows_equal(
        with_ending_digests(trie).select(*COLUMNS),
        reference_prefix_trie(rows, turnless=[3, 10]),
    )


def test_nodes_link_to_parents_texts_and_endings(spark):
    turns = make_turns_df(
        spark, [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "bot", "hello")]
    )
    trie = build_trie(turns)
    texts = turns.selectExpr(f"{TURN_ID} AS turn_id", "text").distinct()
    nodes = {
        row.node_id: row for row in trie.nodes.join(texts, "turn_id", "left").collect()
    }
    terminal_nodes = {
        conv_id: nodes[node_id] for conv_id, node_id in trie.endings.collect()
    }
    assert (
        terminal_nodes[1].text,
        terminal_nodes[2].text,
        nodes[terminal_nodes[2].parent_id],
    ) == ("hi", "hello", terminal_nodes[1])


def test_shared_prefixes_and_duplicates_do_not_skew_tree_size(spark, monkeypatch):
    original_count_tree = prefix_trie._count_tree

    def count_tree_with_size_check(group):
        assert len(group) <= 52
        return original_count_tree(group)

    monkeypatch.setattr(prefix_trie, "_count_tree", count_tree_with_size_check)
    rows = [
        (n, turn, "user", text)
        for n in range(3000)
        for turn, text in enumerate(["be kind", str(max(n, 999))])
    ]
    nodes = build_trie(make_turns_df(spark, rows), tree_keys=50).nodes
    assert_rows_equal(
        nodes.filter("depth = 1").select(*COLUMNS[:-1]),
        [(0, 1, 0, 3000, 2001, 2001, 2999 * 7 + 999 * 3)],
    )


def test_handles_long_conversations_and_empty_input(spark):
    rows = [
        (conv_id, turn, "user", "go on")
        for conv_id in (1, 2)
        for turn in range(5000 * conv_id)
    ]
    nodes = build_trie(make_turns_df(spark, rows)).nodes
    assert tuple(
        nodes.selectExpr("count(*)", "max(saved_tokens)", "max(n_leaves)").first()
    ) == (10_001, 25_000, 1)
    assert with_ending_digests(build_trie(make_turns_df(spark, []))).count() == 0


def test_trie_of_stored_conversations_matches_brute_force(spark, larger_dir):
    turns = read_conversations(spark, larger_dir)
    assert_rows_equal(
        with_ending_digests(build_trie(turns)).select(*COLUMNS),
        reference_prefix_trie(turns.collect()),
    )

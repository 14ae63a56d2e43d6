"""Tests for the generic operators against brute-force results, using skewed data with nulls."""

import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from deedworks.functions.expressions import array_gcd, sql_literal
from deedworks.operators.buckets import SharedLookup
from deedworks.operators.components import connected_components, find_cycles
from deedworks.operators.concurrency import run_concurrently
from deedworks.operators.groups import (
    PartialAggGroupStrategy,
    WindowGroupStrategy,
    repartition_round_robin,
    top_n_per_group,
)
from deedworks.operators.joins import anti_join, null_safe_join
from deedworks.operators.medians import compute_exact_medians
from deedworks.operators.numbering import assign_sorted_row_numbers
from deedworks.operators.sizes import broadcast_if_small
from deedworks.operators.staging import (
    new_scratch_path,
    scratch_scope,
    stage,
    stage_with_metrics,
)
from deedworks.session import override_conf
from tests.builders import get_executed_plan, collect_sorted_rows


def test_gcd_matches_the_standard_library(spark):
    rng = random.Random(0)
    arrays = [
        [rng.randint(1, 40) * factor for _ in range(size)]
        for factor in (1, 6)
        for size in (1, 2, 5)
    ]
    euclid_worst_case = [4660046610375530309, 7540113804746346429]
    arrays += [[4, 6], [2, 4], euclid_worst_case]
    df = spark.createDataFrame(
        [(numbers,) for numbers in arrays], "numbers array<bigint>"
    )
    assert collect_sorted_rows(df, "numbers", array_gcd("numbers")) == sorted(
        (n, math.gcd(*n)) for n in arrays
    )


@pytest.mark.parametrize("text", ["l'été", "back\\slash\\", "${env:HOME}", "%_\n", ""])
def test_sql_literal_round_trips(spark, text):
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text


def test_row_numbers_are_contiguous_across_partitions_regardless_of_input_order(spark):
    df = spark.range(1000).selectExpr("if(id = 500, NULL, id * 3) AS key")
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        first, second = (
            collect_sorted_rows(
                assign_sorted_row_numbers(df.repartition(n), ["key"], "no", 11)
            )
            for n in (3, 7)
        )
    assert first == second
    assert [row_number for _, row_number in first] == list(range(11, 1011))


def test_row_numbering_plan_size_is_independent_of_partition_count(spark):
    def get_plan_size(num_partitions: int) -> int:
        conf = {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": num_partitions,
        }
        with override_conf(spark, conf):
            numbered_df = assign_sorted_row_numbers(spark.range(400), ["id"], "no", 0)
        assert numbered_df.filter("no != id").isEmpty()
        return numbered_df._jdf.queryExecution().analyzed().toString().count(",")

    assert get_plan_size(2) == get_plan_size(20)


def test_running_totals_carry_across_slices(spark):
    df = spark.range(60).selectExpr(
        "id % 2 AS key", "id AS at", "nullif(id % 7, 0) AS value"
    )
    totals = PartialAggGroupStrategy(span=8).total_before(
        df, ["key"], "at", "value", "total"
    )
    assert collect_sorted_rows(totals, "at", "total") == [
        (pos, sum(n % 7 for n in range(pos % 2, pos, 2))) for pos in range(60)
    ]


def test_shared_lookup_avoids_reshuffle_and_salts_hot_key(spark, monkeypatch):
    monkeypatch.setattr("deedworks.operators.buckets.is_small", lambda table: False)
    monkeypatch.setattr("deedworks.operators.buckets.ROWS_PER_SALT", 100)
    clauses = spark.range(500).selectExpr(
        "id div 5 AS deed", "nullif(id % 5, 0) AS clause", "id AS no"
    )
    parents = stage(clauses, "parents")
    skewed_ids = spark.range(9000).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 600) AS wanted"
    )
    children = stage(
        skewed_ids.selectExpr(
            "*", "wanted div 5 AS deed", "nullif(wanted % 5, 0) AS clause"
        ),
        "children",
    )
    joined_df = SharedLookup(parents, ["deed", "clause"], children).attach(
        children, ["no"]
    )
    assert joined_df.columns == [*children.columns, "no"]
    actual = collect_sorted_rows(
        joined_df, "id", "wanted", "no", "spark_partition_id()"
    )
    assert len(actual) == 9000 and all(
        parent_id == (lookup_id if lookup_id < 500 else None)
        for _, lookup_id, parent_id, _ in actual
    )
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2250
    plan = get_executed_plan(joined_df).split("Initial Plan")[0]
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1


def test_partial_agg_strategy_matches_window_strategy(spark):
    df = spark.range(-100, 200).selectExpr(
        "nullif(least(abs(id) % 9, 3), 0) AS key", "id * 2 AS at"
    )

    def apply_strategy(strategy):
        numbered_df = strategy.number(df, ["key"], "at", "no")
        return collect_sorted_rows(
            strategy.attach(numbered_df, ["key"], n="count(*)", first="min(at)")
        )

    assert apply_strategy(PartialAggGroupStrategy(span=7)) == apply_strategy(
        WindowGroupStrategy()
    )


@pytest.mark.parametrize("accuracy", [8, 20_000])
def test_medians_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = random.Random(1)
    groups = {
        f"size {n}": [rng.lognormvariate(0, 3) - 1 for _ in range(n)]
        for n in (1, 2, 3, 50, 3001)
    }
    groups |= {
        "ties": [1.0] * 500 + [2.0] * 500,
        None: [5.0, None, 8.0],
        "all null": [None],
    }
    pairs = [(key, value) for key, values in groups.items() for value in values]
    df = stage(
        spark.createDataFrame(pairs, "key string, value double").repartition(5),
        "values",
    )
    actual = dict(
        compute_exact_medians(df, ["key"], "value", "median", accuracy).collect()
    )
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    assert actual == {
        key: statistics.median(values) if values else None
        for key, values in non_null_values.items()
    }


@pytest.mark.parametrize("finishing_edges", [5, 10_000])
def test_connected_components_handle_long_chains_and_star_graphs(
    spark, finishing_edges
):
    chain = [f"c{n}" for n in random.Random(2).sample(range(120), 120)]
    spokes = [f"s{n}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", s) for s in spokes),
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    components = defaultdict(set)
    edges_df = spark.createDataFrame(edges, ["a", "b"])
    for node, label in connected_components(edges_df, finishing_edges).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len) == [
        {"x", "y"},
        {"hub", *spokes},
        set(chain),
    ]


def test_anti_join_is_null_safe(spark):
    left_df = spark.createDataFrame([(1,), (None,), (2,), (2,)], "key int")
    right_df = spark.createDataFrame([(None,), (None,), (1,), (3,)], "key int")
    assert collect_sorted_rows(anti_join(left_df, right_df, ["key"])) == [(2,), (2,)]


def test_join_with_own_aggregate_uses_skew_join(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id))"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with override_conf(spark, skew_join_conf):
        df = stage(df.toDF("key", "payload"), "skewed")
        assert "skew=true" in get_executed_plan(
            null_safe_join(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(
    ("bound", "join"), [(1 << 20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_size_threshold(spark, monkeypatch, bound, join):
    monkeypatch.setattr("deedworks.operators.sizes.BROADCAST_BYTES", bound)
    lookup_df = stage(spark.range(5), "table")
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert join in get_executed_plan(
            spark.range(9).join(broadcast_if_small(lookup_df), "id")
        )


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], "id DESC", 2
    )
    assert Counter(row.id for row in top_df.collect()) == Counter([96, 97, 98, 99])
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_staging_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in stage(session.range(3), "rows").inputFiles()
    )


@pytest.mark.parametrize("seconds", [0, 60])
def test_staging_metrics_are_unaffected_by_observation_timeout(
    spark, monkeypatch, seconds
):
    monkeypatch.setattr("deedworks.operators.staging._OBSERVATION_SECONDS", seconds)
    _, metrics = stage_with_metrics(
        spark.range(5), "rows", rows="count(*)", top="max(id)"
    )
    assert metrics == {"rows": 5, "top": 4}


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = stage(spark.range(3), "outside")
    with scratch_scope(spark):
        (inner_path,) = run_concurrently(
            spark, lambda: new_scratch_path(spark, "inside")
        )
        scope_dir = Path(inner_path.removeprefix("file:")).parent
        assert scope_dir.exists()
    assert not scope_dir.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("scattered", [False, True])
def test_cycles_are_found_regardless_of_edge_partitioning(spark, scattered):
    rng = random.Random(7)
    ids = iter(rng.sample(range(-(10**12), 10**12), 1000))
    cycles = [
        [next(ids) for _ in range(size)] for size in (1, 2, 3, 64, 65, 500, *[4] * 30)
    ]
    edges = [edge for cycle in cycles for edge in zip(cycle, cycle[1:] + cycle[:1])]
    if scattered:
        rng.shuffle(edges)
    actual = defaultdict(list)
    for row in find_cycles(
        spark.createDataFrame(edges, "id bigint, next bigint").coalesce(3)
    ).collect():
        actual[row.cycle].append(row.id)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, cycles))
    assert all(cycle_id in members for cycle_id, members in actual.items())


def test_round_robin_repartition_balances_groups_with_one_shuffle(spark):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(30 * num_partitions).selectExpr(
        f"int(id % {3 * num_partitions}) AS number"
    )
    group_sizes = (
        repartition_round_robin(df, "number", 3 * num_partitions)
        .groupBy("number")
        .count()
    )
    result_df = group_sizes.selectExpr("spark_partition_id()", "count")
    assert collect_sorted_rows(result_df) == sorted(
        [(partition_id, 10) for partition_id in range(num_partitions)] * 3
    )
    assert "hashpartitioning" not in get_executed_plan(result_df)

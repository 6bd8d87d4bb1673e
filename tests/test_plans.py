"""Tests for checkpoints, join strategies and physical query plans."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from edgemate import settings
from edgemate.operators.active_edges import ActiveEdges
from edgemate.operators.graph import open_edges, simple_graph
from edgemate.operators.matching import (
    select_mutual_choice_edges,
    propose_edges,
    random_matching,
)
from edgemate.operators.voting import tally_colocated_votes
from edgemate.plans.checkpoints import checkpoint_scope, as_counted_frame, store
from edgemate.plans.joins import HotKeys, replicate_per_group, intersect, lookup
from edgemate.sources.tables import read_table
from tests import brute_force as bf
from tests.frames import as_multiset, collect_pairs, collect_rows, table


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def exists_on_disk(checkpoint):
    return Path(urlparse(checkpoint.path).path).exists()


@pytest.fixture
def hub_edges(spark):
    return spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS u", "id + 100000 AS v"
    )


def test_checkpoint_counts_rows_and_is_deleted_on_scope_exit(spark):
    with checkpoint_scope():
        checkpoint = store(spark.range(10), total="sum(id)")
        assert (checkpoint.rows, checkpoint.totals["total"], checkpoint.df.count()) == (
            10,
            45,
            10,
        )
        assert checkpoint.path.startswith(spark.sparkContext.getCheckpointDir())
        assert store(spark.range(10).filter("id < 0")).df.count() == 0
        as_counted_frame(checkpoint).release()
        assert exists_on_disk(checkpoint)
    assert not exists_on_disk(checkpoint)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("large_plans")
def test_salted_join_matches_unsalted_join(spark, hub_edges, how):
    labels_df = spark.range(0, 30_000, 2).selectExpr("int(id) AS u", "-id AS label")
    salted_df = lookup(hub_edges, store(labels_df), ["u"], how)
    assert as_multiset(salted_df.collect()) == as_multiset(
        hub_edges.join(labels_df, "u", how).collect()
    )


@pytest.mark.usefixtures("large_plans")
def test_salting_spreads_hot_key_across_partitions(spark, configure, hub_edges, capsys):
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookup(hub_edges, store(spark.range(5).selectExpr("id AS u")), ["u"])
    partition_sizes = collect_rows(joined_df.groupBy(spark_partition_id()).count())
    assert "SortMergeJoin" in get_query_plan(joined_df, capsys)
    assert max(row_count for _, row_count in partition_sizes) < 10_000 / 3


@pytest.mark.usefixtures("large_plans")
def test_hot_keys_are_sampled_once_per_run(hub_edges, monkeypatch):
    sample_calls = []
    original_sample = type(hub_edges).sample

    def sample_spy(*args, **kwargs):
        sample_calls.append(args)
        return original_sample(*args, **kwargs)

    monkeypatch.setattr(type(hub_edges), "sample", sample_spy)
    assert len(random_matching(hub_edges, max_rounds=3).rounds) == 3
    assert len(sample_calls) == 1


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_intersect_and_replicate_with_and_without_broadcast(
    spark, configure, broadcast_rows
):
    configure(settings.BROADCAST_ROWS, broadcast_rows)
    df = table(spark, [(1, 2), (1, 2), (3, 4)])
    assert collect_rows(intersect(df, store(table(spark, [(1, 2), (5, 6)])))) == [
        (1, 2)
    ]
    replicated_df = replicate_per_group(df, store(spark.range(20)))
    assert as_multiset(replicated_df.collect()) == as_multiset(
        (*row, n) for row in collect_rows(df) for n in range(20)
    )


def test_join_strategy_depends_on_row_count(spark, configure, hub_edges, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    matching = store(table(spark, [(1, 2), (3, 4)]))
    assert (
        get_query_plan(open_edges(hub_edges, matching), capsys).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    configure(settings.BROADCAST_ROWS, 3)
    assert (
        get_query_plan(open_edges(hub_edges, matching), capsys).count(
            "ShuffledHashJoin"
        )
        == 2
    )
    configure(settings.BROADCAST_ROWS, 0)
    assert (
        get_query_plan(open_edges(hub_edges, matching), capsys).count("SortMergeJoin")
        == 2
    )


def test_hot_key_threshold_is_half_of_mean_partition_size(spark, configure):
    df = spark.range(60_000).selectExpr("if(id % 30 = 0, 0, id) AS u")
    assert HotKeys().among(df, [["u"]]) == []
    configure("spark.sql.shuffle.partitions", 200)
    assert len(HotKeys().among(df, [["u"]])) == 1


def test_checkpoint_totals_include_filtered_out_rows(spark):
    checkpoint = store(spark.range(10), only="id < 3", total="sum(id)")
    assert (checkpoint.rows, checkpoint.totals["total"], checkpoint.df.count()) == (
        3,
        45,
        3,
    )


@pytest.mark.parametrize("hot_key_rows", [1, 10**9])
@pytest.mark.usefixtures("large_plans")
def test_bucketed_edges_are_shuffled_for_one_endpoint_only(
    spark, configure, capsys, hot_key_rows
):
    configure(settings.HOT_KEY_ROWS, hot_key_rows)
    edges = bf.random_graph(1, 500, 2000)
    active = ActiveEdges(store(table(spark, edges)), (), HotKeys())
    pairs = sorted(bf.run_greedy_matcher(edges))
    shuffle_counts = []
    for round_num in (1, 2, 3):
        matched_df = table(spark, pairs[20 * round_num - 20 : 20 * round_num])
        active.retire(store(matched_df.selectExpr("*", f"{round_num} AS round")))
        plan = get_query_plan(active.at(round_num + 1), capsys)
        # The edges are the left side of every join, so their plan branch ends at the first scan.
        shuffle_counts.append(plan[: plan.index("FileScan")].count("Exchange"))
        active.rewrite(round_num + 1)
        assert collect_pairs(active.at(round_num + 1)) == sorted(
            bf.open_edges(edges, pairs[: 20 * round_num])
        )
    assert shuffle_counts[1:] == [1, 1]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize("priority", [None, "(u + v) % 3"])
@pytest.mark.usefixtures("large_plans")
def test_bucketed_proposals_are_aggregated_in_one_shuffle(
    spark, configure, capsys, priority
):
    configure(settings.HOT_KEY_ROWS, 10**9)
    edges_df = table(spark, 2 * sorted(bf.random_graph(1, 500, 2000)))
    active = ActiveEdges(store(edges_df), (), HotKeys())
    layout = active.arrange()
    votes_df = tally_colocated_votes(
        propose_edges(active.at(1), 1), layout, priority, 42, (), ()
    )
    assert get_query_plan(votes_df, capsys).count("Exchange") == 1
    expected_df = select_mutual_choice_edges(propose_edges(edges_df, 1), priority)
    assert collect_pairs(votes_df.filter("votes = 2")) == collect_pairs(expected_df)


def test_round_uses_two_shuffles_with_partial_aggregation(hub_edges, capsys):
    plan = get_query_plan(
        select_mutual_choice_edges(propose_edges(hub_edges, 1)), capsys
    )
    assert (
        plan.count("Exchange") == len(re.findall(r"HashAggregate.*partial_", plan)) == 2
    )
    assert not re.search("Join|Sort|Python|Arrow", plan)


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, data_root, capsys):
    lineitem_df = read_table(spark, str(data_root / "sf0.001"), "lineitem")
    plan = get_query_plan(simple_graph(lineitem_df, "l_partkey", "l_suppkey"), capsys)
    assert "PushedFilters: [IsNotNull(l_partkey), IsNotNull(l_suppkey)]" in plan
    assert "ReadSchema: struct<l_partkey:bigint,l_suppkey:bigint>" in plan

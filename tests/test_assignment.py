"""Test maximum-weight bipartite matching and caliper matching."""

import math
import random
from itertools import accumulate, permutations

import pytest

from edgemate import assign_by_value, match_within_caliper, settings
from edgemate.plans import scans
from tests import brute_force as bf
from tests.frames import collect_rows, table


def run_auction(spark, rows, tolerance):
    return assign_by_value(
        table(spark, rows, "a string, b int, w double"), "a", "b", "w", tolerance
    )


def assert_within_error(weights, result, tolerance):
    rows = collect_rows(result.links)
    optimum = bf.max_assignment_value(weights)
    assert all(len({row[side] for row in rows}) == len(rows) for side in (0, 1))
    assert all(weights[a, b] == weight for a, b, weight in rows)
    assert sum(row[2] for row in rows) == pytest.approx(result.value)
    assert (
        optimum <= result.bound * (1 + 1e-12)
        and result.value >= (1 - tolerance) * result.bound
    )


def test_hungarian_algorithm_matches_exhaustive_search():
    rng = random.Random(0)
    for _ in range(50):
        weights = {
            (rng.randrange(5), rng.randrange(5)): rng.randint(1, 9) for _ in range(12)
        }
        totals = (
            sum(weights.get(x, 0) for x in enumerate(p)) for p in permutations(range(5))
        )
        assert bf.max_assignment_value(weights) == pytest.approx(max(totals))


def test_auction_outperforms_greedy_regardless_of_row_order(spark):
    weights = {
        ("x", 1): 10.0,
        ("x", 2): 9.0,
        ("y", 1): 9.5,
        ("z", 3): 4.0,
        ("z", 4): 4.0,
    }
    ignored_rows = [("x", 1, 2.0), (None, 5, 9.0), ("y", None, 9.0)]
    ignored_rows += [
        ("y", 6, weight) for weight in (None, 0.0, -1.0, math.nan, math.inf)
    ]
    rows = [*((*edge, weight) for edge, weight in weights.items()), *ignored_rows]
    forward, backward = (run_auction(spark, rows[::step], 0.001) for step in (1, -1))
    assert_within_error(weights, forward, 0.001)
    assert forward.value == 22.5 and set(collect_rows(forward.links)) == set(
        collect_rows(backward.links)
    )


def test_auction_converges_quickly_with_tied_bids(spark):
    oversubscribed = {(f"a{a}", b): 5.0 for a in range(4) for b in range(3)}
    undersubscribed = {(f"b{a}", b): 5.0 for a in range(3) for b in range(10, 14)}
    result = run_auction(
        spark, [(*edge, 5.0) for edge in oversubscribed | undersubscribed], 0.002
    )
    assert_within_error(oversubscribed | undersubscribed, result, 0.002)
    # With increments as small as the tolerance, one price would need 500 rounds to reach the weight.
    assert result.rounds < 100


def test_auction_result_is_unchanged_without_price_broadcast(
    spark, configure, watch_broadcasts
):
    weights = {("x", 1): 10.0, ("x", 2): 9.0, ("y", 1): 9.5}
    weights |= {("hub", b): 1 + b / 100 for b in range(1, 400)}
    rows = [(*edge, weight) for edge, weight in weights.items()]
    expected = run_auction(spark, rows, 0.001)
    configure(settings.HOT_KEY_ROWS, 1)
    broadcast_sizes = watch_broadcasts(loop_rows=1)
    result = run_auction(spark, rows, 0.001)
    assert set(collect_rows(result.links)) == set(collect_rows(expected.links))
    assert (
        result.value == pytest.approx(9.0 + 9.5 + 4.99)
        and result.rounds == expected.rounds
    )
    assert max(broadcast_sizes) <= 1


def test_auction_handles_empty_input_and_rejects_zero_tolerance(spark):
    assert run_auction(spark, [], 0.1).links.isEmpty()
    with pytest.raises(ValueError, match="error"):
        run_auction(spark, [], 0)


def test_prefix_sums_span_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(500).selectExpr("int(id > 20) AS kind", "id", "id % 7 AS amount")
    actual = sorted(
        collect_rows(scans.with_prefix_sums(df, ["kind", "id"], before="amount"))
    )
    assert [row[-1] for row in actual] == list(
        accumulate((n % 7 for n in range(499)), initial=0)
    )


def test_blockwise_caliper_sweep_finds_maximum_matching(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(scans, "BLOCK_ROWS", 8)
    rng = random.Random(1)
    strata = ["hot"] * 6 + ["a", "b", "c", None]
    cases, controls = (
        [(n, rng.choice(strata), rng.choice([None, *range(120)])) for n in range(400)]
        for _ in range(2)
    )
    eligible_controls = {
        case: [
            n
            for n, *attrs in controls
            if attrs in ([stratum, score + d] for d in range(-2, 3))
        ]
        for case, stratum, score in cases
        if None not in (stratum, score)
    }
    input_dfs = (
        table(spark, rows, "id int, kind string, score int")
        for rows in (cases, controls)
    )
    pairs = collect_rows(match_within_caliper(*input_dfs, 2, ["kind"]))
    assert all(control in eligible_controls[case] for case, control in pairs)
    assert len(dict(pairs)) == len({control for _, control in pairs}) == len(pairs)
    assert (
        len(pairs)
        == bf.max_bipartite_matching_size(eligible_controls)
        < sum(map(bool, eligible_controls.values()))
    )


def test_equal_scores_are_matched_without_cross_join(spark):
    cases_df, controls_df = (
        spark.range(n).selectExpr("id", "1.5D AS score") for n in (90_000, 70_000)
    )
    pairs_df = match_within_caliper(cases_df, controls_df, 0)
    counts_df = pairs_df.selectExpr(
        "count(1)", "count(DISTINCT case_id)", "count(DISTINCT control_id)"
    )
    assert collect_rows(counts_df) == [(70_000,) * 3]

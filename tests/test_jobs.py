import json
import shutil
from collections import Counter
from datetime import datetime

import pytest

from edgemate import (
    GraphTooLargeError,
    InvalidMatchingError,
    coarsen_graph,
    improve_files,
    match_files,
    resume_matcher,
    solve_files,
    solve_graphs,
)
from edgemate.cli import main
from edgemate.jobs import merger, procedure, updates
from edgemate.operators import matching
from edgemate.operators.changes import FEED_SCHEMA
from edgemate.plans import files
from edgemate.sources.graph_tables import ChangeQuarantine, EdgeTable, PairTable
from tests import brute_force as bf
from tests.folders import data_files, read_pairs, snapshot, write_pairs, write_text
from tests.frames import collect_pairs, collect_rows, table

GRAPH = bf.random_graph(8, 200, 300)


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory):
    run_dir = tmp_path_factory.mktemp("run")
    graph_path = write_pairs(run_dir / "graph.csv", GRAPH)
    report = match_files(
        spark, graph_path, str(run_dir / "out"), fallback_after=1, single_file=True
    )
    return run_dir, report


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that returns the exit code, parsed JSON report and stderr."""

    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, json.loads(captured.out or "null"), captured.err

    return run_cli


def test_matcher_writes_every_round_and_one_merged_file(finished_run):
    run_dir, report = finished_run
    expected = {f"iter_{n + 1}" for n in range(report.random_rounds)}
    expected |= {f"greedy_iter_{n + 1}" for n in range(report.greedy_rounds)}
    assert (
        report.greedy_rounds
        and {p.name for p in (run_dir / "out_rounds").iterdir()} == expected
    )
    assert all(
        (run_dir / "out_rounds" / name / "_SUCCESS").exists() for name in expected
    )

    pairs = read_pairs(run_dir / "out")
    bf.assert_maximal(GRAPH, pairs)
    assert pairs == read_pairs(run_dir / "out_rounds") and report.matching_size == len(
        pairs
    )
    assert len(data_files(run_dir / "out")) == 1


def test_merger_writes_multiple_files_unless_single_file_is_set(
    spark, tmp_path, command
):
    pairs = [(n, n + 10) for n in range(4)]
    for pair in pairs:
        write_pairs(tmp_path / "in" / f"part-{pair[0]}", [pair])
    merger.merge_outputs(spark, f"{tmp_path}/in", f"{tmp_path}/parts")
    merger.merge_outputs(spark, f"{tmp_path}/in", f"{tmp_path}/one", single_file=True)
    command("merge", tmp_path / "in", tmp_path / "command")
    assert all(
        read_pairs(tmp_path / name) == pairs for name in ("parts", "one", "command")
    )
    assert len(data_files(tmp_path / "parts")) > 1
    assert (
        len(data_files(tmp_path / "one")) == len(data_files(tmp_path / "command")) == 1
    )


def test_publish_failure_in_last_round_preserves_earlier_rounds(
    spark, finished_run, tmp_path, monkeypatch
):
    run_dir, report = finished_run
    original_publish = files.publish

    def fail_in_last_round(spark, staged, target):
        if target.endswith(f"/greedy_iter_{report.greedy_rounds}"):
            raise RuntimeError("stopped for the test")
        original_publish(spark, staged, target)

    monkeypatch.setattr(files, "publish", fail_in_last_round)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        match_files(
            spark, str(run_dir / "graph.csv"), str(tmp_path / "out"), fallback_after=1
        )
    round_dirs = list((tmp_path / "out_rounds").iterdir())
    assert len(round_dirs) == report.random_rounds + report.greedy_rounds - 1
    for path in round_dirs:
        assert (path / "_SUCCESS").exists()
        assert read_pairs(path) == read_pairs(run_dir / "out_rounds" / path.name)


def test_proposal_failure_preserves_earlier_rounds(
    spark, finished_run, tmp_path, monkeypatch
):
    run_dir, _ = finished_run
    original_propose = matching.propose_edges

    def fail_in_round_three(edges, round_number, *args):
        if round_number == 3:
            raise RuntimeError("stopped for the test")
        return original_propose(edges, round_number, *args)

    monkeypatch.setattr(matching, "propose_edges", fail_in_round_three)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        match_files(
            spark, str(run_dir / "graph.csv"), str(tmp_path / "out"), fallback_after=1
        )
    round_dirs = sorted((tmp_path / "out_rounds").iterdir())
    assert [path.name for path in round_dirs] == ["iter_1", "iter_2"]
    assert all(
        read_pairs(path) == read_pairs(run_dir / "out_rounds" / path.name)
        for path in round_dirs
    )


@pytest.mark.parametrize("stop", ["early", "at the fallback"])
def test_resumed_run_matches_uninterrupted_run(spark, finished_run, tmp_path, stop):
    run_dir, report = finished_run
    completed_rounds = 2 if stop == "early" else report.random_rounds
    for name in (f"iter_{n + 1}" for n in range(completed_rounds)):
        shutil.copytree(run_dir / "out_rounds" / name, tmp_path / "stopped" / name)
    # Simulate a partial write with a truncated line in the interrupted round.
    incomplete_round = "iter_3" if stop == "early" else "greedy_iter_1"
    write_text(tmp_path / "stopped" / incomplete_round / "part-0", ["1,"])
    before_resume = snapshot(tmp_path / "stopped")
    paths = (
        str(run_dir / "graph.csv"),
        str(tmp_path / "stopped"),
        str(tmp_path / "out"),
    )

    resumed = resume_matcher(spark, *paths, fallback_after=1)
    assert resumed.random_rounds == report.random_rounds - completed_rounds
    assert read_pairs(tmp_path / "out") == read_pairs(run_dir / "out")
    assert (tmp_path / "out_resumed" / incomplete_round / "_SUCCESS").exists()
    assert snapshot(tmp_path / "stopped") == before_resume

    before_rerun = snapshot(tmp_path)
    assert (
        resume_matcher(spark, *paths, fallback_after=1).matching_size
        == report.matching_size
    )
    assert snapshot(tmp_path) == before_rerun


def test_load_rounds_is_incremental(spark, tmp_path):
    run_dir = tmp_path / "run"
    table_path = str(tmp_path / "table")
    write_pairs(run_dir / "iter_1" / "part-0", [(2, 1)])
    write_pairs(run_dir / "greedy_iter_1" / "part-0", [(3, 4)])
    write_text(run_dir / "iter_1" / "_SUCCESS", [])
    assert collect_rows(merger.load_rounds(spark, str(run_dir), table_path)) == [
        (1, 2, "random", 1)
    ]
    write_text(run_dir / "greedy_iter_1" / "_SUCCESS", [])
    for _ in range(2):
        assert collect_pairs(merger.load_rounds(spark, str(run_dir), table_path)) == [
            (1, 2),
            (3, 4),
        ]
    assert (tmp_path / "table" / "phase=greedy" / "round=1").is_dir()


def test_zero_iterations_return_cleaned_initial_matching(spark, tmp_path):
    graph_path = write_pairs(tmp_path / "graph", bf.path_graph(1, 2, 3, 4))
    matching_path = write_pairs(tmp_path / "saved", [(3, 2), (2, 3), (1, 4)])
    report = improve_files(spark, graph_path, matching_path, str(tmp_path / "out"), 0)
    assert (read_pairs(tmp_path / "out"), report.dropped_pairs) == ([(2, 3)], 1)


def test_invalid_matching_aborts_pipeline(spark, tmp_path, monkeypatch):
    def write_invalid_matching(*_, **__):
        write_pairs(tmp_path / "out" / "initial" / "part-0", [(1, 2), (2, 3)])

    monkeypatch.setattr(procedure, "match_files", write_invalid_matching)
    graph_path = write_pairs(tmp_path / "graph", bf.path_graph(1, 2, 3))
    with pytest.raises(InvalidMatchingError, match="shared_vertex"):
        procedure.match_verify_improve(spark, graph_path, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "improved").exists()


def test_solver_reports_per_graph_stats_and_enforces_max_edges(spark, tmp_path):
    rows = [(1, 2, 1), (1, 2, 3), (1, 4, 3), (2, 1, 2), (2, 2, 1), (3, 5, 5)]
    input_path = str(tmp_path / "graphs")
    output_path = str(tmp_path / "out")
    table(spark, rows, "graph_id bigint, src bigint, dst bigint").write.parquet(
        input_path
    )
    with pytest.raises(GraphTooLargeError):
        solve_graphs(spark, input_path, output_path, max_edges=2)

    assert solve_graphs(spark, input_path, output_path, max_edges=3).matching_size == 3
    pairs_df, graphs_df = (
        spark.read.parquet(f"{output_path}/{name}") for name in ("pairs", "graphs")
    )
    assert sorted(collect_rows(pairs_df)) == [(1, 1, 2), (1, 3, 4), (2, 1, 2)]
    assert sorted(collect_rows(graphs_df)) == [(1, 4, 3, 2), (2, 2, 1, 1)]


def test_solve_files_writes_single_sorted_file(spark, tmp_path):
    graph_path = write_text(
        tmp_path / "graph", ["11,10", "u,v", "9,8", "-3,-20", "101,100", "10,11"]
    )
    with pytest.raises(GraphTooLargeError):
        solve_files(spark, graph_path, str(tmp_path / "out"), max_edges=3)
    report = solve_files(spark, graph_path, str(tmp_path / "out"), single_file=True)
    assert (report.vertices, report.edges, report.bad_lines, report.matching_size) == (
        8,
        4,
        1,
        4,
    )
    (output_file,) = data_files(tmp_path / "out")
    assert output_file.read_text().split() == ["-20,-3", "8,9", "10,11", "100,101"]


def test_coarsened_edge_weight_equals_original_edge_count(spark, tmp_path):
    coarsen_graph(table(spark, GRAPH), f"{tmp_path}/out", levels=2)
    edges_df, members_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}") for name in ("edges", "members")
    )
    cluster_ids = {(row.level, row.id): row.cluster for row in members_df.collect()}
    cluster_edges = [
        (level, *sorted([cluster_ids[level, u], cluster_ids[level, v]]))
        for level in (1, 2)
        for u, v in GRAPH
    ]
    expected = Counter((level, u, v) for level, u, v in cluster_edges if u != v)
    assert {
        (row.level, row.u, row.v): row.weight for row in edges_df.collect()
    } == expected


def test_merge_and_refresh_are_idempotent(spark, tmp_path):
    def make_change_feed(*rows):
        timestamped_rows = [
            (n, datetime(2025, 1, day), datetime(2025, 2, 1), *rest)
            for n, day, *rest in rows
        ]
        return table(spark, timestamped_rows, FEED_SCHEMA)

    edge_table = EdgeTable(spark, f"{tmp_path}/edges")
    pair_table = PairTable(spark, f"{tmp_path}/pairs")
    quarantine = ChangeQuarantine(spark, f"{tmp_path}/quarantine")
    edge_table.create(table(spark, [(1, 2), (5, 6)]))
    pair_table.create(table(spark, [(1, 2), (5, 6)]))
    changes_df = make_change_feed(
        (1, 5, "remove", 2, 1), (2, 5, "add", 2, 3), (3, 5, "add", None, 3)
    )
    assert updates.merge_changes(
        edge_table, changes_df, quarantine
    ) == updates.MergeReport(2, 1)
    assert updates.refresh_matching(
        pair_table, edge_table.pairs()
    ) == updates.RefreshReport(1, 1, 1)
    assert (
        collect_pairs(edge_table.pairs())
        == collect_pairs(pair_table.pairs())
        == [(2, 3), (5, 6)]
    )
    assert collect_rows(quarantine.read().select("change_id", "reason")) == [
        (3, "null_field")
    ]

    before = snapshot(tmp_path)
    updates.merge_changes(
        edge_table, changes_df.union(make_change_feed((9, 4, "add", 1, 2))), quarantine
    )
    updates.refresh_matching(pair_table, edge_table.pairs())
    assert snapshot(tmp_path) == before


def test_verify_command_reports_violation_and_exits_nonzero(command, tmp_path):
    graph_path = write_pairs(tmp_path / "graph", bf.path_graph(1, 2, 3, 4))
    exit_code, report, _ = command(
        "verify", graph_path, write_pairs(tmp_path / "good", [(3, 2)])
    )
    assert (exit_code, report["matching_size"], report["is_maximal"]) == (0, 1, True)
    exit_code, _, stderr = command(
        "verify", graph_path, write_pairs(tmp_path / "bad", [(1, 4)])
    )
    assert exit_code == 1 and "not_subset" in stderr


def test_improve_and_solve_commands_write_expected_matching(command, tmp_path):
    graph_path = write_pairs(tmp_path / "graph", bf.path_graph(1, 2, 3, 4))
    matching_path = write_pairs(tmp_path / "saved", [(2, 3)])
    assert (
        command("improve", graph_path, matching_path, tmp_path / "improved", 5)[1][
            "total_paths"
        ]
        == 1
    )
    assert command("solve", graph_path, tmp_path / "solved")[1]["matching_size"] == 2
    assert (
        read_pairs(tmp_path / "improved")
        == read_pairs(tmp_path / "solved")
        == [(1, 2), (3, 4)]
    )


def test_merge_command_does_not_modify_input(command, tmp_path):
    for name in ("a/part-0", "b/part-0"):
        write_pairs(tmp_path / "in" / name, [(1, 2)])
    before = snapshot(tmp_path / "in")
    assert command("merge", tmp_path / "in", tmp_path / "out")[0] == 0
    assert [path.read_text() for path in data_files(tmp_path / "out")] == ["1,2\n1,2\n"]
    assert snapshot(tmp_path / "in") == before


def test_commands_reject_malformed_lines_and_existing_outputs(spark, command, tmp_path):
    graph_path = write_text(tmp_path / "graph", ["1,2", "src,dst"])
    exit_code, _, stderr = command("match", graph_path, tmp_path / "out", "--strict")
    assert exit_code == 1 and "1 bad lines" in stderr
    exit_code, _, stderr = command("match", graph_path, graph_path)
    assert exit_code == 1 and "already exists" in stderr

    assert command("check", graph_path, tmp_path / "bad")[1] == {"bad_lines": 1}
    bad_lines_df = spark.read.parquet(str(tmp_path / "bad")).drop("file_name")
    assert collect_rows(bad_lines_df) == [(2, "src,dst", "not_integer")]

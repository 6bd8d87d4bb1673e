from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from edgemate import BadLinesError, EdgemateError, merge_outputs
from edgemate.jobs.line_check import check_files
from edgemate.plans import files
from edgemate.plans.checkpoints import store
from edgemate.plans.files import hadoop_path
from edgemate.sources import archives, edge_files, versioned
from edgemate.sources.tables import SCHEMAS
from edgemate.streaming.replay import replay_archive
from tests.datasets import BAD_LINES, BLANK_LINES, READABLE_LINES
from tests.folders import data_files, read_pairs, write_pairs, write_text
from tests.frames import LARGEST_ID, SMALLEST_ID, collect_rows, table


@pytest.fixture
def dirty_file(tmp_path):
    return write_text(
        tmp_path / "edges.csv", [*READABLE_LINES, *BLANK_LINES, *BAD_LINES]
    )


def test_parses_valid_lines_and_counts_bad_lines(spark, dirty_file):
    loaded = edge_files.load_edges(spark, dirty_file)
    assert collect_rows(loaded.edges) == list(READABLE_LINES.values())
    assert (loaded.lines, loaded.bad_lines) == (len(READABLE_LINES), len(BAD_LINES))
    bad_lines_df = edge_files.bad_lines(edge_files.read_lines(spark, dirty_file))
    assert dict(collect_rows(bad_lines_df)) == BAD_LINES


def test_strict_mode_raises_on_bad_lines(spark, dirty_file):
    with pytest.raises(BadLinesError, match=f"{len(BAD_LINES)} bad lines"):
        edge_files.load_pairs(spark, dirty_file, strict=True)
    with pytest.raises(PySparkException, match="bad edge line: src,dst"):
        edge_files.read_edges(spark, dirty_file, strict=True).collect()


@pytest.mark.parametrize(("pattern", "edges"), [("a.csv", 1), ("*.csv", 2), ("", 3)])
def test_read_edges_accepts_file_glob_or_directory(spark, tmp_path, pattern, edges):
    for name in ("a.csv", "b.csv", "deeper/c.txt", "_metadata", ".hidden"):
        write_pairs(tmp_path / name, [(1, 2)])
    assert edge_files.read_edges(spark, f"{tmp_path}/{pattern}").count() == edges


def test_write_edges_round_trips_and_rejects_overwrite(spark, tmp_path):
    pairs = [(SMALLEST_ID, LARGEST_ID), (-1, 0), (1, 2)]
    edges_df = table(spark, pairs).repartition(3)
    edge_files.write_edges(edges_df, str(tmp_path / "out"), single_file=True)
    with pytest.raises(PySparkException, match="already exists"):
        edge_files.write_edges(edges_df.limit(1), str(tmp_path / "out"))
    assert (
        len(data_files(tmp_path / "out")) == 1 and read_pairs(tmp_path / "out") == pairs
    )


def test_lines_are_numbered_across_splits(spark, configure, tmp_path):
    for name in ("a", "b"):
        write_text(tmp_path / name, range(1, 3001))
    configure("spark.sql.files.maxPartitionBytes", 4000)
    rows = collect_rows(edge_files.read_numbered_lines(spark, str(tmp_path)))
    assert len(set(rows)) == 6000 and all(
        number == int(line) for _, number, line in rows
    )


def test_archive_restore_limits_lines_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "LINES_PER_FILE", 2)
    rows = [("a", "part", n, text) for n, text in ((3, "z"), (2, ""), (1, "x\r"))]
    rows += [
        ("a", "_SUCCESS", 0, None),
        ("..", "up/../..", 1, "y"),
        ("a", ".hidden", 1, "h"),
    ]
    output_dir = tmp_path / "restored"
    archives.restore_files(table(spark, rows, SCHEMAS["round_lines"]), str(output_dir))
    assert (output_dir / "a" / "_SUCCESS").is_file()
    assert [(path.parts[-3], path.read_bytes()) for path in data_files(tmp_path)] == [
        ("%2E%2E", b"y\n"),
        ("a", b"x\r\n\n"),
        ("a", b"z\n"),
    ]


def test_filesystem_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    def count_filesystem_calls(num_files):
        calls = []
        rows = [("iter_1", f"part-{n}", 1, f"{n},{n + 1}") for n in range(num_files)]
        archive_df = table(spark, rows, SCHEMAS["round_lines"])
        job = SimpleNamespace(
            spark=spark, catch_up=lambda source: None, result=lambda: None
        )
        monkeypatch.setattr(
            files, "hadoop_path", lambda *args: calls.append(args) or hadoop_path(*args)
        )
        archives.restore_files(archive_df, f"{tmp_path}/{num_files}/restored")
        replay_archive(job, archive_df, f"{tmp_path}/{num_files}/inbox")
        assert len(data_files(tmp_path / str(num_files))) == 2 * num_files
        return len(calls)

    assert count_filesystem_calls(12) == count_filesystem_calls(60)


def test_byte_order_mark_is_stripped_only_at_start_of_file(spark, tmp_path):
    bom_line = "\ufeff1,2"
    loaded = edge_files.load_edges(
        spark, write_text(tmp_path / "plain", [bom_line, bom_line])
    )
    assert (loaded.lines, loaded.bad_lines) == (1, 1)
    assert (
        check_files(spark, str(tmp_path / "plain"), str(tmp_path / "bad")).bad_lines
        == 1
    )

    restored_dir = str(tmp_path / "restored")
    merged_dir = str(tmp_path / "merged")
    rows = [("a", 1, bom_line), ("a", 2, bom_line), ("b", 1, bom_line)]
    archives.restore_files(table(spark, rows, SCHEMAS["graph_lines"]), restored_dir)
    merge_outputs(spark, restored_dir, merged_dir)
    for output_dir in (restored_dir, merged_dir):
        assert (
            collect_rows(edge_files.read_lines(spark, output_dir)) == [(bom_line,)] * 3
        )
        assert edge_files.load_edges(spark, output_dir).bad_lines == 3


def test_versioned_table_upserts_by_key_and_writes_each_version_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_SNAPSHOT", 2)
    state = versioned.VersionedTable(
        spark, str(tmp_path), "u bigint, v bigint", keys=["u"]
    )
    assert collect_rows(state.read()) == []
    writes = [(0, [(1, 10), (2, 20)]), (2, [(1, None)]), (2, [(2, 99)]), (3, [(3, 30)])]
    for version, rows in writes:
        state.write(table(spark, rows), version)
    assert sorted(collect_rows(state.read())) == [(1, None), (2, 20), (3, 30)]
    assert collect_rows(state.read(only=store(table(spark, [(2, 0)])))) == [(2, 20)]
    assert not any("version=0" in path for path in state.read().inputFiles())
    with pytest.raises(EdgemateError, match="checkpoint reset"):
        state.write(table(spark, [(4, 40)]), 1)

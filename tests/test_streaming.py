"""Test that each streaming job recovers from a mid-batch failure without data loss or duplicates."""

import os
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from edgemate.operators.changes import FEED_SCHEMA
from edgemate.plans.checkpoints import CountedFrame
from edgemate.sources.edge_files import bad_lines, read_lines
from edgemate.sources.tables import EDGE_LIST_SCHEMA
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.change_feed import (
    BrokenPairMonitor,
    DailyChurnTracker,
    DegreeTracker,
)
from edgemate.streaming.edge_files import ConflictMonitor, EdgeIngest
from edgemate.streaming.job import ROCKSDB_STATE_CONFIG, stream_lines
from edgemate.streaming.matching import MatchingMaintainer, OnlineMatcher
from tests import brute_force as bf
from tests.datasets import write_table
from tests.folders import write_text
from tests.frames import collect_pairs, collect_rows, table

GRAPH = bf.path_graph(1, 2, 3, 4, 5, 6)
SAVED_MATCHING = [(2, 3), (4, 5)]


def make_change_event(change_id, day, change_type, src, dst):
    return (
        change_id,
        datetime(2025, 1, day),
        datetime(2025, 2, 1),
        change_type,
        src,
        dst,
    )


FIRST_BATCH = [
    make_change_event(1, 2, "remove", 3, 2),
    make_change_event(2, 2, "add", 6, 7),
    make_change_event(3, 2, "add", 4, 5),
]
# A duplicate event, a late-arriving add that predates the edge's removal, and a new remove.
SECOND_BATCH = [
    FIRST_BATCH[0],
    make_change_event(4, 1, "add", 2, 3),
    make_change_event(5, 3, "remove", 4, 5),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Write rows to the input directory and return a streaming DataFrame that reads it."""

    def write_batch(rows, table_name="edge_changes", schema=FEED_SCHEMA):
        batch_dir = inbox / str(len(list(inbox.iterdir())))
        batch_dir.mkdir()
        write_table(batch_dir, table_name, rows)
        return spark.readStream.schema(schema).parquet(f"{inbox}/*")

    return write_batch


@pytest.fixture
def crash_and_restart(monkeypatch):
    """Fail the next micro-batch after its first table write, then restart with a new job instance."""

    def run(make_job, source):
        job = make_job()
        original_write = VersionedTable.write

        def write_then_fail(*args):
            original_write(*args)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                job.catch_up(source)
        job = make_job()
        job.catch_up(source)
        return job

    return run


@pytest.fixture
def job_factory(spark, tmp_path):
    def factory(job_class, *tables):
        return lambda: job_class(
            spark, f"{tmp_path}/job", *(table(spark, rows) for rows in tables)
        )

    return factory


def test_edge_ingest_recovers_from_failure(
    spark, inbox, job_factory, crash_and_restart
):
    make_job = job_factory(EdgeIngest)
    source = stream_lines(spark, str(inbox))
    write_text(inbox / "a", ["src,dst", "1,2", "2,1", "", "3,3"])
    make_job().catch_up(source)
    write_text(inbox / "b", ["src,dst", "2,1", "src,dst", "4,3"])
    job = crash_and_restart(make_job, source)
    assert collect_pairs(job.result()) == [(1, 2), (3, 4)]
    quarantined_df = job.quarantine.read().selectExpr("right(file_path, 1)", "copies")
    assert sorted(collect_rows(quarantined_df)) == [("a", 1), ("b", 2)]
    assert bad_lines(read_lines(spark, str(inbox))).count() == 3


def test_state_uses_rocksdb_and_old_files_are_not_skipped(
    spark, inbox, tmp_path, job_factory
):
    job = job_factory(EdgeIngest)()
    source = stream_lines(spark, str(inbox))
    write_text(inbox / "new", ["1,2"])
    job.catch_up(source)
    os.utime(write_text(inbox / "old", ["3,4"]), (10**9, 10**9))
    job.catch_up(source)
    assert collect_pairs(job.result()) == [(1, 2), (3, 4)]
    assert list((tmp_path / "job" / "checkpoint" / "state").rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_CONFIG)


def test_conflict_monitor_recovers_from_failure(
    spark, inbox, job_factory, crash_and_restart
):
    make_job = job_factory(ConflictMonitor)
    source = stream_lines(spark, str(inbox))
    write_text(inbox / "iter_1" / "part-0", ["1,2", "3,4"])
    make_job().catch_up(source)
    write_text(inbox / "iter_2" / "part-0", ["2,1", "4,5"])
    assert collect_rows(crash_and_restart(make_job, source).result()) == [(4, 2)]


def test_online_matcher_recovers_from_failure(deliver, job_factory, crash_and_restart):
    make_job = job_factory(OnlineMatcher)
    make_job().catch_up(deliver([(3, 2), (1, None)], "follow_edges", EDGE_LIST_SCHEMA))
    assert collect_pairs(make_job().result()) == [(2, 3)]
    source = deliver([(1, 2), (3, 4), (5, 4)], "follow_edges", EDGE_LIST_SCHEMA)
    assert collect_pairs(crash_and_restart(make_job, source).result()) == [
        (2, 3),
        (4, 5),
    ]


def test_matching_maintainer_recovers_from_failure(
    deliver, job_factory, crash_and_restart
):
    make_job = job_factory(MatchingMaintainer, GRAPH, SAVED_MATCHING)
    make_job().catch_up(deliver(FIRST_BATCH))
    assert collect_pairs(make_job().result()) == [(1, 2), (4, 5), (6, 7)]
    job = crash_and_restart(make_job, deliver(SECOND_BATCH))
    assert collect_pairs(job.result()) == [(1, 2), (3, 4), (6, 7)]


def test_single_row_batch_updates_state_incrementally(
    deliver, job_factory, monkeypatch
):
    saved_matching = [(n, n + 1) for n in range(1, 3000, 2)]
    job = job_factory(MatchingMaintainer, bf.path_graph(*range(3001)), saved_matching)()
    row_counts = []
    original_release = CountedFrame.release
    monkeypatch.setattr(
        CountedFrame,
        "release",
        lambda frame: row_counts.append(frame.rows) or original_release(frame),
    )
    job.catch_up(deliver([make_change_event(1, 2, "remove", 1, 2)]))
    assert 0 < max(row_counts) < 5
    assert sorted(collect_rows(job.matching.written_in(1))) == [
        (0, 1, True),
        (1, 2, False),
    ]


def test_degree_tracker_recovers_from_failure(deliver, job_factory, crash_and_restart):
    make_job = job_factory(DegreeTracker, GRAPH)
    make_job().catch_up(deliver(FIRST_BATCH))
    job = crash_and_restart(make_job, deliver(SECOND_BATCH))
    assert dict(collect_rows(job.result())) == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 1,
        6: 2,
        7: 1,
    }


def test_broken_pair_monitor_recovers_from_failure(
    deliver, job_factory, crash_and_restart
):
    make_job = job_factory(BrokenPairMonitor, SAVED_MATCHING)
    make_job().catch_up(deliver(FIRST_BATCH))
    job = crash_and_restart(make_job, deliver(SECOND_BATCH))
    assert sorted(collect_rows(job.result())) == [(2, 3, 1), (4, 5, 5)]


def test_readded_edge_clears_broken_pair_after_config_change(
    deliver, job_factory, request
):
    make_job = job_factory(BrokenPairMonitor, SAVED_MATCHING)
    make_job().catch_up(
        deliver([*FIRST_BATCH, *SECOND_BATCH, make_change_event(6, 3, "remove", 1, 2)])
    )
    request.getfixturevalue("large_plans")
    job = make_job()
    job.catch_up(deliver([make_change_event(7, 4, "add", 2, 3)]))
    assert collect_rows(job.result()) == [(4, 5, 5)]


def test_daily_churn_tracker_recovers_from_failure(
    deliver, job_factory, crash_and_restart
):
    make_job = job_factory(DailyChurnTracker, SAVED_MATCHING)
    make_job().catch_up(deliver(FIRST_BATCH))
    assert sorted(
        collect_rows(crash_and_restart(make_job, deliver(SECOND_BATCH)).result())
    ) == [
        (date(2025, 1, 1), 1, 0, 0),
        (date(2025, 1, 2), 2, 1, 1),
        (date(2025, 1, 3), 0, 1, 1),
    ]

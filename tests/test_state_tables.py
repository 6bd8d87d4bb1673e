"""Test that sharded state lookups match a full scan and read only the requested keys' shards."""

import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from edgemate import settings
from edgemate.errors import EdgemateError
from edgemate.plans.checkpoints import store
from edgemate.sources import versioned
from edgemate.sources.graph_tables import CounterTable, PairTable
from tests.frames import LARGEST_ID, SMALLEST_ID, collect_rows, table


def count_state_rows_scanned(df, state):
    paths = (urlparse(uri).path for uri in df.inputFiles())
    return sum(
        pq.read_metadata(path).num_rows for path in paths if path.startswith(state.path)
    )


def create_id_table(spark, ids, data_type="bigint"):
    return store(table(spark, [(n,) for n in ids], f"id {data_type}"))


def test_rows_scanned_depend_on_key_count_not_state_size(spark, configure, tmp_path):
    configure(settings.SHARD_ROWS, 50)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = create_id_table(spark, range(210), "int")
    rows_scanned = []
    for size in (12_800, 51_200):
        state = CounterTable(spark, f"{tmp_path}/{size}", "id bigint", ["degree"])
        state.write(spark.range(size).selectExpr("id", "id * 2 AS degree"), 0)
        result_df = state.read(only=keys)
        assert sorted(collect_rows(result_df)) == [(n, 2 * n) for n in range(210)]
        rows_scanned.append(count_state_rows_scanned(result_df, state))
    assert 0 < rows_scanned[0] <= rows_scanned[1] <= 210 * 50
    assert rows_scanned[1] < 1.5 * rows_scanned[0]


def test_vertex_lookup_scans_one_shard_per_endpoint_index(spark, configure, tmp_path):
    configure(settings.SHARD_ROWS, 200)
    path_graph = PairTable(spark, str(tmp_path))
    path_graph.create(spark.range(3200).selectExpr("id AS u", "id + 1 AS v"))
    result_df = path_graph.pairs_at(create_id_table(spark, [70]))
    assert sorted(collect_rows(result_df)) == [(69, 70), (70, 71)]
    assert 0 < count_state_rows_scanned(result_df, path_graph) < 500
    assert collect_rows(path_graph.pairs_at(create_id_table(spark, []))) == []


@pytest.mark.parametrize("shuffled", [False, True])
def test_updates_of_varying_size_match_in_memory_set(
    spark, configure, request, monkeypatch, tmp_path, shuffled
):
    if shuffled:
        request.getfixturevalue("large_plans")
    configure(settings.SHARD_ROWS, 10)
    monkeypatch.setattr(versioned, "VERSIONS_PER_SNAPSHOT", 2)
    ids = [SMALLEST_ID, *range(-6, 7), LARGEST_ID]
    all_pairs = [(u, v) for u in ids for v in ids if u < v]
    rng, state, expected = random.Random(0), PairTable(spark, str(tmp_path)), set()
    for version, size in enumerate([70, 3, 30, 0, 15, 35]):
        toggled = set(rng.sample(all_pairs, size))
        added_df, removed_df = (
            table(spark, sorted(rows))
            for rows in (toggled - expected, toggled & expected)
        )
        state.update(added_df, removed_df, version)
        expected ^= toggled
        if version % 2:
            lookup_ids = {ids[0], ids[-1], rng.choice(ids)}
            actual = collect_rows(state.pairs_at(create_id_table(spark, lookup_ids)))
            assert sorted(actual) == sorted(
                pair for pair in expected if lookup_ids & set(pair)
            )
    lookup_pairs = rng.sample(all_pairs, 12)
    assert set(
        collect_rows(state.pairs(only=store(table(spark, lookup_pairs))))
    ) == expected & set(lookup_pairs)
    assert sorted(collect_rows(state.pairs())) == sorted(expected)


def test_skewed_shard_is_written_by_multiple_tasks(spark, configure, tmp_path):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k")
    star_graph = PairTable(spark, str(tmp_path), indexes=["u"])
    leaves_df = spark.range(400_000, numPartitions=8)
    star_graph.create(leaves_df.selectExpr(f"{SMALLEST_ID} AS u", "xxhash64(id) AS v"))
    part_files = list(tmp_path.rglob("part-*"))
    assert len({path.parent for path in part_files}) == 1 < len(part_files)


def test_missing_or_invalid_index_raises(spark, tmp_path):
    single_index_table = PairTable(spark, str(tmp_path), indexes=["u"])
    single_index_table.create(table(spark, [(1, 2)]))
    with pytest.raises(ValueError, match="both ends"):
        single_index_table.pairs_at(create_id_table(spark, [2]))
    with pytest.raises(EdgemateError, match="without index v"):
        PairTable(spark, str(tmp_path)).pairs_at(create_id_table(spark, [2]))
    with pytest.raises(ValueError, match="key columns"):
        PairTable(spark, str(tmp_path), indexes=["present"])

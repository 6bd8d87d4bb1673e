import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from edgemate.llm import assemble_sequences, pack_documents, queries
from edgemate.llm.round_robin import interleave
from tests.frames import table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
)


def reference_round_robin(lengths, quanta, deficits, packet_size):
    """Simulate standard deficit round robin and return the queue index of each output token."""
    remaining = list(lengths)
    deficits = list(deficits)
    stream = []
    while any(remaining):
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while remaining[queue] and deficits[queue] >= packet_size:
                stream += [queue] * (n_sent := min(packet_size, remaining[queue]))
                remaining[queue] -= n_sent
                deficits[queue] -= packet_size
    return stream


def assert_full_windows(segments, window_size):
    position = 0
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        assert divmod(position, window_size) == (segment.sequence_id, segment.offset)
        assert 0 < segment.length <= window_size - segment.offset
        position += segment.length


def tokens_by_window(segments):
    windows = defaultdict(Counter)
    for segment in segments:
        windows[segment.sequence_id][segment.source] += segment.length
    return [windows[sequence_id] for sequence_id in range(len(windows))]


@pytest.fixture(scope="module")
def mixed(spark):
    sources = ["web"] * 6 + ["books"] * 3 + ["code"]
    return make_documents(
        spark,
        [(n, make_prose(n, 5 + n % 90), None, sources[n % 10]) for n in range(300)],
    )


@pytest.mark.parametrize("packet", [1, 4, 9])
def test_schedule_matches_round_robin_simulation(spark, configure, packet):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(packet)
    queues = [
        (rng.randint(1, 150), rng.randint(1, 120) / 8, rng.randrange(8 * packet) / 8)
        for _ in range(200)
    ]
    ranges = [
        (
            1000 * queue + offset,
            queue,
            offset,
            min(7, length - offset),
            quantum,
            deficit,
        )
        for queue, (length, quantum, deficit) in enumerate(queues)
        for offset in range(0, length, 7)
    ]
    schema = (
        "row long, queue int, place long, n_tokens long, quantum double, deficit double"
    )
    schedule = collect_sorted_rows(interleave(table(spark, ranges, schema), packet))
    start_positions = {row + start: position for row, start, position in schedule}
    stream = np.array(reference_round_robin(*zip(*queues), packet))
    for queue, (length, *_) in enumerate(queues):
        positions = [-1]
        for token in range(1000 * queue, 1000 * queue + length):
            positions.append(start_positions.get(token, positions[-1] + 1))
        assert positions[1:] == np.flatnonzero(stream == queue).tolist()


def test_interleaves_100k_small_sources_with_one_large_source(spark, tokenizer, encode):
    source_expr = "if(id < 100000, concat('site', id), 'large') AS source"
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", "'one two' AS text", source_expr
    )
    segments = pack_documents(docs, tokenizer, 1, packet=1).toArrow()
    doc_id, start, length, sequence_id, offset = (
        segments[name].to_numpy()
        for name in ("doc_id", "start", "length", "sequence_id", "offset")
    )
    n_ids = len(encode("one two")) + 1
    for positions in (doc_id * n_ids + start, sequence_id * 2048 + offset):
        order = positions.argsort()
        assert np.array_equal(
            np.cumsum([0, *length[order]]), [*positions[order], 150_000 * n_ids]
        )
    large_source_tokens = np.bincount(sequence_id, length * (doc_id >= 100_000))[:-2]
    assert np.abs(np.cumsum(large_source_tokens - 2048 / 3)).max() < 2048 / 3


def test_windows_match_corpus_source_proportions(mixed, tokenizer):
    segments = pack_documents(mixed, tokenizer, 1, window=500, packet=1).collect()
    assert_full_windows(segments, 500)
    windows = tokens_by_window(segments)
    totals = sum(windows, Counter())
    for window in windows[:-2]:
        assert all(
            abs(window[s] - 500 * totals[s] / totals.total()) < 4 for s in totals
        )


def test_preserves_proportions_of_many_small_sources(
    spark, tokenizer, encode, configure
):
    rows = [
        (n, make_prose(n, 150 + n), None, f"site{n}" if n else None) for n in range(100)
    ]
    docs = make_documents(spark, rows)
    options = {"window": 2000, "packet": 1}
    segments = pack_documents(docs, tokenizer, 1, **options).collect()
    assert_full_windows(segments, 2000)
    windows = tokens_by_window(segments)
    totals = sum(windows, Counter())
    for window in windows[:-2]:
        assert all(
            abs(window[s] - 2000 * totals[s] / totals.total()) < 4 for s in totals
        )

    ids_by_doc = defaultdict(list)
    for segment in sorted(segments):
        ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert ids_by_doc == {row[0]: [*encode(row[1]), 1] for row in rows}
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned = pack_documents(
        docs.repartition(3), tokenizer, 1, **options
    ).collect()
    assert sorted(repartitioned) == sorted(segments)


def test_respects_configured_shares_until_source_is_exhausted(
    mixed, tokenizer, configure
):
    options = {"window": 200, "shares": {"code": 0.5, "books": 0.3}, "packet": 4}
    segments = pack_documents(mixed, tokenizer, 1, **options).collect()
    assert_full_windows(segments, 200)
    windows = tokens_by_window(segments)
    assert windows[:20] == [{"code": 100, "books": 60, "web": 40}] * 20
    assert set(windows[-1]) == {"web"}
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    repartitioned = pack_documents(
        mixed.repartition(3), tokenizer, 1, **options
    ).collect()
    assert sorted(repartitioned) == sorted(segments)


def test_query_packs_every_token_exactly_once(spark, corpus_dir, corpus, encode):
    segments = queries.packed_sequences(spark, corpus_dir).collect()
    assert_full_windows(segments, 2048)
    ids_by_doc = {
        doc_id: np.array([*encode(row["text"]), 1], "<u4")
        for doc_id, row in corpus.items()
    }
    packed_counts = Counter()
    for segment in sorted(segments):
        token_ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            token_ids[segment.start : segment.start + segment.length]
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }


@pytest.mark.usefixtures("large_plans")
def test_packs_edge_case_rows_into_padded_sequences(odd_docs, tokenizer, encode):
    packed = pack_documents(odd_docs, tokenizer, 1, window=1000)
    segments = packed.orderBy("sequence_id", "offset").collect()
    assert_full_windows(segments, 1000)
    actual = Counter(
        (segment.doc_id, position, token)
        for segment in segments
        for position, token in enumerate(
            np.frombuffer(segment.ids, "<u4").tolist(), segment.start
        )
    )
    assert actual == Counter(
        (row[0], *indexed_token)
        for row in make_edge_case_rows()
        for indexed_token in enumerate([*encode(row[1]), 1])
    )
    sequences = (
        assemble_sequences(packed, 1000, pad_id=9).orderBy("sequence_id").collect()
    )
    padding = np.full(-actual.total() % 1000, 9, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(s.ids for s in segments) + padding
    )


def test_handles_power_of_two_length_empty_input_and_invalid_shares(
    spark, no_docs, tokenizer
):
    packed = pack_documents(
        make_documents(spark, [(n, "") for n in range(4)]), tokenizer, 1
    )
    assert collect_sorted_rows(assemble_sequences(packed)) == [
        (0, 4, [0, 1, 2, 3], b"\1\0\0\0" * 4)
    ]
    assert pack_documents(no_docs, tokenizer, 1).isEmpty()
    with pytest.raises(ValueError, match="shares"):
        pack_documents(no_docs, tokenizer, 1, shares={"a": 0.7, "b": 0.7})

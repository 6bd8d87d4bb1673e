import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
import xxhash
from pyspark.sql.functions import array_repeat, col, lit, size

from edgemate.llm import dedup_lines, drop_repeated_chunks, line_dedup, queries
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    make_paragraphs,
    collect_sorted_rows,
    words,
)

PASSAGE = make_paragraphs("passage", 40)


def collect_chunks(docs, **options):
    chunks = line_dedup.line_chunks(col("text"), **options)
    return [tuple(row) for row in docs.select("doc_id", "text", chunks).collect()]


def split_at(lines, starts):
    return [
        tuple(lines[start:stop]) for start, stop in pairwise([0, *starts, len(lines)])
    ]


def cut_at_minima(lines):
    hashes = [0, *(xxhash.xxh64_intdigest(line.encode(), 42) for line in lines)]
    # Flip the sign bit so that the unsigned hashes sort like Spark's signed longs.
    rolling = [
        curr ^ (prev << 1 | prev >> 63) % 2**64 ^ 2**63
        for prev, curr in pairwise(hashes)
    ]
    candidates = range(2, len(lines) - 1)
    starts = [
        i
        for i in candidates
        if rolling[i] + i % 2 <= min(rolling[i - 1], rolling[i + 1])
    ]
    return split_at(lines, starts)


def chunks_with_offsets(lines, breaks):
    chunks = [
        chunk for segment in split_at(lines, breaks) for chunk in cut_at_minima(segment)
    ]
    return set(zip(accumulate(map(len, chunks), initial=0), chunks))


def reference_dedup(docs, with_breaks=True):
    doc_lines = {
        doc_id: text.split("\n")
        for doc_id, text in sorted(collect_sorted_rows(docs, "doc_id", "text"))
    }
    pair_counts = Counter(
        pair for lines in doc_lines.values() for pair in pairwise(filter(words, lines))
    )
    seen, texts = set(), {}
    for doc_id, lines in doc_lines.items():
        nonblank_indices = [i for i, line in enumerate(lines) if words(line)]
        nonblank = [lines[i] for i in nonblank_indices]
        counts = Counter(
            {i: pair_counts[pair] for i, pair in enumerate(pairwise(nonblank), 1)}
        )
        unique_breaks = [i for i, n in counts.items() if n == 1]
        rare_breaks = [
            i for i, n in counts.items() if n < max(2, counts[i - 1], counts[i + 1])
        ]
        chunk_sets = [
            chunks_with_offsets(nonblank, breaks if with_breaks else [])
            for breaks in (unique_breaks, rare_breaks)
        ]
        removed = set()
        for start, chunk in sorted(set.union(*chunk_sets)):
            if chunk in seen and len(chunk) > 1:
                removed.update(range(start, start + len(chunk)))
            seen.add(chunk)
        blocks = enumerate(split_at(lines, nonblank_indices[1:]))
        texts[doc_id] = "\n".join(
            line for i, block in blocks if i not in removed for line in block
        )
    return texts


@pytest.fixture(scope="module")
def shifted(spark):
    """Return documents that contain the same passage at line offsets 0 to 7."""
    lines = (
        [*make_paragraphs(n, n), *PASSAGE, *make_paragraphs(-n - 1, 3)]
        for n in range(8)
    )
    return make_documents(spark, enumerate(map("\n".join, lines)))


@pytest.mark.parametrize("window, radius", [(2, 1), (1, 1), (4, 2)])
def test_chunks_cover_all_lines_and_are_shift_resistant(shifted, window, radius):
    chunked = collect_chunks(shifted, window=window, radius=radius)
    for _, text, chunks in chunked:
        assert [line for chunk in chunks for line in chunk] == text.split("\n")
        assert min(map(len, chunks)) > radius
    common = set.intersection(*(set(map(tuple, chunks)) for _, _, chunks in chunked))
    assert sum(map(len, common)) >= 25


def test_keeps_shifted_passage_only_in_first_document(shifted):
    result = {row.doc_id: row for row in dedup_lines(shifted).collect()}
    assert result.pop(0).n_removed_lines == 0
    for doc_id, row in result.items():
        assert row.n_removed_lines >= 30
        assert len(row.text.split("\n")) == row.n_lines - row.n_removed_lines
        assert set(make_paragraphs(doc_id, doc_id)) <= set(row.text.split("\n"))


def test_fully_removes_duplicate_passages_of_any_length(spark):
    rows, expected = [], []
    for doc_id in range(6, 36):
        length, copy_idx = divmod(doc_id, 3)
        prefix = make_paragraphs(doc_id, copy_idx)
        suffix = make_paragraphs(-doc_id, 2 - copy_idx)
        lines = [*prefix, *make_paragraphs(f"{length} lines", length), *suffix]
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, "\n".join(prefix + suffix if copy_idx else lines)))
    # A duplicate row does not count as another occurrence, so it cannot mask passage boundaries.
    result = dedup_lines(make_documents(spark, rows + rows[::2]))
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        expected + expected[::2]
    )


def test_removes_short_duplicate_passage_from_row_with_null_id(spark):
    first = (1, "\n".join(["its own start", *PASSAGE[:2], "its own end"]))
    docs = make_documents(
        spark, [first, (None, "\n".join(["before", *PASSAGE[:2], "after"]))]
    )
    assert collect_sorted_rows(dedup_lines(docs), "doc_id", "text") == [
        first,
        (None, "before\nafter"),
    ]


def test_drops_duplicate_document_with_blank_lines_between_paragraphs(spark):
    separators = ["\n\n", "\n \t\n\n", "\r\n\r\n"]
    originals = [
        (n, sep * n + sep.join(make_paragraphs(n, 30)) + sep * n)
        for n, sep in enumerate(separators)
    ]
    docs = make_documents(spark, originals + [(n + 10, text) for n, text in originals])
    assert (
        collect_sorted_rows(drop_repeated_chunks(docs), "doc_id", "text") == originals
    )


def test_removes_duplicate_passage_including_its_blank_lines(spark):
    first = "\n\n".join(["its own start", *PASSAGE])
    spaced = ["before", *PASSAGE, "after"]
    compact = ["above", *PASSAGE, "below"]
    docs = make_documents(
        spark, enumerate([first, "\n\n".join(spaced), "\n".join(compact)])
    )
    expected = [(0, first, 0), (1, "before\n\nafter", 80), (2, "above\nbelow", 40)]
    assert (
        collect_sorted_rows(dedup_lines(docs), "doc_id", "text", "n_removed_lines")
        == expected
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_removes_short_shared_passage_when_either_document_is_duplicated(
    spark, request, shuffled
):
    if shuffled:
        request.getfixturevalue("large_plans")
    inputs, expected = [], []
    for case, (copied_idx, extra_lines) in enumerate(
        [(0, []), (1, []), (0, ["added"]), (1, ["appended"])]
    ):
        a, b, c, d, *passage = make_paragraphs(case, 7)
        texts = [[a, *passage, b], [c, *passage, d]]
        inputs += [*texts, texts[copied_idx] + extra_lines]
        expected += [texts[0], [c, d], extra_lines]
    result = dedup_lines(make_documents(spark, enumerate(map("\n".join, inputs))))
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        enumerate(map("\n".join, expected))
    )


def test_compares_content_on_hash_collision(shifted, monkeypatch):
    monkeypatch.setattr(
        line_dedup, "seam_digests", lambda x: array_repeat(lit(0), size(x))
    )
    expected = reference_dedup(shifted, with_breaks=False)
    assert dict(collect_sorted_rows(dedup_lines(shifted), "doc_id", "text")) == expected


def test_query_matches_sequential_dedup_in_id_order(spark, corpus_dir):
    result = queries.deduplicated_lines(spark, corpus_dir)
    expected = reference_dedup(queries.read_corpus_table(spark, corpus_dir))
    assert dict(collect_sorted_rows(result, "doc_id", "text")) == expected


def test_text_is_not_shuffled_when_duplicates_fit_in_broadcast(
    spark, configure, corpus_dir, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    drop_repeated_chunks(queries.read_corpus_table(spark, corpus_dir)).explain(
        "formatted"
    )
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs
    assert not any(
        re.search(r"(row|text|lines|worded)#", columns) for columns in exchange_inputs
    )


def test_text_is_not_reshuffled_after_join(spark, large_plans, corpus_dir, capsys):
    queries.deduplicated_lines(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert not re.search(r"Exchange.*\n(.*Project.*\n)*.*Join", plan)


def test_runs_of_identical_lines_keep_first_occurrence_of_each_chunk(spark):
    docs = make_documents(
        spark, [(n, "\n".join(["same line here"] * n)) for n in range(40, 44)]
    )
    remaining = dedup_lines(docs).selectExpr("doc_id", "n_lines - n_removed_lines")
    assert collect_sorted_rows(remaining) == [(40, 2), (41, 3), (42, 0), (43, 0)]


def test_query_removes_only_duplicate_passages_with_high_recall(
    spark, corpus_dir, corpus
):
    result = dict(
        collect_sorted_rows(
            queries.deduplicated_lines(spark, corpus_dir), "doc_id", "text"
        )
    )
    seen, n_duplicates, n_removed = set(), 0, 0
    for doc_id, row in sorted(corpus.items()):
        lines, duplicate_indices = list(filter(words, row["text"].split("\n"))), set()
        for i, pair in enumerate(pairwise(lines)):
            duplicate_indices |= {i, i + 1} if pair in seen else set()
            seen.add(pair)
        removed = Counter(lines) - Counter(result[doc_id].split("\n"))
        assert removed <= Counter(lines[i] for i in duplicate_indices)
        n_duplicates = n_duplicates + len(duplicate_indices)
        n_removed = n_removed + removed.total()
    assert n_removed >= 0.9 * n_duplicates


def test_removes_only_duplicate_chunks_from_edge_case_rows(odd_docs):
    deduped_texts = {"same line here\n" * 40: "same line here\nsame line here"}
    expected = sort_rows(
        (row[0], deduped_texts.get(row[1], row[1])) for row in make_edge_case_rows()
    )
    assert collect_sorted_rows(dedup_lines(odd_docs), "doc_id", "text") == expected
    deduped = drop_repeated_chunks(odd_docs)
    assert deduped.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduped, "doc_id", "text") == expected


def test_drops_duplicate_documents_but_keeps_single_and_blank_lines(spark, no_docs):
    text = "\n".join(PASSAGE)
    expected = [
        (5, text),
        (1, "one line"),
        (2, "one line"),
        (3, "\n\nhi\n"),
        (4, "\n\nhi\n"),
    ]
    deduped = drop_repeated_chunks(
        make_documents(spark, [(None, text), (9, text), *expected])
    )
    assert collect_sorted_rows(deduped, "doc_id", "text") == sort_rows(expected)
    assert dedup_lines(no_docs).isEmpty()

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from edgemate.llm import (
    align_tokens,
    count_id_pairs,
    queries,
    rate_links,
    read_piece_model,
)
from edgemate.llm.alignment import coalesce_intervals
from edgemate.llm.byte_tokens import load_byte_tokenizer
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    *"a the É 日本 😀 1 <s> <|endoftext|> <0x41>".split(),
]


@pytest.fixture(scope="module")
def piece_model():
    return read_piece_model(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def libraries(tokenizer, piece_model):
    a_tokenizer = tokenizer.load()
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_proto=piece_model.content)


@pytest.fixture(scope="module")
def align(libraries):
    """Return a reference aligner that encodes the full text in one call to each tokenizer."""
    a_tokenizer, b_tokenizer = libraries

    def piece_to_bytes(piece, is_byte):
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        b_ids = b_tokenizer.encode(text or "")
        b_bytes = [
            piece_to_bytes(b_tokenizer.id_to_piece(n), b_tokenizer.is_byte(n))
            for n in b_ids
        ]
        if not text or b"".join(b_bytes) != f" {text}".encode():
            return [], [], [], [], "", []
        encoded = a_tokenizer.encode(f" {text}", add_special_tokens=False)
        sides = [(encoded.ids, encoded.tokens), (b_ids, b_bytes)]
        (a_ids, a_ends), (_, b_ends) = sides = [
            (i, [*accumulate(map(len, t))]) for i, t in sides
        ]
        links = [
            (i, j)
            for i, (start, stop) in enumerate(pairwise([0, *a_ends]))
            for j in range(bisect_right(b_ends, start), bisect_left(b_ends, stop) + 1)
        ]
        shared_boundaries = sorted(set(a_ends) & set(b_ends))
        groups = ";".join(
            "|".join(
                ",".join(
                    map(str, ids[bisect_right(ends, start) : bisect_right(ends, stop)])
                )
                for ids, ends in sides
            )
            for start, stop in pairwise([0, *shared_boundaries])
        )
        pair_counts = Counter((a_ids[i], b_ids[j]) for i, j in links)
        pair_rows = sorted((*pair, count) for pair, count in pair_counts.items())
        return (
            a_ids,
            b_ids,
            [offset - 1 for offset in shared_boundaries],
            links,
            groups,
            pair_rows,
        )

    return align_text


def reference_ratings(pairs_by_doc):
    doc_freq = Counter(pair[:2] for pairs in pairs_by_doc for pair in pairs)
    max_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_freq[a_id] = max(max_freq[a_id], count)
    for pairs in pairs_by_doc:
        n_best = sum(
            n_links for x, y, n_links in pairs if doc_freq[x, y] == max_freq[x]
        )
        yield n_best, sum(n_links * doc_freq[x, y] for x, y, n_links in pairs)


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(1, 19)), st.sets(st.integers(1, 19)))
def test_coalesce_intervals_matches_brute_force(a_offsets, b_offsets):
    a, b = (sorted({0, 20} | offsets) for offsets in (a_offsets, b_offsets))
    expected = [
        (i, j, x[0] == y[0])
        for i, x in enumerate(pairwise(a))
        for j, y in enumerate(pairwise(b))
        if x[0] < y[1] and y[0] < x[1]
    ]
    assert list(zip(*coalesce_intervals(np.array(a), np.array(b)))) == expected


def test_per_word_encoding_matches_full_text_encoding(
    tokenizer, piece_model, libraries
):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(FRAGMENTS, rng.integers(1, 9))) for _ in range(3000)]
    prefixed_texts = [f" {text}" for text in texts]
    full_text_ids = [
        libraries[0].encode(text, add_special_tokens=False).ids
        for text in prefixed_texts
    ]
    for source, expected in (
        (tokenizer, full_text_ids),
        (piece_model, libraries[1].encode(texts)),
    ):
        ids, offsets = load_byte_tokenizer(source).encode(pa.array(prefixed_texts))
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected


def test_query_matches_reference_alignment(spark, corpus_dir, corpus, align):
    alignments = [align(row["text"]) for row in corpus.values()]
    expected = []
    for doc_id, alignment, rating in zip(
        corpus, alignments, reference_ratings([x[-1] for x in alignments])
    ):
        digest = alignment[4] and hashlib.sha256(alignment[4].encode()).hexdigest()
        expected.append((doc_id, *map(len, alignment[:4]), *rating, digest))
    assert collect_sorted_rows(
        queries.token_alignments(spark, corpus_dir)
    ) == sort_rows(expected)


@pytest.mark.usefixtures("large_plans")
def test_edge_case_rows_match_reference_in_all_columns(
    odd_docs, tokenizer, piece_model, align
):
    alignments = [align(row[1]) for row in make_edge_case_rows()]
    expected = [
        (row[0], *map(len, alignment[:4]), *alignment[:5], *rating)
        for row, alignment, rating in zip(
            make_edge_case_rows(),
            alignments,
            reference_ratings([x[-1] for x in alignments]),
        )
    ]
    rated_rows = rate_links(align_tokens(odd_docs, tokenizer, piece_model)).collect()
    actual = ((*row[:8], [*map(tuple, row.links)], *row[9:]) for row in rated_rows)
    assert sort_rows(actual) == sort_rows(expected)


def test_text_that_does_not_round_trip_has_no_tokens(
    spark, no_docs, tokenizer, piece_model
):
    docs = make_documents(spark, enumerate(["the", "a▁b", None, "", "the"]))
    for partitioned_docs in (docs.coalesce(1), docs.repartition(5)):
        aligned = align_tokens(partitioned_docs, tokenizer, piece_model)
        assert collect_sorted_rows(aligned, "doc_id", "n_a") == [
            (0, 1),
            (1, 0),
            (2, 0),
            (3, 0),
            (4, 1),
        ]
    assert collect_sorted_rows(count_id_pairs(aligned), "documents", "is_best") == [
        (2, True)
    ]
    assert rate_links(align_tokens(no_docs, tokenizer, piece_model)).isEmpty()

"""Test encoding, prefix token counts and token files against direct tokenizer calls."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col

from edgemate import llm
from edgemate.errors import EdgemateError
from edgemate.llm import queries
from edgemate.llm import tokenizer as encoding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
)

FRAGMENTS = [
    *"  \n\n\t\r\x0b\x1c \u0085 　''.,!?)\"<|>-1é×日😀́aasrevlmdt",
    *(
        "'re",
        "'ll",
        "'ve",
        "<|endoftext|>",
        "<|end",
        "the",
        " inter",
        "national",
        "2024",
        "да",
    ),
    *("\n\n", "....", "aaaa", "====", "000", "ÃÂ"),
]


def make_fuzz_texts(count):
    """Generate random synthetic texts from fragments that exercise token boundaries."""
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 50_000)
    source = llm.read_tokenizer(name)
    reference = source.load()
    encoder = encoding.document_encoder(source, end_id=7)
    for texts in (
        make_fuzz_texts(5000),
        EDGE_CASE_TEXTS[1:],
        make_fuzz_texts(300),
        make_fuzz_texts(300),
        [""],
    ):
        ids, offsets = encoder(pa.array(["skipped", *texts])[1:])
        expected = [
            [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
        ]
        assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_prefix_token_counts_match_encoding_each_prefix(spark, tokenizer, encode):
    texts = [
        *make_fuzz_texts(2000),
        *(text[:300] for text in EDGE_CASE_TEXTS[1:]),
        make_prose(1, 60, "bb"),
    ]
    counts_df = llm.count_prefix_tokens(
        make_documents(spark, enumerate(texts)).coalesce(2), tokenizer
    )
    for row in counts_df.collect():
        text = texts[row.doc_id]
        assert row.prefix_tokens == [
            len(encode(text[:n])) for n in range(len(text) + 1)
        ], text


def test_prefix_lookups_by_token_budget_and_character_length(spark, tokenizer, encode):
    text = "internationalization 😀 is hard"
    prefix_tokens = col("prefix_tokens")
    counts = [len(encode(text[:n])) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    budget_cols = [
        llm.longest_prefix_within(prefix_tokens, budget) for budget in range(-1, 9)
    ]
    truncation_cols = [
        llm.tokens_in_prefix(prefix_tokens, chars) for chars in (0, 9, 1000)
    ]
    counts_df = llm.count_prefix_tokens(make_documents(spark, [(1, text)]), tokenizer)
    prefix_lengths, truncated_counts = counts_df.select(
        array(budget_cols), array(truncation_cols)
    ).first()
    assert prefix_lengths == [
        None,
        *(max(n for n, c in enumerate(counts) if c <= b) for b in range(9)),
    ]
    assert truncated_counts == [0, counts[9], counts[-1]]


def test_token_counts_handle_edge_cases_and_empty_input(
    odd_docs, no_docs, tokenizer, encode
):
    expected = [
        (i, len((text or "").encode()), len(encode(text)))
        for i, text, *_ in make_edge_case_rows()
    ]
    counts_df = llm.count_prefix_tokens(odd_docs, tokenizer)
    assert collect_sorted_rows(counts_df, "doc_id", "n_bytes", "n_tokens") == sort_rows(
        expected
    )
    assert llm.count_prefix_tokens(no_docs, tokenizer).isEmpty()
    with pytest.raises(EdgemateError, match="byte-level"):
        llm.count_prefix_tokens(no_docs, llm.read_tokenizer("word_bpe_49k.json"))


def test_queries_match_reference_tokenizer(spark, corpus_dir, corpus, encode):
    tokens_by_doc = {
        doc_id: encode(corpus[doc_id]["text"]) for doc_id in sorted(corpus)
    }
    budgets = collect_sorted_rows(
        queries.token_budgets(spark, corpus_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert budgets == sort_rows(
        (doc_id, len(tokens), len(tokens) > 512)
        for doc_id, tokens in tokens_by_doc.items()
    )
    starts = accumulate(
        (len(tokens) + 1 for tokens in tokens_by_doc.values()), initial=0
    )
    assert collect_sorted_rows(
        queries.token_file_index(spark, corpus_dir)
    ) == sort_rows(
        (doc_id, start, len(tokens) + 1, checksum([*tokens, 2]))
        for (doc_id, tokens), start in zip(tokens_by_doc.items(), starts)
    )


@pytest.mark.parametrize("end_id, id_type", [(2, "<u2"), (70_000, "<u4")])
def test_token_files_round_trip_edge_cases_and_support_memmap(
    spark, odd_docs, tokenizer, encode, tmp_path, configure, end_id, id_type
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    output_dir = tmp_path / "token files"
    llm.write_token_files(odd_docs, str(output_dir), tokenizer, end_id)
    rows = llm.read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (i, [*encode(text), end_id]) for i, text, *_ in make_edge_case_rows()
    )
    non_null_doc_ids = sorted(
        row[0] for row in make_edge_case_rows() if row[0] is not None
    )
    assert [row.doc_id for row in rows] == [*non_null_doc_ids, None, None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]

    memmap_tokens = []
    assert len(shards := sorted(output_dir.glob("*.tokens"))) > 3
    for shard in shards:
        offsets = np.memmap(shard.with_suffix(".offsets"), "<u8", "r").astype(int)
        memmap_tokens += [
            tokens.tolist()
            for tokens in np.split(np.memmap(shard, id_type, "r"), offsets[1:-1])
        ]
    assert memmap_tokens == [ids for _, ids in actual]


def test_empty_output_is_readable_and_not_overwritten(
    spark, no_docs, tokenizer, tmp_path
):
    output_dir = str(tmp_path / "tokens")
    llm.write_token_files(no_docs, output_dir, tokenizer, 2)
    assert llm.read_token_files(spark, output_dir).isEmpty()
    with pytest.raises(FileExistsError):
        llm.write_token_files(no_docs, output_dir, tokenizer, 2)

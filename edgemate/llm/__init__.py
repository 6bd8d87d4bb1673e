"""Operators for preparing language model training data from a table of documents.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns and processes the full text,
except the URL filter, which takes ``page_id`` and ``url``. Reporting operators return only their
result columns, and ``drop_...`` operators preserve the input schema, so extra input columns can
have any name. Empty input produces empty output. Each module documents how it handles nulls, ties
and duplicate rows.
"""

from edgemate.llm.alignment import align_tokens, count_id_pairs, rate_links
from edgemate.llm.byte_tokens import read_piece_model
from edgemate.llm.collocations import mine_collocations
from edgemate.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from edgemate.llm.language_id import identify_language, learn_languages
from edgemate.llm.language_model import score_documents, train_language_model
from edgemate.llm.licenses import scan_licenses
from edgemate.llm.line_dedup import dedup_lines, drop_repeated_chunks
from edgemate.llm.packing import assemble_sequences, pack_documents
from edgemate.llm.quality import drop_low_quality, judge_quality, learn_quality_rules
from edgemate.llm.simhash import drop_near_duplicates, near_duplicate_groups
from edgemate.llm.token_counts import (
    count_prefix_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from edgemate.llm.token_files import read_token_files, write_token_files
from edgemate.llm.tokenizer import read_tokenizer
from edgemate.llm.url_examples import starter_urls
from edgemate.llm.url_filter import UrlRule, judge_urls, learn_url_model
from edgemate.llm.vocabulary import count_vocabulary, encode_documents

__all__ = [
    "UrlRule",
    "align_tokens",
    "assemble_sequences",
    "count_id_pairs",
    "count_prefix_tokens",
    "count_vocabulary",
    "dedup_lines",
    "drop_contaminated",
    "drop_low_quality",
    "drop_near_duplicates",
    "drop_repeated_chunks",
    "encode_documents",
    "find_leaks",
    "flag_contaminated",
    "identify_language",
    "judge_quality",
    "judge_urls",
    "learn_languages",
    "learn_quality_rules",
    "learn_url_model",
    "longest_prefix_within",
    "mine_collocations",
    "near_duplicate_groups",
    "pack_documents",
    "rate_links",
    "read_piece_model",
    "read_token_files",
    "read_tokenizer",
    "scan_licenses",
    "score_documents",
    "starter_urls",
    "tokens_in_prefix",
    "train_language_model",
    "write_token_files",
]

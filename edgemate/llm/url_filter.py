"""Classify URLs as allowed or blocked using rules, falling back to a trained model.

The model is a logistic regression on the character n-grams of a URL's host and path, using feature
hashing (Weinberger et al., 2009). Classification takes a single scan with no shuffle.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
path runs from there to the next ``?`` or ``#``.

Edge cases: a URL that is null or has no ``://`` has an empty host and path. It matches no rule and
has no n-grams, so its verdict depends only on the model's intercept. Each row is classified by its
URL alone, regardless of duplicates. Among rules of equal length, block rules take precedence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from edgemate.llm.batches import slice_batches, lengths_to_offsets
from edgemate.llm.expressions import ascii_lower
from edgemate.plans.tasks import register_modules_by_value

ALLOW, BLOCK = "allow", "block"
HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
URL_PARTS = "host", "path"
MAX_BATCH_BYTES = 2**19
# Floor for length normalization: only longer hosts and paths are scaled down further. Otherwise
# n-grams common to all URLs would become a proxy for URL length.
TYPICAL_URL_LENGTH = 64
# Multiplicative hashing by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


class _SparseFeatures(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format, with one row per URL."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed character n-grams of the given ``widths``.

    ``weights`` holds a power-of-two number of coefficients, followed by the intercept.
    """

    weights: np.ndarray
    widths: Sequence[int]

    def features(self, urls: pa.RecordBatch | pa.Table) -> _SparseFeatures:
        """Extract hashed n-gram features. The host and path vectors each have norm at most 1."""
        shift = np.uint64(65 - len(self.weights).bit_length())
        chunks = []
        for seed, part in enumerate(URL_PARTS, 1):
            padded = [
                text and f"^{text}$" for text in pc.ascii_lower(urls[part]).to_pylist()
            ]
            lengths = np.fromiter(map(len, padded), np.int64)
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            rows = np.repeat(np.arange(len(padded)), lengths)
            remaining = lengths_to_offsets(lengths)[1:][rows] - np.arange(len(rows))
            hashes = np.full(len(rows), seed << 32, np.uint64)
            for width in range(1, max(self.widths) + 1):
                hashes = (hashes + np.roll(code_points, 1 - width)) * HASH_MULTIPLIER
                if width in self.widths:
                    row_ids = rows[remaining >= width]
                    columns = hashes[remaining >= width] >> shift
                    values = (
                        np.maximum(lengths[row_ids], TYPICAL_URL_LENGTH)
                        * len(self.widths)
                    ) ** -0.5
                    chunks.append((row_ids, columns.astype(np.int64), values))
        return _SparseFeatures(*map(np.concatenate, zip(*chunks, strict=True)))

    def block_probability(self, features: _SparseFeatures, num_urls: int) -> np.ndarray:
        terms = features.values * self.weights[features.columns]
        log_odds = np.bincount(features.rows, terms, num_urls) + self.weights[-1]
        return (1 + np.tanh(log_odds / 2)) / 2


def learn_url_model(
    labelled_df: DataFrame,
    sample_rows: int = 20_000,
    hash_bits: int = 18,
    widths: Sequence[int] = (3, 4, 5),
    penalty: float = 1e-4,
    steps: int = 200,
) -> UrlModel:
    """Train the model on rows with a ``url`` and a boolean ``blocked`` label.

    Training uses at most ``sample_rows`` distinct (host, path) pairs, sampled by hash. Null labels
    are ignored, and conflicting labels resolve to blocked. Class weights are balanced, and if
    either class is missing the model allows everything. ``penalty`` is the L2 regularization
    strength for the n-gram weights.
    """
    sample = (
        labelled_df.select(*_parse_url(col("url")), col("blocked").cast("boolean"))
        .filter("blocked IS NOT NULL AND concat(host, path) <> ''")
        .groupBy(*URL_PARTS)
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(xxhash64(*URL_PARTS), *URL_PARTS)
        .limit(sample_rows)
        .toArrow()
    )
    model = UrlModel(np.zeros(2**hash_bits + 1), widths)
    labels = sample["blocked"].to_numpy()
    if labels.any() and not labels.all():
        _run_gradient_descent(model, model.features(sample), labels, penalty, steps)
    return model


def judge_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for
    each row. ``rule`` is the host and path of the longest matching rule. If no rule matches, it is
    null and the URL is blocked when the model's probability exceeds ``threshold``.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            slice_batches(batches, "host", MAX_BATCH_BYTES), "path", MAX_BATCH_BYTES
        ):
            probability = model.block_probability(model.features(batch), len(batch))
            yield batch.append_column("block_probability", pa.array(probability))

    parsed_df = pages.select("page_id", *_parse_url(col("url")))
    schema = parsed_df.withColumn("block_probability", lit(None).cast("double")).schema
    matched_rule = _match_longest_rule(rules)
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return parsed_df.mapInArrow(score_batches, schema).select(
        *parsed_df.columns,
        matched_rule["name"].alias("rule"),
        coalesce(matched_rule["verdict"], model_verdict).alias("verdict"),
        "block_probability",
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, n) for n in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Build a CASE expression for the longest matching rule's ``name`` and ``verdict``, or null."""
    case_expr = when(
        lit(False), lit(None).cast("struct<name: string, verdict: string>")
    )
    dotted_host = concat(lit("."), "host")
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        host_matches = dotted_host.endswith(ascii_lower(lit(f".{rule.host}")))
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        case_expr = case_expr.when(
            host_matches & col("path").startswith(rule.path), struct(*fields)
        )
    return case_expr


def _run_gradient_descent(
    model: UrlModel,
    features: _SparseFeatures,
    labels: np.ndarray,
    penalty: float,
    steps: int,
) -> None:
    """Update the model's weights in place using gradient descent with momentum.

    Feature rows have bounded norm, so a fixed learning rate is safe.
    """
    sample_weights = 0.5 / np.where(labels, labels.sum(), (~labels).sum())
    weights = model.weights
    velocity = np.zeros_like(model.weights)
    for _ in range(steps):
        errors = (
            model.block_probability(features, len(labels)) - labels
        ) * sample_weights
        grad = np.bincount(
            features.columns, features.values * errors[features.rows], len(weights)
        )
        grad[:-1] += penalty * weights[:-1]
        grad[-1] = errors.sum()
        velocity = 0.9 * velocity - 2 * grad
        weights += velocity


register_modules_by_value(__name__)

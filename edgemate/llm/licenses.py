"""Licence detection using the Dice coefficient of word bigrams.

Each text is normalised to lower-case terms and split into segments at line and sentence boundaries.
A template is compared with every passage that starts at a segment containing one of its bigrams
and ends at the nearest boundary on either side of the template length. It is also compared with a
template-length window starting at each of those bigrams. This detects a notice embedded in a long
document or sentence as well as a standalone licence file.

The coefficient alone would tolerate a different licence name or version. A passage therefore
matches only if it contains the template's required phrases and does not extend a major version,
such as 2, with a minor version.

A coefficient of ``t`` requires at least ``t / (2 - t)`` of a template's bigrams. This size bound
prunes nearly every template for nearly every document before any passage is scored. The scan uses
only built-in row-level expressions and needs no shuffle.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    array_repeat,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from edgemate.llm.documents import doc_id, text_or_empty
from edgemate.llm.expressions import (
    between,
    indexes,
    let,
    ngrams,
    evaluate_once,
    extract_terms,
)
from edgemate.llm.license_templates import DEFAULT_TEMPLATES, Template

SEGMENT_BOUNDARY_PATTERN = r"\n|[.!?]\s"
CATALOGUE_SCHEMA = (
    "array<struct<license: string, length: int, bigrams: array<string>, least: double,"
    " required: array<string>, excluded: array<string>>>"
)
MAJOR_VERSION = re.compile(r"(?<= )[0-9]+$")
ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, the best ``license``, its ``dice`` score and all ``matches`` per row.

    ``matches`` lists ``(license, dice, first_word, n_words)`` for the best passage of each
    template that reaches ``threshold``, unless a higher-ranked match overlaps it. Matches are
    ranked by matching minus non-matching bigrams, with ties broken by higher coefficient, earlier
    position and then licence name.

    Texts with no match, including null and empty texts, get a null ``license`` and ``dice`` and
    empty ``matches``. Each result depends only on the row's text. Templates with fewer than two
    words never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    catalogue, known_bigrams = _build_catalogue(docs.sparkSession, templates, threshold)
    bigrams = col("bigrams")
    text = _normalize_text(col("text"))
    # Bigrams are non-empty and contain only letters, digits and a space, so they are safe to quote.
    is_known = "bigram IN ('{}')".format("', '".join(known_bigrams))
    hits = expr(
        f"array_compact(transform(bigrams, (bigram, i) -> if({is_known}, i, NULL)))"
    )
    shared_bigrams = array_distinct(transform("hits", lambda i: bigrams[i]))
    candidates = let(
        shared_bigrams, lambda shared: _within_size_bounds(catalogue, shared)
    )

    def find_best_passages(segmentation: Column) -> Column:
        passages = transform(
            "candidates", lambda template: _find_best_passage(template, segmentation)
        )
        return F.filter(passages, lambda match: match["dice"] >= threshold)

    matches = let(
        let(_segment_text(text), find_best_passages), _drop_overlapping_matches
    )
    best = get("matches", 0)
    return (
        docs.select(doc_id(), text_or_empty())
        .withColumn("bigrams", evaluate_once(ngrams(extract_terms(text), 2)))
        .withColumn("hits", evaluate_once(hits))
        .withColumn("candidates", evaluate_once(candidates))
        .withColumn(
            "matches",
            evaluate_once(when(size("candidates") > 0, matches).otherwise(array())),
        )
        .select(
            "doc_id",
            best["license"].alias("license"),
            best["dice"].alias("dice"),
            "matches",
        )
    )


def _normalize_text(text: Column) -> Column:
    return replace(lower(text), lit("licenc"), lit("licens"))


def _build_catalogue(
    spark: SparkSession, templates: Sequence[Template], threshold: float
) -> tuple[Column, list[str]]:
    """Return the templates as a constant column, normalised like documents, and their bigrams."""
    records = [
        {**template._asdict(), "excluded": _minor_versions(template)}
        for template in templates
    ]
    fields = "license: string, text: string, required: array<string>, excluded: array<string>"

    def extract_bigrams(text: Column) -> Column:
        return array_distinct(ngrams(extract_terms(_normalize_text(text)), 2))

    entries = (
        spark.range(1)
        .select(inline(from_json(lit(json.dumps(records)), f"array<struct<{fields}>>")))
        .select(
            "license",
            size(extract_terms(col("text"))).alias("length"),
            extract_bigrams(col("text")).alias("bigrams"),
            flatten(transform("required", extract_bigrams)).alias("required"),
            "excluded",
        )
        .filter("length > 1")
        .withColumn(
            "least",
            size("bigrams") * (threshold / (2 - threshold)) - ROUNDING_TOLERANCE,
        )
        .collect()
    )
    catalogue = from_json(
        lit(json.dumps([entry.asDict() for entry in entries])), CATALOGUE_SCHEMA
    )
    return catalogue, sorted({bigram for entry in entries for bigram in entry.bigrams})


def _minor_versions(template: Template) -> list[str]:
    """Return the bigrams that extend a required major version with a minor version."""
    majors = (
        major for phrase in template.required for major in MAJOR_VERSION.findall(phrase)
    )
    return [f"{major} {minor}" for major in majors for minor in range(1, 10)]


def _within_size_bounds(catalogue: Column, shared_bigrams: Column) -> Column:
    """Return the templates that share enough bigrams with the whole text, checking sizes first."""

    def is_candidate(template: Column) -> Column:
        overlap = size(array_intersect(template["bigrams"], shared_bigrams))
        meets_bound = (size(shared_bigrams) >= template["least"]) & (
            overlap >= template["least"]
        )
        return meets_bound & _has_required(shared_bigrams, template)

    return F.filter(catalogue, is_candidate)


def _has_required(bigrams: Column, template: Column) -> Column:
    return forall(template["required"], lambda bigram: array_contains(bigrams, bigram))


def _segment_text(text: Column) -> Column:
    """Return each term's segment index (``segment_of``) and the segment boundaries (``cuts``).

    ``cuts`` holds the start of every segment, followed by the end of the last one.
    """
    lengths = transform(
        split(text, SEGMENT_BOUNDARY_PATTERN),
        lambda segment: size(extract_terms(segment)),
    )
    segment_ids = transform(
        array_remove(lengths, 0), lambda length, i: array_repeat(i, length)
    )

    def with_boundaries(term_segments: Column) -> Column:
        boundaries = F.filter(
            indexes(size(term_segments) + 1),
            lambda i: ~get(term_segments, i).eqNullSafe(get(term_segments, i - 1)),
        )
        return struct(term_segments.alias("segment_of"), boundaries.alias("cuts"))

    return let(flatten(segment_ids), with_boundaries)


def _find_best_passage(template: Column, segmentation: Column) -> Column:
    """Return the passage with the highest Dice coefficient, preferring the earliest on ties.

    Requires the ``bigrams`` column and ``hits``, the positions of bigrams found in any template.
    """
    bigrams = col("bigrams")
    boundaries = segmentation["cuts"]
    term_segments = segmentation["segment_of"]

    def score_range(start: Column, stop: Column) -> Column:
        def score_passage(passage: Column) -> Column:
            n_total = size(passage) + size(template["bigrams"])
            with_next_bigram = array_append(
                passage, coalesce(get(bigrams, stop - 1), lit(""))
            )
            is_excluded = arrays_overlap(with_next_bigram, template["excluded"])
            n_shared = size(array_intersect(passage, template["bigrams"]))
            return let(
                when(
                    _has_required(passage, template) & ~is_excluded, 2 * n_shared
                ).otherwise(0),
                lambda n_matching: struct(
                    (n_matching / n_total).alias("dice"),
                    (-start).alias("earliness"),
                    (2 * n_matching - n_total).alias("evidence"),
                    template["license"].alias("license"),
                    start.alias("start"),
                    stop.alias("stop"),
                ),
            )

        return let(array_distinct(between(bigrams, start, stop - 1)), score_passage)

    def find_best_from(start: Column) -> Column:
        last_segment = term_segments[
            least(start + template["length"], size(term_segments)) - 1
        ]
        stops = array(boundaries[last_segment], boundaries[last_segment + 1])
        return array_max(transform(stops, lambda stop: score_range(start, stop)))

    def score_window(hit: Column) -> Column:
        """Score the template-length window at ``hit``, shifted back if it overruns the text."""
        stop = least(hit + template["length"], size(term_segments))
        return score_range(greatest(stop - template["length"], lit(0)), stop)

    def find_best_around(hits: Column) -> Column:
        starts = array_distinct(transform(hits, lambda i: boundaries[term_segments[i]]))
        return array_max(
            concat(transform(starts, find_best_from), transform(hits, score_window))
        )

    template_hits = F.filter(
        "hits", lambda i: array_contains(template["bigrams"], bigrams[i])
    )
    return let(template_hits, find_best_around)


def _drop_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-ranked match and return the rest, best first."""

    def sort_key(match: Column) -> Column:
        fields = -match["evidence"], -match["dice"], match["start"], match["license"]
        return struct(*(field.alias(f"by_{n}") for n, field in enumerate(fields)))

    def should_keep(match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlaps = (other["start"] < match["stop"]) & (
                match["start"] < other["stop"]
            )
            return overlaps & (sort_key(other) < sort_key(match))

        return ~exists(matches, suppresses_match)

    def with_sort_key(match: Column) -> Column:
        output = struct(
            match["license"].alias("license"),
            match["dice"].alias("dice"),
            match["start"].alias("first_word"),
            (match["stop"] - match["start"]).alias("n_words"),
        )
        return struct(sort_key(match).alias("rank"), output.alias("shown"))

    sorted_matches = sort_array(
        transform(F.filter(matches, should_keep), with_sort_key)
    )
    return array_distinct(sorted_matches["shown"])

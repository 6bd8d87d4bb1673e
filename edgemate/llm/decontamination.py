"""Detect short test items inside long documents using MinHash containment.

An item's *containment* in a document is the fraction of its distinct shingles that also occur in
the document. Unlike Jaccard similarity, it does not decrease with document length (Broder, 1997).

Items are bucketed by size in powers of two, and each item gets a bottom-k MinHash sketch. A
bucket's maximum size determines ``k``, which exceeds the number of hashes a leaked item may be
missing, so there are no false negatives. Its minimum size filters out documents that are too short.
Documents that match enough of a sketch become candidates, which are verified on the exact shingles.

Shingles are built from normalized terms, so case, punctuation and whitespace are ignored.

Edge cases: items and documents without terms, including null texts, never match. An item shorter
than a shingle matches wherever all of its terms occur consecutively. Duplicate items are counted
once, duplicate documents get identical results, and null ids are treated like any other id.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode_outer,
    floor,
    least,
    lit,
    log2,
    row_number,
    struct,
    xxhash64,
)

from edgemate.llm.documents import document_key, to_keyed_rows
from edgemate.llm.expressions import let, ngrams, evaluate_once, shingles, extract_terms
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import with_join_hint, lookup, shuffle_lookup

# Extra hashes in a sketch beyond the number a leak may be missing. A candidate needs this many
# hits, which keeps a coincidentally shared phrase from producing one.
SKETCH_MARGIN = 3


def find_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` where containment is at least ``threshold``.

    ``items`` must have the columns ``item_id`` and ``text``.
    """
    leaks_df = _find_contamination(docs, items, shingle_words, threshold)
    return leaks_df.select("key.doc_id", "item_id", "containment")


def flag_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best-matching item for each row.

    The best match has the highest containment, with ties broken by lowest id. It is reported as
    ``item_id``, ``containment`` and ``item_terms`` (its length, which helps distinguish a leak from
    a coincidental match). All three are null for uncontaminated rows.
    """
    matches_df = (
        _find_contamination(docs, items, shingle_words, threshold)
        .groupBy("key")
        .agg(
            count("*").alias("n_items"),
            F.min(struct(-col("containment"), "item_id", "item_terms")).alias("best"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select(document_key())
        .join(matches_df, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "containment",
            "best.item_terms",
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows of ``docs`` in which ``find_leaks`` detects a leak, preserving all columns."""
    contaminated = store(
        _find_contamination(docs, items, shingle_words, threshold)
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(docs)
        .join(with_join_hint(contaminated), "key", "left_anti")
        .select("row.*")
    )


def _find_contamination(
    docs: DataFrame, items: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``(key, item_id, item_terms, containment)`` for each verified document-item match."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(document_key(), "text")
    terms = extract_terms(col("text"))
    item_key = struct(
        "item_id", xxhash64("text").alias("digest"), F.size(terms).alias("terms")
    )
    items = items.select(item_key.alias("item"), "text").distinct()
    item_shingles = store(
        _explode_shingles(items, "item", shingles(terms, shingle_words)),
        widths="collect_set(size(split(shingle, ' ')))",
    )
    # A short item yields one narrower shingle, so shingle the documents at every item width.
    item_shingles_df = item_shingles.df
    widths = sorted(item_shingles.totals["widths"]) or [shingle_words]
    doc_ngrams = let(
        terms, lambda doc_terms: concat(*(ngrams(doc_terms, width) for width in widths))
    )

    doc_hashes_df = _explode_shingles(texts, "key", doc_ngrams).drop("shingle")
    candidates = store(
        lookup(doc_hashes_df, _build_sketches(item_shingles_df, threshold), ["hash"])
        .filter("size >= least_size")
        .groupBy("key", "item", "least_hits")
        .count()
        .filter("count >= least_hits")
        .select("key", "item")
    )

    candidate_keys = CountedFrame(
        candidates.df.select("key").distinct(), candidates.rows
    )
    doc_shingles_df = _explode_shingles(
        texts.join(with_join_hint(candidate_keys), "key"), "key", doc_ngrams
    )
    doc_shingles_df = lookup(
        doc_shingles_df,
        store(item_shingles_df.select("hash").distinct()),
        ["hash"],
        "left_semi",
    )
    return (
        shuffle_lookup(candidates.df, item_shingles_df.drop("hash"), ["item"])
        .join(
            doc_shingles_df.select("key", "shingle").distinct(),
            ["key", "shingle"],
            "left_semi",
        )
        .groupBy("key", "item", "size")
        .count()
        .filter(col("count") >= _min_overlap(col("size"), threshold))
        .selectExpr(
            "key", "item.item_id", "item.terms item_terms", "count / size containment"
        )
    )


def _explode_shingles(
    texts: DataFrame, key_col: str, shingles_expr: Column
) -> DataFrame:
    """Return ``(key_col, size, shingle, hash)`` for each of a text's ``size`` distinct shingles."""
    return (
        texts.select(
            key_col, evaluate_once(array_distinct(shingles_expr)).alias("shingles")
        )
        .withColumn("size", F.size("shingles"))
        .select(key_col, "size", explode_outer("shingles").alias("shingle"))
        .filter("size > 0")
        .withColumn("hash", xxhash64("shingle"))
    )


def _min_overlap(size: Column, threshold: float) -> Column:
    """Compute ``ceil(threshold * size)`` with integer arithmetic to avoid floating-point error."""
    ratio = Fraction(threshold).limit_denominator()
    scaled = size.cast("bigint") * ratio.numerator + (ratio.denominator - 1)
    return call_function("div", scaled, lit(ratio.denominator))


def _build_sketches(item_shingles_df: DataFrame, threshold: float) -> CountedFrame:
    """Return one ``(hash, item, least_size, least_hits)`` row per hash in each item's sketch.

    Hashes shared by many items rank last. Otherwise a test set's boilerplate would pair all of its
    items with every document that contains that boilerplate.
    """
    size = col("size")
    bucket_max = F.pow(2, ceil(log2(size))).cast("bigint")
    bucket_min = floor(bucket_max / 2) + 1
    k = least(size, bucket_max - _min_overlap(bucket_max, threshold) + SKETCH_MARGIN)
    max_missing = size - _min_overlap(size, threshold)
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    return store(
        shuffle_lookup(
            item_shingles_df.drop("shingle"),
            item_shingles_df.groupBy("hash").count(),
            ["hash"],
        )
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
        .select(
            "hash",
            "item",
            _min_overlap(bucket_min, threshold).alias("least_size"),
            (k - max_missing).alias("least_hits"),
        )
    )

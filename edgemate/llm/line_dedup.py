"""Corpus-wide deduplication of repeated runs of lines using content-defined chunking.

A rolling hash is computed over a text's line hashes, and a chunk starts at each local minimum
(Bjørner, Blass and Gurevich, 2010). A boundary therefore depends only on a few nearby lines,
so a passage is chunked the same way wherever it appears. Chunks are compared byte by byte, and only
the first occurrence is kept, ordered by document id and then by line.

With local minima alone, the ends of a passage share chunks with the surrounding text, so short
passages are missed entirely. Each text is therefore first split at every seam (a pair of adjacent
lines) whose rolling hash is unique in the corpus (following Lu, Jin and Du, 2010). No duplicate
chunk can span such a break.

No seam is unique inside a longer duplicate, such as a copied document. Each text is therefore
chunked a second time, with extra breaks at seams that are less frequent than an adjacent seam. A
line is removed if its chunk from either pass occurred earlier. The second pass alone would leave
single lines of the longer duplicate behind. Where duplicates overlap, lines at an edge that
neither pass detects may remain.

Only non-blank lines (those containing a word) are hashed and compared. A blank line is kept or
removed with the preceding non-blank line, or with the first one if it starts the text, so spacing
does not hide a duplicate.

Seams are joined to their counts, with salting for hot keys. Chunks are partially aggregated and
never used as a join key, so a chunk that occurs in every document costs one shuffled row per task.
Full texts are not shuffled as long as the indexes of the repeated lines fit in a broadcast.

Edge cases: chunks with fewer than two non-blank lines are always kept, as are null and empty
texts. Null ids sort last. Rows with the same id and text count as one document and get the same
result. A tied minimum counts at every ``radius + 1``-th line of its segment, so a run of identical
lines is split into identical chunks.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from edgemate.llm.documents import to_keyed_rows
from edgemate.llm.expressions import WORD_PATTERN, between, indexes, let, evaluate_once
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import with_join_hint, lookup

# A line span is packed into one integer, with its start in the high bits and its length in the low
# bits, because Spark's set operations take quadratic time on arrays of structs.
LENGTH_BITS = 32


def dedup_lines(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, and total and removed line/chunk counts.

    Args:
        window: the number of non-blank lines that the rolling hash covers.
        radius: a boundary's hash must be lower than this many hashes on either side. Chunks of a
            repeated passage average ``2 * radius + 1`` non-blank lines. All other non-blank lines
            form one chunk each.
    """
    n_chunks = size("starts")
    n_lines = size(flatten("paragraphs"))
    return _with_kept_chunks(docs.select("doc_id", "text"), window, radius).select(
        "key.doc_id",
        _remaining_text().alias("text"),
        n_lines.alias("n_lines"),
        (n_lines - size(flatten("kept"))).alias("n_removed_lines"),
        n_chunks.alias("n_chunks"),
        size(array_intersect("starts", "gone")).alias("n_removed_chunks"),
    )


def drop_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Deduplicate the texts of ``docs`` as in ``dedup_lines``, dropping rows with no lines left."""
    return (
        _with_kept_chunks(docs, window, radius)
        .filter(col("row.text").isNull() | (size("kept") > 0))
        .select(col("row").withField("text", _remaining_text()).alias("row"))
        .select("row.*")
    )


def line_chunks(
    text: Column, window: int = 2, radius: int = 1, breaks: Column | None = None
) -> Column:
    """Split a text into an array of chunks, each an array of lines. A null text has no chunks.

    ``breaks`` holds ascending indexes of non-blank lines, each at least 1. The segments between
    them are chunked independently.
    """

    def chunk_lines(lines: Column) -> Column:
        starts = let(
            _non_blank_lines(lines),
            lambda non_blank: _chunk_starts(non_blank, window, radius, breaks),
        )
        return let(
            _group_paragraphs(lines),
            lambda paragraphs: transform(_split_at(paragraphs, starts), flatten),
        )

    return when(text.isNotNull(), let(split(text, "\n"), chunk_lines)).otherwise(
        array()
    )


def seam_digests(lines: Column) -> Column:
    """Hash each line together with the preceding line."""
    return _rolling_hashes(lines, window=2)


def _non_blank_lines(lines: Column) -> Column:
    return F.filter(lines, lambda line: line.rlike(WORD_PATTERN))


def _group_paragraphs(lines: Column) -> Column:
    """Group each non-blank line with its blank lines. An all-blank text forms a single group."""
    non_blank_indexes = F.filter(
        indexes(size(lines)), lambda i: lines[i].rlike(WORD_PATTERN)
    )
    return _split_at(
        lines, array_prepend(F.filter(non_blank_indexes, lambda _, n: n > 0), 0)
    )


def _chunk_starts(
    non_blank: Column, window: int, radius: int, breaks: Column | None
) -> Column:
    """Return the chunk start indexes: 0, the ``breaks``, and the local minima in each segment."""
    if not 1 <= window <= 64 or radius < 1:
        raise ValueError("window must be from 1 to 64, and radius at least 1")

    def find_local_minima(hashes: Column) -> Column:
        def is_local_minimum(i: Column) -> Column:
            nearby_min = least(
                *(hashes[i + step] for step in range(-radius, radius + 1) if step)
            )
            return when(i % (radius + 1) == 0, hashes[i] <= nearby_min).otherwise(
                hashes[i] < nearby_min
            )

        return F.filter(indexes(size(hashes) - radius, radius + 1), is_local_minimum)

    def chunk_segment(start: Column, stop: Column) -> Column:
        minima = let(
            _rolling_hashes(between(non_blank, start, stop), window), find_local_minima
        )
        starts = concat(array(start), transform(minima, lambda i: start + i))
        return when(stop - start > 2 * radius + 1, starts).otherwise(array(start))

    segment_starts = array(lit(0)) if breaks is None else array_prepend(breaks, 0)
    return flatten(_map_ranges(segment_starts, size(non_blank), chunk_segment))


def _rolling_hashes(lines: Column, window: int) -> Column:
    def combine_hashes(hashes: Column) -> Column:
        def hash_window(current_hash: Column, i: Column) -> Column:
            previous_hashes = (
                _rotate_bits(get(hashes, i - lag), lag) for lag in range(1, window)
            )
            return reduce(
                lambda acc, x: acc.bitwiseXOR(x), previous_hashes, current_hash
            )

        return transform(hashes, hash_window)

    return let(transform(lines, lambda line: xxhash64(line)), combine_hashes)


def _rotate_bits(bits: Column, places: int) -> Column:
    rotated = shiftleft(bits, places).bitwiseOR(shiftrightunsigned(bits, 64 - places))
    return coalesce(rotated, lit(0))


def _map_ranges(
    starts: Column, end: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(start, stop)`` to each start, where ``stop`` is the next start or ``end``."""
    return let(
        concat(starts, array(end)),
        lambda bounds: transform(
            indexes(size(bounds) - 1), lambda i: func(bounds[i], bounds[i + 1])
        ),
    )


def _split_at(values: Column, starts: Column) -> Column:
    return _map_ranges(
        starts, size(values), lambda start, stop: between(values, start, stop)
    )


def _multiline_spans(starts: Column, end: Column) -> Column:
    def encode_span(start: Column, stop: Column) -> Column:
        length = stop - start
        return when(length > 1, shiftleft(start.cast("bigint"), LENGTH_BITS) + length)

    return array_compact(_map_ranges(starts, end, encode_span))


def _span_indexes(span: Column) -> Column:
    start = shiftright(span, LENGTH_BITS).cast("int")
    return indexes(start + (span % 2**LENGTH_BITS).cast("int"), start)


def _with_kept_chunks(docs: DataFrame, window: int, radius: int) -> DataFrame:
    """Return each ``key`` and ``row`` with its ``paragraphs`` and the ``kept`` subset.

    ``starts`` holds the indexes of paragraphs that start a chunk, and ``gone`` those of removed
    paragraphs. Only lines with a repeated seam are shuffled as chunks.
    """
    lines, non_blank = col("lines"), col("worded")

    def empty_if_null_text(values: Column) -> Column:
        return evaluate_once(when(lines.isNotNull(), values).otherwise(array()))

    breaks = array_except(indexes(size(non_blank), 1), coalesce("repeated", array()))
    fine_starts = _chunk_starts(
        non_blank, window, radius, sort_array(concat(breaks, "rarer"))
    )
    spans = [
        _multiline_spans(col(col_name), size(non_blank))
        for col_name in ("coarse", "fine")
    ]

    def with_spans(rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("lines", evaluate_once(split("row.text", "\n")))
            .withColumn("worded", empty_if_null_text(_non_blank_lines(lines)))
            .withColumn(
                "coarse",
                empty_if_null_text(_chunk_starts(non_blank, window, radius, breaks)),
            )
            .withColumn(
                "fine",
                evaluate_once(when(size("rarer") > 0, fine_starts).otherwise(array())),
            )
            .withColumn("starts", array_union("coarse", "fine"))
            .withColumn("spans", array_union(*spans))
        )

    rows = to_keyed_rows(docs)
    repeated_seams = _find_repeated_boundaries(rows)
    first_occurrences = (
        with_spans(rows.join(with_join_hint(repeated_seams), "key"))
        .select(
            "key", inline(transform("spans", lambda span: _chunk_at(non_blank, span)))
        )
        .groupBy("chunk")
        .agg(F.min(struct("key", "span")).alias("place"))
        .groupBy("place.key")
        .agg(collect_list("place.span").alias("firsts"))
    )
    duplicate_spans = array_except("spans", coalesce("firsts", array()))
    kept_indexes = array_except(indexes(size("paragraphs")), "gone")
    # Every chunk from either pass contains a repeated seam, so the seams' size bound also applies.
    for index_table in (
        repeated_seams,
        CountedFrame(first_occurrences, repeated_seams.rows),
    ):
        rows = rows.join(with_join_hint(index_table), "key", "left")
    return (
        with_spans(rows)
        .withColumn(
            "gone", evaluate_once(flatten(transform(duplicate_spans, _span_indexes)))
        )
        .withColumn("paragraphs", empty_if_null_text(_group_paragraphs(lines)))
        .withColumn(
            "kept",
            evaluate_once(transform(kept_indexes, lambda i: col("paragraphs")[i])),
        )
    )


def _chunk_at(non_blank: Column, span: Column) -> Column:
    chunk = array_join(transform(_span_indexes(span), lambda i: non_blank[i]), "\n")
    return struct(span.alias("span"), chunk.alias("chunk"))


def _find_repeated_boundaries(rows: DataFrame) -> CountedFrame:
    """Return ``(key, repeated, rarer)`` for each document with a repeated seam.

    ``repeated`` holds the indexes of non-blank lines whose seam also occurs elsewhere, and
    ``rarer`` those whose seam is less frequent than an adjacent one.

    The returned count is an upper bound on the indexes in both lists, as they determine join size.

    The key struct is passed through intact. Storing it or rebuilding it from its fields would make
    them nullable, and the resulting cast would make Spark reshuffle the texts for the next join.
    """
    seams = rows.select(
        "key",
        evaluate_once(seam_digests(_non_blank_lines(split("row.text", "\n")))).alias(
            "all"
        ),
    )

    def explode_seams(df: DataFrame) -> DataFrame:
        return df.select("key", posexplode("all").alias("number", "seam")).filter(
            "number > 0"
        )

    repeated_seams = (
        explode_seams(seams.distinct()).groupBy("seam").count().filter("count > 1")
    )
    seam_counts = store(repeated_seams, places="coalesce(sum(count), 0)")

    def is_rarer(seam: Column, i: Column) -> Column:
        def is_rarer_than_adjacent(step: int) -> Column:
            other = get("own", i + step)
            return (other["number"] == seam["number"] + step) & (
                seam["count"] < other["count"]
            )

        return is_rarer_than_adjacent(-1) | is_rarer_than_adjacent(1)

    rarer_indexes = F.filter("own", is_rarer)["number"]
    seams_by_document = (
        lookup(explode_seams(seams), seam_counts, ["seam"])
        .groupBy("key")
        .agg(sort_array(collect_set(struct("number", "count"))).alias("own"))
        .select(
            "key", col("own.number").alias("repeated"), rarer_indexes.alias("rarer")
        )
    )
    return CountedFrame(seams_by_document, 2 * seam_counts.totals["places"])


def _remaining_text() -> Column:
    return when(col("row.text").isNotNull(), array_join(flatten("kept"), "\n"))

"""Read and write text files of ``id,id`` lines. A path may be a file, a directory or a glob.

Blank lines are skipped. Any other line that cannot be parsed as a pair is *bad*: it is counted and
dropped, or fails the job in strict mode. Writers never overwrite existing output.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, monotonically_increasing_id

from edgemate.errors import BadLinesError
from edgemate.functions.lines import (
    PAIR_LINE,
    escape_bom,
    bad_line_reason,
    is_blank,
    parse_line_ids,
)
from edgemate.operators.graph import ordered_pairs, count_pairs
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import lookup

logger = logging.getLogger(__name__)

IS_PAIR = "src IS NOT NULL AND dst IS NOT NULL"
IS_BAD_LINE = f"NOT ({IS_PAIR})"
# Spark's own hidden-file filter allows a few of these names, including ``_metadata``.
IS_DATA_FILE = "left(_metadata.file_name, 1) NOT IN ('_', '.')"


@dataclass(frozen=True)
class EdgeList:
    """Raw ``(src, dst)`` edges as they appear in the input files, with line counts."""

    edges: DataFrame
    lines: int
    bad_lines: int


@dataclass(frozen=True)
class PairTally:
    """Canonical input pairs as ``(u, v, copies)``. The ``links`` count excludes self-loops."""

    tally: CountedFrame
    links: int
    bad_lines: int

    @property
    def graph(self) -> CountedFrame:
        return CountedFrame(self.tally.df.filter("u < v").select("u", "v"), self.links)


def read_lines(spark: SparkSession, path: str | list[str], **options: str) -> DataFrame:
    """Read data files recursively into a ``line`` column. ``_metadata`` remains selectable."""
    text_df = spark.read.options(recursiveFileLookup=True, **options).text(path)
    return text_df.filter(IS_DATA_FILE).selectExpr("value AS line")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse non-blank lines into ``src`` and ``dst``. At least one is null for a bad line."""
    line = col("line")
    # Filters are not pushed through a generator, so each line is parsed once, not once per use.
    return lines.filter(~is_blank(line)).select(
        "*", inline(array(parse_line_ids(line)))
    )


def read_edges(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Lazily read ``(src, dst)`` edges. With ``strict``, a bad line fails the job that reads it."""
    error_sql = "raise_error(concat('bad edge line: ', line))"
    predicate = f"if({IS_PAIR}, true, {error_sql})" if strict else IS_PAIR
    return parse_lines(read_lines(spark, path)).filter(predicate).select("src", "dst")


def load_edges(spark: SparkSession, path: str, strict: bool = False) -> EdgeList:
    """Load the raw edges and count bad lines in a single scan."""
    parsed_df = parse_lines(read_lines(spark, path)).select("src", "dst")
    materialized = store(parsed_df, bad=f"count_if({IS_BAD_LINE})")
    bad_count = _report_bad_lines(materialized.totals["bad"], path, strict)
    return EdgeList(
        materialized.df.filter(IS_PAIR), materialized.rows - bad_count, bad_count
    )


def load_pairs(
    spark: SparkSession,
    path: str | PairTally,
    strict: bool = False,
    distinct: bool = True,
) -> PairTally:
    """Load deduplicated pairs and count bad lines in a single scan.

    Use ``distinct=False`` to avoid a shuffle in jobs that scan the graph only once or twice.
    An existing ``PairTally`` is returned unchanged, so several jobs can share the parsed input.
    """
    if isinstance(path, PairTally):
        return path
    pairs = parse_lines(read_lines(spark, path)).selectExpr("src AS u", "dst AS v")
    counts = store(
        (
            count_pairs(pairs)
            if distinct
            else ordered_pairs(pairs).selectExpr("*", "1 AS copies")
        ),
        bad="coalesce(sum(if(u IS NULL, copies, 0)), 0)",
        links="count_if(u < v)",
    )
    bad_count = _report_bad_lines(counts.totals["bad"], path, strict)
    return PairTally(
        CountedFrame(counts.df.filter("u IS NOT NULL"), counts.rows),
        counts.totals["links"],
        bad_count,
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the bad ``line`` rows with a ``reason``: no_comma, not_integer or out_of_range."""
    bad_df = parse_lines(lines).filter(IS_BAD_LINE).drop("src", "dst")
    return bad_df.withColumn("reason", bad_line_reason(col("line")))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line_no, line)``, numbered from 1, without forcing one task per file.

    Each task numbers the lines in its own splits. The numbers are then offset by the line count
    of the preceding splits in the same file.
    """
    lines = store(
        read_lines(spark, path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "line",
        )
    ).df
    preceding_lines_sql = (
        "sum(length) OVER (PARTITION BY file_name ORDER BY split) - length"
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(expr("min(serial) AS first_serial"), expr("count(1) AS length"))
        .selectExpr(
            "file_name", "split", f"{preceding_lines_sql} + 1 - first_serial AS shift"
        )
    )
    lines_with_offsets = lookup(lines, store(offsets), ["file_name", "split"])
    return lines_with_offsets.selectExpr(
        "file_name", "serial + shift AS line_no", "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column to a directory, with one text file per partition."""
    # The lower 33 bits of this ID hold the row index within the partition.
    is_first_line = monotonically_increasing_id() % 2**33 == 0
    escaped_df = lines.select(escape_bom(col("line"), is_first_line))
    escaped_df.write.option("maxRecordsPerFile", 0).text(path)


def write_edges(
    edges: DataFrame, path: str, single_file: bool = False, ordered: bool = False
) -> None:
    """Write ``(u, v)`` rows as ``u,v`` lines, sorted by ``u`` and ``v`` if ``ordered``.

    With ``single_file``, rows are still computed in parallel; only the write runs in one task.
    """
    if single_file:
        edges = edges.repartition(1)
    if ordered:
        edges = (
            edges.sortWithinPartitions("u", "v")
            if single_file
            else edges.orderBy("u", "v")
        )
    write_lines(edges.selectExpr(f"{PAIR_LINE} AS line"), path)


def _report_bad_lines(count: int, path: str, strict: bool) -> int:
    if count and strict:
        raise BadLinesError(f"{count} bad lines in {path}")
    if count:
        logger.warning("skipped %d bad lines in %s", count, path)
    return count

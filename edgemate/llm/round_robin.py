"""Deficit round-robin (Shreedhar and Varghese, 1996) over any number of token queues.

In each round, every queue in turn adds its quantum to its deficit counter and sends as many
packets as the counter allows. The remainder carries over to the next round. Packet size is fixed,
so a packet's round depends only on its index and its own queue: a task can start at any offset in
a queue by computing the deficit left by earlier rounds.

The output stream orders packets by round and queue, and a prefix sum gives their positions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    transform,
)

from edgemate.llm.expressions import let
from edgemate.plans.scans import with_prefix_sums


def interleave(ranges: DataFrame, packet_size: int) -> DataFrame:
    """Return ``(row, start, position)``, the stream position of each segment of each token range.

    A range is identified by ``row`` and spans ``n_tokens`` (at least one) from offset ``place`` in
    its ``queue``. It also carries the queue's ``quantum`` and initial ``deficit``, which must be
    less than ``packet_size``. A segment is the part of a range sent in one round. It begins at
    offset ``start`` within the range and ends where the next segment begins.

    Exhausted queues are skipped, and the remaining queues keep their relative weights.
    """
    range_start = col("place")
    range_end = col("place") + col("n_tokens")

    def get_round(offset: Column) -> Column:
        """Return the 1-based round in which the queue sends the packet containing ``offset``."""
        return ceil(
            (offset - offset % packet_size + packet_size - col("deficit"))
            / col("quantum")
        )

    def is_segment_start(offset: Column) -> Column:
        return (offset <= range_start) | (
            get_round(offset) > get_round(offset - packet_size)
        )

    def build_segments(start_offsets: Column) -> Column:
        def build_segment(offset: Column, i: Column) -> Column:
            segment_start = greatest(offset, range_start)
            length = coalesce(get(start_offsets, i + 1), range_end) - segment_start
            fields = {
                "round": get_round(offset),
                "first": segment_start,
                "start": segment_start - range_start,
            }
            return struct(
                *(fields[name].alias(name) for name in fields), length.alias("length")
            )

        return transform(start_offsets, build_segment)

    packet_offsets = sequence(
        range_start - range_start % packet_size, range_end - 1, lit(packet_size)
    )
    segments = ranges.select(
        "row",
        "queue",
        inline(let(F.filter(packet_offsets, is_segment_start), build_segments)),
    )
    with_positions = with_prefix_sums(
        segments, ["round", "queue", "first"], position="length"
    )
    return with_positions.select("row", "start", "position")

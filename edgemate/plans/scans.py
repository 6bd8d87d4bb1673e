"""Distributed prefix scans over a global ordering, without moving all rows to one partition."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id
from pyspark.sql.types import StructType

from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import with_join_hint
from edgemate.plans.literals import create_report_table
from edgemate.plans.tasks import register_modules_by_value

# Rows composed per UDF call. Block results are composed recursively in blocks of the same size.
BLOCK_ROWS = 2**16


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[str], **value_exprs: str
) -> DataFrame:
    """Add an exclusive prefix sum column for each named integer SQL expression.

    The rows are range-partitioned by ``order_by``, which must have no ties, so frequent values in
    its leading columns do not cause skew. Only one row of sums per partition is collected.
    """
    partitioned_df = rows.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = store(partitioned_df).df
    sum_exprs = (F.expr(f"coalesce(sum({expr}), 0)") for expr in value_exprs.values())
    offsets, running_totals = [], [0] * len(value_exprs)
    for partition_id, *subtotals in sorted(
        partitioned_df.groupBy("_range").agg(*sum_exprs).collect()
    ):
        offsets.append((partition_id, running_totals))
        running_totals = [
            total + subtotal
            for total, subtotal in zip(running_totals, subtotals, strict=True)
        ]
    offsets_df = create_report_table(
        rows.sparkSession, offsets, "_range int, _bases array<bigint>"
    )
    window_sql = f"OVER (PARTITION BY _range ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"
    prefix_sums = (
        f"_bases[{index}] + sum({expr}) {window_sql} - ({expr}) AS {name}"
        for index, (name, expr) in enumerate(value_exprs.items())
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").selectExpr(
        *rows.columns, *prefix_sums
    )


def with_clamped_level(steps: CountedFrame) -> DataFrame:
    """Add a ``level`` column holding the running value before each step is applied.

    The level starts at 0, and each step clamps it to the range from ``low`` to ``high``. Steps
    must have consecutive ``position`` values starting at 0. The composition of two clamps is
    itself a clamp, so each block of steps can be reduced independently.
    """
    schema = StructType(
        [*steps.df.schema, *StructType.fromDDL("_floor long, _ceiling long")]
    )
    block = f"position DIV {BLOCK_ROWS}"
    bounds_df = steps.df.groupBy(F.expr(block)).applyInArrow(
        _compose_prefix_bounds, schema
    )
    if steps.rows <= BLOCK_ROWS:
        with_entry_df = bounds_df.selectExpr("*", "0L AS _entry")
    else:
        bounds_df = store(bounds_df).df
        num_blocks = -(-steps.rows // BLOCK_ROWS)
        is_last_in_block = (
            f"(position + 1) % {BLOCK_ROWS} = 0 OR position = {steps.rows - 1}"
        )
        block_bounds_df = bounds_df.filter(is_last_in_block).selectExpr(
            f"{block} AS position",
            "least(greatest(_floor, low), high) AS low",
            "least(greatest(_ceiling, low), high) AS high",
        )
        entry_levels = with_clamped_level(CountedFrame(block_bounds_df, num_blocks))
        entry_levels = CountedFrame(
            entry_levels.selectExpr("position AS _block", "level AS _entry"), num_blocks
        )
        with_entry_df = bounds_df.selectExpr("*", f"{block} AS _block").join(
            with_join_hint(entry_levels), "_block"
        )
    return with_entry_df.selectExpr(
        *steps.df.columns, "least(greatest(_entry, _floor), _ceiling) level"
    )


def _compose_prefix_bounds(block: pa.Table) -> pa.Table:
    """Compute, for each step, the combined clamp bounds of all preceding steps in the block."""
    block, int64_limits = block.sort_by("position"), np.iinfo(np.int64)
    bounds = np.array([block["low"].to_numpy(), block["high"].to_numpy()], np.int64)
    bounds = np.hstack([[[int64_limits.min], [int64_limits.max]], bounds[:, :-1]])
    for stride in (2**power for power in range(len(block).bit_length())):
        bounds[:, stride:] = np.clip(bounds[:, :-stride], *bounds[:, stride:])
    return block.append_column("_floor", [bounds[0]]).append_column(
        "_ceiling", [bounds[1]]
    )


register_modules_by_value(__name__)

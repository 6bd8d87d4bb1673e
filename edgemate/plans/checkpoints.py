"""Reliable checkpoints for iterative state, so that it survives executor loss.

``store`` writes a DataFrame to the shared checkpoint directory and counts its rows in the same
pass. The count is used to terminate loops and to check that a table is small enough to broadcast.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr

from edgemate.plans.files import hadoop_path, new_work_path

# Limit the number of read tasks by checkpoint size, so that late iterations stay cheap.
MIN_BYTES_PER_TASK = 2**19
CHECKPOINT_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class CountedFrame:
    """A DataFrame that is cheap to re-read, together with its row count.

    The count may be an upper bound if the table is only used as a join lookup. ``path`` is set
    when the frame owns a checkpoint of ``size`` bytes, and is ``None`` for a view of one.
    """

    df: DataFrame
    rows: int
    totals: Mapping[str, Any] = field(default_factory=dict)
    path: str | None = None
    size: int = 0

    def release(self) -> None:
        """Delete the checkpoint that ``store`` wrote for this frame."""
        if self.path:
            fs, fs_path = hadoop_path(self.df.sparkSession, self.path)
            fs.delete(fs_path, True)
            fs.cancelDeleteOnExit(fs_path)


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning on ``columns`` into ``count`` buckets."""

    count: int
    columns: Sequence[str]


FrameLike = DataFrame | CountedFrame

_active_scope: ContextVar[list[CountedFrame] | None] = ContextVar(
    "checkpoint_scope", default=None
)


def store(
    df: DataFrame,
    *,
    only: str | None = None,
    buckets: BucketSpec | None = None,
    session: SparkSession | None = None,
    **totals: str,
) -> CountedFrame:
    """Checkpoint ``df``, computing its row count and the named SQL aggregates in the same pass.

    The aggregates run in the write stage, where Spark counts a retried task only once. The files
    are kept until they are released, their ``checkpoint_scope`` ends or the application exits.

    Args:
        only: SQL predicate selecting the rows to write and count. Aggregates still see all rows.
        buckets: the partitioning of ``df`` after its last shuffle. The checkpoint preserves it, so
            a later join or aggregation on the same columns does not shuffle these rows again.
        session: the session that the result belongs to. Defaults to the session of ``df``.
    """
    spark = session or df.sparkSession
    observation = Observation()
    totals = {"rows": f"count_if({only})" if only else "count(1)", **totals}
    df = df.observe(
        observation, *(expr(f"{sql} AS `{name}`") for name, sql in totals.items())
    )
    writer = (df.filter(only) if only else df).write.options(**CHECKPOINT_WRITE_OPTIONS)
    path = new_work_path(spark, "state")
    saved_df = (
        _write_buckets(spark, writer, path, buckets)
        if buckets
        else writer.parquet(path)
    )
    fs, fs_path = hadoop_path(spark, path)
    fs.deleteOnExit(fs_path)

    metrics = observation.get
    size_bytes = fs.getContentSummary(fs_path).getLength()
    if saved_df is None:
        saved_df = _scan(spark, df, [path], size_bytes)
    checkpoint = CountedFrame(saved_df, metrics["rows"], metrics, path, size_bytes)
    if (scope := _active_scope.get()) is not None:
        scope.append(checkpoint)
    return checkpoint


def union_checkpoints(checkpoints: Sequence[CountedFrame]) -> DataFrame:
    """Union several ``store`` results in a single scan, using the schema of the first."""
    first_df = checkpoints[0].df
    size_bytes = sum(frame.size for frame in checkpoints)
    if len(checkpoints) == 1:
        return first_df
    return _scan(
        first_df.sparkSession,
        first_df,
        [frame.path for frame in checkpoints],
        size_bytes,
    )


def as_counted_frame(frame: FrameLike) -> CountedFrame:
    """Checkpoint a DataFrame, or return a non-owning view of an existing ``CountedFrame``."""
    return (
        CountedFrame(frame.df, frame.rows)
        if isinstance(frame, CountedFrame)
        else store(frame)
    )


def as_dataframe(frame: FrameLike) -> DataFrame:
    return frame.df if isinstance(frame, CountedFrame) else frame


@contextmanager
def checkpoint_scope() -> Iterator[None]:
    """Release the block's checkpoints on exit. Use for work that ends by writing its output."""
    checkpoints: list[CountedFrame] = []
    token = _active_scope.set(checkpoints)
    try:
        yield
    finally:
        _active_scope.reset(token)
        for checkpoint in checkpoints:
            checkpoint.release()


def _scan(
    spark: SparkSession, template_df: DataFrame, paths: Sequence[str], size_bytes: int
) -> DataFrame:
    return (
        spark.read.schema(template_df.schema)
        .parquet(*paths)
        .coalesce(size_bytes // MIN_BYTES_PER_TASK + 1)
    )


def _write_buckets(
    spark: SparkSession, writer: DataFrameWriter, path: str, buckets: BucketSpec
) -> DataFrame:
    """Write bucketed Parquet files and return a DataFrame that reads them.

    Bucketing requires a catalog table. It is dropped immediately, but the DataFrame stays valid.
    """
    table_name = f"edgemate_state_{uuid.uuid4().hex}"
    writer.bucketBy(buckets.count, *buckets.columns).saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")

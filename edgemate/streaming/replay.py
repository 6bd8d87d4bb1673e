"""Backfill a streaming job by replaying historical data into its input directory in batches.

The job starts after each batch is published and stops once caught up, like a scheduled job.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from edgemate.plans import files
from edgemate.sources.archives import file_columns, write_data_files
from edgemate.streaming.job import StreamJob, stream_lines

DEFAULT_BATCHES = 3


def replay_archive(
    job: StreamJob,
    archive: DataFrame,
    input_dir: str,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay an archive's files into a new input directory and return the job's result."""
    files_df = (
        archive.filter("line IS NOT NULL").select(*file_columns(archive)).distinct()
    )
    slice_sql = _quantile_bucket_sql(
        files_df, f"hash({', '.join(files_df.columns)})", num_batches
    )
    sliced_df = archive.selectExpr("*", f"{slice_sql} AS slice")
    return _replay_slices(
        job,
        input_dir,
        write=lambda staging_dir: write_data_files(sliced_df, staging_dir, ["slice"]),
        read=lambda: stream_lines(job.spark, input_dir),
    )


def replay_table(
    job: StreamJob,
    df: DataFrame,
    input_dir: str,
    arrival: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay a table into a new input directory in slices and return the job's result.

    Rows are range-partitioned on the ``arrival`` timestamp column if given, and hashed otherwise.
    """
    reader = job.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    sliced_df = df.selectExpr(
        "*", f"{_slice_number_sql(df, arrival, num_batches)} AS slice"
    )
    write = sliced_df.write.partitionBy("slice").parquet
    return _replay_slices(job, input_dir, write, read=lambda: reader.parquet(input_dir))


def _replay_slices(
    job: StreamJob,
    input_dir: str,
    write: Callable[[str], None],
    read: Callable[[], DataFrame],
) -> DataFrame:
    """Stage all slices, then publish them one at a time and run the job after each."""
    spark = job.spark
    files.require_absent(spark, input_dir)
    with files.staging(spark, input_dir) as staging_dir:
        write(staging_dir)
        slice_dirs = files.list_children(spark, staging_dir, "slice=")
        for slice_id in sorted(int(name.removeprefix("slice=")) for name in slice_dirs):
            files.publish(
                spark,
                f"{staging_dir}/slice={slice_id}",
                f"{input_dir}/delivery-{slice_id}",
            )
            job.catch_up(read())
    return job.result()


def _slice_number_sql(df: DataFrame, arrival: str | None, num_batches: int) -> str:
    if arrival is None:
        return f"pmod(xxhash64(*), {num_batches})"
    return _quantile_bucket_sql(
        df, f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {arrival})", num_batches
    )


def _quantile_bucket_sql(df: DataFrame, value_sql: str, num_buckets: int) -> str:
    """Build SQL for the zero-based approximate quantile bucket of ``value_sql`` within ``df``."""
    percentiles = ", ".join(str(n / num_buckets) for n in range(1, num_buckets + 1))
    bounds = df.selectExpr(
        f"approx_percentile({value_sql}, array({percentiles}), 100)"
    ).first()[0]
    return " + ".join(
        [
            "int(0)",
            *(f"if({value_sql} > {bound}, 1, 0)" for bound in (bounds or [])[:-1]),
        ]
    )

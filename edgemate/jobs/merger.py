"""Compact a run's output into one or a few text files, or load it into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import profile
from edgemate.plans import files
from edgemate.sources.edge_files import read_lines, write_lines
from edgemate.sources.round_folders import (
    ROUND_PAIR_SCHEMA,
    get_finished_rounds,
    read_rounds,
)


def merge_outputs(
    spark: SparkSession, input_folder: str, output_path: str, single_file: bool = False
) -> None:
    """Concatenate the data files under a folder without parsing, trimming or deduplicating.

    The input is compacted into a few large files in parallel. With ``single_file``, all data is
    streamed through a single writer task.
    """
    lines = read_lines(spark, input_folder, lineSep="\n")
    write_lines(lines.coalesce(1) if single_file else lines, output_path)


def load_rounds(spark: SparkSession, run_folder: str, table_path: str) -> DataFrame:
    """Incrementally load completed rounds into a Parquet table partitioned by phase and round.

    Rounds already in the table are skipped, so this can be called while a run is in progress.
    Returns the full table.
    """
    partitions = {
        name: f"phase={phase}/round={round_number}"
        for name, (phase, round_number) in get_finished_rounds(
            spark, run_folder
        ).items()
    }
    pending = [
        name
        for name, path in partitions.items()
        if not files.exists(spark, f"{table_path}/{path}")
    ]
    with files.staging(spark, table_path) as staging_path:
        read_rounds(spark, run_folder, pending).write.partitionBy(
            "phase", "round"
        ).parquet(staging_path)
        for partition in {partitions[name] for name in pending}:
            files.make_folder(spark, f"{staging_path}/{partition}")
            files.publish(
                spark, f"{staging_path}/{partition}", f"{table_path}/{partition}"
            )
    return spark.read.schema(ROUND_PAIR_SCHEMA).parquet(table_path)


def run_stats(spark: SparkSession, run_folder: str) -> DataFrame:
    """Return ``profile.compute_round_stats`` for the completed rounds in ``run_folder``."""
    completed_rounds = get_finished_rounds(spark, run_folder)
    pairs = read_rounds(spark, run_folder, list(completed_rounds))
    return profile.compute_round_stats(pairs, list(completed_rounds.values()))

"""Read and write a matcher run's working folder: one subfolder of ``u,v`` files per round."""

import re
from collections.abc import Sequence
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.lines import PAIR_LINE
from edgemate.operators.graph import canonical_edges
from edgemate.operators.progress import GREEDY, RANDOM, Round
from edgemate.plans import files
from edgemate.plans.literals import create_report_table
from edgemate.sources.edge_files import parse_lines, read_lines

# Round folders are named by phase and round number. The success marker indicates completion.
FOLDER_PREFIXES = {RANDOM: "iter_", GREEDY: "greedy_iter_"}
SUCCESS_MARKER = "_SUCCESS"

ROUND_PAIR_SCHEMA = "u bigint, v bigint, phase string, round int"


def folder_name(phase: str, round_number: int) -> str:
    return f"{FOLDER_PREFIXES[phase]}{round_number}"


def round_of(name: str) -> tuple[str, int] | None:
    """Parse a folder name into its phase and round number, or return None if it does not match."""
    for phase, prefix in FOLDER_PREFIXES.items():
        if match := re.fullmatch(f"{prefix}([0-9]{{1,9}})", name):
            return phase, int(match[1])
    return None


def list_finished_folders(spark: SparkSession, run_folder: str) -> list[str]:
    return [
        name
        for name in files.list_children(spark, run_folder)
        if not name.startswith(("_", "."))
        and files.exists(spark, f"{run_folder}/{name}/{SUCCESS_MARKER}")
    ]


def get_finished_rounds(
    spark: SparkSession, run_folder: str
) -> dict[str, tuple[str, int]]:
    """Return the phase and number of each finished round, keyed by folder name."""
    folder_names = list_finished_folders(spark, run_folder)
    return {name: round_key for name in folder_names if (round_key := round_of(name))}


def read_rounds(
    spark: SparkSession, run_folder: str, folder_names: Sequence[str]
) -> DataFrame:
    """Read ``(u, v, phase, round)`` for each valid line in the given folders, in a single scan.

    Phase and round are null for folders that do not follow the round naming convention.
    """
    if not folder_names:
        return create_report_table(spark, [], ROUND_PAIR_SCHEMA)
    lines = read_lines(spark, [f"{run_folder}/{name}" for name in folder_names])
    depth = urlparse(files.qualify_path(spark, run_folder)).path.rstrip("/").count("/")
    # Capture the first path segment after the scheme, host and run folder.
    subfolder_pattern = f"^[^/]*(?://[^/]*)?+(?:/[^/]*){{{depth}}}/([^/]*)"
    folder_sql = f"regexp_extract(_metadata.file_path, '{subfolder_pattern}') AS folder"
    lines_with_folder = lines.selectExpr("line", folder_sql)
    phase_cases = [
        f"WHEN folder RLIKE '^{prefix}[0-9]{{1,9}}$' THEN '{phase}'"
        for phase, prefix in FOLDER_PREFIXES.items()
    ]
    return (
        canonical_edges(parse_lines(lines_with_folder), by=["folder"])
        .selectExpr("*", f"CASE {' '.join(phase_cases)} END AS phase")
        .selectExpr(
            "u",
            "v",
            "phase",
            "if(phase IS NULL, NULL, int(substring_index(folder, '_', -1))) AS round",
        )
    )


class RoundFolders:
    """Write each round of a run to its own folder, with a success marker.

    Folders are published atomically and in round order, so an interrupted run can always resume.
    """

    def __init__(self, spark: SparkSession, run_folder: str):
        self._spark, self._run_folder = spark, run_folder
        files.make_folder(spark, run_folder)

    def save(self, rounds: Sequence[Round], pairs: DataFrame) -> None:
        """Write the ``(u, v, phase, round)`` pairs of any number of rounds in one Spark job."""
        lines = pairs.selectExpr("phase", "round", PAIR_LINE)
        with files.staging(self._spark, self._run_folder) as staging_dir:
            lines.write.partitionBy("phase", "round").text(staging_dir)
            for round_info in rounds:
                partition_dir = (
                    f"{staging_dir}/phase={round_info.phase}/round={round_info.number}"
                )
                name = folder_name(round_info.phase, round_info.number)
                files.touch(self._spark, f"{partition_dir}/{SUCCESS_MARKER}")
                files.publish(self._spark, partition_dir, f"{self._run_folder}/{name}")

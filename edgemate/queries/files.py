"""Queries that run the file-based jobs on text files archived in the ``*_lines`` tables.

Each query restores the files it needs, runs a job on their paths and returns the job's output.
"""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from edgemate.jobs import merger
from edgemate.jobs.improver import improve_files
from edgemate.jobs.line_check import quarantine_bad_lines
from edgemate.jobs.matcher import match_files, resume_matcher
from edgemate.jobs.procedure import STAGES, match_verify_improve
from edgemate.jobs.solver import solve_files
from edgemate.jobs.verifier import verify_files
from edgemate.plans.files import new_work_path
from edgemate.plans.joins import union_all
from edgemate.plans.literals import create_report_table
from edgemate.queries.inputs import (
    data_lines_sql,
    graph_sql,
    pairs_sql,
    parsed_lines_sql,
    read_graph,
    restore_archive,
    round_stats_sql,
)
from edgemate.sources.edge_files import load_edges, read_edges, read_lines, write_edges
from edgemate.sources.round_folders import list_finished_folders, read_rounds
from edgemate.sources.tables import LINE_SCHEMA, read_table

VALIDATION_RESULT_SCHEMA = "is_valid boolean, failure string, matching_size bigint, is_maximal boolean, bad_lines bigint"

GRAPH_FILE_LINES_SQL = parsed_lines_sql("graph_lines")
MATCHING_FILE_LINES_SQL = parsed_lines_sql("matching_lines")
ROUND_FILE_LINES_SQL = parsed_lines_sql(data_lines_sql("round_lines"))


def _read_written_pairs(spark: SparkSession, path: str, *label_exprs: str) -> DataFrame:
    return read_edges(spark, path, strict=True).selectExpr(
        *label_exprs, "src AS u", "dst AS v"
    )


def _read_finished_rounds(spark: SparkSession, run_dir: str) -> DataFrame:
    return read_rounds(spark, run_dir, list_finished_folders(spark, run_dir))


READ_EDGE_FILES_SQL = f"""
SELECT src, dst FROM {GRAPH_FILE_LINES_SQL} WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def read_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the graph's text files into a typed edge list and log the malformed line count."""
    return load_edges(spark, restore_archive(spark, data_dir, "graph_lines")).edges


BAD_EDGE_LINES_SQL = f"""
SELECT file_name, line_no, line,
       CASE WHEN len(fields) = 1 THEN 'no_comma'
            WHEN regexp_full_match(fields[1] || ',' || fields[2], '[+-]?[0-9]+,[+-]?[0-9]+')
            THEN 'out_of_range' ELSE 'not_integer' END AS reason
FROM {parsed_lines_sql("graph_lines")} WHERE src IS NULL OR dst IS NULL
"""


def bad_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed graph lines and return them with their location and failure reason."""
    quarantine_path = new_work_path(spark, "quarantine")
    quarantine_bad_lines(read_table(spark, data_dir, "graph_lines"), quarantine_path)
    return spark.read.schema(f"{LINE_SCHEMA}, reason string").parquet(quarantine_path)


WRITE_EDGE_FILES_SQL = (
    f"SELECT concat(u, ',', v) AS line FROM {graph_sql('friend_edges')}"
)


def write_edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned friend graph for the file-based jobs and return the written lines."""
    output_path = new_work_path(spark, "export")
    write_edges(read_graph(spark, data_dir, "friend"), output_path)
    return read_lines(spark, output_path)


MERGE_ROUND_FILES_SQL = f"SELECT line FROM {data_lines_sql('round_lines')}"


def merge_round_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a run directory into a single file and return its lines."""
    output_path = new_work_path(spark, "merged")
    run_dir = restore_archive(spark, data_dir, "round_lines")
    merger.merge_outputs(spark, run_dir, output_path, single_file=True)
    return read_lines(spark, output_path, lineSep="\n")


_FINISHED_ROUNDS_SQL = f"""
finished AS (
    SELECT DISTINCT folder, if(folder LIKE 'greedy%', 'greedy', 'random') AS phase,
           try_cast(split_part(folder, '_', -1) AS int) AS round
    FROM round_lines
    WHERE file_name = '_SUCCESS' AND regexp_full_match(folder, '(greedy_)?iter_[0-9]+')),
pairs AS {pairs_sql(ROUND_FILE_LINES_SQL, keys="folder,")}"""

LOAD_ROUND_FOLDERS_SQL = f"""
WITH {_FINISHED_ROUNDS_SQL} SELECT u, v, phase, round FROM finished JOIN pairs USING (folder)
"""


def load_round_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a run's completed rounds into one table, partitioned by phase and round."""
    run_dir = restore_archive(spark, data_dir, "round_lines")
    return merger.load_rounds(spark, run_dir, new_work_path(spark, "round_pairs"))


ROUND_STATS_SQL = f"""
WITH {_FINISHED_ROUNDS_SQL} {round_stats_sql("finished LEFT JOIN pairs USING (folder)")}
"""


def round_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return convergence stats: pairs per round, running total and consecutive empty rounds."""
    return merger.run_stats(spark, restore_archive(spark, data_dir, "round_lines"))


def match_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the matcher and return each output pair with the round that produced it."""
    output_path = new_work_path(spark, "matching")
    graph_path = restore_archive(spark, data_dir, "graph_lines")
    report = match_files(spark, graph_path, output_path, single_file=True)
    rounds = _read_finished_rounds(spark, report.rounds_folder)
    return _read_written_pairs(spark, output_path).join(rounds, ["u", "v"], "left")


def resume_stopped_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a stopped run and return its output; ``kept`` flags the previously matched pairs."""
    output_path = new_work_path(spark, "matching")
    graph_path = restore_archive(spark, data_dir, "graph_lines")
    stopped_run_dir = restore_archive(spark, data_dir, "round_lines")
    report = resume_matcher(
        spark, graph_path, stopped_run_dir, output_path, single_file=True
    )
    new_rounds = _read_finished_rounds(spark, report.rounds_folder)
    pairs = _read_written_pairs(spark, output_path).join(new_rounds, ["u", "v"], "left")
    return pairs.selectExpr("u", "v", "round IS NULL AS kept")


VERIFY_MATCHING_FILES_SQL = f"""
WITH edges AS {pairs_sql(GRAPH_FILE_LINES_SQL)},
claimed AS {pairs_sql(MATCHING_FILE_LINES_SQL)},
ends AS (SELECT unnest([u, v]) AS id FROM claimed),
first_fault AS (
    SELECT CASE WHEN EXISTS (SELECT 1 FROM claimed GROUP BY u, v HAVING count(*) > 1)
                THEN 'duplicate'
                WHEN EXISTS (FROM claimed EXCEPT FROM edges) THEN 'not_subset'
                WHEN EXISTS (SELECT 1 FROM ends GROUP BY id HAVING count(*) > 1)
                THEN 'shared_vertex' END AS failure)
SELECT failure IS NULL AS is_valid, failure, (SELECT count(*) FROM claimed) AS matching_size,
       NOT EXISTS (FROM edges WHERE u < v AND u NOT IN (FROM ends) AND v NOT IN (FROM ends))
       AS is_maximal,
       (SELECT count(*) FROM (FROM {GRAPH_FILE_LINES_SQL} UNION ALL FROM {MATCHING_FILE_LINES_SQL})
        WHERE src IS NULL OR dst IS NULL) AS bad_lines
FROM first_fault
"""


def verify_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the saved matching against the graph files and return the result."""
    graph_path = restore_archive(spark, data_dir, "graph_lines")
    result = verify_files(
        spark, graph_path, restore_archive(spark, data_dir, "matching_lines")
    )
    return create_report_table(spark, [astuple(result)], VALIDATION_RESULT_SCHEMA)


def improve_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the improver on the graph files and saved matching, and return the output pairs."""
    output_path = new_work_path(spark, "improved")
    graph_path = restore_archive(spark, data_dir, "graph_lines")
    matching_path = restore_archive(spark, data_dir, "matching_lines")
    improve_files(spark, graph_path, matching_path, output_path, single_file=True)
    return _read_written_pairs(spark, output_path)


def resume_capped_improver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one improver iteration, resume from its output to completion, and return both outputs."""
    first_path, second_path = (
        new_work_path(spark, f"installment{run_number}") for run_number in (1, 2)
    )
    graph_path = restore_archive(spark, data_dir, "graph_lines")
    matching_path = restore_archive(spark, data_dir, "matching_lines")
    improve_files(
        spark, graph_path, matching_path, first_path, max_iterations=1, single_file=True
    )
    improve_files(spark, graph_path, first_path, second_path, single_file=True)
    return union_all(
        _read_written_pairs(spark, path, f"{run_number} AS installment")
        for run_number, path in enumerate((first_path, second_path), start=1)
    )


def solve_graph_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exact solver on the ``island_lines`` graph and return a maximum matching."""
    output_path = new_work_path(spark, "solved")
    solve_files(
        spark,
        restore_archive(spark, data_dir, "island_lines"),
        output_path,
        single_file=True,
    )
    return _read_written_pairs(spark, output_path)


def match_verify_improve_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the graph files and return the verified output of both stages."""
    output_path = new_work_path(spark, "procedure")
    graph_path = restore_archive(spark, data_dir, "graph_lines")
    match_verify_improve(spark, graph_path, output_path, single_file=True)
    return union_all(
        _read_written_pairs(spark, f"{output_path}/{stage}", f"'{stage}' AS stage")
        for stage in STAGES
    )

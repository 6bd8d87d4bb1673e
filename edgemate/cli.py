"""Command-line interface: ``python -m edgemate <command> ...``. Reports are printed as JSON."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from edgemate.errors import EdgemateError
from edgemate.jobs.grower import grow_files
from edgemate.jobs.improver import improve_files
from edgemate.jobs.line_check import check_files
from edgemate.jobs.matcher import match_files, resume_matcher
from edgemate.jobs.merger import merge_outputs
from edgemate.jobs.procedure import match_verify_improve
from edgemate.jobs.reducer import reduce_files
from edgemate.jobs.solver import solve_files, solve_graphs
from edgemate.jobs.verifier import VerificationResult, verify_files
from edgemate.session import build_session


def _parse_threshold(text: str) -> int | None:
    return None if text == "never" else int(text)


# Argument names match the job parameters, so omitted arguments fall back to the job's defaults.
ARGUMENTS = {
    "graph_path": {"help": "edge files of the graph: a file, a folder or a glob"},
    "matching_path": {"help": "edge files of the matching"},
    "input_path": {"help": "Parquet table of graph key, src and dst"},
    "input_folder": {"help": "folder whose files are merged, at any depth"},
    "stopped_folder": {"help": "round folders of the run that was stopped"},
    "output_path": {"help": "where the result goes; must not exist"},
    "output_folder": {"help": "folder for the initial and the improved matching"},
    "max_iterations": {"type": int, "help": "most iterations to run"},
    "--max-iterations": {"type": int, "help": "most improver iterations to run"},
    "--max-edges": {"type": int, "help": "fail if a graph has more edges"},
    "--task-edges": {"type": int, "help": "most edges that one task solves"},
    "--key": {"help": "column that tells the graphs apart"},
    "--seed": {"type": int, "help": "seed of all random draws"},
    "--fallback-after": {
        "type": _parse_threshold,
        "help": "empty rounds before greedy ones, or never",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of skipping it",
    },
    # Unlike the job functions, CLI commands write a single file by default.
    "--parts": {
        "action": "store_false",
        "dest": "single_file",
        "default": True,
        "help": "write files in parallel",
    },
}

COMMANDS: dict[str, tuple[Callable, str]] = {
    "match": (
        match_files,
        "graph_path output_path --seed --fallback-after --strict --parts",
    ),
    "resume": (
        resume_matcher,
        "graph_path stopped_folder output_path --seed --fallback-after --strict --parts",
    ),
    "improve": (
        improve_files,
        "graph_path matching_path output_path max_iterations --seed --strict --parts",
    ),
    "verify": (verify_files, "graph_path matching_path --strict"),
    "merge": (merge_outputs, "input_folder output_path --parts"),
    "run": (
        match_verify_improve,
        "graph_path output_folder --max-iterations --seed --strict --parts",
    ),
    "solve": (solve_files, "graph_path output_path --max-edges --strict --parts"),
    "solve-table": (solve_graphs, "input_path output_path --key --max-edges"),
    "reduce": (reduce_files, "graph_path output_path --strict"),
    "grow": (grow_files, "graph_path matching_path output_path --task-edges --strict"),
    "check": (check_files, "graph_path output_path"),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="edgemate", description="Matching in large graphs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the job fails or the matching is invalid."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("edgemate").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        report = job(spark, **arguments)
        if report is not None:
            print(json.dumps(asdict(report)))
        if isinstance(report, VerificationResult):
            report.require_valid()
    except (EdgemateError, OSError) as error:
        print(f"edgemate: {error}", file=sys.stderr)
        return 1
    return 0

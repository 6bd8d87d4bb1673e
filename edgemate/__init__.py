"""Matching in large undirected graphs on Spark DataFrames."""

from edgemate.errors import (
    BadLinesError,
    EdgemateError,
    GraphTooLargeError,
    InvalidMatchingError,
)
from edgemate.jobs.coarsener import coarsen_graph
from edgemate.jobs.grower import grow_files, grow_matching
from edgemate.jobs.improver import improve_files, improve_with_journal
from edgemate.jobs.matcher import match_files, resume_matcher
from edgemate.jobs.merger import merge_outputs
from edgemate.jobs.procedure import match_verify_improve
from edgemate.jobs.reducer import reduce_files, reduce_graph
from edgemate.jobs.solver import solve_files, solve_graphs
from edgemate.jobs.verifier import verify_files
from edgemate.operators.auction import assign_by_value
from edgemate.operators.calipers import match_within_caliper
from edgemate.operators.capacities import capacitated_matching
from edgemate.operators.components import connected_components
from edgemate.operators.core import reduce_to_core
from edgemate.operators.exact import certify_optimum, grow_to_optimum, maximum_matching
from edgemate.operators.graph import canonical_edges, clean_matching, simple_graph
from edgemate.operators.improve import improve_matching
from edgemate.operators.long_paths import improve_up_to
from edgemate.operators.matching import (
    greedy_matching,
    maximal_matching,
    random_matching,
)
from edgemate.operators.slots import schedule_in_slots
from edgemate.operators.verify import verify_matching
from edgemate.session import build_session
from edgemate.sources.edge_files import read_edges, write_edges

__all__ = [
    "BadLinesError",
    "EdgemateError",
    "GraphTooLargeError",
    "InvalidMatchingError",
    "assign_by_value",
    "build_session",
    "canonical_edges",
    "capacitated_matching",
    "certify_optimum",
    "clean_matching",
    "coarsen_graph",
    "connected_components",
    "greedy_matching",
    "grow_files",
    "grow_matching",
    "grow_to_optimum",
    "improve_files",
    "improve_matching",
    "improve_up_to",
    "improve_with_journal",
    "match_files",
    "match_verify_improve",
    "match_within_caliper",
    "maximal_matching",
    "maximum_matching",
    "merge_outputs",
    "random_matching",
    "read_edges",
    "reduce_files",
    "reduce_graph",
    "reduce_to_core",
    "resume_matcher",
    "schedule_in_slots",
    "simple_graph",
    "solve_files",
    "solve_graphs",
    "verify_files",
    "verify_matching",
    "write_edges",
]

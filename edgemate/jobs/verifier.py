"""Verify a matching against a graph, both read from edge files."""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from edgemate.errors import InvalidMatchingError
from edgemate.operators.verify import verify_tally
from edgemate.plans.checkpoints import checkpoint_scope
from edgemate.sources.edge_files import PairTally, load_pairs

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class VerificationResult:
    is_valid: bool
    failure: str | None
    matching_size: int
    is_maximal: bool
    bad_lines: int

    def require_valid(self) -> None:
        if not self.is_valid:
            raise InvalidMatchingError(f"not a matching of the graph: {self.failure}")


def verify_files(
    spark: SparkSession,
    graph_path: str | PairTally,
    matching_path: str | PairTally,
    *,
    strict: bool = False,
) -> VerificationResult:
    """Report a matching's size and first failed check: duplicate, not_subset or shared_vertex."""
    with checkpoint_scope():
        source = load_pairs(spark, graph_path, strict, distinct=False)
        matching = load_pairs(spark, matching_path, strict)
        row = verify_tally(source.tally, matching.tally).first()
    bad_lines = source.bad_lines + matching.bad_lines
    result = VerificationResult(
        row.is_valid, row.failure, row.matching_size, row.is_maximal, bad_lines
    )
    logger.info("%s", result)
    return result

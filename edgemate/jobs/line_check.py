"""Validate edge files before a long run."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from edgemate.plans.checkpoints import checkpoint_scope
from edgemate.sources.edge_files import bad_lines, read_numbered_lines

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LineReport:
    bad_lines: int


def quarantine_bad_lines(lines: DataFrame, output_path: str) -> LineReport:
    """Write rows with a malformed ``line`` to Parquet, with all input columns and a ``reason``."""
    metrics = Observation()
    bad_lines(lines).observe(metrics, expr("count(1) AS bad_lines")).write.parquet(
        output_path
    )
    report = LineReport(**metrics.get)
    logger.info("%s", report)
    return report


def check_files(spark: SparkSession, graph_path: str, output_path: str) -> LineReport:
    """Report each malformed line in the edge files with its file, line number and reason."""
    with checkpoint_scope():
        return quarantine_bad_lines(read_numbered_lines(spark, graph_path), output_path)

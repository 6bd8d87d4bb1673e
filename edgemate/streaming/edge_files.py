"""Streaming jobs that process incoming text files, using ``stream_lines`` as the source."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators.graph import canonical_edges, explode_endpoints, ordered_pairs
from edgemate.sources.edge_files import IS_BAD_LINE, bad_lines, parse_lines
from edgemate.sources.graph_tables import CounterTable
from edgemate.sources.tables import PAIR_SCHEMA
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob, deduplicate_stream


class EdgeIngest(StreamJob):
    """Append the new edges from each file to a deduplicated table.

    Bad lines go to a quarantine table with their source file and per-file count (``copies``).
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = VersionedTable(spark, f"{folder}/edges", PAIR_SCHEMA)
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            "file_path string, line string, reason string, copies bigint",
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        quarantine_exprs = [
            f"if({IS_BAD_LINE}, {name}, NULL) AS {name}" for name in source.columns
        ]
        parsed_df = parse_lines(source).selectExpr(
            "src AS u", "dst AS v", *quarantine_exprs
        )
        return deduplicate_stream(
            ordered_pairs(parsed_df, source.columns).filter("u IS NULL OR u < v")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.quarantine.write(bad_lines(batch_df.filter("u IS NULL")), version)
        self.edges.write(batch_df.filter("u IS NOT NULL"), version)

    def result(self) -> DataFrame:
        return self.edges.read()


class ConflictMonitor(StreamJob):
    """Flag vertices with more than one distinct partner in a running matcher's output files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.partners = CounterTable(
            spark, f"{folder}/partners", "id bigint", ["partners"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return deduplicate_stream(canonical_edges(parse_lines(source)).filter("u < v"))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.partners.add(
            explode_endpoints(batch_df).selectExpr("id", "1 AS partners"), version
        )

    def result(self) -> DataFrame:
        return self.partners.read().filter("partners > 1")

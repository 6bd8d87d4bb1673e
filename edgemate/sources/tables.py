"""Schemas and a reader for the Parquet input tables used by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators.changes import FEED_SCHEMA

EDGE_LIST_SCHEMA = "src bigint, dst bigint"
PAIR_SCHEMA = "u bigint, v bigint"
LINE_SCHEMA = "file_name string, line_no bigint, line string"

SCHEMAS = {
    "follow_edges": EDGE_LIST_SCHEMA,
    "follow_matching": PAIR_SCHEMA,
    "friend_edges": EDGE_LIST_SCHEMA,
    "friend_matching": PAIR_SCHEMA,
    "candidate_matchings": f"candidate_id bigint, {PAIR_SCHEMA}",
    "active_vertices": "id bigint",
    "edge_changes": FEED_SCHEMA,
    "small_graphs": f"graph_id bigint, {EDGE_LIST_SCHEMA}",
    "graph_lines": LINE_SCHEMA,
    "matching_lines": LINE_SCHEMA,
    "island_lines": LINE_SCHEMA,
    "round_lines": f"folder string, {LINE_SCHEMA}",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int,"
        " l_extendedprice double"
    ),
    "orders": "o_orderkey bigint, o_custkey bigint",
    "customer": "c_custkey bigint, c_nationkey int, c_acctbal double, c_mktsegment string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )

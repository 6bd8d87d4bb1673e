"""Spark readers and SQL builders for the query inputs: graphs, saved matchings and files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators.graph import canonical_edges, clean_matching, simple_graph
from edgemate.plans.checkpoints import CountedFrame
from edgemate.plans.files import new_work_path
from edgemate.plans.joins import union_all
from edgemate.sources.archives import restore_files
from edgemate.sources.tables import read_table

EDGE_TABLES = ("friend_edges", "follow_edges")


def read_network_edges(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    """Read canonical ``friend`` or ``follow`` edges, dropping self-loops but not duplicates."""
    return canonical_edges(read_table(spark, data_dir, f"{network}_edges")).filter(
        "u < v"
    )


def read_graph(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    """Read a network as a simple graph, without self-loops or duplicate edges."""
    return read_network_edges(spark, data_dir, network).distinct()


def read_listed_pairs(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    """Read the distinct pairs of a network's saved matching without validating the matching."""
    return simple_graph(read_table(spark, data_dir, f"{network}_matching"), "u", "v")


def read_graph_and_saved(
    spark: SparkSession, data_dir: str, network: str
) -> tuple[DataFrame, CountedFrame]:
    """Read a network's graph and the subset of its saved matching that is valid for that graph."""
    edges = read_network_edges(spark, data_dir, network)
    return edges.distinct(), clean_matching(
        edges, read_listed_pairs(spark, data_dir, network)
    )


def restore_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Restore the text files stored in an archive table and return their directory."""
    output_dir = new_work_path(spark, table_name)
    restore_files(read_table(spark, data_dir, table_name), output_dir)
    return output_dir


def for_each_edge_table(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each raw edge table, add ``graph_name`` and union the results."""
    return union_all(
        transform(read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS graph_name", "*"
        )
        for name in EDGE_TABLES
    )


def pairs_sql(table: str, src: str = "src", dst: str = "dst", keys: str = "") -> str:
    """Build a subquery for a table's canonical edges, dropping rows with a null endpoint.

    If given, ``keys`` must end with a comma.
    """
    return f"""(
        SELECT {keys} least({src}, {dst}) AS u, greatest({src}, {dst}) AS v FROM {table}
        WHERE {src} IS NOT NULL AND {dst} IS NOT NULL)"""


def graph_sql(table: str, src: str = "src", dst: str = "dst", keys: str = "") -> str:
    return f"(SELECT DISTINCT * FROM {pairs_sql(table, src, dst, keys)} WHERE u < v)"


def network_sql(network: str) -> str:
    """Build the ``graph``, ``arcs``, ``saved`` and ``matched`` CTEs for a network."""
    return f"""
    graph AS {graph_sql(f"{network}_edges")},
    arcs AS (SELECT u AS id, v AS other FROM graph UNION ALL SELECT v, u FROM graph),
    listed AS (FROM {graph_sql(f"{network}_matching", "u", "v")} INTERSECT FROM graph),
    contested AS (
        SELECT id FROM (SELECT unnest([u, v]) AS id FROM listed) GROUP BY id HAVING count(*) > 1),
    saved AS (FROM listed WHERE u NOT IN (FROM contested) AND v NOT IN (FROM contested)),
    matched AS (SELECT unnest([u, v]) AS id FROM saved)"""


def hash_sql(*parts: object) -> str:
    """Build the portable hash SQL: the first 15 MD5 hex digits of the colon-joined parts."""
    return f"concat('0x', substr(md5(concat_ws(':', {', '.join(map(str, parts))})), 1, 15))::bigint"


def parsed_lines_sql(table: str) -> str:
    """Build a subquery that parses non-blank lines into trimmed ``fields``, ``src`` and ``dst``."""
    whitespace = "concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))"
    id_exprs = [
        f"if(regexp_full_match(fields[{n}], '[+-]?[0-9]+'), try_cast(fields[{n}] AS bigint), NULL)"
        for n in (1, 2)
    ]
    return f"""(
        SELECT *, {id_exprs[0]} AS src, {id_exprs[1]} AS dst
        FROM (SELECT *, [trim(field, {whitespace}) FOR field IN string_split(line, ',')] AS fields
              FROM {table} WHERE trim(line, {whitespace}) <> ''))"""


def data_lines_sql(table: str) -> str:
    return f"(FROM {table} WHERE line IS NOT NULL AND file_name[1] NOT IN ('_', '.'))"


def round_stats_sql(rounds_with_pairs: str) -> str:
    return f"""
    SELECT *, (count(*) FILTER (matched = 0) OVER (
        PARTITION BY total ORDER BY phase DESC, round))::int AS empty_streak
    FROM (SELECT phase, round, count(DISTINCT (u, v)) FILTER (u < v) AS matched,
                 sum(matched) OVER (ORDER BY phase DESC, round)::bigint AS total
          FROM {rounds_with_pairs} GROUP BY phase, round)"""

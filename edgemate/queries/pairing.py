"""Matching and assignment queries for which any result that meets the constraints is valid."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from edgemate.jobs.coarsener import MEMBER_SCHEMA, coarsen_graph
from edgemate.operators import (
    bipartite,
    capacities,
    co_occurrence,
    graph,
    priorities,
    slots,
)
from edgemate.operators.auction import assign_by_value
from edgemate.operators.calipers import match_within_caliper
from edgemate.operators.matching import greedy_matching
from edgemate.operators.progress import INITIAL
from edgemate.plans.checkpoints import store
from edgemate.plans.files import new_work_path
from edgemate.plans.joins import lookup
from edgemate.queries.inputs import read_graph, read_graph_and_saved, read_network_edges
from edgemate.sources.tables import read_table

COARSER_LEVELS = 3
ASSIGNMENT_ERROR = 0.001
CASE_SEGMENT = "AUTOMOBILE"
CONTROL_SEGMENT = "BUILDING"
BALANCE_CALIPER = Decimal("500.00")


def complete_saved_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved follow matching to a maximal matching, preserving its existing pairs."""
    edges, saved = read_graph_and_saved(spark, data_dir, "follow")
    pairs = greedy_matching(edges, initial=saved).pairs
    return pairs.selectExpr("u", "v", f"phase = '{INITIAL}' AS kept")


def low_degree_first_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match low-degree friend graph vertices first to obtain a larger maximal matching."""
    return priorities.low_degree_first_matching(read_graph(spark, data_dir, "friend"))


def strongest_ties_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match friend edges by descending occurrence count, favoring mutual and repeated edges."""
    edge_counts = graph.count_edge_copies(read_network_edges(spark, data_dir, "friend"))
    return priorities.heaviest_first_matching(
        edge_counts.withColumnRenamed("copies", "weight")
    )


def match_active_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active vertex with its matched active friend, or null if it is unmatched."""
    active_vertices = read_table(spark, data_dir, "active_vertices").dropna()
    edges = graph.induced_edges(read_graph(spark, data_dir, "friend"), active_vertices)
    return graph.with_partners(active_vertices, greedy_matching(edges).pairs)


def match_with_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximal b-matching of the follow graph with capacities ``floor(sqrt(degree))``."""
    edges = store(read_graph(spark, data_dir, "follow"))
    vertex_capacities = graph.degrees(edges.df).selectExpr(
        "id", "floor(sqrt(degree)) AS capacity"
    )
    return capacities.capacitated_matching(edges, vertex_capacities)


def schedule_edges_in_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each friend edge a slot so that adjacent edges never share one (edge coloring)."""
    return slots.schedule_in_slots(read_graph(spark, data_dir, "friend"))


def coarsen_graph_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each friend graph vertex's cluster at each of three levels of pairwise coarsening."""
    output_dir = new_work_path(spark, "levels")
    coarsen_graph(read_graph(spark, data_dir, "friend"), output_dir, COARSER_LEVELS)
    members = spark.read.schema(MEMBER_SCHEMA).parquet(f"{output_dir}/members")
    return members.select("level", "id", "cluster", "members", "neighbors")


def co_ordered_part_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match parts that appear in the same order, using each part at most once."""
    line_items = read_table(spark, data_dir, "lineitem")
    return co_occurrence.match_co_occurring(
        line_items, "l_orderkey", "l_partkey", "l_linenumber"
    )


def part_supplier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a one-to-one assignment of suppliers to parts that they ship."""
    line_items = read_table(spark, data_dir, "lineitem")
    edges = line_items.selectExpr("l_suppkey AS supplier_key", "l_partkey AS part_key")
    return bipartite.assign(edges, "supplier_key", "part_key")


def highest_value_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parts to customers one-to-one, approximately maximizing total historical spend."""
    orders = read_table(spark, data_dir, "orders").selectExpr(
        "o_orderkey l_orderkey", "o_custkey"
    )
    line_items = read_table(spark, data_dir, "lineitem").selectExpr(
        "l_orderkey", "l_partkey", "l_extendedprice AS price"
    )
    # Decimal sums are order-independent. Fall back to doubles for prices that don't fit a decimal.
    decimal_price = "try_cast(price AS decimal(28, 8))"
    total_expr = f"coalesce(if(every(price <=> {decimal_price}), try_sum({decimal_price}), NULL), sum(price))"
    edges = (
        lookup(
            line_items.filter("price > 0 AND price < double('inf')"),
            store(orders),
            ["l_orderkey"],
        )
        .groupBy(
            col("o_custkey").alias("customer_key"), col("l_partkey").alias("part_key")
        )
        .agg(expr(f"{total_expr} AS link_value"))
    )
    return assign_by_value(
        edges, "customer_key", "part_key", "link_value", ASSIGNMENT_ERROR
    ).links


def match_cases_to_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match as many AUTOMOBILE customers (cases) as possible to BUILDING customers (controls).

    Each pair must share a nation and have account balances within ``BALANCE_CALIPER``.
    """
    decimal_balance = "try_cast(c_acctbal AS decimal(36, 2))"
    customers = read_table(spark, data_dir, "customer").selectExpr(
        "c_custkey AS id",
        "c_nationkey AS nation_key",
        "c_mktsegment",
        f"if(abs(c_acctbal) < double('inf'), coalesce({decimal_balance}, 0), NULL) AS score",
        # Balances that overflow the decimal type are within the caliper only if they are equal.
        f"if({decimal_balance} IS NULL, c_acctbal, 0) AS beyond",
    )
    cases, controls = (
        customers.filter(col("c_mktsegment") == segment)
        for segment in (CASE_SEGMENT, CONTROL_SEGMENT)
    )
    pairs = match_within_caliper(
        cases, controls, BALANCE_CALIPER, ["nation_key", "beyond"]
    )
    all_cases = cases.selectExpr("id AS case_key", "nation_key")
    assignments = store(
        all_cases.join(pairs.toDF("case_key", "control_key"), "case_key", "left")
    ).df
    nation_counts = store(
        assignments.groupBy("nation_key").agg(expr("count(control_key) AS pairs"))
    )
    return lookup(assignments, nation_counts, ["nation_key"], "left").selectExpr(
        "case_key", "nation_key", "control_key", "coalesce(pairs, 0) AS nation_pairs"
    )

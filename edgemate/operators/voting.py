"""Aggregate the votes of one round, in which every vertex votes for its top-ranked edge.

``priority`` is a SQL expression, with ties broken by the other endpoint. If it is ``None``, edges
are ordered by a fast hash seeded with ``seed``. That hash never ties, so a plain hash aggregate
can select the top edge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from edgemate.functions.hashing import fast_edge_priority


@dataclass(frozen=True)
class EdgePartitioning:
    """Partitioning by ``keys``, which colocates edges by their ``home`` endpoint.

    The exception is high-degree endpoints, which are identified by the ``is_hub`` predicate.
    """

    home: str
    keys: Sequence[str]
    is_hub: str | None


def tally_votes(
    edges: DataFrame,
    priority: str | None,
    seed: int,
    by: Sequence[str],
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Return ``(u, v, votes, ends)`` for each edge that received a vote.

    ``ends`` is the degree sum of the vertices that voted for the edge.
    """
    arcs = _with_priority(edges, priority, seed).selectExpr(
        *by, *attribute_cols, "_priority", "stack(2, u, v, v, u) AS (id, partner)"
    )
    vote_sql = _first_by_priority_sql(["partner", *attribute_cols], priority)
    return (
        arcs.groupBy(*by, "id")
        .agg(expr(f"{vote_sql} AS vote"), expr("count(1) AS ends"))
        .selectExpr(
            *by,
            *(f"vote.{name}" for name in attribute_cols),
            "least(id, vote.partner) AS u",
            "greatest(id, vote.partner) AS v",
            "ends",
        )
        .groupBy(*by, *attribute_cols, "u", "v")
        .agg(expr("count(1) AS votes"), expr("sum(ends) AS ends"))
    )


def tally_colocated_votes(
    proposals: DataFrame,
    partitioning: EdgePartitioning,
    priority: str | None,
    seed: int,
    by: Sequence[str],
    attribute_cols: Sequence[str],
) -> DataFrame:
    """Compute ``(u, v, votes)`` in one shuffle. No vertex may appear as both ``u`` and ``v``.

    The ``home`` endpoint's vote is computed within its partition and shuffled with the edge to the
    other endpoint. Votes of the few high-degree vertices whose edges span partitions are broadcast.
    """
    local_col = partitioning.home
    remote_col = "v" if partitioning.home == "u" else "u"
    ranked_edges = _with_priority(proposals, priority, seed)
    window_sql = (
        f"PARTITION BY {', '.join(partitioning.keys)} ORDER BY _priority, {remote_col}"
    )
    is_chosen_sql = f"rank() OVER ({window_sql}) = 1"
    if partitioning.is_hub:
        hub_vote_agg = expr(
            f"{_first_by_priority_sql([remote_col], priority)}.{remote_col} AS _choice"
        )
        hub_votes = (
            ranked_edges.filter(partitioning.is_hub)
            .groupBy(*by, local_col)
            .agg(hub_vote_agg)
        )
        ranked_edges = ranked_edges.join(broadcast(hub_votes), [*by, local_col], "left")
        is_chosen_sql = f"coalesce({remote_col} = _choice, {is_chosen_sql})"
    return (
        ranked_edges.selectExpr("*", f"1 + bigint({is_chosen_sql}) AS votes")
        .groupBy(*by, remote_col)
        .agg(
            expr(
                f"{_first_by_priority_sql([local_col, 'votes', *attribute_cols], priority)} AS vote"
            )
        )
        .select(*by, remote_col, "vote.*")
    )


def _with_priority(edges: DataFrame, priority: str | None, seed: int) -> DataFrame:
    return edges.selectExpr("*", f"{priority or fast_edge_priority(seed)} AS _priority")


def _first_by_priority_sql(fields: Sequence[str], priority: str | None) -> str:
    """Build a SQL aggregate that returns ``fields`` from the row with the smallest ``_priority``.

    The first field must be the other endpoint, which breaks ties.
    """
    if priority is None:
        return f"struct({', '.join(f'min_by({name}, _priority) AS {name}' for name in fields)})"
    return f"min(struct(_priority, {', '.join(fields)}))"

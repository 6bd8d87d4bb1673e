"""Resolve matched pairs for multiple random rounds in a single voting pass.

Random draws are deterministic hashes, so the next round that proposes each edge can be computed in
advance. An edge that ranks first at both endpoints, by proposal round and then by priority, is
guaranteed to win in that round, since neither endpoint can be matched earlier. Most rounds of a
run only wait for such edges to be proposed and need no separate step.

An edge is *undecided* while neither endpoint has a known pair. Edges adjacent to a pair resolved in
advance can no longer win, but until that pair's round they still compete for the votes of their
free endpoints.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Rounds covered per pass. One edge in 100 million is not proposed in this window and is deferred.
HORIZON = 64
NO_ROUND = 2**31 - 1


def tally_look_ahead_votes(
    edges: DataFrame,
    first_round: int,
    is_proposed: Callable[[str], str],
    priority: str,
    by: Sequence[str] = (),
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return ``(u, v, round, votes, ends)`` for each undecided edge ranked first at an endpoint.

    ``edges`` contains the edges active in ``first_round``, with ``u_round`` and ``v_round`` set for
    pairs that are already known. ``is_proposed`` builds the SQL predicate for a round number.

    Edges with two ``votes`` are matched in their ``round``. They include all remaining pairs of
    ``first_round``. The ``ends`` column sums to twice the number of undecided edges.
    """
    rounds_expr = (
        f"sequence({first_round}, least(u_round, v_round, {first_round + HORIZON - 1}))"
    )
    min_round_lambda = f"(found, t) -> if(t < found AND {is_proposed('t')}, t, found)"
    candidates = (
        edges.selectExpr(
            "*",
            f"aggregate({rounds_expr}, {NO_ROUND}, {min_round_lambda}) AS round",
            f"{priority} AS _priority",
        )
        .selectExpr(
            *by,
            *attributes,
            "round",
            "_priority",
            "u_round IS NULL AND v_round IS NULL AS _undecided",
            "stack(2, u, v, u_round, v, u, v_round) AS (id, partner, _due)",
        )
        .filter("_due IS NULL")
    )
    sort_key = f"struct({', '.join(['round', '_priority', 'partner', *attributes])})"
    is_competing = f"NOT _undecided AND round < {NO_ROUND}"
    votes = candidates.groupBy(*by, "id").agg(
        expr(f"min({sort_key}) FILTER (WHERE _undecided) AS vote"),
        expr(f"min({sort_key}) FILTER (WHERE {is_competing}) AS first_rival"),
        expr(f"max(round) FILTER (WHERE {is_competing}) AS last_rival"),
        expr("count_if(_undecided) AS ends"),
    )
    is_uncontested = "coalesce(first_rival > vote OR last_rival < vote.round, true)"
    return (
        votes.filter("ends > 0")
        .selectExpr(
            *by,
            *(f"vote.{name}" for name in (*attributes, "round")),
            "least(id, vote.partner) AS u",
            "greatest(id, vote.partner) AS v",
            f"vote.round < {NO_ROUND} AND {is_uncontested} AS stands",
            "ends",
        )
        .groupBy(*by, *attributes, "u", "v", "round")
        .agg(expr("count_if(stands) AS votes"), expr("sum(ends) AS ends"))
    )

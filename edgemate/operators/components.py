"""Connected components by hooking and contraction, based on Boruvka (1926).

In each step every vertex points to its neighbour with the smallest hash. These parent pointers
form trees, each rooted at two vertices that point to each other. Labels are propagated a few hops
down every tree, and the edges are relabelled. A star contracts in one step and a path loses about
two thirds of its vertices, so the number of steps is logarithmic regardless of graph diameter.
"""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw
from edgemate.operators.graph import arcs, simple_graph
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import (
    HotKeys,
    fits_broadcast,
    iterative,
    join_endpoints,
    lookup,
)

logger = logging.getLogger(__name__)

# Number of hops a label propagates per step. Each costs a join of the vertices, not of the edges.
POINTER_JUMPS = 2


@iterative()
def connected_components(edges: FrameLike, by: Sequence[str] = ()) -> CountedFrame:
    """Return ``(id, component)`` per vertex, where ``component`` is the smallest reachable id."""
    graph = as_counted_frame(edges)
    levels = [_compute_labels(graph.df, 0, by)]
    while graph.rows:
        labelled = join_endpoints(graph.df, levels[-1], "inner", by)
        previous = graph
        graph = store(simple_graph(labelled, "u_label", "v_label", by))
        previous.release()
        logger.info(
            "step %d left %d of %d edges", len(levels), graph.rows, previous.rows
        )
        if graph.rows:
            levels.append(_compute_labels(graph.df, len(levels), by))
    graph.release()

    # Resolve labels from coarsest to finest. Levels that fit in a broadcast together share a plan.
    while len(levels) > 1:
        coarser = [levels.pop()]
        while len(levels) > 1 and _levels_fit_broadcast([levels[-1], *coarser]):
            coarser.insert(0, levels.pop())
        finer = levels.pop()
        levels.append(store(reduce(partial(_relabel, by=by), coarser, finer.df)))
        for level in (finer, *coarser):
            level.release()
    labels = levels[0]

    component_ids = store(
        labels.df.groupBy(*by, "label").agg(expr("min(id) AS component"))
    )
    components = lookup(labels.df, component_ids, [*by, "label"]).select(
        *by, "id", "component"
    )
    return CountedFrame(components, labels.rows)


def with_components(
    edges: DataFrame, components: CountedFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``component`` column with each edge's connected component."""
    labelled = join_endpoints(edges, components, "inner", by, ends=("u",))
    return labelled.withColumnRenamed("u_component", "component")


def _compute_labels(edges: DataFrame, step: int, by: Sequence[str]) -> CountedFrame:
    """Return ``(id, label)``, mapping each vertex to a representative in the same component.

    The label becomes the vertex's id in the next step.
    """
    min_hash_neighbor = expr(
        f"min_by(partner, {fast_draw(DEFAULT_SEED, step, 'partner')}) AS partner"
    )
    parents = store(arcs(edges, by).groupBy(*by, "id").agg(min_hash_neighbor))
    hubs = HotKeys()
    labels = parents.df.selectExpr(*by, "id", "least(id, partner) AS label")
    for _ in range(POINTER_JUMPS):
        parent_labels = CountedFrame(
            labels.withColumnRenamed("id", "partner"), parents.rows
        )
        labels = lookup(parents.df, parent_labels, [*by, "partner"], hubs=hubs).drop(
            "partner"
        )
    stored_labels = store(labels)
    parents.release()
    return stored_labels


def _levels_fit_broadcast(levels: Sequence[CountedFrame]) -> bool:
    return fits_broadcast(
        CountedFrame(levels[0].df, sum(level.rows for level in levels))
    )


def _relabel(labels: DataFrame, coarser: CountedFrame, by: Sequence[str]) -> DataFrame:
    """Map each label to the next coarser level, keeping labels that have no edges at that level."""
    label_mapping = CountedFrame(
        coarser.df.selectExpr(*by, "id AS label", "label AS later"), coarser.rows
    )
    joined = lookup(labels, label_mapping, [*by, "label"], "left")
    return joined.selectExpr(*by, "id", "coalesce(later, label) AS label")

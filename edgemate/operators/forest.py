"""Maximum matching for components too large for one task, using Edmonds' search as Spark joins.

An alternating tree is rooted at every free vertex, and all trees grow one level per step. An
*outer* vertex stores its ``path``, which alternates from the tree's ``root`` and ends with a
matched edge. All other tree vertices are *inner*. There are three cases for an edge from an outer
vertex:

* It leads to a vertex outside the forest. That vertex is added as inner and its mate as outer.
* It leads to an outer vertex of the same tree, closing an odd cycle. The cycle's inner vertices
  become outer via the path that traverses it in the opposite direction, so no blossom contraction
  is needed (based on Witzgall and Zahn, 1965).
* It leads to an outer vertex of another tree, forming an augmenting path. The path is flipped,
  and both trees are cleared so that other trees can grow into their vertices.

Every path to a descendant of an inner vertex passes through that vertex and then stays in its
subtree. New paths therefore never repeat a vertex, however many cycles close at once. When no
edge can make progress, the inner vertices certify optimality by the Tutte-Berge formula.

The number of steps depends on the length of the augmenting paths, not the size of the graph.
"""

import logging
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw, fast_edge_priority
from edgemate.operators.graph import arcs, explode_endpoints, with_partners
from edgemate.operators.matching import greedy_matching, select_mutual_choice_edges
from edgemate.plans.checkpoints import CountedFrame, FrameLike, as_counted_frame, store
from edgemate.plans.joins import (
    HotKeys,
    fits_broadcast,
    flag_members,
    iterative,
    join_endpoints,
    lookup,
)

logger = logging.getLogger(__name__)


@iterative()
def augment_to_maximum(
    edges: FrameLike, by: Sequence[str] = (), initial: FrameLike | None = None
) -> CountedFrame:
    """Return a maximum matching ``(u, v)`` for each graph, regardless of component size.

    The search starts from the valid matching ``initial``, whose vertices all stay matched.
    """
    graph = as_counted_frame(edges)
    edges_df = graph.df.select(*by, "u", "v")
    hot_keys = HotKeys()
    initial_pairs = greedy_matching(
        CountedFrame(edges_df, graph.rows), by=by, initial=initial
    ).pairs
    forest = _Forest(
        with_partners(explode_endpoints(edges_df, by), initial_pairs, by).selectExpr(
            *by,
            "id",
            "partner AS mate",
            "if(partner IS NULL, id, NULL) AS root",
            "if(partner IS NULL, array(id), NULL) AS path",
            "false AS is_new",
        ),
        by,
    )
    for step in count(1):
        logger.info("step %d: %d free vertices", step, forest.trees)
        if forest.trees < 2 or not forest.advance(edges_df, hot_keys, step):
            break
    graph.release()
    return forest.finish()


class _Forest:
    """Search state with one ``(id, mate, root, path, is_new)`` row per vertex.

    ``is_new`` marks vertices that became outer in the latest step.
    """

    def __init__(self, nodes: DataFrame, by: Sequence[str]):
        self._by = by
        self._nodes = self._stored(nodes)

    @property
    def trees(self) -> int:
        return self._nodes.totals["trees"]

    def advance(self, edges: DataFrame, hot_keys: HotKeys, step: int) -> bool:
        """Run one search step from all outer vertices. Return False if no edge is active."""
        active_edges = store(
            self._contacts(edges, hot_keys), meetings="count_if(x_root <> y_root)"
        )
        to_release = [active_edges]
        if active_edges.rows:
            nodes = self._labelled(
                self._growth(active_edges.df, step), self._detours(active_edges.df)
            )
            if active_edges.totals["meetings"]:
                to_release.append(
                    store(
                        self._augmenting_paths(active_edges.df), ids="sum(size(path))"
                    )
                )
                nodes = self._flipped(nodes, to_release[-1])
            to_release.append(self._nodes)
            self._nodes = self._stored(nodes)
        for frame in to_release:
            frame.release()
        return bool(active_edges.rows)

    def finish(self) -> CountedFrame:
        lower_endpoints = self._nodes.df.filter("id < mate")
        pairs = store(lower_endpoints.selectExpr(*self._by, "id AS u", "mate AS v"))
        self._nodes.release()
        return pairs

    def _stored(self, nodes: DataFrame) -> CountedFrame:
        path_size_expr = "coalesce(sum(array_size(path)), 0)"
        return store(nodes, trees="count_if(mate IS NULL)", path_ids=path_size_expr)

    def _with_paths(self, df: DataFrame, *endpoint_cols: str) -> DataFrame:
        """Join each endpoint's path. The table is sized by path vertices to reflect join memory."""
        paths = self._nodes.df.filter("path IS NOT NULL").select(
            *self._by, "id", "path"
        )
        outer_paths = CountedFrame(paths, self._nodes.totals["path_ids"])
        return join_endpoints(df, outer_paths, "inner", self._by, endpoint_cols)

    def _contacts(self, edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Return the active edges ``(x, y)``: those from an outer ``x`` that need processing."""
        state_expr = (
            "struct(id, mate, root, path IS NOT NULL AS is_outer, is_new) AS state"
        )
        non_inner_nodes = self._nodes.df.filter("path IS NOT NULL OR root IS NULL")
        states = CountedFrame(
            non_inner_nodes.selectExpr(*self._by, "id", state_expr), self._nodes.rows
        )
        return (
            join_endpoints(edges, states, "inner", self._by, hubs=hot_keys)
            .selectExpr(
                *self._by, "stack(2, u_state, v_state, v_state, u_state) AS (a, b)"
            )
            .filter("a.is_outer AND (NOT a.root <=> b.root OR a.is_new OR b.is_new)")
            .selectExpr(
                *self._by,
                "a.id x",
                "b.id y",
                "a.root x_root",
                "b.root y_root",
                "b.mate y_mate",
            )
        )

    def _growth(self, active_edges: DataFrame, step: int) -> DataFrame:
        """Return labels that assign each matched pair outside the forest to one adjacent tree."""
        priority_expr = fast_draw(DEFAULT_SEED, step, "y", "x_root")
        entry_edges = (
            active_edges.filter("y_root IS NULL")
            .groupBy(*self._by, least("y", "y_mate"))
            .agg(expr(f"min(struct({priority_expr} AS draw, x, y, y_mate)) AS entry"))
            .select(*self._by, "entry.*")
        )
        labels_expr = "stack(2, y, NULL, y_mate, concat(x_path, array(y, y_mate))) AS (id, new_path)"
        return self._with_paths(entry_edges, "x").selectExpr(
            *self._by, labels_expr, "x_path[0] AS new_root"
        )

    def _detours(self, active_edges: DataFrame) -> DataFrame:
        """Return new labels for inner vertices on odd cycles, using the shortest path for each.

        An inner vertex has the same odd index in every path that contains it.
        """
        inner_nodes = self._nodes.df.filter("path IS NULL AND root IS NOT NULL").select(
            *self._by, "id"
        )
        x_branch_expr = "transform(x_path, (z, i) -> if(i % 2 = 1 AND NOT get(y_path, i) <=> z, z, NULL))"
        candidates = (
            self._with_paths(active_edges.filter("x_root = y_root"), "x", "y")
            .selectExpr(
                *self._by,
                "x",
                "y",
                "size(x_path) + size(y_path) AS length",
                f"posexplode({x_branch_expr}) AS (place, id)",
            )
            .filter("id IS NOT NULL")
            .groupBy(*self._by, "id")
            .agg(expr("min(struct(length - place AS length, x, y, place)) AS way"))
            .select(*self._by, "id", "way.*")
        )
        selected = lookup(
            candidates,
            CountedFrame(inner_nodes, self._nodes.rows),
            [*self._by, "id"],
            "left_semi",
        )
        reversed_suffix_expr = "reverse(slice(x_path, place + 1, size(x_path) - place))"
        return self._with_paths(selected, "x", "y").selectExpr(
            *self._by,
            "id",
            f"concat(y_path, {reversed_suffix_expr}) AS new_path",
            "x_path[0] AS new_root",
        )

    def _labelled(self, growth_labels: DataFrame, cycle_labels: DataFrame) -> DataFrame:
        labels = growth_labels.union(cycle_labels)
        if not fits_broadcast(self._nodes):
            # Force a sort-merge join, or Spark would broadcast megabytes of paths in every step.
            labels = labels.hint("merge")
        return self._nodes.df.join(labels, [*self._by, "id"], "left").selectExpr(
            *self._by,
            "id",
            "mate",
            "coalesce(root, new_root) AS root",
            "coalesce(path, new_path) AS path",
            "new_path IS NOT NULL AS is_new",
        )

    def _augmenting_paths(self, active_edges: DataFrame) -> DataFrame:
        """Return ``(u, v, path)`` between roots of adjacent trees, using each tree at most once."""
        cross_tree_edges = active_edges.filter("x_root < y_root")
        root_pairs = cross_tree_edges.selectExpr(
            *self._by, "x_root AS u", "y_root AS v", "x", "y"
        )
        selected = select_mutual_choice_edges(
            root_pairs, fast_edge_priority(), by=self._by
        )
        path_expr = "concat(x_path, reverse(y_path)) AS path"
        return self._with_paths(selected, "x", "y").selectExpr(
            *self._by, "u", "v", path_expr
        )

    def _flipped(self, nodes: DataFrame, paths: CountedFrame) -> DataFrame:
        """Return the nodes with mates updated along the paths and those trees' labels cleared."""
        new_pairs = paths.df.selectExpr(
            "*", "explode(sequence(0, size(path) - 2, 2)) AS i"
        )
        new_pairs = new_pairs.selectExpr(*self._by, "path[i] AS u", "path[i + 1] AS v")
        mates = CountedFrame(arcs(new_pairs, self._by), paths.totals["ids"])
        roots = CountedFrame(
            paths.df.selectExpr(*self._by, "stack(2, u, v) AS tree"), 2 * paths.rows
        )
        # To avoid null-key skew, vertices outside the forest join on their own id (never a root).
        nodes = nodes.selectExpr("*", "coalesce(root, id) AS tree")
        nodes = lookup(
            flag_members(nodes, roots, "cleared"), mates, [*self._by, "id"], "left"
        )
        return nodes.selectExpr(
            *self._by,
            "id",
            "coalesce(partner, mate) AS mate",
            "if(cleared, NULL, root) AS root",
            "if(cleared, NULL, path) AS path",
            "is_new AND NOT cleared AS is_new",
        )

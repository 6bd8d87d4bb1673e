"""Match co-occurring items without enumerating all pairs within a basket."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw
from edgemate.operators.graph import matched_vertices, simple_graph
from edgemate.operators.matching import greedy_matching
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import lookup, union_all

ITEMS_PER_CHAIN = 1000


def match_co_occurring(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    position_col: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a maximal matching ``(u, v)`` of items that share a basket at different positions.

    A basket of ``k`` items implies up to ``k * k / 2`` edges. Instead of materializing them, each
    pass randomly orders a basket's unmatched items into chains, links only adjacent items, and
    matches that sparse graph. Passes repeat until no basket has two unmatched items that could be
    paired.
    """
    entries = df.selectExpr(
        f"{basket_col} AS basket", f"bigint({item_col}) AS id", f"{position_col} AS at"
    )
    entries = entries.dropna()
    pair_dfs = [entries.selectExpr("id AS u", "id AS v").filter("false")]
    unmatched = store(_aggregate_basket_items(entries))
    while pairs := _run_matching_pass(unmatched.df, seed, len(pair_dfs)):
        pair_dfs.append(pairs.df)
        previous = unmatched
        unmatched = store(_filter_unmatched(unmatched.df, pairs))
        previous.release()
    unmatched.release()
    return union_all(pair_dfs)


def _aggregate_basket_items(entries: DataFrame) -> DataFrame:
    """Return one row per basket and item, with the item's first and last position."""
    position_bounds = (expr("min(at) AS first_at"), expr("max(at) AS last_at"))
    return entries.groupBy("basket", "id").agg(*position_bounds)


def _filter_unmatched(items: DataFrame, pairs: CountedFrame) -> DataFrame:
    return lookup(items, matched_vertices(pairs), ["id"], "left_anti")


def _run_matching_pass(
    items: DataFrame, seed: int, pass_number: int
) -> CountedFrame | None:
    """Return the pairs matched in one pass, or ``None`` if no basket contains an edge."""
    baskets = store(_get_active_baskets(items), split="count_if(chains > 1)")
    pairs = None
    if baskets.rows:
        large_baskets = CountedFrame(
            baskets.df.filter("chains > 1"), baskets.totals["split"]
        )
        links = _chain_links(
            items, large_baskets, fast_draw(seed, pass_number, "basket", "id")
        )
        pairs = greedy_matching(links, seed=seed).matching
    baskets.release()
    return pairs


def _get_active_baskets(items: DataFrame) -> DataFrame:
    """Return the baskets that still contain an edge, with the number of chains for each."""
    return (
        items.groupBy("basket")
        .agg(
            expr("count(1) > 1 AND min(first_at) < max(last_at) AS is_open"),
            expr(f"ceil(count(1) / {ITEMS_PER_CHAIN}) AS chains"),
        )
        .filter("is_open")
        .drop("is_open")
    )


def _chain_links(
    items: DataFrame, large_baskets: CountedFrame, hash_expr: str
) -> DataFrame:
    """Return the edges between adjacent items in each chain.

    If any two items in a chain can be paired, then some two adjacent items can be too.
    """
    partition_keys = "basket"
    if large_baskets.rows:
        items = lookup(items, large_baskets, ["basket"], "left")
        partition_keys = f"basket, pmod({hash_expr}, chains)"
    window = f"OVER (PARTITION BY {partition_keys} ORDER BY {hash_expr})"
    lead_exprs = [
        f"lead({name}) {window} AS next_{name}"
        for name in ("id", "first_at", "last_at")
    ]
    links = items.selectExpr("*", *lead_exprs).filter(
        "least(first_at, next_first_at) < greatest(last_at, next_last_at)"
    )
    return simple_graph(links, "id", "next_id")

"""Bipartite matching between two sets of entities whose ids may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import lookup, union_all


def assign(
    links: DataFrame, left: str, right: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per linked ``left`` id with its matched ``right`` id, or null if unmatched.

    The matching is maximal: no right id is assigned twice, and a left id stays unmatched only if
    all its neighbours are matched. In each round, every left id proposes to a random unmatched
    neighbour and every right id accepts one proposal, which eliminates most remaining links
    (Anderson, Owicki, Saxe and Thacker, 1993). The two sides stay in separate columns, so ids of
    any size work without being mapped to a shared id space.
    """
    links = links.select(left, right).dropna()
    active_links = store(links.distinct())
    results = [links.selectExpr(left, f"if(false, {right}, NULL) AS {right}")]
    while active_links.rows:
        round_number = len(results)
        accepted = store(
            active_links.df.groupBy(left)
            .agg(
                expr(
                    f"min_by({right}, {fast_draw(seed, round_number, left, right)}) AS {right}"
                )
            )
            .groupBy(right)
            .agg(
                expr(
                    f"min_by({left}, {fast_draw(seed, -round_number, right, left)}) AS {left}"
                )
            )
        )
        results.append(accepted.df)
        remaining_links = active_links.df
        for side in (left, right):
            matched_ids = CountedFrame(accepted.df.select(side), accepted.rows)
            remaining_links = lookup(remaining_links, matched_ids, [side], "left_anti")
        prev_links = active_links
        active_links = store(remaining_links)
        prev_links.release()
    return union_all(results).groupBy(left).agg(F.max(right).alias(right))

"""Approximate maximum-weight one-to-one assignment using the auction algorithm (Bertsekas, 1988).

One side acts as bidders and the other as priced items. A bidder's *profit* is its link's value
minus the item's price, and its *bound* is an upper bound on the profit of any of its links. A
bidder is *active* if its *slack* (bound minus profit) exceeds the bid increment *epsilon*. An
active bidder bids on its best link, raising the price by the margin over its second-best link plus
epsilon. Each item goes to the highest bidder.

The sum of prices and bounds is an upper bound on the value of any assignment. The auction stops
once its value is within the allowed error of this dual bound, which certifies the result.

Tied bidders outbid each other by only epsilon per round, so epsilon doubles while bidding stalls
and is then reduced in phases. A reverse auction, with the sides swapped, lowers the prices of
unassigned items (Bertsekas, Castañon and Tsaknakis, 1993).

For large inputs, the links are bucketed by bidder. Each round shuffles only the active bidders'
links to join them with the prices, so neither prices nor bidders pass through the driver.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from edgemate.functions.hashing import DEFAULT_SEED, fast_draw
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import (
    SALT_COLUMN,
    BucketedFrame,
    HotKeys,
    fits_broadcast,
    iterative,
    with_join_hint,
    lookup,
)
from edgemate.settings import shuffle_partitions

logger = logging.getLogger(__name__)

# Bidding has stalled if more than this fraction of the active bidders' slack remains after a round.
STALL_RATIO = 0.95
# A phase ends when the active bidders' slack falls below this fraction of the duality gap.
NEGLIGIBLE_FRACTION = 1 / 8
EPSILON_SCALING_FACTOR = 8
# A winner's slack is exactly epsilon. This margin stops rounding errors from triggering a new bid.
MARGIN = 1.1

SLACK_SQL = "if(bidder IS NULL, 0, bound - value + price)"


@dataclass(frozen=True)
class Assignment:
    """The selected ``links``, their total ``value``, and an upper ``bound`` on the optimum."""

    links: DataFrame
    value: float
    bound: float
    rounds: int


@iterative()
def assign_by_value(
    links: DataFrame, left: str, right: str, value: str, error: float = 0.001
) -> Assignment:
    """Assign ``left`` to ``right`` ids one-to-one, reaching at least ``1 - error`` of the optimum.

    The two sides have separate id spaces. Links with a null id or without a finite positive value
    are ignored, and duplicates keep the highest value. The result does not depend on row order.
    """
    if not 1e-9 <= error < 1:
        raise ValueError("error must be at least 1e-9 and below 1")
    valid_links = store(
        links.select(left, right, col(value).cast("double"))
        .toDF("side0", "side1", "value")
        .filter(
            "side0 IS NOT NULL AND side1 IS NOT NULL AND value > 0 AND value < double('inf')"
        )
        .groupBy("side0", "side1")
        .agg(expr("max(value) AS value"))
    )
    market = _Market(valid_links)
    if valid_links.rows:
        _run_epsilon_scaling(market, error)
    assignments = market.close().toDF(left, right, value)
    return Assignment(assignments, market.value, market.proven_bound, market.rounds)


def _run_epsilon_scaling(market: "_Market", error: float) -> None:
    """Run bidding phases with decreasing epsilon until the result is within ``error``.

    Phases with epsilon below ``initial_epsilon`` run to completion, so the gap tends to zero.
    """

    def has_converged() -> bool:
        return market.value >= (1 - error) * market.proven_bound

    # Round down to a power of two so epsilon does not depend on floating-point summation order.
    epsilon = initial_epsilon = 2.0 ** math.floor(
        math.log2(error * market.proven_bound / market.bidders)
    )
    max_epsilon = math.inf
    slack = math.inf
    has_swapped = False
    while not has_converged():
        prev_slack, slack = slack, market.bid(epsilon)
        if slack > (
            NEGLIGIBLE_FRACTION * market.gap if epsilon >= initial_epsilon else 0
        ):
            if slack > max(STALL_RATIO * prev_slack, market.gap / 2):
                epsilon = min(2 * epsilon, max_epsilon)
        elif not has_converged():
            has_swapped = not has_swapped and market.unowned_prices > market.gap / 3
            if has_swapped:
                market.swap_sides()
            else:
                epsilon /= EPSILON_SCALING_FACTOR
            max_epsilon, slack = epsilon, math.inf


class _Market:
    """Auction state, stored as ``(bidder, item, value, price, bound)`` rows.

    Each row is an assignment, an unassigned bidder or an unassigned item.
    """

    def __init__(self, links: CountedFrame):
        self._links = links
        self._best = [
            store(
                links.df.groupBy(col(f"side{side}").alias("bidder")).agg(
                    expr("max(value) AS bound")
                ),
                bound="coalesce(sum(bound), 0)",
            )
            for side in (0, 1)
        ]
        self._hubs = [HotKeys(), HotKeys()]
        self._bucketed: dict[int, BucketedFrame] = {}
        # Start with the side whose total bound is lower, as fewer of its bidders must be priced out.
        self._side = min(
            (0, 1), key=lambda side: round(self._best[side].totals["bound"], 3)
        )
        self.proven_bound = self._best[self._side].totals["bound"]
        self.value = self.gap = self.unowned_prices = 0.0
        self.rounds = self._priced = 0
        self._state = self._stored = CountedFrame(links.df, 0)
        self._open(self._offers().filter("false").selectExpr("*", "0D AS price"))

    @property
    def bidders(self) -> int:
        return self._best[self._side].rows

    def bid(self, epsilon: float) -> float:
        """Run one bidding round and return the total slack of the bidders that remain active."""
        self.rounds += 1
        is_active = f"{SLACK_SQL} > {MARGIN * epsilon!r}D"
        state = store(
            self._after(self._bids(is_active, epsilon)),
            value="coalesce(sum(value), 0)",
            bound="coalesce(sum(price + bound), 0)",
            unowned="coalesce(sum(if(bidder IS NULL, price, 0)), 0)",
            shortfall=f"coalesce(sum(if({is_active}, {SLACK_SQL}, 0)), 0)",
            waiting=f"count_if({is_active})",
            priced="count(item)",
        )
        self._stored.release()
        self._state = self._stored = state
        self._waiting = epsilon, state.totals["waiting"]
        self._priced = state.totals["priced"]
        self.value, self.unowned_prices = state.totals["value"], state.totals["unowned"]
        self.gap = state.totals["bound"] - self.value
        self.proven_bound = min(self.proven_bound, state.totals["bound"])
        logger.info(
            "round %d: %g of at most %g", self.rounds, self.value, self.proven_bound
        )
        return state.totals["shortfall"]

    def swap_sides(self) -> None:
        """Swap bidders and items for a reverse auction. Each bidder's profit becomes its price."""
        self._side = 1 - self._side
        swapped_cols = (
            "item AS bidder",
            "bidder AS item",
            "value",
            "value - price AS price",
        )
        self._open(self._holdings().selectExpr(*swapped_cols))

    def close(self) -> DataFrame:
        """Release intermediate checkpoints and return the assignments in original side order."""
        sides = ("item", "bidder") if self._side else ("bidder", "item")
        assignments = store(self._holdings().select(*sides, "value"))
        for table in (self._links, self._stored, *self._best, *self._bucketed.values()):
            table.release()
        return assignments.df

    def _open(self, assignments: DataFrame) -> None:
        hinted_assignments = with_join_hint(CountedFrame(assignments, self._priced))
        all_bidders = self._best[self._side].df.join(
            hinted_assignments, "bidder", "left"
        )
        self._state = CountedFrame(
            all_bidders.fillna(0, ["value", "price"]), self.bidders
        )
        self._waiting = 0.0, self.bidders

    def _holdings(self) -> DataFrame:
        return self._state.df.filter("bidder IS NOT NULL AND item IS NOT NULL")

    def _offers(self) -> DataFrame:
        sides = f"side{self._side} AS bidder", f"side{1 - self._side} AS item"
        return self._links.df.selectExpr(*sides, "value")

    def _offers_to(self, active_bidders: CountedFrame) -> DataFrame:
        """Return the links of the given bidders without shuffling the other links."""
        offers, side = self._offers(), self._side
        if fits_broadcast(active_bidders):
            return lookup(offers, active_bidders, ["bidder"])
        if side not in self._bucketed:
            num_buckets = shuffle_partitions(offers.sparkSession)
            self._bucketed[side] = BucketedFrame(
                offers, ["bidder"], self._hubs[side], num_buckets
            )
        return self._bucketed[side].lookup(active_bidders).drop(SALT_COLUMN)

    def _with_prices(self, offers: DataFrame) -> DataFrame:
        """Left-join the current item prices onto ``offers``.

        Hot keys are detected across all links, since any bidder may become active again.
        """
        priced_items = self._state.df.filter("item IS NOT NULL").select("item", "price")
        prices = CountedFrame(priced_items, self._priced)
        hot_keys = self._hubs[1 - self._side]
        if not fits_broadcast(prices):
            hot_keys.among(self._offers(), [["item"]])
        return lookup(offers, prices, ["item"], "left", hot_keys)

    def _bids(self, is_active: str, epsilon: float) -> DataFrame:
        """Compute each active bidder's new ``bound``, best item, ``price`` and ``bids`` flag.

        Each task emits only the top two links per bidder, which avoids shuffling all the links of
        a high-degree bidder.
        """
        state, (prev_epsilon, num_active) = self._state, self._waiting
        active = state.df.filter(is_active).selectExpr(
            "bidder", "value - price AS profit"
        )
        active = CountedFrame(
            active, num_active if epsilon >= prev_epsilon else self.bidders
        )
        offers = self._with_prices(self._offers_to(active))

        gain = "value - coalesce(price, 0)"
        tiebreak = fast_draw(DEFAULT_SEED, 0, "bidder", "item")
        window = f"OVER (PARTITION BY bidder ORDER BY {gain} DESC, {tiebreak}, item)"
        second_best = f"greatest(lead({gain}) {window}, 0) AS second"
        should_bid = f"{gain} - profit > {MARGIN * epsilon!r}D"
        return (
            offers.selectExpr("*", f"row_number() {window} AS rank")
            .filter("rank <= 2")
            .selectExpr("*", second_best)
            .filter("rank = 1")
            .selectExpr(
                "bidder",
                "item",
                "value",
                f"value - greatest(second - {epsilon!r}D, 0) AS price",
                f"if({should_bid}, second, greatest({gain}, 0)) AS bound",
                f"{should_bid} AS bids",
            )
        )

    def _after(self, bids: DataFrame) -> DataFrame:
        """Assign each item to its highest bidder. Bidding releases the bidder's previous item."""
        state_and_bids = self._state.df.selectExpr("*", "false AS bids").unionByName(
            bids
        )
        candidates = self._state.df.selectExpr("*", "false AS bids").unionByName(
            bids.filter("bids")
        )
        winners = (
            candidates.filter("item IS NOT NULL")
            .groupBy("item")
            .agg(expr("max(struct(price, bids, bidder, value)) AS top"))
            .selectExpr(
                "top.bidder", "top.bids", "struct(item, top.value, top.price) AS sale"
            )
        )
        bounds = state_and_bids.filter("bidder IS NOT NULL").select(
            "bidder", "bids", "bound"
        )
        bidder_row = "bidder, if(bids, won, held), coalesce(bound, 0)"
        return (
            winners.unionByName(bounds, allowMissingColumns=True)
            .groupBy("bidder", expr("if(bidder IS NULL, sale.item, NULL) AS unowned"))
            .agg(
                expr("min(bound) AS bound"),
                expr("max(bids) AS bids"),
                expr("max(if(bids, sale, NULL)) AS won"),
                expr("max(if(bids, NULL, sale)) AS held"),
            )
            .selectExpr(
                f"stack(2, {bidder_row}, NULL, if(bids, held, NULL), 0D) AS (bidder, sale, bound)"
            )
            .filter("bidder IS NOT NULL OR sale IS NOT NULL")
            .selectExpr(
                "bidder",
                "sale.item",
                "if(bidder IS NULL OR sale IS NULL, 0, sale.value) AS value",
                "coalesce(sale.price, 0) AS price",
                "bound",
            )
        )

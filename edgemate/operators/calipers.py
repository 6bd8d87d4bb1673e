"""Maximum 1:1 case-control matching without replacement, within a caliper on the score.

Eligible pairs are never materialized, since their number is quadratic. With both sides sorted by
score, each case is eligible for a contiguous range of controls, and the range bounds never
decrease. Assigning each case the first unused control in its range is then optimal (Glover, 1967).

The only state in that sweep is the offset of the controls relative to the cases, clamped at each
step. It can therefore run as a parallel scan, and a skewed stratum is partitioned like any other.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.plans.joins import union_all
from edgemate.plans.scans import with_clamped_level, with_prefix_sums

# At equal scores a range opens before a control and closes after it, so both bounds are inclusive.
OPENS, CONTROL, CLOSES = range(3)


def match_within_caliper(
    cases: DataFrame,
    controls: DataFrame,
    caliper: float | Decimal,
    strata: Sequence[str] = (),
) -> DataFrame:
    """Return a maximum one-to-one matching of eligible ``(case_id, control_id)`` pairs.

    Both inputs have a unique ``id``, a numeric ``score`` and the ``strata`` columns. A pair is
    eligible if its strata are equal and its scores differ by at most ``caliper``. Integer and
    decimal scores are compared exactly. Rows with a null in any of these columns or a non-finite
    score are excluded. Ties are broken by id, so the result does not depend on row order.
    """
    if not caliper >= 0:
        raise ValueError("caliper must not be negative")

    def build_events(df: DataFrame, kind: int, offset: float | Decimal) -> DataFrame:
        valid_rows = df.dropna(subset=[*strata, "id", "score"]).filter(
            "abs(score) < double('inf')"
        )
        return valid_rows.select(
            struct(lit(0).alias("_any"), *strata).alias("stratum"),
            (col("score") + lit(offset)).alias("score"),
            lit(kind).alias("kind"),
            "id",
        )

    events = [build_events(cases, OPENS, -caliper), build_events(controls, CONTROL, 0)]
    ranked = with_prefix_sums(
        union_all([*events, build_events(cases, CLOSES, caliper)]),
        ["stratum", "score", "kind", "id"],
        position=f"int(kind = {OPENS})",
        rank=f"int(kind = {CONTROL})",
    )
    ranked = store(ranked.drop("stratum", "score"), cases=f"count_if(kind = {OPENS})")

    control_ranges = (
        ranked.df.filter(f"kind <> {CONTROL}")
        .groupBy(col("id").alias("case_id"))
        .agg(
            *map(expr, ("min(position) position", "min(rank) start", "max(rank) stop"))
        )
        .selectExpr(
            "*",
            "least(start, stop - 1) - position AS low",
            "stop - 1 - position AS high",
        )
    )
    assignments = (
        with_clamped_level(CountedFrame(control_ranges, ranked.totals["cases"]))
        .withColumn("rank", expr("greatest(position + level, start)"))
        .filter("rank < stop")
    )
    ranked_controls = ranked.df.filter(f"kind = {CONTROL}").selectExpr(
        "rank", "id AS control_id"
    )
    return assignments.join(ranked_controls, "rank").select("case_id", "control_id")

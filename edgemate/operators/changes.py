"""Process a change feed of edge additions and removals.

Feed rows are ``(change_id, changed_at, received_at, change_type, src, dst)``. The latest change
to an edge, ordered by ``changed_at`` and then ``change_id``, determines whether it is present.
Removals win ties. The result is therefore independent of arrival order and duplicate deliveries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

FEED_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz,"
    " change_type string, src bigint, dst bigint"
)

_IS_VALID_CHANGE = (
    "change_type IN ('add', 'remove') AND src <> dst"
    " AND change_id IS NOT NULL AND changed_at IS NOT NULL AND received_at IS NOT NULL"
)


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid feed rows as ``(u, v, present, changed_at, change_id)``."""
    return feed.filter(_IS_VALID_CHANGE).selectExpr(
        "least(src, dst) AS u",
        "greatest(src, dst) AS v",
        "change_type = 'add' AS present",
        "changed_at",
        "change_id",
    )


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the invalid feed rows with an added rejection ``reason`` column."""
    reason = """
        CASE WHEN change_type IS NULL OR change_type NOT IN ('add', 'remove') THEN 'unknown_type'
             WHEN src = dst THEN 'self_loop'
             ELSE 'null_field' END AS reason
    """
    return feed.filter(f"({_IS_VALID_CHANGE}) IS NOT TRUE").selectExpr("*", reason)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each edge. On a stream this is a stateful aggregation."""
    latest = expr("max(struct(changed_at, change_id, NOT present AS removed)) AS last")
    return (
        changes.groupBy("u", "v")
        .agg(latest)
        .selectExpr(
            "u", "v", "NOT last.removed AS present", "last.changed_at", "last.change_id"
        )
    )


def apply_changes(edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply valid changes to the graph. Existing edges are treated as older than any change."""
    original = edges.selectExpr("u", "v", "true AS present")
    history = changes.unionByName(original, allowMissingColumns=True)
    return get_latest_changes(history).filter("present").select("u", "v")


def get_superseding_changes(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``latest`` that are newer than the stored state of their edge.

    ``delta`` is 1 if the edge is added, -1 if it is removed and 0 if its presence is unchanged.
    """
    stored_versions = stored.selectExpr(
        "u", "v", "struct(changed_at, change_id, NOT present AS removed) AS known"
    )
    return (
        latest.join(stored_versions, ["u", "v"], "left")
        .filter(
            "known IS NULL OR struct(changed_at, change_id, NOT present AS removed) > known"
        )
        .selectExpr(
            *latest.columns, "int(present) - int(known.removed IS FALSE) AS delta"
        )
    )

"""Incrementally update a stored graph and its matching from a batch of changes."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from edgemate.operators.changes import get_rejected_changes, get_valid_changes
from edgemate.operators.matching import greedy_matching
from edgemate.operators.progress import INITIAL
from edgemate.plans.checkpoints import checkpoint_scope, store
from edgemate.plans.joins import intersect, lookup
from edgemate.sources.graph_tables import ChangeQuarantine, EdgeTable, PairTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    edges_changed: int
    rows_quarantined: int


@dataclass(frozen=True)
class RefreshReport:
    kept: int
    dropped: int
    added: int


def merge_changes(
    edges: EdgeTable, feed: DataFrame, quarantine: ChangeQuarantine
) -> MergeReport:
    """Apply a change feed's upserts and deletes to an edge table, and quarantine invalid rows.

    The merge is idempotent: rows that were already merged or quarantined are not written again.
    """
    with checkpoint_scope():
        net_changes = edges.effective(get_valid_changes(feed))
        rejected = store(get_rejected_changes(feed).subtract(quarantine.read()))
        for table, batch in ((edges, net_changes), (quarantine, rejected)):
            if batch.rows:
                table.write(batch, table.next_version)
    report = MergeReport(net_changes.rows, rejected.rows)
    logger.info("%s", report)
    return report


def refresh_matching(matching: PairTable, edges: DataFrame) -> RefreshReport:
    """Delete pairs whose edge no longer exists, then insert pairs until the matching is maximal.

    All other pairs are preserved. This is a no-op if the matching is already up to date.
    """
    with checkpoint_scope():
        graph = store(edges)
        existing = store(matching.pairs())
        valid = store(intersect(graph.df, existing))
        result = greedy_matching(graph, initial=valid)
        report = RefreshReport(
            valid.rows, existing.rows - valid.rows, result.size - valid.rows
        )
        if report.dropped or report.added:
            deletes = lookup(existing.df, valid, ["u", "v"], "left_anti")
            inserts = result.pairs.filter(f"phase <> '{INITIAL}'")
            matching.update(inserts, deletes, matching.next_version)
    logger.info("%s", report)
    return report

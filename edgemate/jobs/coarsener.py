"""Coarsen a graph for partitioning or layout, and write each level."""

import logging
from itertools import islice

from edgemate.functions.hashing import DEFAULT_SEED
from edgemate.operators.coarsen import iter_coarsening_levels
from edgemate.plans import files
from edgemate.plans.checkpoints import FrameLike, checkpoint_scope, as_dataframe

logger = logging.getLogger(__name__)

MEMBER_SCHEMA = "id bigint, cluster bigint, members bigint, neighbors bigint, level int"


def coarsen_graph(
    edges: FrameLike, output_path: str, levels: int, seed: int = DEFAULT_SEED
) -> None:
    """Write two Parquet tables under ``output_path``, each partitioned by 1-based ``level``.

    ``edges`` contains each level's ``(u, v, weight)``, and ``members`` its ``described_members``.
    """
    files.require_absent(as_dataframe(edges).sparkSession, output_path)
    with checkpoint_scope():
        for number, level in enumerate(
            islice(iter_coarsening_levels(edges, seed), levels), start=1
        ):
            level.edges.df.write.parquet(f"{output_path}/edges/level={number}")
            level.described_members().write.parquet(
                f"{output_path}/members/level={number}"
            )
            logger.info("level %d has %d edges", number, level.edges.rows)

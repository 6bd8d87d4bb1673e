"""Utilities for the few steps that run Python code on executors."""

import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

Helper = TypeVar("Helper")


def register_modules_by_value(*module_names: str) -> None:
    """Pickle these modules' functions by value, so that executors need not install the library."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Helper]
) -> Callable[[], Helper]:
    """Return a getter that lazily builds an expensive helper once per Python worker.

    A worker caches a broadcast value for as long as its tasks use it. The helper may therefore
    keep state between tasks, provided that no result depends on that state.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Helper:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


@contextmanager
def shared_with_tasks(
    spark: SparkSession, helper: Helper
) -> Iterator[Callable[[], Helper]]:
    """Broadcast a large helper until the block exits, yielding a function that loads a copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(helper))
    try:
        yield lambda: cloudpickle.loads(broadcast.value)
    finally:
        broadcast.destroy()


def number_vertices(
    edges: pa.Table, by: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Assign zero-based indices to the vertices in ``edges``, ordered by id within each graph.

    Returns the endpoint indices, with shape ``(2, num_edges)``, and the vertex id of each index.
    """
    ids = np.concatenate([edges["u"].to_numpy(), edges["v"].to_numpy()], dtype=np.int64)
    _, first_positions, vertex_indices = np.unique(
        ids, return_index=True, return_inverse=True
    )
    for name in by:
        graph_codes = (
            edges[name].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        keys = (
            np.tile(graph_codes.astype(np.int64), 2) * len(first_positions)
            + vertex_indices
        )
        _, first_positions, vertex_indices = np.unique(
            keys, return_index=True, return_inverse=True
        )
    return vertex_indices.reshape(2, -1), ids[first_positions]


register_modules_by_value(__name__)

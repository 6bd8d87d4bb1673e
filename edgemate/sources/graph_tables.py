"""Persistent tables maintained by the incremental update and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.operators.changes import (
    FEED_SCHEMA,
    get_latest_changes,
    get_superseding_changes,
)
from edgemate.plans.checkpoints import CountedFrame, store
from edgemate.sources.tables import PAIR_SCHEMA
from edgemate.sources.versioned import VersionedTable

ENDPOINT_COLUMNS = "u", "v"


class PairTable(VersionedTable):
    """A table of pairs with soft deletes. A deleted pair has ``present`` set to false.

    ``pairs_at`` requires an index on both endpoints. If lookups always use the full ``(u, v)``
    key, ``indexes=["u"]`` halves the storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *extra_columns: str,
        indexes: Sequence[str] = ENDPOINT_COLUMNS,
    ):
        schema = ", ".join([PAIR_SCHEMA, "present boolean", *extra_columns])
        super().__init__(spark, path, schema, keys=ENDPOINT_COLUMNS, indexes=indexes)

    def create(self, pairs: DataFrame) -> None:
        """Write the initial pairs as version 0, unless the table is already initialized."""
        self.write(pairs.selectExpr("u", "v", "true AS present"), 0)

    def update(self, inserted: DataFrame, deleted: DataFrame, version: int) -> None:
        inserted_rows = inserted.selectExpr("u", "v", "true AS present")
        self.write(
            inserted_rows.unionByName(deleted.selectExpr("u", "v", "false AS present")),
            version,
        )

    def pairs(self, only: CountedFrame | None = None) -> DataFrame:
        return self.read(only).filter("present").select("u", "v")

    def pairs_at(self, ids: CountedFrame) -> DataFrame:
        """Return the current pairs with an endpoint in ``ids``, which must be distinct."""
        if set(self.indexes) != set(ENDPOINT_COLUMNS):
            raise ValueError(f"{self.path} is not indexed by both ends")
        return self.read_at(ids).filter("present").select("u", "v")


class EdgeTable(PairTable):
    """A table of graph edges updated from a change feed.

    Each edge retains its latest change, even after deletion, so a late-arriving change cannot
    overwrite a newer one.
    """

    def __init__(
        self, spark: SparkSession, path: str, indexes: Sequence[str] = ENDPOINT_COLUMNS
    ):
        change_columns = "changed_at timestamp_ntz", "change_id bigint", "delta int"
        super().__init__(spark, path, *change_columns, indexes=indexes)

    def effective(self, changes: DataFrame) -> CountedFrame:
        """Return the rows that merging these valid changes would upsert."""
        latest_changes = store(get_latest_changes(changes))
        return store(
            get_superseding_changes(latest_changes.df, self.read(only=latest_changes))
        )

    def merge(self, changes: DataFrame, version: int) -> DataFrame:
        """Merge changes as ``version`` and return ``(u, v, delta)`` for added or removed edges."""
        if not self.has(version):
            self.write(self.effective(changes), version)
        return self.written_in(version).filter("delta <> 0").select("u", "v", "delta")


class ChangeQuarantine(VersionedTable):
    """A table of invalid change feed rows and their rejection reasons."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{FEED_SCHEMA}, reason string")


class CounterTable(VersionedTable):
    """A table of running totals by key."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, counters: Sequence[str]
    ):
        self.counters = counters
        schema = ", ".join([key, *(f"{name} bigint" for name in counters)])
        super().__init__(spark, path, schema, keys=key.split()[:1])

    def add(self, increments: DataFrame, version: int) -> None:
        """Add ``increments`` to the counters and upsert the affected keys as ``version``."""
        if not self.has(version):
            deltas = store(self._sum(increments))
            totals = self._sum(self.read(only=deltas).unionByName(deltas.df))
            self.write(CountedFrame(totals, deltas.rows), version)

    def _sum(self, df: DataFrame) -> DataFrame:
        sum_exprs = [expr(f"sum({name}) AS {name}") for name in self.counters]
        return df.groupBy(*self.keys).agg(*sum_exprs)

"""Versioned Parquet tables in which each update adds a numbered partition.

A version contains only the changed rows, so write cost is proportional to the size of the change.
Writes are atomic and idempotent: rewriting an existing version is a no-op. A stream can therefore
replay a batch after a failure without data loss or duplicates. Each table supports a single writer.

A version is written once per indexed column, hash-partitioned into shards on that column. Larger
versions get more shards rather than larger ones. Lookups prune shards by key, so they read at most
one shard per key and version, regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from edgemate.errors import EdgemateError
from edgemate.plans import files
from edgemate.plans.checkpoints import (
    CountedFrame,
    FrameLike,
    checkpoint_scope,
    as_counted_frame,
    as_dataframe,
)
from edgemate.plans.joins import with_join_hint, lookup, union_all
from edgemate.settings import SHARD_ROWS

VERSIONS_PER_SNAPSHOT = 32
# Limits the directories per version, and therefore the shard IDs a lookup collects to the driver.
MAX_SHARDS = 2**20
SHARD_COLUMNS = "indexed_by", "shards", "shard"


class VersionedTable:
    """A versioned table that upserts rows by ``keys``, or appends them if there are no keys.

    ``indexes`` lists the lookup columns and defaults to the first key. If the table has keys,
    only key columns can be indexed.

    A full snapshot is written periodically, and reads start from the latest one. Nothing is
    deleted automatically; versions older than the last two snapshots can be removed manually.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        indexes: Sequence[str] = (),
    ):
        if keys and not set(indexes) <= set(keys):
            raise ValueError(
                "only key columns can be indexed, since other values get replaced"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.indexes = list(indexes or keys[:1])
        self._fields = StructType.fromDDL(schema)
        files.make_folder(spark, f"{path}/updates")

    @property
    def next_version(self) -> int:
        return max(self._versions("updates"), default=-1) + 1

    def has(self, version: int) -> bool:
        """Return whether a version is committed. Only version 0 and the latest may be replayed."""
        latest_version = self.next_version - 1
        if 0 < version < latest_version:
            raise EdgemateError(
                f"{self.path} is at version {latest_version} but its writer is at {version};"
                " was the stream's checkpoint reset?"
            )
        return version <= latest_version

    def write(self, rows: FrameLike, version: int) -> None:
        """Commit ``rows`` as ``version`` unless it exists. Expects at most one row per key."""
        if self.has(version):
            return
        self._publish(rows, "updates", version)
        if version and version % VERSIONS_PER_SNAPSHOT == 0:
            self._publish(self.read(), "snapshots", version)

    def written_in(self, version: int) -> DataFrame:
        return self._scan(list(self._copies([f"updates/version={version}"]))).drop(
            "version"
        )

    def read(self, only: CountedFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``only`` before any shuffle."""
        if only is None or not self.indexes:
            rows = self._scan(list(self._copies(self._live_versions())))
        else:
            rows = self._shards_of(only.df, self.indexes[0])
        if only is not None:
            rows = rows.join(
                with_join_hint(only), self.keys or only.df.columns, "left_semi"
            )
        return self._latest(rows)

    def read_at(self, ids: CountedFrame) -> DataFrame:
        """Read the distinct current rows with an indexed value in ``ids``, which must be unique."""

        def lookup_by_index(index: str) -> DataFrame:
            lookup_keys = CountedFrame(ids.df.select(col("id").alias(index)), ids.rows)
            return lookup(
                self._shards_of(lookup_keys.df, index),
                lookup_keys,
                [index],
                "left_semi",
            )

        return self._latest(union_all(map(lookup_by_index, self.indexes))).distinct()

    def _latest(self, rows: DataFrame) -> DataFrame:
        if self.keys:
            value_columns = [
                name for name in self._fields.names if name not in self.keys
            ]
            latest_exprs = [
                expr(f"max_by({name}, version) AS {name}") for name in value_columns
            ]
            rows = rows.groupBy(*self.keys).agg(*latest_exprs)
        return rows.selectExpr(*self._fields.names)

    def _numbers(self, folder: str, name: str) -> list[int]:
        partitions = files.list_children(
            self.spark, f"{self.path}/{folder}", f"{name}="
        )
        return [int(partition.removeprefix(f"{name}=")) for partition in partitions]

    def _versions(self, subdir: str) -> list[int]:
        return self._numbers(subdir, "version")

    def _live_versions(self) -> list[str]:
        """Return the directories of the latest snapshot and all subsequent updates."""
        snapshot_version = max(self._versions("snapshots"), default=-1)
        updates = [
            f"updates/version={n}"
            for n in self._versions("updates")
            if n > snapshot_version
        ]
        return (
            [f"snapshots/version={snapshot_version}", *updates]
            if snapshot_version >= 0
            else updates
        )

    def _copies(
        self, version_dirs: Sequence[str], index: str | None = None
    ) -> dict[str, int]:
        """Return one index directory per non-empty version, mapped to its shard count."""
        if not self.indexes:
            return dict.fromkeys(version_dirs, 1)
        index, shard_counts = index or self.indexes[0], {}
        for version_dir in version_dirs:
            folder = f"{version_dir}/indexed_by={index}"
            counts = {
                f"{folder}/shards={n}": n for n in self._numbers(folder, "shards")
            }
            entries = (
                []
                if counts
                else files.list_children(self.spark, f"{self.path}/{version_dir}")
            )
            if any(not name.startswith(("_", ".")) for name in entries):
                raise EdgemateError(
                    f"{self.path}/{version_dir} was written without index {index}"
                )
            shard_counts |= counts
        return shard_counts

    def _shards_of(self, keys_df: DataFrame, index: str) -> DataFrame:
        """Read the row history from shards that may contain the ``index`` values in ``keys_df``.

        Shard counts are powers of two, so a value's shard ID at the largest count determines its
        ID at every smaller count.
        """
        shard_counts = self._copies(self._live_versions(), index)
        max_shards = max(shard_counts.values(), default=1)
        if max_shards == 1:
            return self._scan(list(shard_counts))
        shard_ids = (
            keys_df.select(self._shard(index, max_shards))
            .distinct()
            .toArrow()[0]
            .to_pylist()
        )
        folders = []
        for folder, num_shards in shard_counts.items():
            matching_shards = {shard % num_shards for shard in shard_ids}.intersection(
                self._numbers(folder, "shard")
            )
            folders += [f"{folder}/shard={shard}" for shard in sorted(matching_shards)]
        return self._scan(folders)

    def _shard(self, index: str, num_shards: int) -> Column:
        # Cast to the schema type, since equal integers of different widths hash differently.
        value = col(index).cast(self._fields[index].dataType)
        return pmod(xxhash64(value), lit(num_shards)).alias("shard")

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        def read_subdir(subdir: str) -> DataFrame:
            reader = self.spark.read.schema(f"{self.schema}, version bigint")
            paths = (
                f"{self.path}/{folder}"
                for folder in folders
                if folder.startswith(subdir)
            )
            rows = reader.option("basePath", f"{self.path}/{subdir}").parquet(*paths)
            return rows.select(*self._fields.names, "version")

        subdirs = {folder.partition("/")[0] for folder in folders}
        return union_all(map(read_subdir, sorted(subdirs) or ["updates"]))

    def _publish(self, rows: FrameLike, subdir: str, version: int) -> None:
        with files.staging(self.spark, self.path) as staging_dir, checkpoint_scope():
            if self.indexes:
                self._sharded(as_counted_frame(rows)).write.partitionBy(
                    *SHARD_COLUMNS
                ).parquet(staging_dir)
            else:
                typed_df = as_dataframe(rows).to(self._fields)
                typed_df.sortWithinPartitions(self._fields.names[0]).write.parquet(
                    staging_dir
                )
            files.publish(
                self.spark, staging_dir, f"{self.path}/{subdir}/version={version}"
            )

    def _sharded(self, rows: CountedFrame) -> DataFrame:
        """Replicate each row per index and assign shards, rebalancing to split skewed shards."""
        extra_shards = max(rows.rows - 1, 0) // SHARD_ROWS.get(self.spark)
        num_shards = min(2 ** extra_shards.bit_length(), MAX_SHARDS)
        shard_assignments = (
            struct(lit(index).alias("indexed_by"), self._shard(index, num_shards))
            for index in self.indexes
        )
        return (
            rows.df.to(self._fields)
            .select(
                "*", inline(array(*shard_assignments)), lit(num_shards).alias("shards")
            )
            .hint("rebalance", "indexed_by", "shard")
        )

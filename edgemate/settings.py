"""Size thresholds for choosing execution plans. None of them affects results.

Each is a Spark session config, so it can be set with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows of a counted table that an executor holds for a broadcast or shuffle hash join.
BROADCAST_ROWS = Setting("spark.edgemate.broadcastRows", 2_000_000)

# Maximum rows to broadcast inside a loop, where they pass through the driver on every iteration.
LOOP_BROADCAST_ROWS = Setting("spark.edgemate.loopBroadcastRows", 50_000)

# Row count at which a shuffle join treats a key as hot and salts it across all partitions. A key
# that fills half of an average partition is also salted.
HOT_KEY_ROWS = Setting("spark.edgemate.hotKeyRows", 100_000)

# Free neighbors per side of a tile, the unit of work for enumerating the paths through a pair.
TILE_SIDE = Setting("spark.edgemate.tileSide", 256)

# Edges per batch for the exact solver. Larger graphs are first split into connected components.
BATCH_EDGES = Setting("spark.edgemate.batchEdges", 20_000)

# Rows per shard of a versioned table. Streaming jobs read state by shard, so smaller shards
# mean fewer rows read per key, but more files.
SHARD_ROWS = Setting("spark.edgemate.shardRows", 100_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

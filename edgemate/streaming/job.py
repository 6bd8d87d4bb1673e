"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from edgemate.plans.checkpoints import checkpoint_scope, store
from edgemate.sources.edge_files import IS_DATA_FILE

# State is never evicted, so keep it off-heap in RocksDB unless the session config overrides this.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_CLUSTER_STATE_PARTITIONS = 200


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory.

    Batch ``n`` writes version ``n + 1`` of each table; version 0 is the initial state. A batch
    replayed after a failure skips the versions it already committed, so the job can be stopped
    at any time and restarted from the same directory.

    Input can arrive arbitrarily late, so no job uses a watermark to drop rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the source stream before its micro-batches are passed to ``apply``."""
        return source

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Write one prepared micro-batch as the given version of the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the latest committed version."""

    def start(self, source: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._on_batch)
        )
        partition_config = {
            "spark.sql.shuffle.partitions": str(_state_partitions(self.spark))
        }
        with _temporary_defaults(
            source.sparkSession, ROCKSDB_STATE_CONFIG | partition_config
        ):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source, availableNow=True).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch once, which also commits any streaming state. Use the job's own
        # session because adaptive query execution is disabled in the stream's cloned session.
        with checkpoint_scope():
            self.apply(store(batch_df, session=self.spark).df, batch_id + 1)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row in the first batch that contains it, with its count as ``copies``.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    repeated row does not cause skew. ``current_timestamp`` is the batch timestamp, which stays
    the same when the batch is replayed.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg(
            expr("min(batch_time) = max(batch_time) AS is_new"),
            expr("count(1) AS copies"),
        )
        .filter("is_new")
        .drop("is_new")
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_path, line)`` rows from data files in a directory and its subdirectories."""
    # With the default maxFileAge, Spark would skip new files with timestamps over a week old.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text_df = reader.text(folder).filter(IS_DATA_FILE)
    return text_df.selectExpr("_metadata.file_path AS file_path", "value AS line")


def _state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, with a minimum on clusters.

    The checkpoint fixes this number permanently, so the minimum leaves room to scale out.
    """
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.startswith("local") else MIN_CLUSTER_STATE_PARTITIONS
    )
    return max(sc.defaultParallelism, min_partitions)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries keep their startup config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

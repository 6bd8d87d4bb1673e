"""Streaming jobs that consume an edge change feed. See ``operators.changes`` for the schema."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators.changes import get_latest_changes, get_valid_changes
from edgemate.operators.graph import degrees
from edgemate.plans.checkpoints import FrameLike, as_counted_frame, store
from edgemate.plans.joins import lookup
from edgemate.sources.graph_tables import CounterTable, EdgeTable, PairTable
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob


class DegreeTracker(StreamJob):
    """Incrementally update vertex degrees, starting from an initial graph.

    Only changes that actually add or remove an edge affect the degrees.
    """

    def __init__(self, spark: SparkSession, folder: str, graph: DataFrame):
        super().__init__(spark, folder)
        self.edges = EdgeTable(spark, f"{folder}/edges", indexes=["u"])
        self.degrees = CounterTable(spark, f"{folder}/degrees", "id bigint", ["degree"])
        self.edges.create(graph)
        self.degrees.write(degrees(self.edges.written_in(0)), 0)

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_valid_changes(source)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        edge_deltas = self.edges.merge(batch_df, version)
        self.degrees.add(
            edge_deltas.selectExpr("stack(2, u, v) AS id", "delta AS degree"), version
        )

    def result(self) -> DataFrame:
        return self.degrees.read().filter("degree > 0")


class BrokenPairMonitor(StreamJob):
    """Track the saved pairs whose latest change removed their edge."""

    def __init__(self, spark: SparkSession, folder: str, saved_pairs: FrameLike):
        super().__init__(spark, folder)
        self.saved = as_counted_frame(saved_pairs)
        self.status = PairTable(
            spark, f"{folder}/status", "change_id bigint", indexes=["u"]
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_latest_changes(get_valid_changes(source))

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.status.write(
            lookup(batch_df, self.saved, ["u", "v"], "left_semi"), version
        )

    def result(self) -> DataFrame:
        return self.status.read().filter("NOT present").drop("present")


class DailyChurnTracker(StreamJob):
    """Count distinct additions, removals and saved-pair removals per day, including late data."""

    COUNTERS = ("adds", "removes", "saved_removes")

    def __init__(self, spark: SparkSession, folder: str, saved_pairs: FrameLike):
        super().__init__(spark, folder)
        self.saved = as_counted_frame(saved_pairs)
        event_schema = "change_date date, change_id bigint, counter string"
        self.seen = VersionedTable(
            spark, f"{folder}/seen", event_schema, indexes=["change_id"]
        )
        self.days = CounterTable(
            spark, f"{folder}/days", "change_date date", self.COUNTERS
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        return get_valid_changes(source)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not self.seen.has(version):
            self.seen.write(self._unseen(self._events(batch_df)), version)
        increments = [f"int(counter = '{name}') AS {name}" for name in self.COUNTERS]
        self.days.add(
            self.seen.written_in(version).selectExpr("change_date", *increments),
            version,
        )

    def result(self) -> DataFrame:
        return self.days.read()

    def _events(self, changes: DataFrame) -> DataFrame:
        """Return one row for each counter that a change increments."""
        saved_removals = lookup(
            changes.filter("NOT present").distinct(),
            self.saved,
            ["u", "v"],
            "left_semi",
        )
        change_columns = ("date(changed_at) AS change_date", "change_id")
        return (
            changes.selectExpr(
                *change_columns, "if(present, 'adds', 'removes') AS counter"
            )
            .unionByName(
                saved_removals.selectExpr(*change_columns, "'saved_removes' AS counter")
            )
            .distinct()
        )

    def _unseen(self, events: DataFrame) -> DataFrame:
        """Drop events that have already been recorded.

        The date filter lets the scan skip files that predate the earliest incoming event.
        """
        incoming = store(events, since="coalesce(min(unix_date(change_date)), 0)")
        date_filter = f"change_date >= date_from_unix_date({incoming.totals['since']})"
        seen_events = self.seen.read(only=incoming).filter(date_filter)
        return incoming.df.join(seen_events, events.columns, "left_anti")

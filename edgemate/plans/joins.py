"""Joins between a large, skewed table and a lookup table with one or a few rows per key.

The lookup table is broadcast if its row count allows. Otherwise both sides are shuffled, and hot
keys are salted across all partitions so that no single task processes an entire hub vertex. Hot
keys are detected by sampling, which rescans the large table: checkpoint it first if it is costly.

Every broadcast is collected on the driver. Loops therefore run under ``iterative``, which only
broadcasts small tables, and can use a ``BucketedFrame`` to avoid reshuffling their large table.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from edgemate.plans.checkpoints import BucketSpec, CountedFrame, store
from edgemate.settings import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    LOOP_BROADCAST_ROWS,
    shuffle_partitions,
)

TASKS_PER_EXECUTOR = 4
HOT_KEY_SAMPLE = 0.01
# Minimum number of sampled rows needed to reliably identify a key as hot.
MIN_SAMPLED_ROWS = 6
# Salt only the most frequent keys. The rest have too small a share of rows to cause stragglers.
MAX_SALTED_KEYS = 4096
SALT_COLUMN = "_salt"
# Salts are hashed to partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 8
MAX_SALTS = 16_384
MAX_FAN_OUT_WITHOUT_SHUFFLE = 32

_in_loop: ContextVar[bool] = ContextVar("in_loop", default=False)


class HotKeys:
    """Cache of the most frequent join keys, sampled lazily by the first join that needs them.

    A loop whose input only shrinks can share one instance across iterations to sample only once.
    """

    def __init__(self) -> None:
        self._found: list[int] | None = None

    def among(self, rows: DataFrame, key_sets: list[list[str]]) -> list[int]:
        """Return the hashes of the hot keys. Keys missed by the sample are joined unsalted."""
        if self._found is None:
            spark = rows.sparkSession
            fixed_threshold = max(HOT_KEY_ROWS.get(spark) * HOT_KEY_SAMPLE, 1)
            key_counts = dict(
                rows.sample(HOT_KEY_SAMPLE, seed=0)
                .selectExpr(
                    f"explode(array({', '.join(map(_fingerprint_sql, key_sets))})) AS key"
                )
                .rollup("key")
                .count()
                .filter(f"count >= {min(fixed_threshold, MIN_SAMPLED_ROWS)}")
                .orderBy(desc("count"))
                .take(MAX_SALTED_KEYS + 1)
            )
            avg_partition_rows = (
                key_counts.pop(None, 0) / len(key_sets) / shuffle_partitions(spark)
            )
            threshold = min(fixed_threshold, avg_partition_rows / 2)
            self._found = [
                key for key, count in key_counts.items() if count >= threshold
            ]
        return self._found


class BucketedFrame:
    """A checkpoint split into ``count`` buckets by join key and salt, for repeated joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], hubs: HotKeys, count: int):
        self._keys = list(keys)
        self.hot = hubs.among(rows, [self._keys])
        salted_df = salt_rows(rows, keys, self.hot).repartition(
            count, *keys, SALT_COLUMN
        )
        self._stored = store(
            salted_df,
            buckets=BucketSpec(count, [*keys, SALT_COLUMN]) if count > 1 else None,
        )
        self.df = self._stored.df

    def lookup(self, table: CountedFrame, how: str = "inner") -> DataFrame:
        """Join to ``table`` without shuffling the bucketed rows, keeping ``SALT_COLUMN``."""
        if fits_broadcast(table):
            return self.df.join(with_join_hint(table), self._keys, how)
        replicated = replicate_for_salts(table, self.df, self._keys, self.hot)
        return self.df.join(
            with_shuffle_hint(replicated), [*self._keys, SALT_COLUMN], how
        )

    def release(self) -> None:
        self._stored.release()


@contextmanager
def iterative() -> Iterator[None]:
    """Apply the loop broadcast threshold to the joins in a block or decorated function."""
    token = _in_loop.set(True)
    try:
        yield
    finally:
        _in_loop.reset(token)


def fits_executor(table: CountedFrame) -> bool:
    return table.rows <= BROADCAST_ROWS.get(table.df.sparkSession)


def fits_broadcast(table: CountedFrame) -> bool:
    if _in_loop.get() and table.rows > LOOP_BROADCAST_ROWS.get(table.df.sparkSession):
        return False
    return fits_executor(table)


def with_join_hint(table: CountedFrame) -> DataFrame:
    """Add a hint for the cheapest join strategy that the table's row count allows."""
    return broadcast(table.df) if fits_broadcast(table) else with_shuffle_hint(table)


def with_shuffle_hint(table: CountedFrame) -> DataFrame:
    """Add a shuffle hash join hint if the table's partitions are small enough.

    If ``TASKS_PER_EXECUTOR`` partitions together fit the broadcast threshold, each task hashes one
    and the other side need not be sorted. Otherwise Spark uses a sort-merge join.
    """
    spark = table.df.sparkSession
    if TASKS_PER_EXECUTOR * table.rows / shuffle_partitions(
        spark
    ) <= BROADCAST_ROWS.get(spark):
        return table.df.hint("shuffle_hash")
    return table.df


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``pad``, fill missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def lookup(
    rows: DataFrame,
    table: CountedFrame,
    on: Sequence[str],
    how: str = "inner",
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table``; ``how`` is inner, left, left_semi or left_anti."""
    return _join_each(rows, [(table, list(on))], how, hubs or HotKeys())


def shuffle_lookup(rows: DataFrame, table: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner ``lookup`` against a table of unknown size, without a broadcast hint."""
    keys = list(on)
    if not (hot_hashes := HotKeys().among(rows, [keys])):
        return rows.join(table, keys)
    replicated_df = replicate_for_salts(
        CountedFrame(table, 0), rows, keys, hot_hashes
    ).df
    return (
        salt_rows(rows, keys, hot_hashes)
        .join(replicated_df, [*keys, SALT_COLUMN])
        .drop(SALT_COLUMN)
    )


def is_hot_key_sql(
    rows: DataFrame, keys: Sequence[str], hot_hashes: Sequence[int]
) -> str:
    """Build a SQL predicate that matches the hot keys detected in ``rows``."""
    # Cast to the key types of ``rows``: equal numbers of different widths hash differently.
    cast_keys = ", ".join(
        f"try_cast({key} AS {dict(rows.dtypes)[key]})" for key in keys
    )
    return (
        f"xxhash64({cast_keys}) IN ({', '.join(f'{key}L' for key in hot_hashes)})"
        if hot_hashes
        else "false"
    )


def salt_rows(
    rows: DataFrame, keys: Sequence[str], hot_hashes: Sequence[int]
) -> DataFrame:
    """Add ``SALT_COLUMN``, which is 0 unless the row has a hot key.

    The salt is a hash of the whole row, so partitioning is deterministic across task retries.
    """
    salt_expr = (
        f"int(pmod({_fingerprint_sql(rows.columns)}, {_salt_count(rows.sparkSession)}))"
    )
    return rows.selectExpr(
        "*",
        f"if({is_hot_key_sql(rows, keys, hot_hashes)}, {salt_expr}, 0) AS {SALT_COLUMN}",
    )


def replicate_for_salts(
    table: CountedFrame, rows: DataFrame, keys: Sequence[str], hot_hashes: Sequence[int]
) -> CountedFrame:
    """Replicate each row of ``table`` once per salt value that its key can have in ``rows``.

    The recorded row count is unchanged, since each partition gains only a few rows per hot key.
    """
    num_salts = _salt_count(rows.sparkSession)
    salt_expr = f"explode(sequence(0, if({is_hot_key_sql(rows, keys, hot_hashes)}, {num_salts - 1}, 0))) AS {SALT_COLUMN}"
    return CountedFrame(table.df.selectExpr("*", salt_expr), table.rows)


def intersect(
    rows: DataFrame, table: CountedFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the distinct ``rows`` found in ``table``. With ``inner``, include its other columns.

    A join on all columns can only be skewed by duplicate rows, which are deduplicated before
    any shuffle.
    """
    if fits_broadcast(table):
        return rows.join(with_join_hint(table), rows.columns, how).distinct()
    return rows.distinct().join(with_join_hint(table), rows.columns, how)


def flag_members(rows: DataFrame, members: CountedFrame, flag_col: str) -> DataFrame:
    """Add a boolean column marking the rows whose key is in ``members``, which must be distinct."""
    flagged = CountedFrame(
        members.df.selectExpr("*", f"true AS {flag_col}"), members.rows
    )
    return lookup(rows, flagged, members.df.columns, "left").fillna(False, [flag_col])


def join_endpoints(
    edges: DataFrame,
    vertices: CountedFrame,
    how: str,
    by: Sequence[str] = (),
    ends: Sequence[str] = ("u", "v"),
    hubs: HotKeys | None = None,
) -> DataFrame:
    """Join each edge endpoint to a vertex table keyed by ``by`` and ``id``.

    Every other vertex column ``x`` is added once per endpoint, as ``u_x`` and ``v_x``.
    """
    value_cols = [name for name in vertices.df.columns if name not in (*by, "id")]
    lookups = []
    for endpoint in ends:
        aliases = [f"{name} AS {endpoint}_{name}" for name in value_cols]
        table = CountedFrame(
            vertices.df.selectExpr(*by, f"id AS {endpoint}", *aliases), vertices.rows
        )
        lookups.append((table, [*by, endpoint]))
    return _join_each(edges, lookups, how, hubs or HotKeys())


def replicate_per_group(rows: DataFrame, groups: CountedFrame) -> DataFrame:
    """Cross join ``rows`` with ``groups``, for results that repeat shared rows in every group.

    Each row is exploded into as many slots as there are groups. Each group is then hashed to one
    slot, which serves as the join key.
    """
    num_slots = max(groups.rows, 1)
    if num_slots > MAX_FAN_OUT_WITHOUT_SHUFFLE:
        rows = rows.repartition(shuffle_partitions(rows.sparkSession), *rows.columns)
    slot_expr = f"pmod(xxhash64({', '.join(groups.df.columns)}), {num_slots}) AS _slot"
    replicated_df = rows.selectExpr(
        "*", f"explode(sequence(0L, {num_slots - 1}L)) AS _slot"
    )
    group_slots = CountedFrame(groups.df.selectExpr("*", slot_expr), groups.rows)
    return lookup(replicated_df, group_slots, ["_slot"]).drop("_slot")


def _join_each(
    rows: DataFrame,
    lookups: list[tuple[CountedFrame, list[str]]],
    how: str,
    hot_keys: HotKeys,
) -> DataFrame:
    hot_hashes = []
    if not all(fits_broadcast(table) for table, _ in lookups):
        hot_hashes = hot_keys.among(rows, [keys for _, keys in lookups])
    for table, keys in lookups:
        if hot_hashes:
            replicated_df = with_join_hint(
                replicate_for_salts(table, rows, keys, hot_hashes)
            )
            rows = (
                salt_rows(rows, keys, hot_hashes)
                .join(replicated_df, [*keys, SALT_COLUMN], how)
                .drop(SALT_COLUMN)
            )
        else:
            rows = rows.join(with_join_hint(table), keys, how)
    return rows


def _fingerprint_sql(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in columns)})"


def _salt_count(spark: SparkSession) -> int:
    return min(SALTS_PER_PARTITION * shuffle_partitions(spark), MAX_SALTS)

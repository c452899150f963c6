"""Skew-aware joins that use broadcasting or salting to handle hot keys."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
)

from stockfeed.operators.frequency import (
    find_frequent_keys,
    key_hash_in_sql,
    key_hash_sql,
)
from stockfeed.session import get_shuffle_partitions, estimate_task_count
from stockfeed.storage.files import FileSystem
from stockfeed.storage.workspace import checkpoint

SALT_COLUMN = "_salt"

BROADCAST_BYTES = 4 << 20
BROADCAST_ROWS = 200_000
HASHED_ROWS_PER_TASK = 200_000

MIN_ROWS_PER_PIECE = 5000
# Salt buckets are smaller than an average partition, because several may hash to the same one.
PIECES_PER_PARTITION = 4

# A key with fewer than one in this many rows is not treated as hot, regardless of cluster size.
_HOT_KEY_ONE_IN = 2000


def is_broadcastable(lookup: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a filtered or aggregated table's input files total at most ``max_bytes``."""
    paths = [unquote(uri) for uri in lookup.inputFiles()]
    if not paths:
        return False
    cumulative_sizes = accumulate(
        map(FileSystem(lookup.sparkSession, paths[0]).size, paths)
    )
    return all(
        size <= (BROADCAST_BYTES if max_bytes is None else max_bytes)
        for size in cumulative_sizes
    )


def broadcast_if_small(lookup: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table ``is_broadcastable``; otherwise let Spark choose."""
    return broadcast(lookup) if is_broadcastable(lookup, max_bytes) else lookup


def estimate_salt_buckets(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression over ``keys`` for the number of salt buckets each key needs.

    It evaluates to 1 for non-hot keys; None means there are no hot keys. The counts come from a
    fixed-size sketch, in one pass over the key columns without shuffling rows. Estimation errors
    affect the balance of a join, never its result.
    """
    target_buckets = PIECES_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    total_rows, counts = find_frequent_keys(
        rows, keys, one_in=min(target_buckets, _HOT_KEY_ONE_IN)
    )
    bucket_size = max(total_rows // target_buckets, MIN_ROWS_PER_PIECE)
    bucket_counts = {
        key_hash: count // bucket_size + 1
        for key_hash, count in counts.items()
        if count > bucket_size
    }
    if not bucket_counts:
        return None
    entries = ", ".join(
        f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in bucket_counts.items()
    )
    return expr(
        f"if({key_hash_in_sql(keys, bucket_counts)}, map({entries})[{key_hash_sql(keys)}], 1)"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    num_buckets: Column | None,
    num_hash_partitions: int | None = None,
) -> DataFrame:
    """Join by salting ``rows`` into ``num_buckets`` per key and replicating lookup rows to each.

    ``how`` is inner, left, left_semi or left_anti. The salt comes from the input partition ID,
    which spreads even identical rows and is deterministic across task retries.

    Setting ``num_hash_partitions`` splits the lookup into that many partitions and uses a shuffle
    hash join, which avoids sorting.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if num_hash_partitions:
            right = right.repartition(num_hash_partitions, *on).hint("shuffle_hash")
        return left.join(right, on, how)

    if num_buckets is None:
        return join(rows, lookup, list(keys))
    salted = rows.withColumn(SALT_COLUMN, spark_partition_id() % num_buckets)
    replicated = lookup.withColumn(
        SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))
    )
    return join(salted, replicated, [*keys, SALT_COLUMN]).drop(SALT_COLUMN)


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join after detecting and salting the hot keys of ``rows``, which should be cheap to scan."""
    return salted_join(rows, lookup, keys, how, estimate_salt_buckets(rows, keys))


def adaptive_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a narrow, materialized lookup: broadcast it if it has few rows, else salt hot keys."""
    if lookup.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    return skew_aware_join(rows, lookup, keys, how)


def adaptive_hash_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``adaptive_join``, but for wide ``rows`` and a lookup with unique keys.

    Each task builds a hash table from a bounded part of the lookup and streams ``rows`` through it.
    """
    if (lookup_count := lookup.count()) <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup), list(keys), how)
    num_partitions = estimate_task_count(
        rows.sparkSession, lookup_count, HASHED_ROWS_PER_TASK
    )
    return salted_join(
        rows, lookup, keys, how, estimate_salt_buckets(rows, keys), num_partitions
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint a narrow, unmaterialized summary and join it with ``adaptive_join``."""
    return adaptive_join(rows, checkpoint(summary), keys, how)


class HotKeySalter:
    """Salt the hot keys of ``rows``. Keys are counted lazily, so construction triggers no job.

    The outputs of ``dealt`` and ``copied`` join on ``join_keys`` and share the same partitioning.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = list(keys)
        self.join_keys = [*keys, SALT_COLUMN]
        counts = rows.groupBy(*keys).count().where(col("count") > MIN_ROWS_PER_PIECE)
        # The limit bounds the broadcast size. Keys beyond it are treated as non-hot and not salted.
        hot_keys = counts.orderBy(desc("count"), *keys).limit(_HOT_KEY_ONE_IN)
        target_buckets = f"count div {MIN_ROWS_PER_PIECE} + 1"
        num_buckets = f"int(least({target_buckets}, {get_shuffle_partitions(rows.sparkSession)})) AS _pieces"
        self._hot = broadcast(hot_keys.selectExpr(*keys, num_buckets))

    def of_hot_keys(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._hot, self._keys, "left_semi")

    def of_other_keys(self, rows: DataFrame) -> DataFrame:
        return rows.join(self._hot, self._keys, "left_anti")

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Hash each row into one of its key's salt buckets. ``rows`` should be distinct."""
        return self._salted(
            rows, f"pmod(hash({', '.join(rows.columns)}), coalesce(_pieces, 1))"
        )

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        return self._salted(rows, "explode(sequence(0, coalesce(_pieces, 1) - 1))")

    def _salted(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        return rows.join(self._hot, self._keys, "left").selectExpr(
            "* EXCEPT (_pieces)", f"{salt_expr} AS {SALT_COLUMN}"
        )

"""Find a table's frequent keys (heavy hitters) without shuffling its rows."""

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

_NUM_MERGE_GROUPS = 128


def merge_group_key() -> Column:
    """Return a grouping key that distributes the merging of partial aggregates across tasks.

    Every task emits a partial aggregate, so a large table has too many for one task to merge.
    """
    return expr(f"spark_partition_id() % {_NUM_MERGE_GROUPS} AS merge_group")


def key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def key_hash_in_sql(keys: Sequence[str], hashes: Iterable[int]) -> str:
    """Build a SQL predicate that tests whether a row's ``key_hash_sql`` value is in ``hashes``."""
    literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    return f"{key_hash_sql(keys)} IN ({literals})" if literals else "false"


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], one_in: int
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the approximate counts of frequent keys, by key hash.

    Every key with at least ``1 / one_in`` of the rows is included. False positives are possible,
    but their number is bounded by a small multiple of ``one_in``.
    """
    # Halve the frequency threshold to allow for groups where a frequent key is underrepresented.
    relaxed_one_in = 2 * one_in
    sketch = f"approx_top_k({key_hash_sql(keys)}, {2 * relaxed_one_in}, {5 * relaxed_one_in})"
    group_stats = df.groupBy(merge_group_key()).agg(
        F.count("*"),
        expr(f"filter({sketch}, key -> key.count * {relaxed_one_in} >= count(*))"),
    )
    total_rows, counts = 0, Counter()
    for _, row_count, frequent_keys in group_stats.collect():
        total_rows += row_count
        counts.update(dict(frequent_keys))
    return total_rows, {
        key: count
        for key, count in counts.most_common()
        if count * relaxed_one_in >= total_rows
    }

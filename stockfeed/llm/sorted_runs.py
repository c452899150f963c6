"""Find runs of equal keys in a sorted table by comparing adjacent rows.

Range partitioning uses sampled boundaries that can split large groups, so partitions stay balanced
even with skewed keys. Only the first and last run of a partition can continue into another. Their
keys are compared afterwards to merge the partial runs.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, min_by, struct

from stockfeed.storage.workspace import checkpoint, materialize, ship_package

_KEY = "run_key"
_RUN_BITS = 40


def mark_runs(
    sorted_df: DataFrame,
    key: Sequence[str],
    carry: Sequence[str],
    discard_unique: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Annotate each row with the run of equal ``key`` values that it belongs to.

    ``sorted_df`` must be range-partitioned and sorted so that equal keys are adjacent, and keys
    must not contain nulls. The result, materialized in ``folder``, has the ``carry`` columns and:

    - ``run``, an id that increases with the key, and ``run_size``
    - ``is_head``, true for the first row of a run, and ``head``, that row's first ``carry`` value

    With ``discard_unique``, single-row runs are dropped.
    """
    ship_package(sorted_df.sparkSession)
    keyed = sorted_df.select(*carry, struct(*key).alias(_KEY))
    output_template = keyed.selectExpr(
        "*", "0L AS run", "0L AS run_size", "true AS is_head", f"{carry[0]} AS head"
    )
    scan = partial(_scan_partition, discard_unique=discard_unique)
    local_runs = materialize(
        keyed.mapInArrow(scan, output_template.schema.toNullable()), folder
    )

    key_window = Window.partitionBy(_KEY)
    # Safe to broadcast: at most two rows per partition, and the keys are dropped.
    boundary_runs = local_runs.where(col(_KEY).isNotNull()).select(
        "run",
        F.min("run").over(key_window).alias("whole_run"),
        F.sum("run_size").over(key_window).alias("whole_size"),
        min_by("head", "run").over(key_window).alias("whole_head"),
    )
    runs = local_runs.join(
        broadcast(checkpoint(boundary_runs)), "run", "left"
    ).selectExpr(
        *carry,
        "coalesce(whole_run, run) AS run",
        "coalesce(whole_size, run_size) AS run_size",
        "is_head AND coalesce(whole_run = run, true) AS is_head",
        "if(whole_run IS NULL, head, whole_head) AS head",
    )
    return runs.where("run_size > 1") if discard_unique else runs


def _scan_partition(
    batches: Iterator[pa.RecordBatch], discard_unique: bool
) -> Iterator[pa.RecordBatch]:
    """Annotate one partition's runs. Only the heads of its first and last run keep their keys."""
    first_run_id = next_run_id = TaskContext.get().partitionId() << _RUN_BITS
    for rows, is_last_run in _rebatch_by_run(batches):
        is_head = rows[_KEY].is_valid().to_numpy()
        run_starts = np.flatnonzero(is_head)
        run_sizes = np.diff(run_starts, append=rows.num_rows)
        run_indices = np.repeat(np.arange(len(run_starts)), run_sizes)
        is_boundary = (next_run_id + run_indices == first_run_id) | is_last_run
        columns = dict(zip(rows.column_names, rows.columns, strict=True)) | {
            _KEY: _null_unless(is_head & is_boundary, rows[_KEY]),
            "run": next_run_id + run_indices,
            "run_size": run_sizes[run_indices],
            "is_head": is_head,
            "head": rows.column(0).take(run_starts[run_indices]),
        }
        next_run_id += len(run_starts)
        annotated = pa.table(columns)
        if discard_unique:
            annotated = annotated.filter((run_sizes[run_indices] > 1) | is_boundary)
        yield from annotated.combine_chunks().to_batches()


def _rebatch_by_run(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, bool]]:
    """Rebatch rows on run boundaries, keeping the key only on the first row of each run.

    Yields ``(table, is_last_run)`` pairs, with the last run in a table of its own.
    """
    pending: list[pa.RecordBatch] = []
    last_key = None
    for batch in filter(len, batches):
        keys = batch[_KEY]
        changes = reduce(
            pc.or_, (pc.not_equal(field[1:], field[:-1]) for field in keys.flatten())
        )
        is_head = np.append(keys[0] != last_key, changes.to_numpy(zero_copy_only=False))
        last_key = keys[-1]
        rows = batch.set_column(
            batch.num_columns - 1, _KEY, _null_unless(is_head, keys)
        )
        if is_head.any():
            last_run_start = int(np.flatnonzero(is_head)[-1])
            completed = pa.Table.from_batches([*pending, rows[:last_run_start]])
            if completed.num_rows:
                yield completed, False
            pending, rows = [], rows[last_run_start:]
        pending.append(rows)
    if pending:
        yield pa.Table.from_batches(pending), True


def _null_unless(keep_mask: np.ndarray, values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.take(pa.array(np.arange(len(keep_mask)), mask=~keep_mask))

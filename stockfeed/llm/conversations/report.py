"""Build a repair report with one row per conversation."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_sum

from stockfeed.llm.conversations.repair import METRICS, Repair

_TRANSCRIPT = r"array_join(transform(turns, t -> t.role || ':' || t.text), '\n')"


def repair_report(repair: Repair, expected_df: DataFrame | None = None) -> DataFrame:
    """Return fault metrics, ``cost``, ``audit`` and ``repaired_sha256`` for each ``conv_id``.

    The digest covers one ``role:text`` line per repaired turn. Ids in ``expected_df`` that have no
    turns are also reported, with zero metrics, an empty audit and the digest of an empty string.
    """
    digest_expr = f"sha2({_TRANSCRIPT}, 256) AS repaired_sha256"
    report_df = repair.whole.selectExpr("conv_id", *METRICS, "audit", digest_expr)
    if repair.split is not None:
        report_df = report_df.union(
            _merge_pieces(repair.split).select(report_df.columns)
        )
    if expected_df is None:
        return report_df
    expected_ids_df = expected_df.select(col("conv_id").alias("expected_id")).distinct()
    defaults = dict.fromkeys(METRICS, 0) | {
        "audit": "",
        "repaired_sha256": sha256().hexdigest(),
    }
    return (
        report_df.join(expected_ids_df, expr("conv_id <=> expected_id"), "full")
        .withColumn("conv_id", coalesce("conv_id", "expected_id"))
        .drop("expected_id")
        .fillna(defaults)
    )


def _merge_pieces(pieces_df: DataFrame) -> DataFrame:
    totals_df = pieces_df.groupBy("conv_id").agg(
        F.max("piece").alias("piece"),
        *(try_sum(metric).alias(metric) for metric in METRICS),
        expr(
            "array_join(sort_array(collect_list(struct(piece, audit))).audit, '') AS audit"
        ),
    )
    transcripts_df = pieces_df.selectExpr(
        "conv_id", "piece", f"binary({_TRANSCRIPT}) AS part"
    )
    sorted_df = transcripts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    return totals_df.join(
        sorted_df.mapInArrow(_compute_digests, "piece bigint, repaired_sha256 string"),
        "piece",
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally, since SHA-256 cannot be parallelised across tasks."""
    pieces = (piece for batch in batches for piece in batch.to_pylist())
    for _, conversation in groupby(pieces, itemgetter("conv_id")):
        digest, separator = sha256(), b""
        for piece in conversation:
            if piece["part"]:
                digest.update(separator + piece["part"])
                separator = b"\n"
        yield pa.record_batch(
            {"piece": [piece["piece"]], "repaired_sha256": [digest.hexdigest()]}
        )

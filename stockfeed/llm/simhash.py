"""SimHash near-duplicate detection: cluster documents by the Hamming distance of fingerprints.

Documents with equal fingerprints are collapsed into one node first, so they add no search cost.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stockfeed.llm.batches import make_sliced_udf
from stockfeed.llm.corpus import keep_one_per_key, row_key, sanitized_text
from stockfeed.llm.hamming import find_spanning_edges
from stockfeed.operators.components import connected_components
from stockfeed.operators.skew import skew_aware_join
from stockfeed.storage.workspace import checkpoint

SEED = 42


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 4
    max_distance: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "a shingle needs a word, and a distance cannot be negative"
            )


DEFAULT_SIMHASH_CONFIG = SimHashConfig()


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, or null if all its ids are
    null. Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle size forms a single shingle. Null, empty or blank text has fingerprint 0 and is matched
    like any other. Rows that share an id are matched on their text only.
    """
    return _with_representatives(docs, config).selectExpr(
        "row.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = DEFAULT_SIMHASH_CONFIG
) -> DataFrame:
    """Keep exactly one row with the smallest id in each component, preserving all columns."""
    representatives = (
        _with_representatives(docs, config).where("row = leader").select("row")
    )
    return keep_one_per_key(docs, representatives.distinct())


def _with_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    hash_slice = partial(_fingerprints, shingle_words=config.shingle_words)
    fingerprint = make_sliced_udf(docs.sparkSession, hash_slice, "bigint")(
        sanitized_text().cast("binary")
    )
    rows = checkpoint(
        docs.select(row_key().alias("row"), fingerprint.alias("fingerprint"))
    )
    nodes = checkpoint(rows.groupBy("fingerprint").agg(F.min("row").alias("leader")))

    edges = find_spanning_edges(nodes.select("fingerprint"), config.max_distance)
    components = checkpoint(
        connected_components(edges).toDF("fingerprint", "component")
    )
    component_reps = (
        components.join(nodes, "fingerprint")
        .groupBy("component")
        .agg(F.min("leader").alias("leader"))
    )
    propagated_reps = skew_aware_join(components, component_reps, ["component"]).select(
        "fingerprint", "leader"
    )
    node_reps = (
        nodes.union(propagated_reps)
        .groupBy("fingerprint")
        .agg(F.min("leader").alias("leader"))
    )
    return skew_aware_join(rows, node_reps, ["fingerprint"])


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash, setting each bit that is set in a strict majority of shingle hashes."""
    words = text.lower().split()
    shifted_words = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )

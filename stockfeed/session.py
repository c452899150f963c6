"""Spark session setup for the CLI. Every job also accepts a caller-provided session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.app.name": "stockfeed",
    "spark.sql.session.timeZone": "UTC",
    # Long-running jobs checkpoint on every pass, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Size the codegen cache for a full pass and share one class loader so later passes reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A shuffled row explodes into up to 14 feed rows, so even small partitions are worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Use RocksDB because the running totals per style-colour are too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session, config key) to the original value, followed by the active overrides.
_setting_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_changing = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Precedence: ``settings``, spark-submit, recommended defaults."""
    conf = SparkConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the shuffle partition count, increased if tasks would exceed ``rows_per_task``."""
    return max(get_shuffle_partitions(spark), -(-row_count // rows_per_task))


@contextmanager
def override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Overrides from different threads may overlap."""
    with _changing:
        values = _setting_overrides.get((spark, key)) or [spark.conf.get(key)]
        spark.conf.set(key, value)
        _setting_overrides[spark, key] = [*values, value]
    try:
        yield
    finally:
        with _changing:
            original, *overrides = _setting_overrides.pop((spark, key))
            overrides.remove(value)
            if overrides:
                _setting_overrides[spark, key] = [original, *overrides]
            spark.conf.set(key, overrides[-1] if overrides else original)

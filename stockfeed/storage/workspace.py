"""The cluster's shared folder, used for checkpoints and as the default output location."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Sequence
from contextlib import AbstractContextManager
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from stockfeed.session import override_setting
from stockfeed.storage.files import FileSystem

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FAST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``); local mode defaults to a temp dir."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="stockfeed-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/stockfeed-{uuid.uuid4().hex}"


def get_landing_folder(spark: SparkSession) -> str:
    """Return the folder that archived files are restored to."""
    return f"{get_shared_folder(spark)}/stockfeed-landing"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that deletes each query's shuffle files when the query finishes.

    Spark would otherwise keep them until the query plans are garbage collected.
    """
    return override_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def materialize(
    df: DataFrame, folder: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet under ``folder``, clean up its shuffle files and read it back.

    Prefer this to ``checkpoint`` for large steps of a long job: the table is compact, readers can
    prune columns and the ``by`` partitions, and executors keep only one step's shuffle files.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/stockfeed-{uuid.uuid4().hex}"
    with shuffle_cleanup(spark):
        df.write.options(**_FAST_WRITE_OPTIONS).parquet(path, partitionBy=list(by))
    return spark.read.schema(df.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it without installing it."""
    if spark.sparkContext not in _contexts_with_package:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_sources(archive, files("stockfeed"), "stockfeed")
        path = f"{get_shared_folder(spark)}/stockfeed-{uuid.uuid4().hex}.zip"
        fs = FileSystem(spark, path)
        fs.write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(fs.absolute(path))
        _contexts_with_package.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

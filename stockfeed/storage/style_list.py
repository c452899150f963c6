"""The stored list of styles sold online."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockfeed.operators.listing import filter_listed_by_refs, find_unlisted_styles
from stockfeed.operators.skew import estimate_salt_buckets, is_broadcastable
from stockfeed.session import get_shuffle_partitions
from stockfeed.sources.tables import to_ddl, create_empty_df
from stockfeed.storage.bucketing import append_bucketed, read_bucketed
from stockfeed.storage.files import FileSystem
from stockfeed.storage.publishing import is_published, staged_replace

FILES_PER_BUCKET = 8

_COLUMN_TYPES = {"sku": "string", "is_new": "boolean"}
_IN_STEP = "_IN_STEP"
_BUCKETS = "_BUCKETS"


class StyleList:
    """A single-writer Parquet table of style refs, stored in column ``sku``.

    ``is_new`` distinguishes refs registered from an export from those in the initial load.

    The table is bucketed by ref, one bucket per shuffle partition, so neither registration nor the
    feed shuffles it. Registration compacts it once it reaches ``FILES_PER_BUCKET`` files per
    bucket. A skewed list is left unbucketed, since one task would read all rows of the hot key.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = FileSystem(spark, path)
        self.path = path

    @classmethod
    def under(cls, spark: SparkSession, output_dir: str) -> "StyleList":
        """Return the list shared by all jobs that write to ``output_dir``."""
        return cls(spark, f"{output_dir}/listed_styles")

    def exists(self) -> bool:
        return is_published(self._spark, self.path)

    def read(self) -> DataFrame:
        if num_buckets := self._buckets():
            return read_bucketed(
                self._spark, self.path, to_ddl(_COLUMN_TYPES), "sku", num_buckets
            )
        return self._spark.read.schema(to_ddl(_COLUMN_TYPES)).parquet(self.path)

    def start_with(
        self, listed: DataFrame, confirm: Callable[[], None] = lambda: None
    ) -> None:
        """Initialize the list from ``listed``, without deduplicating, unless it already exists.

        ``confirm`` is called after the rows have been read and can raise to abort the write.
        """
        if not self.exists():
            rows = _with_is_new(listed, False)
            self._replace(rows, bucketed=not _is_skewed(listed), confirm=confirm)

    def start_and_register(
        self, listed: DataFrame, refs: DataFrame, loose_keys: bool = False
    ) -> None:
        """Combine ``start_with`` and ``register``, using a single write if the list is new."""
        if self.exists():
            self.register(refs, loose_keys)
        else:
            new_df = _with_is_new(find_unlisted_styles(refs, listed, loose_keys), True)
            self._replace(
                _with_is_new(listed, False).union(new_df),
                bucketed=not _is_skewed(listed),
            )

    def unlisted(self, refs: DataFrame, loose_keys: bool = False) -> DataFrame:
        """Return the distinct ``refs`` that are not in the list."""
        listed = self.read()
        if self._buckets() and not loose_keys:
            return (
                refs.select("sku").dropna().distinct().join(listed, "sku", "left_anti")
            )
        return find_unlisted_styles(
            refs, filter_listed_by_refs(listed, refs, loose_keys), loose_keys
        )

    def register(self, refs: DataFrame, loose_keys: bool = False) -> None:
        """Insert the missing refs. Idempotent, even after a partial failure."""
        new_df = _with_is_new(self.unlisted(refs, loose_keys), True)
        num_buckets = self._buckets()
        max_files = FILES_PER_BUCKET * (
            num_buckets or get_shuffle_partitions(self._spark)
        )
        if num_buckets is None or len(self.file_names()) >= max_files:
            stored_df = self._spark.read.parquet(self.path, mergeSchema=True)
            rows = stored_df.unionByName(new_df, allowMissingColumns=True)
            self._replace(
                rows, bucketed=not _is_skewed(stored_df), in_step=self.is_in_step()
            )
        elif num_buckets:
            append_bucketed(new_df, self.path, "sku", num_buckets)
        else:
            new_df.write.mode("append").parquet(self.path)

    def file_names(self) -> list[str]:
        """Return the data file names. Files are immutable, so these identify the table version."""
        return self._files.names(self.path)

    def refs_in(self, file_names: set[str]) -> DataFrame:
        paths = (f"{self.path}/{name}" for name in file_names)
        return self._spark.read.schema("sku string").parquet(*paths)

    def is_in_step(self) -> bool:
        """Return whether the list is in sync with all past exports; false if new or cleared."""
        return self._files.exists(f"{self.path}/{_IN_STEP}")

    def mark_in_step(self) -> None:
        self._files.write_text(f"{self.path}/{_IN_STEP}", "")

    def clear(self) -> None:
        """Truncate the list, preserving the stored schema; create it if it is missing."""
        empty_df = create_empty_df(self._spark, self._stored_types())
        with staged_replace(self._spark, self.path) as staging_path:
            empty_df.write.parquet(staging_path)

    def refill(self, refs: DataFrame, recreate: bool = False) -> None:
        """Overwrite the list with ``refs`` and mark it as in sync, without exposing partial data.

        With ``recreate``, use the default schema and never open the stored table.
        """
        empty_df = create_empty_df(
            self._spark, _COLUMN_TYPES if recreate else self._stored_types()
        )
        new_df = _with_is_new(find_unlisted_styles(refs, empty_df), True)
        rows = empty_df.unionByName(new_df, allowMissingColumns=True).select(
            *empty_df.columns
        )
        self._replace(rows, bucketed=True, in_step=True)

    def _buckets(self) -> int | None:
        """Return the bucket count: 0 if the list is skewed, None if empty or written externally."""
        path = f"{self.path}/{_BUCKETS}"
        return int(self._files.read_text(path)) if self._files.exists(path) else None

    def _stored_types(self) -> dict[str, str]:
        return (
            dict(self._spark.read.parquet(self.path).dtypes)
            if self.exists()
            else _COLUMN_TYPES
        )

    def _replace(
        self,
        rows: DataFrame,
        bucketed: bool,
        in_step: bool = False,
        confirm: Callable[[], None] = lambda: None,
    ) -> None:
        num_partitions = get_shuffle_partitions(self._spark)
        with staged_replace(self._spark, self.path) as staging_path:
            if bucketed:
                append_bucketed(rows, staging_path, "sku", num_partitions)
            else:
                rows.repartition(num_partitions).write.parquet(staging_path)
            if self._files.names(staging_path):
                self._files.write_text(
                    f"{staging_path}/{_BUCKETS}", str(num_partitions if bucketed else 0)
                )
            else:
                # Empty buckets produce no files, so write an empty file to preserve the schema.
                rows.limit(0).write.mode("append").parquet(staging_path)
            if in_step:
                StyleList(self._spark, staging_path).mark_in_step()
            confirm()


def _with_is_new(refs: DataFrame, is_new: bool) -> DataFrame:
    return refs.selectExpr("sku", f"{is_new} AS is_new")


def _is_skewed(listed: DataFrame) -> bool:
    return (
        not is_broadcastable(listed)
        and estimate_salt_buckets(listed, ["sku"]) is not None
    )

"""Register styles as the shop's exports land."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockfeed.operators.exports import get_distinct_styles
from stockfeed.session import override_setting, get_shuffle_partitions
from stockfeed.sources.exports import (
    FILE_STAMP,
    export_blocks,
    list_export_files,
    stream_export_files,
)
from stockfeed.sources.landing import translate_read_errors
from stockfeed.sources.tables import to_ddl, read_table
from stockfeed.storage.batch_tables import UpsertTable
from stockfeed.storage.style_list import StyleList
from stockfeed.storage.workspace import checkpoint
from stockfeed.streaming.job import StreamJob

# With the default value, Spark runs a separate listing task for each file in a micro-batch.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StyleRegistration(StreamJob):
    """Appends new styles to the stored list, which batch jobs can share, clear and resync.

    The stream reads each export only once, so the job stores the refs it has seen. It backfills
    them into a cleared list, but does not restore styles that a resync removed.
    """

    name = "style_registration"

    @cached_property
    def styles(self) -> StyleList:
        return StyleList.under(self.spark, self.output_dir)

    @cached_property
    def seen(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/seen_refs", "sku string", ["sku"]
        )

    def source(self) -> DataFrame:
        exports_df = self._stream("shop_exports")
        if not self.styles.exists():
            self.styles.start_with(
                read_table(self.spark, self.data_dir, "listed_styles")
            )
        self._catch_up()
        return exports_df

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._catch_up()
        refs = checkpoint(get_distinct_styles(batch_df))
        self.seen.write(refs, batch_id)
        self.styles.register(refs, self.config.loose_keys)

    def result(self) -> DataFrame:
        return self.styles.read().where("is_new").select("sku")

    def _catch_up(self) -> None:
        if not self.styles.is_in_step():
            if not self.seen.is_empty():
                self.styles.register(self.seen.read(), self.config.loose_keys)
            self.styles.mark_in_step()


class ExportFileRegistration(StyleRegistration):
    """Registers styles from text file exports in ``data_dir``. The list must already exist.

    The stream processes each file name once, even if the file is partially downloaded or later
    overwritten. The job therefore records each file's fingerprint before reading it, and ``drain``
    reprocesses changed files. A partial file never yields a ref that the complete file lacks.
    """

    name = "export_file_registration"

    @cached_property
    def taken(self) -> UpsertTable:
        path = f"{self.folder}/taken_files"
        return UpsertTable(self.spark, path, to_ddl(FILE_STAMP), ["file_name"])

    def source(self) -> DataFrame:
        self._catch_up()
        return stream_export_files(self.spark, self.data_dir, self._files_per_batch)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._take_in(batch_df)

    def drain(self) -> DataFrame:
        with translate_read_errors(self.spark, self.data_dir):
            with override_setting(
                self.spark,
                _LISTING_PARALLELISM_KEY,
                str(get_shuffle_partitions(self.spark)),
            ):
                super().drain()
            files_df = list_export_files(self.spark, self.data_dir)
            modified_df = files_df.join(
                self.taken.read(), list(FILE_STAMP), "left_anti"
            )
            if not modified_df.isEmpty():
                self._take_in(modified_df)
        return self.result()

    def _take_in(self, files_df: DataFrame) -> None:
        """Ingest the files. Each step is idempotent, so batch IDs need not match the stream's."""
        fingerprints_df = checkpoint(files_df)
        super().process(
            export_blocks(fingerprints_df, self.data_dir), self.seen.newest_batch() + 1
        )
        self.taken.write(fingerprints_df, self.taken.newest_batch() + 1)


def stream_register_styles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register each new style in the landed exports once, and return all styles added so far."""
    return StyleRegistration(spark, data_dir, output_dir).drain()

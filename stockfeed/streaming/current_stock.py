"""Maintain the latest state of every changed stock record."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockfeed.functions.sizes import QUANTITY_COLUMNS
from stockfeed.operators.changes import (
    CHANGE_ORDER,
    find_null_key_records,
    latest_changes,
)
from stockfeed.sources.tables import STOCK_KEY, get_schema_ddl
from stockfeed.storage.batch_tables import AppendTable, UpsertTable
from stockfeed.streaming.job import StreamJob


class CurrentStock(StreamJob):
    """Keeps the latest change per key, regardless of arrival order.

    Deletes are stored as tombstones, so that an older change cannot restore a deleted record.
    """

    name = "current_stock"

    @cached_property
    def latest(self) -> UpsertTable:
        path = f"{self.folder}/latest_changes"
        schema = get_schema_ddl("stock_changes")
        return UpsertTable(
            self.spark, path, schema, STOCK_KEY, CHANGE_ORDER, by_style=True
        )

    @cached_property
    def quarantined(self) -> AppendTable:
        return AppendTable(
            self.spark,
            f"{self.folder}/keyless_changes",
            get_schema_ddl("stock_changes"),
        )

    def source(self) -> DataFrame:
        return self._stream("stock_changes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        null_key_df = find_null_key_records(batch_df)
        if not null_key_df.isEmpty():
            self.quarantined.write(null_key_df, batch_id)
        self.latest.write(latest_changes(batch_df), batch_id)

    def result(self) -> DataFrame:
        active_df = self.latest.read().where("NOT is_deleted")
        return active_df.selectExpr(
            *STOCK_KEY, "change_id", "changed_at", *QUANTITY_COLUMNS
        )


def stream_current_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the landed stock changes, and return the changed records that still exist."""
    return CurrentStock(spark, data_dir, output_dir).drain()

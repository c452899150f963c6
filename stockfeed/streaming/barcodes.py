"""Maintain the first barcode of each SKU, even when barcode records arrive out of order."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockfeed.operators.barcodes import get_first_barcodes
from stockfeed.storage.batch_tables import UpsertTable
from stockfeed.streaming.job import StreamJob


class FirstBarcodes(StreamJob):
    """Upserts each batch's first record per SKU; the table keeps the lowest record number."""

    name = "first_barcodes"

    @cached_property
    def table(self) -> UpsertTable:
        schema = "sku string, ean string, rec_no bigint"
        path = f"{self.folder}/barcodes"
        return UpsertTable(
            self.spark, path, schema, ["sku"], ["rec_no"], first_wins=True
        )

    def source(self) -> DataFrame:
        return self._stream("barcodes")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(get_first_barcodes(batch_df).drop("candidates"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def stream_barcode_per_sku(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored first barcode of each SKU, and return the table."""
    return FirstBarcodes(spark, data_dir, output_dir).drain()

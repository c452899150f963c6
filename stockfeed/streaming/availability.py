"""Keep the sellable quantity of each size up to date as stock records arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockfeed.operators.feed import build_listed_families, build_size_rows
from stockfeed.operators.rollup import (
    FAMILY_KEY,
    filter_branches,
    compute_colour_totals,
)
from stockfeed.sources.tables import SCHEMAS, Tables, to_ddl
from stockfeed.storage.batch_tables import UpsertTable
from stockfeed.storage.workspace import checkpoint
from stockfeed.streaming.job import StreamJob

_COLUMN_TYPES = {
    "parent_sku": "string",
    **SCHEMAS["styles"],
    "slot": "int",
    "sku": "string",
    "qty": "bigint",
    "is_in_stock": "int",
}


class SizeAvailability(StreamJob):
    """Keeps one state store row of running totals per style-colour, regardless of record count.

    Each micro-batch contains the updated totals, and only their sizes are upserted.
    """

    name = "size_availability"

    @cached_property
    def tables(self) -> Tables:
        return Tables(self.spark, self.data_dir)

    @cached_property
    def sizes(self) -> UpsertTable:
        keys = [*FAMILY_KEY, "slot"]
        return UpsertTable(
            self.spark, f"{self.folder}/sizes", to_ddl(_COLUMN_TYPES), keys
        )

    def source(self) -> DataFrame:
        self.tables.require("styles", "listed_styles")
        stock_df = filter_branches(self._stream("branch_stock"), self.config.branches)
        return compute_colour_totals(stock_df, self.tables.lookups)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only for fully consumed partitions, which a join does not guarantee.
        totals_df = checkpoint(batch_df)
        sizes_df = build_size_rows(
            build_listed_families(totals_df, self.tables, self.config), self.config
        )
        self.sizes.write(sizes_df.selectExpr(*_COLUMN_TYPES), batch_id)

    def result(self) -> DataFrame:
        return self.sizes.read()


def stream_size_availability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the landed stock records to the stored availability of each size, and return it."""
    return SizeAvailability(spark, data_dir, output_dir).drain()

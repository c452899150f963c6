"""Emit an alert whenever a size sells out or is back in stock in a web branch.

Size availability after each change is encoded as a bitmask, and every bit that differs from the
previous change's mask produces an alert. A late-arriving change is inserted between two existing
changes, so it emits its own alerts and corrects those of the next change.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, min_by, struct, when

from stockfeed.functions.sizes import explode_slots, sellable_mask
from stockfeed.operators.changes import CHANGE_ORDER, drop_null_keys
from stockfeed.operators.keyed import last_per_key
from stockfeed.operators.ordering import (
    POSITION_COLUMN,
    RANGE_ID_COLUMN,
    range_partition,
    with_previous,
)
from stockfeed.operators.rollup import filter_branches
from stockfeed.operators.skew import adaptive_join
from stockfeed.sources.tables import STOCK_KEY
from stockfeed.storage.batch_tables import UpsertTable
from stockfeed.storage.style_parts import StyleSet
from stockfeed.storage.workspace import checkpoint
from stockfeed.streaming.job import StreamJob

_CHANGE_SCHEMA = "style_ref string, colour string, branch string, changed_at timestamp_ntz, change_id bigint"
_ALERT_COLUMNS = ("change_id", "slot", *STOCK_KEY, "changed_at", "alert")


class SelloutAlerts(StreamJob):
    """Recomputes alerts for each batch's keys only, looking back to the batch's earliest change."""

    name = "sellout_alerts"

    @cached_property
    def alerts(self) -> UpsertTable:
        """Alerts keyed by change and slot; a retracted alert is null."""
        schema = f"{_CHANGE_SCHEMA}, slot int, alert string"
        return UpsertTable(
            self.spark, f"{self.folder}/alerts", schema, ["change_id", "slot"]
        )

    @cached_property
    def history(self) -> UpsertTable:
        """Every change with its mask and the previous mask (null for a key's first change)."""
        schema = f"{_CHANGE_SCHEMA}, mask int, mask_before int"
        return UpsertTable(self.spark, f"{self.folder}/history", schema, CHANGE_ORDER)

    @cached_property
    def latest(self) -> UpsertTable:
        """The latest change per key. A batch reads only the partitions containing its styles."""
        path = f"{self.folder}/latest"
        schema = f"{_CHANGE_SCHEMA}, mask int"
        return UpsertTable(
            self.spark, path, schema, STOCK_KEY, CHANGE_ORDER, by_style=True
        )

    def source(self) -> DataFrame:
        changes_df = drop_null_keys(
            filter_branches(self._stream("stock_changes"), self.config.branches)
        )
        mask = when(col("is_deleted"), 0).otherwise(sellable_mask())
        return changes_df.select(*STOCK_KEY, *CHANGE_ORDER, mask.alias("mask"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partitioned_df = range_partition(
            self._timeline(batch_df), *STOCK_KEY, *CHANGE_ORDER
        )
        transitions_df = checkpoint(
            with_previous(partitioned_df, "mask", "mask_before", STOCK_KEY)
            .where(
                "change_id IS NOT NULL AND NOT (is_stored AND mask_before <=> stored_before)"
            )
            .drop(RANGE_ID_COLUMN, POSITION_COLUMN, "is_stored")
        )
        # Write in this order so that a batch replayed after a failure finds its inputs unchanged.
        self.alerts.write(_compute_alert_updates(transitions_df), batch_id)
        self.history.write(transitions_df.drop("stored_before"), batch_id)
        self.latest.write(last_per_key(batch_df, STOCK_KEY, CHANGE_ORDER), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().where("alert IS NOT NULL").select(*_ALERT_COLUMNS)

    def _timeline(self, batch_df: DataFrame) -> DataFrame:
        """Union the batch with its keys' history since its earliest change, and deduplicate.

        Each known key also gets a leading row with a null change_id that holds its initial mask.
        """
        keys_df = checkpoint(batch_df.select(*STOCK_KEY).distinct())
        (min_changed_at,) = batch_df.selectExpr("string(min(changed_at))").first()
        is_recent = col("changed_at") >= lit(min_changed_at).cast("timestamp_ntz")

        def filter_to_batch_keys(df: DataFrame) -> DataFrame:
            return adaptive_join(df, keys_df, STOCK_KEY, "left_semi")

        history_df = self.history.read(
            lambda df: filter_to_batch_keys(df.where(is_recent))
        )
        styles = StyleSet(keys_df.select("style_ref"))
        latest_df = self.latest.read(lambda df: filter_to_batch_keys(styles.pruned(df)))
        initial_masks_df = (
            history_df.selectExpr(
                *STOCK_KEY, "mask_before AS mask", "0 AS choice", *CHANGE_ORDER
            )
            .union(latest_df.selectExpr(*STOCK_KEY, "mask", "1", *CHANGE_ORDER))
            .groupBy(*STOCK_KEY)
            .agg(min_by("mask", struct("choice", *CHANGE_ORDER)).alias("mask"))
        )
        changes_df = (
            history_df.selectExpr(
                *batch_df.columns, "mask_before AS stored_before", "true AS is_stored"
            )
            .union(batch_df.selectExpr("*", "NULL", "false"))
            .groupBy(*batch_df.columns)
            .agg(*[F.max(name).alias(name) for name in ("stored_before", "is_stored")])
        )
        return changes_df.unionByName(initial_masks_df, allowMissingColumns=True)


def _compute_alert_updates(transitions_df: DataFrame) -> DataFrame:
    """Return the new alerts for the given changes, plus a null alert for each retraction."""
    slots_df = transitions_df.selectExpr(
        "*",
        "coalesce(mask ^ mask_before, 0) AS flipped",
        "coalesce(mask ^ stored_before, 0) AS flipped_before",
    ).withColumn("slot", explode_slots())
    alert = expr("""CASE
            WHEN getbit(flipped, slot) = 0 THEN NULL
            WHEN getbit(mask, slot) = 0 THEN 'sold_out'
            ELSE 'back_in_stock'
        END""")
    updates_df = slots_df.where("getbit(flipped ^ flipped_before, slot) = 1")
    return updates_df.withColumn("alert", alert).select(*_ALERT_COLUMNS)


def stream_sellout_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the stored sell-out and back-in-stock alerts, and return them all."""
    return SelloutAlerts(spark, data_dir, output_dir).drain()

"""Maintain hourly stock activity metrics per branch, to detect tills that stop reporting."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from stockfeed.operators.skew import skew_aware_join
from stockfeed.storage.batch_tables import UpsertTable
from stockfeed.streaming.job import StreamJob

_LEDGER_SCHEMA = (
    "change_id bigint, changed_at timestamp_ntz, is_deleted boolean, style_ref string, "
    "branch string, hour_start timestamp_ntz, day date"
)
_METRICS_SCHEMA = (
    "branch string, hour_start timestamp_ntz, changes bigint, deletions bigint, "
    "style_count bigint, last_change timestamp_ntz"
)
_HOURLY_KEY = ("hour_start", "branch")


class BranchActivity(StreamJob):
    """Counts each change once in its event-time hour, despite late or duplicate delivery.

    Lateness is unbounded, so no watermark could evict Spark's state. Instead, changes are appended
    to a ledger partitioned by day, and each batch recomputes only the affected hours.
    """

    name = "branch_activity"

    @cached_property
    def figures(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/hourly_figures", _METRICS_SCHEMA, _HOURLY_KEY
        )

    def source(self) -> DataFrame:
        # Built from date and hour, because date_trunc would convert via the session time zone.
        hour_start = "timestampadd(HOUR, hour(changed_at), CAST(day AS timestamp_ntz))"
        return (
            self._stream("stock_changes")
            .where("branch IS NOT NULL")
            .selectExpr("change_id", "changed_at", "is_deleted", "style_ref", "branch")
            .selectExpr("*", "date(changed_at) AS day", f"{hour_start} AS hour_start")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch only appends duplicates to the ledger, which the aggregation drops.
        path = f"{self.folder}/ledger"
        batch_df.hint("rebalance", "day").write.mode("append").partitionBy(
            "day"
        ).parquet(path)

        (days,) = batch_df.agg(collect_set("day")).first()
        ledger_df = (
            self.spark.read.schema(_LEDGER_SCHEMA)
            .parquet(path)
            .where(col("day").isin(days))
        )
        affected_df = skew_aware_join(
            ledger_df,
            batch_df.select(*_HOURLY_KEY).distinct(),
            _HOURLY_KEY,
            "left_semi",
        )
        self.figures.write(aggregate_hourly_metrics(affected_df), batch_id)

    def result(self) -> DataFrame:
        return self.figures.read()


def aggregate_hourly_metrics(changes_df: DataFrame) -> DataFrame:
    return (
        changes_df.distinct()
        .groupBy(*_HOURLY_KEY)
        .agg(
            expr("count(*) AS changes"),
            expr("count_if(is_deleted) AS deletions"),
            expr("count(DISTINCT style_ref) AS style_count"),
            expr("max(changed_at) AS last_change"),
        )
    )


def stream_branch_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the landed stock changes by branch and hour, and return the stored metrics."""
    return BranchActivity(spark, data_dir, output_dir).drain()

"""Change data capture (CDC) for stock records. Each change holds a record's full new state.

Changes are ordered by event time, so late or duplicate delivery does not affect the result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    struct,
    to_date,
    when,
)

from stockfeed.functions.sizes import (
    HELD_COLUMNS,
    QUANTITY_COLUMNS,
    row_total,
    slot_array,
    slot_sums,
)
from stockfeed.operators.keyed import last_per_key
from stockfeed.operators.ordering import range_partition, with_next, with_previous
from stockfeed.operators.skew import (
    adaptive_hash_join,
    estimate_salt_buckets,
    join_summary,
)
from stockfeed.session import estimate_task_count
from stockfeed.sources.tables import STOCK_KEY
from stockfeed.storage.workspace import checkpoint

CHANGE_ORDER = ("changed_at", "change_id")
RECORDS_PER_TASK = 250_000

_HAS_KEY = " AND ".join(f"{name} IS NOT NULL" for name in STOCK_KEY)


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop stock records or changes with a null style, colour or branch."""
    return records.where(_HAS_KEY)


def find_null_key_records(records: DataFrame) -> DataFrame:
    return records.where(f"NOT ({_HAS_KEY})")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key, which may be a deletion."""
    return last_per_key(drop_null_keys(changes), STOCK_KEY, CHANGE_ORDER)


def apply_changes(stock: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in ``latest``, replacing all stock records of each changed key."""
    latest = checkpoint(latest)
    unchanged = adaptive_hash_join(
        stock, latest.select(*STOCK_KEY), STOCK_KEY, "left_anti"
    )
    return unchanged.unionByName(_get_upsert_records(latest))


def tag_record_versions(stock: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the stock records before and after the materialized ``latest`` changes, in one scan.

    ``versions`` contains false if a record exists before the changes, and true if it exists after.
    """
    changed_keys = latest.selectExpr(*STOCK_KEY, "true AS is_touched")
    existing = adaptive_hash_join(stock, changed_keys, STOCK_KEY, "left").selectExpr(
        *STOCK_KEY,
        *QUANTITY_COLUMNS,
        "if(is_touched, array(false), array(false, true)) AS versions",
    )
    return existing.unionByName(
        _get_upsert_records(latest).withColumn("versions", lit([True]))
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose summed quantities differ between two snapshots, with the new sums.

    Few keys have multiple records, so map-side aggregation would only waste memory. Each snapshot
    is shuffled once, into enough partitions that the aggregation and join do not spill to disk.
    """
    num_partitions = estimate_task_count(
        old.sparkSession, max(old.count(), new.count()), RECORDS_PER_TASK
    )

    def aggregate_snapshot(stock: DataFrame, output_column: str) -> DataFrame:
        partitioned = _preaggregate_hot_keys(drop_null_keys(stock)).repartition(
            num_partitions, *STOCK_KEY
        )
        return partitioned.groupBy(*STOCK_KEY).agg(
            struct(*slot_sums()).alias(output_column)
        )

    change_type_expr = """CASE
        WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated'
    END AS change_type"""
    joined = aggregate_snapshot(old, "old").join(
        aggregate_snapshot(new, "new"), list(STOCK_KEY), "full"
    )
    return joined.where("NOT (old <=> new)").selectExpr(
        *STOCK_KEY, change_type_expr, "new.*"
    )


def compute_size_movements(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute inbound, outbound and deleted units for each size that changed in any branch."""
    stock = drop_null_keys(stock)
    changes = drop_null_keys(changes)
    opening_level = slot_array("sum(coalesce({gross}, 0L))")
    # Only changed keys are sorted. Their opening level has a null timestamp, so it sorts first.
    changed_stock = join_summary(
        stock, changes.select(*STOCK_KEY).distinct(), STOCK_KEY, "left_semi"
    )
    level = slot_array("if(is_deleted, 0L, coalesce({gross}, 0L))").alias("level")
    levels = changes.select(*STOCK_KEY, *CHANGE_ORDER, "is_deleted", level).unionByName(
        changed_stock.groupBy(*STOCK_KEY).agg(opening_level.alias("level")),
        allowMissingColumns=True,
    )
    partitioned = range_partition(levels, *STOCK_KEY, *CHANGE_ORDER)
    deltas_expr = "zip_with(level, before, (now, earlier) -> now - earlier)"
    movements = (
        with_previous(partitioned, "level", "before", STOCK_KEY)
        .where("change_id IS NOT NULL")
        .selectExpr("*", f"posexplode(coalesce({deltas_expr}, level)) AS (index, step)")
        .where("step != 0")
        .groupBy("style_ref", "colour", "index")
        .agg(
            expr("sum(greatest(step, 0)) AS units_in"),
            expr("sum(if(is_deleted, 0, greatest(-step, 0))) AS units_out"),
            expr("sum(if(is_deleted, greatest(-step, 0), 0)) AS units_removed"),
        )
    )
    opening_stock = stock.groupBy("style_ref", "colour").agg(
        opening_level.alias("openings")
    )
    return movements.join(opening_stock, ["style_ref", "colour"], "left").selectExpr(
        "style_ref",
        "colour",
        "index + 1 AS slot",
        "coalesce(openings[index], 0) AS opening",
        "units_in",
        "units_out",
        "units_removed",
        "opening + units_in - units_out - units_removed AS closing",
    )


def build_stock_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each changed key's stock levels and their validity periods."""
    # Deletions have a null level. The comparison below is null-safe, so consecutive ones merge too.
    level = struct(row_total().alias("gross"), row_total(HELD_COLUMNS).alias("held"))
    states = drop_null_keys(changes).select(
        *STOCK_KEY, *CHANGE_ORDER, when(~col("is_deleted"), level).alias("level")
    )
    deduplicated = last_per_key(states, [*STOCK_KEY, "changed_at"], ["change_id"]).drop(
        "change_id"
    )
    partitioned = range_partition(deduplicated, *STOCK_KEY, "changed_at")
    period_starts = with_previous(partitioned, "level", "before", STOCK_KEY).where(
        "NOT (level <=> before)"
    )
    return (
        with_next(
            checkpoint(period_starts.drop("before")),
            "changed_at",
            "valid_to",
            STOCK_KEY,
        )
        .where("level IS NOT NULL")
        .selectExpr(*STOCK_KEY, "changed_at AS valid_from", "valid_to", "level.*")
    )


def compute_daily_totals(stock: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each branch's end-of-day units for every date with a change in any branch.

    Totals are running sums of per-key deltas, which avoids a cross join of keys and dates. Both
    windows have at most one row per date in each partition.
    """
    changes = drop_null_keys(changes).withColumn("stock_date", to_date("changed_at"))
    opening_stock = (
        drop_null_keys(stock)
        .groupBy(*STOCK_KEY)
        .agg(
            lit(None).cast("date").alias("stock_date"),
            F.sum(row_total()).alias("units"),
        )
    )
    closing_stock = (
        changes.withColumn("units", when(col("is_deleted"), 0).otherwise(row_total()))
        .groupBy(*STOCK_KEY, "stock_date")
        .agg(max_by("units", struct(*CHANGE_ORDER)).alias("units"))
    )
    # The opening level has a null date, so it sorts first.
    deltas = opening_stock.unionByName(closing_stock).selectExpr(
        "branch",
        "stock_date",
        f"units - lag(units, 1, 0) OVER (PARTITION BY {', '.join(STOCK_KEY)} ORDER BY stock_date)"
        " AS step",
    )
    daily_deltas = checkpoint(
        deltas.groupBy("branch", "stock_date").agg(F.sum("step").alias("step"))
    )
    change_dates = explode(daily_deltas.agg(collect_set("stock_date")).scalar())
    date_spine = (
        daily_deltas.select("branch").distinct().withColumn("stock_date", change_dates)
    )
    running_total_expr = "sum(step) OVER (PARTITION BY branch ORDER BY stock_date)"
    return (
        daily_deltas.join(date_spine, ["branch", "stock_date"], "full")
        .selectExpr(
            "branch", "stock_date", f"coalesce({running_total_expr}, 0) AS units"
        )
        .where("stock_date IS NOT NULL")
    )


def _preaggregate_hot_keys(stock: DataFrame) -> DataFrame:
    records = stock.select(*STOCK_KEY, *QUANTITY_COLUMNS)
    if (salt_buckets := estimate_salt_buckets(records, STOCK_KEY)) is None:
        return records
    hot_key_sums = records.where(salt_buckets > 1).groupBy(*STOCK_KEY).agg(*slot_sums())
    return records.where(salt_buckets == 1).union(hot_key_sums)


def _get_upsert_records(latest: DataFrame) -> DataFrame:
    return latest.where("NOT is_deleted").selectExpr(*STOCK_KEY, *QUANTITY_COLUMNS)

"""Group conversation turns into pieces of bounded size and detect their faults.

Each piece has a ``conv_id``, a ``piece`` number that increases through the conversation, its sorted
``rows``, and a ``before`` struct with the ``turn`` and ``role`` of the preceding row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    min_by,
    sort_array,
    spark_partition_id,
    struct,
)

from stockfeed.llm.conversations.grammar import (
    CONDITIONS,
    SOUND,
    TRUNCATED,
    UNUSABLE,
    Grammar,
)
from stockfeed.llm.corpus import sanitized_text
from stockfeed.operators.ordering import (
    POSITION_COLUMN,
    RANGE_ID_COLUMN,
    range_partition,
    with_previous,
)
from stockfeed.operators.skew import adaptive_join
from stockfeed.storage.workspace import checkpoint

# Fixed overhead added to each turn's text size, to bound the number of turns per piece.
TURN_BYTES = 4 << 10
FAULTS = ("blank", "duplicate", "truncated")

_SORT_COLUMNS = ("turn", "role", "text")
_TURN_SIZE_EXPR = f"bigint(octet_length(text)) + {TURN_BYTES}"


def group_conversations(
    turns: DataFrame, piece_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the single-piece conversations, and the pieces of oversized ones if there are any."""
    df = turns.select(
        "conv_id",
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("")).alias("role"),
        sanitized_text().alias("text"),
        # Wrap the id in a struct to get a null-safe join key.
        struct("conv_id").alias("key"),
    )
    sizes = df.groupBy("key").agg(expr(f"sum({_TURN_SIZE_EXPR}) AS weight"))
    oversized_keys = checkpoint(sizes.where(col("weight") > piece_bytes).select("key"))
    if oversized_keys.isEmpty():
        return _collect_conversations(df), None
    small_df, oversized_df = (
        adaptive_join(df, oversized_keys, ["key"], how)
        for how in ("left_anti", "left_semi")
    )
    return _collect_conversations(small_df), _split_conversations(
        oversized_df, piece_bytes
    )


def with_faults(pieces: DataFrame, grammar: Grammar) -> DataFrame:
    """Count each piece's ``FAULTS``, ``gaps`` and ``illegal`` pairs, and add its ``symbols``."""
    fault_expr = r"""CASE
        WHEN r.text NOT RLIKE r'\S' THEN 'blank'
        WHEN r.is_repeat THEN 'duplicate'
        WHEN r.text NOT RLIKE r'[.!?]\s*+\z' THEN 'truncated'
    END"""
    condition_expr = (
        f"if(fault IS NULL, {SOUND}, if(fault = 'truncated', {TRUNCATED}, {UNUSABLE}))"
    )
    symbol_expr = f"int(array_position(initials, left(role, 1))) * {len(CONDITIONS)} + {condition_expr}"

    def zip_with_previous(name: str, lambda_expr: str) -> str:
        return f"zip_with(array_prepend(rows.{name}, before.{name}), rows.{name}, {lambda_expr})"

    gaps_expr = zip_with_previous(
        "turn", "(x, y) -> greatest(try_subtract(y, x) - 1, 0)"
    )
    pairs_expr = zip_with_previous("role", "(x, y) -> left(x, 1) || left(y, 1)")
    lookups = {"initials": grammar.initials, "legal": sorted(grammar.legal_pairs)}
    return (
        pieces.withColumns(
            {name: lit(x).cast("array<string>") for name, x in lookups.items()}
        )
        .selectExpr("*", f"transform(rows, r -> {fault_expr}) AS faults")
        .selectExpr(
            "conv_id",
            "piece",
            "rows",
            f"aggregate({gaps_expr}, 0L, (total, more) -> try_add(total, more)) AS gaps",
            *(
                f"bigint(size(filter(faults, f -> f = '{name}'))) AS {name}"
                for name in FAULTS
            ),
            f"bigint(size(filter({pairs_expr}, pair -> NOT array_contains(legal, pair)))) AS illegal",
            f"zip_with(rows.role, faults, (role, fault) -> {symbol_expr}) AS symbols",
        )
    )


def _collect_conversations(df: DataFrame) -> DataFrame:
    is_duplicate_expr = "array_position(said, said[at]) <= at AS is_repeat"
    return (
        df.groupBy("conv_id")
        .agg(sort_array(collect_list(struct(*_SORT_COLUMNS))).alias("rows"))
        .selectExpr(
            "*", "inline(array(struct(arrays_zip(rows.role, rows.text) AS said)))"
        )
        .selectExpr(
            "conv_id",
            "0L AS piece",
            "CAST(NULL AS struct<turn: bigint, role: string>) AS before",
            f"transform(rows, (r, at) -> struct(r.turn, r.role, r.text, {is_duplicate_expr})) AS rows",
        )
    )


def _split_conversations(df: DataFrame, piece_bytes: int) -> DataFrame:
    """Range-partition the turns of oversized conversations, then split each range into pieces."""
    # Salt with the source partition id so a range boundary can fall between identical rows.
    salted = df.withColumn("origin", spark_partition_id())
    partitioned = range_partition(salted, "conv_id", *_SORT_COLUMNS, "origin")
    first_occurrences = (
        partitioned.groupBy("conv_id", "role", "text")
        .agg(F.min(POSITION_COLUMN).alias(POSITION_COLUMN))
        .selectExpr(POSITION_COLUMN, "true AS is_first")
    )
    window = Window.partitionBy(RANGE_ID_COLUMN, "conv_id").orderBy(POSITION_COLUMN)
    with_turn_role = partitioned.withColumn("mark", struct("turn", "role"))
    row = struct(*_SORT_COLUMNS, col("is_first").isNull().alias("is_repeat"))
    return (
        with_previous(with_turn_role, "mark", "before", ["conv_id"])
        .withColumn(
            "part", floor(F.sum(expr(_TURN_SIZE_EXPR)).over(window) / piece_bytes)
        )
        .join(first_occurrences, POSITION_COLUMN, "left")
        .groupBy("conv_id", RANGE_ID_COLUMN, "part")
        .agg(
            F.min(POSITION_COLUMN).alias("piece"),
            min_by("before", POSITION_COLUMN).alias("before"),
            sort_array(collect_list(row)).alias("rows"),
        )
    )

"""Greedy set cover: repeatedly select the branch that adds the most sellable sizes.

Scanning the sizes once per selection would be slow. Instead, each pass verifies a whole candidate
order: for every position, it counts how many of the sizes first covered there each branch stocks.
These counts give every branch's exact marginal gain along the correct prefix of the order, the
correct selection at the first mismatch, and a better candidate order for the remainder.
"""

import itertools
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, coalesce, col, explode, expr, lit

from stockfeed.functions import sizes
from stockfeed.operators.changes import drop_null_keys
from stockfeed.operators.evaluation import with_columns_evaluated_once
from stockfeed.sources.tables import STOCK_KEY
from stockfeed.storage.workspace import checkpoint

# Number of candidates verified per pass. A pass collects at most this many counts per branch,
# plus one.
_GUESS_LENGTH = 100


def greedy_set_cover(stock: DataFrame, web_branches: Sequence[str]) -> DataFrame:
    """Return branches in selection order with the sizes each adds; the lowest branch wins ties."""
    branch_sets = checkpoint(_count_sizes_by_branch_set(stock, web_branches))
    (initial_coverage,) = (
        branch_sets.where("branches IS NULL")
        .selectExpr("coalesce(sum(sizes), 0)")
        .first()
    )
    selected: dict[str, int] = {}
    candidate_order: list[str] = []
    while True:
        uncovered = branch_sets.where(
            ~arrays_overlap("branches", _names(list(selected)))
        )
        confirmed, candidate_order = _verify_candidate_order(
            candidate_order, _count_gains_by_position(uncovered, candidate_order)
        )
        selected |= confirmed
        if not candidate_order:
            break
    running_totals = list(
        itertools.accumulate(selected.values(), initial=initial_coverage)
    )
    result_columns = {
        "round_no": pa.array(range(1, len(selected) + 1), pa.int32()),
        "branch": pa.array(list(selected), pa.string()),
        "sizes_added": pa.array(list(selected.values()), pa.int64()),
        "sizes_covered": pa.array(running_totals[1:], pa.int64()),
    }
    return stock.sparkSession.createDataFrame(pa.table(result_columns))


def _count_sizes_by_branch_set(
    stock: DataFrame, web_branches: Sequence[str]
) -> DataFrame:
    """Count the ``sizes`` covered by each set of ``branches``, which is null if sold online.

    Array lengths are bounded by the number of branches.
    """
    totals = drop_null_keys(stock).groupBy(*STOCK_KEY).agg(*sizes.slot_sums())
    is_web = col("branch").isin(*web_branches)
    availability = (
        with_columns_evaluated_once(totals, mask=sizes.sellable_mask(), is_web=is_web)
        .where("mask != 0")
        .groupBy("style_ref", "colour")
        .agg(
            expr("bit_or(mask) AS anywhere"),
            expr("bit_or(if(is_web, mask, 0)) AS online"),
            expr("sort_array(collect_list(struct(branch, mask))) AS offers"),
        )
    )
    in_stock_branches = "filter(offers, offer -> getbit(offer.mask, slot) = 1).branch"
    branches = f"if(getbit(online, slot) = 0, {in_stock_branches}, NULL)"
    return (
        availability.withColumn("slot", sizes.explode_slots())
        .where("getbit(anywhere, slot) = 1")
        .groupBy(expr(branches).alias("branches"))
        .agg(F.count("*").alias("sizes"))
    )


def _count_gains_by_position(
    uncovered: DataFrame, candidate_order: Sequence[str]
) -> dict[int, Counter[str]]:
    """Count each branch's sizes by the first position in ``candidate_order`` that covers them.

    Sizes that no candidate covers are counted at position ``len(candidate_order)``.
    """
    first_position = expr(
        "array_min(transform(branches, b -> nullif(array_position(guess, b), 0))) - 1"
    )
    counts = (
        uncovered.withColumn("guess", _names(candidate_order))
        .select(
            coalesce(first_position, lit(len(candidate_order))).alias("place"),
            "branches",
            "sizes",
        )
        .select("place", explode("branches").alias("branch"), "sizes")
        .groupBy("place", "branch")
        .agg(F.sum("sizes"))
    )
    gains: dict[int, Counter[str]] = defaultdict(Counter)
    for position, branch, count in counts.collect():
        gains[position][branch] = count
    return gains


def _verify_candidate_order(
    candidate_order: Sequence[str], gains_by_position: Mapping[int, Counter[str]]
) -> tuple[dict[str, int], list[str]]:
    """Return the confirmed selections with their gains, and the next candidate order.

    The next order is empty when no branch adds further coverage.
    """
    gains = sum(gains_by_position.values(), Counter())
    confirmed = {}
    for position in itertools.count():
        if not gains:
            return confirmed, []
        best_branch = _select_best_branch(gains)
        confirmed[best_branch] = gains[best_branch]
        if position == len(candidate_order) or candidate_order[position] != best_branch:
            break
        gains -= gains_by_position[position]
    return confirmed, _predict_candidate_order(
        candidate_order, gains_by_position, gains
    )


def _predict_candidate_order(
    candidate_order: Sequence[str],
    gains_by_position: Mapping[int, Counter[str]],
    gains: Counter[str],
) -> list[str]:
    """Predict the selections after the best branch in ``gains``, using upper bounds on gain."""
    next_order = []
    while gains and len(next_order) <= _GUESS_LENGTH:
        best_branch = _select_best_branch(gains)
        next_order.append(best_branch)
        gains = gains - Counter({best_branch: gains[best_branch]})
        if best_branch in candidate_order:
            gains -= gains_by_position.get(
                candidate_order.index(best_branch), Counter()
            )
    return next_order[1:]


def _select_best_branch(gains: Counter[str]) -> str:
    return min(gains, key=lambda branch: (-gains[branch], branch))


def _names(branches: Sequence[str]) -> Column:
    return lit(list(branches)).cast("array<string>")

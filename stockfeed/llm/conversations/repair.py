"""Select and apply the minimum-cost edits for each conversation."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_append, col, explode, lit, posexplode, rank

from stockfeed.llm.batches import make_sliced_udf
from stockfeed.llm.conversations.grammar import CHAT, REPAIRS, Grammar
from stockfeed.llm.conversations.pieces import FAULTS, group_conversations, with_faults
from stockfeed.storage.workspace import materialize

PIECE_BYTES = 4 << 20
METRICS = ("gaps", *FAULTS, "illegal", "cost")

# The edit graph uses about 1 KB of memory per turn.
_TURNS_PER_GRAPH = 1 << 15


@dataclass(frozen=True)
class Repair:
    """Repaired conversations: single-row ones in ``whole``, and any multi-row ones in ``split``.

    Each row is one ``piece`` of a ``conv_id``, with that piece's repaired ``turns``, ``METRICS``
    and segment of the ``audit`` string.
    """

    whole: DataFrame
    split: DataFrame | None

    def turns(self) -> DataFrame:
        """Return one row per repaired turn. Sort by ``piece`` and ``place`` within a ``conv_id``.

        Each row has the ``edit`` that produced it, its original ``turn`` number, and its ``role``
        and ``text``.
        """
        pieces = self.whole if self.split is None else self.whole.union(self.split)
        exploded = pieces.select(
            "conv_id", "piece", posexplode("turns").alias("place", "repaired")
        )
        return exploded.select("conv_id", "piece", "place", "repaired.*")


def repair_conversations(
    turns: DataFrame, grammar: Grammar = CHAT, piece_bytes: int = PIECE_BYTES
) -> Repair:
    """Edit rows of ``conv_id``, ``turn``, ``role`` and ``text`` so their roles match the grammar.

    Each conversation is sorted by turn (nulls first), role and text. A row is flagged with the first
    matching fault: *blank* (whitespace only), *duplicate* (same role and text as an earlier row) or
    *truncated* (not ending in ``.``, ``!`` or ``?``). Blank and duplicate rows are always deleted.
    ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid pairs of adjacent roles.

    The audit string has one letter per edit: Keep, Rerole, Delete or Insert (with empty text). Ties
    between minimum-cost repairs are broken by the lexicographically smallest audit string.

    Null roles and texts are treated as empty. Rows with a null id form one conversation, repeated
    rows count as duplicates, extra columns are ignored, and empty input gives empty results.
    Conversations over ``piece_bytes`` are split across tasks, with no effect on cost or audit.
    """
    whole, split = group_conversations(turns, piece_bytes)
    solver_input = with_faults(whole, grammar).withColumn(
        "end", lit(grammar.end_symbols[-1])
    )
    repaired = _apply_repairs(
        _with_repairs(solver_input, grammar, entries=1).withColumn("entry", lit(0))
    )
    if split is None:
        return Repair(repaired, None)
    pieces = materialize(with_faults(split, grammar))
    return Repair(
        repaired,
        materialize(
            _apply_repairs(pieces.join(_chain_repairs(pieces, grammar), "piece"))
        ),
    )


def _with_repairs(pieces: DataFrame, grammar: Grammar, entries: int) -> DataFrame:
    solve = partial(grammar.repairs, entries=entries)
    repairs_udf = make_sliced_udf(pieces.sparkSession, solve, REPAIRS, _TURNS_PER_GRAPH)
    return pieces.withColumn(
        "repairs", repairs_udf(array_append("symbols", col("end")))
    )


def _chain_repairs(pieces: DataFrame, grammar: Grammar) -> DataFrame:
    """Repair each piece for every ``entry`` state and ``end`` symbol, then select the best chain.

    Selection uses only the costs and ranks, which are smaller than the resulting audit string.
    """
    ends = explode(lit(list(grammar.end_symbols))).alias("end")
    solver_input = pieces.select("conv_id", "piece", "symbols", ends)
    options = materialize(
        _with_repairs(solver_input, grammar, len(grammar.steps)).drop("symbols")
    )
    # Solver ranks are only comparable within a batch, so rank each piece's few audit strings here.
    audit_window = Window.partitionBy("piece").orderBy("repair.edits.edit")
    selected = (
        options.select(
            "conv_id", "piece", "end", posexplode("repairs").alias("entry", "repair")
        )
        .select("*", "repair.cost", rank().over(audit_window).alias("rank"))
        .drop("repair")
        .groupBy("conv_id")
        .applyInArrow(_find_min_cost_chain, "piece bigint, end int, entry int")
    )
    return options.drop("conv_id").join(selected, ["piece", "end"])


def _find_min_cost_chain(options: pa.Table) -> pa.Table:
    """Select each piece's entry state and end symbol to minimize the conversation's total cost.

    Audit strings ending at a piece boundary are prefix-free, so the earliest piece breaks a tie.
    """
    options = options.sort_by(
        [(name, "ascending") for name in ("piece", "entry", "end")]
    )
    pieces, ends = (options[name].unique() for name in ("piece", "end"))
    shape = len(pieces), len(ends) - 1, len(ends)
    costs, ranks = (
        options[name].to_numpy().reshape(shape).copy() for name in ("cost", "rank")
    )

    cost_to_go = np.append(np.full(len(ends) - 1, np.inf), 0)
    for totals in costs[::-1]:
        totals += cost_to_go
        cost_to_go = np.append(totals.min(axis=1), np.inf)
    is_optimal = costs == costs.min(axis=2, keepdims=True)
    states = [0]
    for exit_states in (
        np.where(is_optimal, ranks, ranks.max() + 1).argmin(axis=2).tolist()
    ):
        states.append(exit_states[states[-1]])
    entries = pa.array(states[:-1], pa.int32())
    return pa.table({"piece": pieces, "end": ends.take(states[1:]), "entry": entries})


def _apply_repairs(pieces: DataFrame) -> DataFrame:
    turn_expr = """struct(
        e.edit,
        if(e.edit = 'I', NULL, rows[int(e.row)].turn) AS turn,
        coalesce(e.role, rows[int(e.row)].role) AS role,
        if(e.edit = 'I', '', rows[int(e.row)].text) AS text
    )"""
    selected = pieces.selectExpr(
        "*", "bigint(repairs[entry].cost) AS cost", "repairs[entry].edits AS edits"
    )
    return selected.selectExpr(
        "conv_id",
        "piece",
        *METRICS,
        "array_join(edits.edit, '') AS audit",
        f"transform(filter(edits, e -> e.edit != 'D'), e -> {turn_expr}) AS turns",
    )

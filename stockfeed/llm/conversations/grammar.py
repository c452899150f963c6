"""Define valid role sequences and build the edit graph used to repair conversations.

The graph has one layer per turn plus an end layer, each with one node per grammar state. A *symbol*
determines a layer's transitions. A turn's symbol encodes its role initial and its condition.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockfeed.llm.batches import list_array, sizes_to_offsets
from stockfeed.llm.conversations.least_paths import Graph, find_shortest_paths

SOUND, TRUNCATED, UNUSABLE = CONDITIONS = range(3)

EDITS = "array<struct<edit: string, role: string, row: bigint>>"
REPAIRS = f"array<struct<cost: double, edits: {EDITS}>>"

_MAX_STATES = 62


class _Arc(NamedTuple):
    letter: str
    role: str | None = None


@dataclass(frozen=True)
class Grammar:
    """A finite automaton over role initials, with a cost for each edit operation.

    Attributes:
        steps: The transition table: per state, the next state for each initial. Starts in state 0.
        final: The accepting states, in which a conversation may end.
        roles: The roles available when reassigning or inserting a turn.
        truncated: The penalty for keeping a truncated turn, on top of any role change cost.
    """

    steps: tuple[Mapping[str, int], ...]
    final: tuple[int, ...]
    roles: tuple[str, ...]
    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if self.insert < 1 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no cost may be negative"
            )
        if not 1 <= len(self.steps) <= _MAX_STATES:
            raise ValueError(f"a grammar has 1 to {_MAX_STATES} states")
        reachable = {0}
        for _ in self.steps:
            reachable |= {
                self.steps[x].get(role[0], x) for x in reachable for role in self.roles
            }
        if reachable.isdisjoint(self.final):
            raise ValueError(
                "the roles must suffice to write a conversation, if only an empty one"
            )

    @property
    def initials(self) -> list[str]:
        """The sorted role initials. Symbols index them from 1, with 0 for unknown initials."""
        return sorted(
            {initial for transitions in self.steps for initial in transitions}
        )

    @property
    def legal_pairs(self) -> set[str]:
        """The pairs of role initials that may appear consecutively."""
        return {
            x + y
            for transitions in self.steps
            for x, target in transitions.items()
            for y in self.steps[target]
        }

    @property
    def end_symbols(self) -> range:
        """One symbol per exit state at a piece boundary, then the end-of-conversation symbol."""
        first = (len(self.initials) + 1) * len(CONDITIONS)
        return range(first, first + len(self.steps) + 1)

    def repairs(self, symbols: pa.ListArray, entries: int) -> pa.ListArray:
        """Compute the ``REPAIRS`` of each symbol list from each of the first ``entries`` states.

        Each list contains turn symbols followed by an end symbol.
        """
        n_states = len(self.steps)
        offsets = sizes_to_offsets(symbols.value_lengths().to_numpy())
        first_layers = np.repeat(offsets[:-1], entries)
        starts = first_layers * n_states + np.tile(np.arange(entries), len(symbols))
        paths = find_shortest_paths(
            self._graph(symbols.flatten().to_numpy(), offsets), starts
        )
        labels, roles = (
            pa.array(values, pa.string()) for values in zip(*self._arcs, strict=True)
        )
        rows = paths.nodes // n_states - np.repeat(first_layers, paths.lengths)
        edits = pa.StructArray.from_arrays(
            [labels.take(paths.arcs), roles.take(paths.arcs), rows],
            ["edit", "role", "row"],
        )
        repairs = pa.StructArray.from_arrays(
            [paths.costs, list_array(edits, sizes_to_offsets(paths.lengths))],
            ["cost", "edits"],
        )
        return list_array(repairs, np.arange(len(symbols) + 1) * entries)

    def _graph(self, symbols: np.ndarray, offsets: np.ndarray) -> Graph:
        costs, next_states = (table[symbols] for table in self._moves)
        layers = np.arange(len(symbols))
        consumes_turn = np.isfinite(costs) & [arc.letter in "DKR" for arc in self._arcs]
        targets = (layers[:, None, None] + consumes_turn) * len(
            self.steps
        ) + next_states
        return Graph(
            costs.reshape(-1, len(self._arcs)),
            targets.reshape(-1, len(self._arcs)),
            letters=np.array([ord(arc.letter) for arc in self._arcs]),
            layers_left=np.repeat(offsets[1:], np.diff(offsets)) - layers - 1,
            width=len(self.steps),
        )

    @cached_property
    def _arcs(self) -> list[_Arc]:
        """The stop arc, followed by the Delete, Keep, Insert and Rerole arcs."""
        return [
            _Arc("\0"),
            _Arc("D"),
            _Arc("K"),
            *map(_Arc._make, product("IR", self.roles)),
        ]

    @cached_property
    def _moves(self) -> tuple[np.ndarray, np.ndarray]:
        """The cost and next-state tables, indexed by symbol, state and arc."""
        states = range(len(self.steps))
        turns = product([None, *self.initials], CONDITIONS)
        layers = [
            [self._turn_moves(state, *turn) for state in states] for turn in turns
        ]
        layers += [
            [self._end_moves(state, end) for state in states] for end in [*states, None]
        ]
        costs = np.full((len(layers), len(states), len(self._arcs)), math.inf)
        next_states = np.broadcast_to(np.array(states)[:, None], costs.shape).copy()
        for symbol, state in product(range(len(layers)), states):
            for arc, move in layers[symbol][state].items():
                index = symbol, state, self._arcs.index(arc)
                costs[index], next_states[index] = move
        return costs, next_states

    def _turn_moves(self, state: int, initial: str | None, condition: int) -> dict:
        moves = {_Arc("D"): (self.delete, state)} | self._with_roles(
            "I", self.insert, state
        )
        if condition != UNUSABLE:
            penalty = self.truncated * (condition == TRUNCATED)
            moves |= self._with_roles("R", self.rerole + penalty, state)
            if initial in self.steps[state]:
                moves[_Arc("K")] = penalty, self.steps[state][initial]
        return moves

    def _end_moves(self, state: int, exit_state: int | None) -> dict:
        """Return the moves available from ``state`` in an end layer.

        Insertions attach to the following turn, so none are allowed just before a piece boundary.
        """
        stop = {self._arcs[0]: (0, state)}
        if exit_state is not None:
            return stop if state == exit_state else {}
        return (
            stop if state in self.final else self._with_roles("I", self.insert, state)
        )

    def _with_roles(self, label: str, cost: int, state: int) -> dict:
        transitions = self.steps[state]
        return {
            _Arc(label, role): (cost, transitions[role[0]])
            for role in self.roles
            if role[0] in transitions
        }


# Empty, or an optional system turn followed by alternating user and assistant turns: (s?(ua)+)?
CHAT = Grammar(
    steps=({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}),
    final=(0, 3),
    roles=("user", "assistant"),
)

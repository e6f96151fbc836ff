"""Find the minimum-cost repair of a chat role sequence using dynamic programming over a finite automaton."""

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np

START = "start"
# Maps each state to its valid next roles.
ROLE_TRANSITIONS = {
    START: ("user", "system"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}


def min_plus_product(cost_matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of per-step cost matrices: the minimum total cost between each pair of states."""
    return reduce(
        lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), cost_matrices
    )


class TurnRepair(NamedTuple):
    """Edits to one turn: empty turns inserted before it, its assigned role, and whether it is merged or relabelled."""

    inserted: tuple[str, ...]
    role: str
    merged: bool
    relabelled: bool


@dataclass(frozen=True)
class TurnAutomaton:
    """Finite automaton whose state is the previous turn's role. Cost ties are broken in favour of roles listed first."""

    order: Mapping[str, Sequence[str]] = field(default_factory=ROLE_TRANSITIONS.copy)
    final_role: str = "assistant"
    merge_cost: float = 2
    insertion_cost: float = 3
    relabel_cost: float = 4.5

    @cached_property
    def states(self) -> list[str]:
        return [START, *(role for role in self.order if role != START)]

    def move(self, state: str, role: str, label: str | None) -> TurnRepair | None:
        """Return the cheapest repair assigning ``role`` to a ``label`` turn after ``state``, or None if impossible."""
        fillers = self._fillers(state, role)
        if role == state != START and (
            fillers is None or self.merge_cost <= self.insertion_cost * len(fillers)
        ):
            return TurnRepair((), role, True, label != role)
        return (
            None if fillers is None else TurnRepair(fillers, role, False, label != role)
        )

    def ending(self, state: str) -> tuple[str, ...] | None:
        """Return the roles of the empty turns needed to complete the conversation, or None if impossible."""
        fillers = self._fillers(state, self.final_role)
        return (
            ()
            if state == self.final_role
            else None if fillers is None else (*fillers, self.final_role)
        )

    def cost(self, merges: int, insertions: int, relabels: int) -> float:
        return float(
            merges * self.merge_cost
            + insertions * self.insertion_cost
            + relabels * self.relabel_cost
        )

    def step_costs(self, label: str | None) -> np.ndarray:
        """Return the state transition cost matrix for a turn with this label."""
        return self._step_costs[label if label in self.states[1:] else None]

    def transfer_costs(self, labels: Sequence[str | None]) -> np.ndarray:
        """Return the state transition cost matrix for a sequence of turns."""
        return min_plus_product(map(self.step_costs, labels))

    def cheapest_states(
        self,
        cost_matrices: Sequence[np.ndarray],
        start: int = 0,
        end: int | None = None,
    ) -> list[int]:
        """Return the minimum-cost state path from ``start`` to ``end``, including both (Viterbi algorithm).

        If ``end`` is None, choose the end state that minimises the total cost of a completed conversation.
        """
        costs = np.where(np.arange(len(self.states)) == start, 0, np.inf)
        backpointers = np.empty((len(cost_matrices), len(self.states)), np.uint8)
        for matrix, predecessors in zip(cost_matrices, backpointers):
            totals = costs[:, None] + matrix
            costs, predecessors[:] = totals.min(axis=0), totals.argmin(axis=0)
        path = [int((costs + self._ending_costs).argmin()) if end is None else end]
        for predecessors in backpointers[::-1]:
            path.append(int(predecessors[path[-1]]))
        return path[::-1]

    @cached_property
    def _step_costs(self) -> dict[str | None, np.ndarray]:
        def get_cost(repair):
            return (
                self.cost(repair.merged, len(repair.inserted), repair.relabelled)
                if repair
                else np.inf
            )

        return {
            label: np.array(
                [
                    [get_cost(self.move(state, role, label)) for role in self.states]
                    for state in self.states
                ]
            )
            for label in [None, *self.states[1:]]
        }

    @cached_property
    def _ending_costs(self) -> np.ndarray:
        endings = map(self.ending, self.states)
        return np.array(
            [
                np.inf if ending is None else self.cost(0, len(ending), 0)
                for ending in endings
            ]
        )

    def _fillers(self, state: str, role: str) -> tuple[str, ...] | None:
        """Return the intermediate roles on the shortest path from ``state`` to ``role``, or None if unreachable."""
        queue = deque([(state,)])
        while queue:
            path = queue.popleft()
            if role in self.order[path[-1]]:
                return path[1:]
            queue.extend(
                (*path, next_role)
                for next_role in self.order[path[-1]]
                if next_role not in path
            )
        return None

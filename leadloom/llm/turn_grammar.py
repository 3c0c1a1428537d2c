"""The conversation role grammar, `(s?(ua)+)?` over role initials, and minimum-cost edits to satisfy it.

A state is the role initial of the last retained turn. An edit script encodes each edit as two characters: the initial
of the operation (Delete, Insert, Keep or Rerole) and the resulting state. The operation determines that state, so
scripts sort in the same order as their operations.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

from leadloom.llm.audit_trails import Transition, find_min_cost_paths

START, END = "^", "$"
EXPECTED_NEXT_ROLE = {START: "u", "s": "u", "u": "a", "a": "u"}
# Insertions needed to complete a conversation from each state.
CLOSING_SCRIPTS = {START: "", "s": "IuIa", "u": "Ia", "a": ""}
# Each turn is encoded as two characters: its role initial and its defect code.
INITIALS, OTHER_INITIAL = ("s", "u", "a"), "?"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; a truncated turn adds the `truncated` penalty unless deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class EditPath(NamedTuple):
    """The minimum-cost edit `script` for a segment of turns, from state `entry` to state `exit`."""

    entry: str
    script: str
    exit: str
    cost: int


class TurnGrammar:
    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )
        self._costs = costs
        self._steps = {
            role
            + defect: {
                state: self._moves(state, role, defect) for state in EXPECTED_NEXT_ROLE
            }
            for role, defect in product(
                (*INITIALS, OTHER_INITIAL), (BLANK, DUPLICATE, TRUNCATED, SOUND)
            )
        }

    def passages(
        self, turns: Sequence[str], entry_states: Iterable[str]
    ) -> list[EditPath]:
        """Return the minimum-cost edit paths through a segment of turns, sorted by entry state and script.

        Every script ends with the edit of the last turn, so none is a prefix of another. Their sort order is
        therefore preserved when more edits are appended.
        """
        return sorted(
            EditPath(entry_state, bytes(path.letters).decode(), path.target, path.cost)
            for entry_state in entry_states
            for path in find_min_cost_paths(entry_state, map(self._steps.get, turns))
        )

    def choose(self, segments: Iterable[Iterable[tuple[str, str, int]]]) -> list[int]:
        """Return the index of the edit path to use for each segment so that the total cost is minimized.

        Each segment of the conversation lists its paths in order as (entry, exit, cost).
        """

        def iter_transition_tables() -> Iterator[dict[str, list[Transition]]]:
            for paths in segments:
                transitions = defaultdict(list)
                for path_index, (entry_state, exit_state, cost) in enumerate(paths):
                    transitions[entry_state].append(
                        Transition(exit_state, cost, [path_index])
                    )
                yield transitions
            insert_cost = self._costs.insert
            yield {
                state: [Transition(END, script.count("I") * insert_cost, [])]
                for state, script in CLOSING_SCRIPTS.items()
            }

        (best_path,) = find_min_cost_paths(START, iter_transition_tables())
        return best_path.letters

    def _moves(self, state: str, role: str, defect: str) -> list[Transition]:
        """Return the cheapest edit of one turn for each reachable state, optionally preceded by an insertion.

        Consecutive insertions only help at the end of a conversation, and an insertion before a deletion is better
        placed after it, so neither case is generated.
        """
        transitions = [Transition(state, self._costs.delete, f"D{state}".encode())]
        if defect not in (BLANK, DUPLICATE):
            penalty = self._costs.truncated * (defect == TRUNCATED)
            for prev_state, cost, script in (
                (state, 0, ""),
                (
                    EXPECTED_NEXT_ROLE[state],
                    self._costs.insert,
                    f"I{EXPECTED_NEXT_ROLE[state]}",
                ),
            ):
                expected = EXPECTED_NEXT_ROLE[prev_state]
                transitions.append(
                    Transition(
                        expected,
                        cost + penalty + self._costs.rerole,
                        f"{script}R{expected}".encode(),
                    )
                )
                if role == expected or (prev_state, role) == (START, "s"):
                    transitions.append(
                        Transition(role, cost + penalty, f"{script}K{role}".encode())
                    )
        return find_min_cost_paths(state, [{state: transitions}])

"""A shortest-path dynamic program that stores its audit trails as persistent linked lists.

Trails share common prefixes, so extending one needs no copy. Cost ties go to the lexicographically smaller trail,
and the first difference between two trails is found in logarithmic time.
"""

from collections.abc import Hashable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

# Base and modulus (a Mersenne prime) of the rolling hash.
BASE, MODULUS = 1_000_003, 2**61 - 1


class Trail:
    """A linked list of small integers ending in `letter`. `ancestors[k]` is 2**k nodes back (binary lifting)."""

    __slots__ = ("letter", "length", "hash", "ancestors")

    def __init__(self, before: "Trail | None" = None, letter: int = 0):
        self.letter = letter
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * BASE + letter + 1) % MODULUS if before else 0
        self.ancestors: list[Trail] = [before] if before else []
        for level in range(self.length.bit_length() - 1):
            self.ancestors.append(self.ancestors[level].ancestors[level])

    def letters(self) -> list[int]:
        reversed_letters, trail = [], self
        while trail.length:
            reversed_letters.append(trail.letter)
            trail = trail.ancestors[0]
        return reversed_letters[::-1]

    def prefix(self, length: int) -> "Trail":
        trail = self
        while trail.length > length:
            trail = trail.ancestors[(trail.length - length).bit_length() - 1]
        return trail

    def __lt__(self, other: "Trail") -> bool:
        """Compare lexicographically, using hashes to find the longest common prefix.

        Hashes can collide, so fall back to a full comparison unless the prefix is a shared node.
        """
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left is right:
            return self.length < other.length
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        if left.letter != right.letter and left.ancestors[0] is right.ancestors[0]:
            return left.letter < right.letter
        return self.letters() < other.letters()


class Transition(NamedTuple):
    """A transition to the `target` state, with its cost and the letters it appends to the trail."""

    target: Hashable
    cost: int
    letters: Sequence[int]


def find_min_cost_paths(
    start: Hashable, steps: Iterable[Mapping[Hashable, Iterable[Transition]]]
) -> list[Transition]:
    """Return the minimum-cost path from `start` through all steps to each reachable state.

    Each step maps states to their transitions. For correct tie-breaking, no trail may be a prefix of another
    that reaches the same state at the same cost.
    """
    best = {start: (0, Trail())}
    for step in steps:
        next_best = {}
        for state, (cost, trail) in best.items():
            for transition in step.get(state, ()):
                existing = next_best.get(transition.target)
                if existing is None or cost + transition.cost <= existing[0]:
                    candidate = (
                        cost + transition.cost,
                        reduce(Trail, transition.letters, trail),
                    )
                    next_best[transition.target] = (
                        min(existing, candidate) if existing else candidate
                    )
        best = next_best
    return [
        Transition(state, cost, trail.letters())
        for state, (cost, trail) in best.items()
    ]

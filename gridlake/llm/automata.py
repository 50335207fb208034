"""Probabilistic automata for credential formats, inferred from examples.

Implements ALERGIA (Carrasco and Oncina, "Learning Stochastic Regular Grammars by Means of a State
Merging Method", 1994). It builds a prefix tree from the examples and merges states whose suffix
distributions are indistinguishable under the Hoeffding bound. Transitions use character classes,
so a few examples suffice. Each state also counts individual characters, so literal prefixes are
still learned.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes used in credentials. Hexadecimal letters get their own classes.
CHAR_CLASSES = (
    digits,
    ascii_lowercase[:6],
    ascii_lowercase[6:],
    ascii_uppercase[:6],
    ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(CHAR_CLASSES)
END = ""

_CHAR_TO_CLASS = {
    char: char_class for char_class in CHAR_CLASSES for char in char_class
}

# One transition table per state, starting at state 0: character or END -> (log prob, next state).
Automaton = list[dict[str, tuple[float, int]]]


@dataclass(eq=False)
class _State:
    visits: int = 0
    leaves: Counter[str] = field(default_factory=Counter)
    characters: Counter[str] = field(default_factory=Counter)
    successors: dict[str, _State] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Infer an automaton from strings over `ALPHABET`; lower `significance` merges more states."""
    tolerance = math.sqrt(math.log(2 / significance) / 2)
    states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (parent, char_class, state)
        for parent in states
        for char_class, state in parent.successors.items()
        if state not in states
    ]:
        parent, char_class, state = max(frontier, key=lambda edge: edge[2].visits)
        if matches := [
            other for other in states if _are_compatible(other, state, tolerance)
        ]:
            parent.successors[char_class] = min(
                matches, key=lambda other: _state_distance(other, state)
            )
            _merge_states(parent.successors[char_class], state)
        else:
            states.append(state)
    return [_build_transitions(state, states) for state in states]


def log_likelihood(automaton: Automaton, token: str) -> float:
    """Return the log probability that the automaton generates exactly this token."""
    total, state = 0.0, 0
    for char in (*token, END):
        if char not in automaton[state]:
            return -math.inf
        log_prob, state = automaton[state][char]
        total += log_prob
    return total


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            char_class = _CHAR_TO_CLASS[char]
            state.visits += 1
            state.leaves[char_class] += 1
            state.characters[char] += 1
            if char_class not in state.successors:
                state.successors[char_class] = _State()
            state = state.successors[char_class]
        state.visits += 1
        state.leaves[END] += 1
    return root


def _state_distance(first: _State, second: _State) -> float:
    """Return the largest difference in two states' transition probabilities, including END."""
    return max(
        abs(first.leaves[symbol] / first.visits - second.leaves[symbol] / second.visits)
        for symbol in first.leaves.keys() | second.leaves.keys()
    )


def _are_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    pairs = [(state, subtree)]
    while pairs:
        first, second = pairs.pop()
        if second.visits <= tolerance**2:
            continue
        if _state_distance(first, second) > tolerance * (
            first.visits**-0.5 + second.visits**-0.5
        ):
            return False
        shared = first.successors.keys() & second.successors.keys()
        pairs.extend(
            (first.successors[symbol], second.successors[symbol]) for symbol in shared
        )
    return True


def _merge_states(state: _State, subtree: _State) -> None:
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.visits += source.visits
        target.leaves.update(source.leaves)
        target.characters.update(source.characters)
        for char_class, child in source.successors.items():
            if char_class in target.successors:
                pairs.append((target.successors[char_class], child))
            else:
                target.successors[char_class] = child


def _build_transitions(
    state: _State, states: list[_State]
) -> dict[str, tuple[float, int]]:
    transitions = (
        {END: (math.log(state.leaves[END] / state.visits), 0)}
        if state.leaves[END]
        else {}
    )
    for char_class, successor in state.successors.items():
        # Witten-Bell smoothing: more distinct characters seen in a class make unseen ones likelier.
        count = state.leaves[char_class]
        num_distinct = sum(c in state.characters for c in char_class)
        for char in char_class:
            prob = (state.characters[char] + num_distinct / len(char_class)) / (
                count + num_distinct
            )
            transitions[char] = (
                math.log(prob * count / state.visits),
                states.index(successor),
            )
    return transitions

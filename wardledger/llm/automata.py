"""Probabilistic automata for string formats, inferred by ALERGIA (Carrasco and Oncina, 1994).

Transitions are on character classes, so a few examples of a random key are enough. Each
transition also keeps per-character counts, which lets the model learn fixed prefixes.
"""

from __future__ import annotations

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache
from hashlib import blake2b
from itertools import accumulate

CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.=-",
)
ALPHABET = "".join(CHAR_CLASSES)
END = ""
SIGNIFICANCE = 0.001
_CHAR_TO_CLASS = {
    char: char_class for char_class in CHAR_CLASSES for char in char_class
}
_CLASS_PSEUDOCOUNT = 0.05
_ROOT = b""

PrefixCount = tuple[bytes, str, int]


@dataclass(frozen=True)
class Automaton:
    """A transition table from state and character (or ``END``) to (log-probability, next state)."""

    moves: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str) -> float:
        """Return the log-likelihood of a string over ``ALPHABET``."""
        total, state = 0.0, 0
        for char in value:
            log_prob, state = self.moves[state][char]
            total += log_prob
        return total + self.moves[state][END][0]


@dataclass(eq=False)
class _State:
    """A state with outgoing transition counts, by character class (or ``END``) and by character."""

    classes: Counter = field(default_factory=Counter)
    chars: Counter = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def infer_automaton(
    examples: Iterable[str], significance: float = SIGNIFICANCE
) -> Automaton:
    """Infer an automaton from examples in a single process; see ``infer_from_counts``."""
    return infer_from_counts(count_prefixes(examples), significance)


def count_prefixes(examples: Iterable[str]) -> list[PrefixCount]:
    """Count how often each character or ``END`` follows each character-class prefix.

    Counts are additive across partitions of the examples. Prefixes are keyed by a 128-bit hash,
    so the cost is linear rather than quadratic in example length.
    """
    counts = Counter()
    extend_hash = cache(_extend_prefix_hash)
    for example in examples:
        prefixes = accumulate(
            map(_CHAR_TO_CLASS.__getitem__, example), extend_hash, initial=_ROOT
        )
        counts.update(zip(prefixes, [*example, END], strict=True))
    return [(prefix, char, n) for (prefix, char), n in counts.items()]


def infer_from_counts(
    counts: Iterable[PrefixCount], significance: float = SIGNIFICANCE
) -> Automaton:
    """Build a prefix tree from the counts and merge states that are compatible by a Hoeffding test.

    Uses red-blue state merging: the most frequent blue (candidate) state is merged into the
    compatible red (finalized) state with the highest likelihood, or else promoted to red.
    """
    red_states = dict.fromkeys([_build_prefix_tree(counts)])
    while frontier := [
        (parent, symbol, child)
        for parent in red_states
        for symbol, child in sorted(parent.children.items())
        if child not in red_states
    ]:
        parent, symbol, blue = max(frontier, key=lambda edge: edge[2].classes.total())
        compatible = [
            red for red in red_states if _is_compatible(red, blue, significance)
        ]
        if compatible:
            parent.children[symbol] = max(
                compatible, key=lambda red: _subtree_log_likelihood(red, blue)
            )
            _merge_subtree(blue, into=parent.children[symbol])
        else:
            red_states[blue] = None
    return _compile(list(red_states))


def _extend_prefix_hash(prefix: bytes, symbol: str) -> bytes:
    return blake2b(prefix + symbol.encode(), digest_size=16).digest()


def _build_prefix_tree(counts: Iterable[PrefixCount]) -> _State:
    states = defaultdict(_State)
    for prefix, char, n in counts:
        state = states[prefix]
        symbol = _CHAR_TO_CLASS.get(char, END)
        state.classes[symbol] += n
        if symbol != END:
            state.chars[char] += n
            if symbol not in state.children:
                state.children[symbol] = states[_extend_prefix_hash(prefix, symbol)]
    return states[_ROOT]


def _is_compatible(red_state: _State, subtree: _State, significance: float) -> bool:
    scale = math.sqrt(math.log(2 / significance) / 2)
    pairs = [(red_state, subtree)]
    while pairs:
        left, right = pairs.pop()
        n_left = left.classes.total()
        n_right = right.classes.total()
        bound = scale * (n_left**-0.5 + n_right**-0.5)
        if bound >= 1:
            continue
        for symbol in left.classes.keys() | right.classes.keys():
            if (
                abs(left.classes[symbol] / n_left - right.classes[symbol] / n_right)
                > bound
            ):
                return False
        shared_symbols = left.children.keys() & right.children.keys()
        pairs += [
            (left.children[symbol], right.children[symbol]) for symbol in shared_symbols
        ]
    return True


def _subtree_log_likelihood(red_state: _State, subtree: _State) -> float:
    """Return the log-likelihood of the subtree's suffixes, starting from ``red_state``."""
    total = 0.0
    pairs = [(red_state, subtree)]
    sink = _State()
    while pairs:
        model, data = pairs.pop()
        total += sum(
            n * math.log(_transition_probability(model, symbol))
            for symbol, n in data.classes.items()
        )
        pairs += [
            (model.children.get(key, sink), child)
            for key, child in data.children.items()
        ]
    return total


def _merge_subtree(subtree: _State, into: _State) -> None:
    pairs = [(into, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.classes.update(source.classes)
        target.chars.update(source.chars)
        for symbol, child in source.children.items():
            if symbol in target.children:
                pairs.append((target.children[symbol], child))
            else:
                target.children[symbol] = child


def _transition_probability(state: _State, symbol: str) -> float:
    n_outcomes = len(CHAR_CLASSES) + 1
    return (state.classes[symbol] + _CLASS_PSEUDOCOUNT) / (
        state.classes.total() + _CLASS_PSEUDOCOUNT * n_outcomes
    )


def _compile(states: list[_State]) -> Automaton:
    """Build the transition table. Unseen transitions go to a sink state, uniform over classes."""
    sink = _State()
    state_ids = {state: index for index, state in enumerate([*states, sink])}

    def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
        table = {END: (math.log(_transition_probability(state, END)), state_ids[sink])}
        for char, symbol in _CHAR_TO_CLASS.items():
            char_prob = (state.chars[char] + 0.5) / (
                state.classes[symbol] + 0.5 * len(symbol)
            )
            target = state.children.get(symbol, sink)
            table[char] = (
                math.log(_transition_probability(state, symbol) * char_prob),
                state_ids[target],
            )
        return table

    return Automaton([build_transitions(state) for state in state_ids])

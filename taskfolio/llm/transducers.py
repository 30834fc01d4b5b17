"""Deterministic weighted finite-state transducers, and an abusive-clause grammar built from them.

Each transition consumes one input symbol and emits one output symbol and a weight. Weights multiply
under composition, and the weights of all matches in a clause are summed.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, reduce
from itertools import accumulate

import numpy as np

Symbol = IntEnum(
    "Symbol",
    "WORD INSULT INTENSIFIER VIOLENCE INTENT TARGET NEGATION REPORT QUOTE END ATTACK",
    start=0,
)
"""A token's role in a clause. ``END`` closes a clause, and only transducers emit ``ATTACK``."""

Arc = tuple[Hashable, Symbol, float]

# Multipliers applied to the weight of an attack.
INTENSIFIER_WEIGHT = 1.5
THREAT_WEIGHT = 2.0
NO_INTENT_WEIGHT = 0.25
NEGATION_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.15
TARGETED_WEIGHT = 2.0

# Number of following words in the scope of an intent marker, a violent verb or a negation.
INTENT_WINDOW = 4
VIOLENCE_WINDOW = 1
NEGATION_WINDOW = 4


@dataclass(frozen=True)
class Transducer:
    """A transducer whose ``arc(state, symbol)`` returns ``(next state, output symbol, weight)``."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose this transducer with ``other``, which consumes this one's output."""

        def composed_arc(states: tuple, symbol: Symbol) -> Arc:
            first_state, intermediate, first_weight = self.arc(states[0], symbol)
            second_state, output, second_weight = other.arc(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), composed_arc)

    def tabulate(self) -> ArcTable:
        """Build the transition table for all reachable states, with the start state at index 0."""
        states, rows = [self.start], []
        for state in states:
            arcs = [self.arc(state, symbol) for symbol in Symbol]
            states.extend(
                dict.fromkeys(dest for dest, _, _ in arcs if dest not in states)
            )
            rows.append(
                [(states.index(dest), output, weight) for dest, output, weight in arcs]
            )
        successors, outputs, weights = np.array(rows).transpose(2, 0, 1)
        return ArcTable(
            successors.astype(int).tolist(), outputs.astype(np.uint8), weights
        )


@dataclass(frozen=True)
class ArcTable:
    """A transducer's transition tables, with one row per state and one column per input symbol."""

    successors: list[list[int]]
    written: np.ndarray
    weights: np.ndarray

    def run(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and weight for each input symbol."""
        path = accumulate(
            symbols.tolist(),
            lambda state, symbol: self.successors[state][symbol],
            initial=0,
        )
        states = np.fromiter(path, np.int32, len(symbols))
        return self.written[states, symbols], self.weights[states, symbols]


@cache
def clause_grammar() -> ArcTable:
    """Build the grammar that emits a weighted ``ATTACK`` for each insult or threat.

    ``END`` carries the clause-level multiplier and resets to the start state, so clauses can be
    concatenated without affecting each other.
    """
    transducers = [
        Transducer(False, _insult_arc),
        Transducer((0, 0, False), _threat_arc),
        Transducer(0, _negation_arc),
        Transducer((False, False), _reported_speech_arc),
        Transducer(False, _target),
    ]
    return reduce(Transducer.then, transducers).tabulate()


def _insult_arc(intensified: bool, symbol: Symbol) -> Arc:
    """Emit ``ATTACK`` for an insult, upweighted after an intensifier or another insult."""
    if symbol == Symbol.INSULT:
        return True, Symbol.ATTACK, INTENSIFIER_WEIGHT if intensified else 1.0
    return symbol == Symbol.INTENSIFIER, symbol, 1.0


def _threat_arc(state: tuple[int, int, bool], symbol: Symbol) -> Arc:
    """Emit ``ATTACK`` when a violent verb targets a person, upweighted after an intent marker."""
    intent_window, violence_window, has_intent = state
    if symbol == Symbol.TARGET and violence_window:
        return (
            (0, 0, False),
            Symbol.ATTACK,
            TARGETED_WEIGHT * (THREAT_WEIGHT if has_intent else NO_INTENT_WEIGHT),
        )
    if symbol == Symbol.VIOLENCE:
        return (0, VIOLENCE_WINDOW, intent_window > 0), symbol, 1.0
    if symbol == Symbol.INTENT:
        return (INTENT_WINDOW, 0, False), symbol, 1.0
    if symbol == Symbol.END:
        return (0, 0, False), symbol, 1.0
    return (
        (
            max(intent_window - 1, 0),
            max(violence_window - 1, 0),
            has_intent and violence_window > 1,
        ),
        symbol,
        1.0,
    )


def _negation_arc(reach: int, symbol: Symbol) -> Arc:
    """Downweight attacks within ``NEGATION_WINDOW`` tokens after a negation."""
    if symbol in (Symbol.NEGATION, Symbol.END):
        return NEGATION_WINDOW if symbol == Symbol.NEGATION else 0, symbol, 1.0
    return (
        max(reach - 1, 0),
        symbol,
        NEGATION_WEIGHT if reach and symbol == Symbol.ATTACK else 1.0,
    )


def _reported_speech_arc(state: tuple[bool, bool], symbol: Symbol) -> Arc:
    """Downweight attacks after a reporting verb or inside quotes, as they are not the author's."""
    is_reported, in_quotes = state
    if symbol == Symbol.END:
        return (False, False), symbol, 1.0
    next_state = is_reported or symbol == Symbol.REPORT, in_quotes != (
        symbol == Symbol.QUOTE
    )
    return (
        next_state,
        symbol,
        (
            REPORTED_SPEECH_WEIGHT
            if (is_reported or in_quotes) and symbol == Symbol.ATTACK
            else 1.0
        ),
    )


def _target(addressed: bool, symbol: Symbol) -> Arc:
    """Upweight a clause that addresses a person, whether before or after its attacks."""
    if symbol == Symbol.END:
        return False, symbol, TARGETED_WEIGHT if addressed else 1.0
    return addressed or symbol == Symbol.TARGET, symbol, 1.0

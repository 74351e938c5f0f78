"""Pattern grammar for abusive language: five weighted transducers composed to score a clause.

A clause is encoded as a string with one symbol per word. The insult and threat transducers rewrite
one word to ``MATCH``; the target, negation and reported-speech transducers adjust the weight based
on its context. Weights multiply along a path, and the highest-weight path gives the score. An
insult with no modifiers has weight 1.
"""

import re
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, reduce

INSULT, SLIGHT, HARM, INTENT, TARGET, NEGATION, REPORT = "ISHVTNR"
OTHER, BREAK, MATCH = "w.!"

# English lexicon by word class. A SLIGHT is a mild insult, offensive only when aimed at someone.
# Words that are common in other languages, such as "die" and "no", are excluded.
WORD_CLASSES = {
    INSULT: """asshole assholes bastard bastards bitch cretin cretins dimwit dumbass halfwit idiot
        idiots imbecile imbeciles jackass loser losers moron morons nitwit scum scumbag scumbags""",
    SLIGHT: """brainless clown clowns coward creep disgusting dumb filth filthy fool fools freak
        garbage ignorant jerk liar pathetic pig pigs stupid trash ugly useless vermin worthless""",
    HARM: """beat burn choke destroy drown hang hurt kill killed murder punch rape shoot shot
        slaughter smash stab strangle torture""",
    INTENT: "deserve deserves go going gonna hope i'll must should wanna want we'll will",
    TARGET: """he's her him she's them they're you you'll you're your yours yourself
        yourselves""",
    NEGATION: """ain't aren't didn't doesn't don't hardly isn't neither never nobody nor not
        shouldn't wasn't weren't won't wouldn't""",
    REPORT: """accused alleged called calling calls claimed claims quoted reported said says
        shouted testified threatened told wrote yelled""",
    BREAK: "although but however whereas . ! ? ;",
}

_SHORT_RANGE_WORDS = 4
_LONG_RANGE_WORDS = 8
_MAX_CACHED_LENGTH = 64
_MAX_STACKED_INSULTS = 4

Arc = tuple[Hashable, str, float]


@dataclass(frozen=True)
class GrammarWeights:
    """Multipliers that each grammar pattern applies to the weight of a clause."""

    insult: float = 1.0
    slight: float = 0.4
    threat: float = 1.0
    harm: float = 0.3
    aimed: float = 4.0
    negated: float = 0.05
    reported: float = 0.1


@dataclass(frozen=True)
class Transducer:
    """A weighted finite-state transducer.

    ``arcs(state, symbol)`` returns each transition as ``(next state, output symbol, weight)``.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    accepts: Callable[[Hashable], bool] = lambda state: True

    def then(self, other: "Transducer") -> "Transducer":
        """Return the lazy composition that feeds this transducer's output into ``other``."""

        @cache
        def arcs(state: tuple, symbol: str) -> list[Arc]:
            return [
                ((left_state, right_state), output, left_weight * right_weight)
                for left_state, intermediate, left_weight in self.arcs(state[0], symbol)
                for right_state, output, right_weight in other.arcs(
                    state[1], intermediate
                )
            ]

        def accepts(state: tuple) -> bool:
            return self.accepts(state[0]) and other.accepts(state[1])

        return Transducer((self.start, other.start), arcs, accepts)

    def best_weight(self, symbols: str) -> float:
        """Return the weight of the best accepting path, or 0 if there is none."""
        state_weights = {self.start: 1.0}
        for symbol in symbols:
            prev_weights, state_weights = state_weights, {}
            for state, weight in prev_weights.items():
                for next_state, _, arc_weight in self.arcs(state, symbol):
                    state_weights[next_state] = max(
                        state_weights.get(next_state, 0.0), weight * arc_weight
                    )
        return max(
            (weight for state, weight in state_weights.items() if self.accepts(state)),
            default=0,
        )


def build_insult_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally matches an ``INSULT`` or ``SLIGHT``.

    The weight scales linearly with their count in the clause, up to ``_MAX_STACKED_INSULTS``.
    """
    head_weights = {INSULT: weights.insult, SLIGHT: weights.slight}

    def arcs(insult_count: int, symbol: str) -> Iterator[Arc]:
        yield insult_count, symbol, 1.0
        if symbol in head_weights and not insult_count:
            yield 1, MATCH, head_weights[symbol]
        elif symbol in head_weights and insult_count < _MAX_STACKED_INSULTS:
            yield insult_count + 1, symbol, (insult_count + 1) / insult_count

    return Transducer(0, arcs)


def build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally matches a ``HARM`` verb.

    The verb is weighted as a threat if it closely follows an ``INTENT`` word. Only paths with
    exactly one match are accepted.
    """

    def arcs(state: tuple[bool, int], symbol: str) -> Iterator[Arc]:
        matched, intent_window = state
        if symbol != MATCH:
            yield (
                matched,
                _SHORT_RANGE_WORDS if symbol == INTENT else max(intent_window - 1, 0),
            ), symbol, 1.0
        if symbol == MATCH and not matched:
            yield (True, 0), MATCH, 1.0
        if symbol == HARM and not matched:
            yield (True, 0), MATCH, weights.threat if intent_window else weights.harm

    return Transducer((False, 0), arcs, lambda state: state[0])


def build_target_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that boosts a match once if a ``TARGET`` is shortly before or after it."""
    counterparts = {TARGET: MATCH, MATCH: TARGET}

    def arcs(state: tuple[str, int] | None, symbol: str) -> Iterator[Arc]:
        if state is None:
            yield None, symbol, 1.0
        elif symbol == state[0] and state[1]:
            yield None, symbol, weights.aimed
        elif symbol in counterparts:
            yield (counterparts[symbol], _SHORT_RANGE_WORDS + 1), symbol, 1.0
        else:
            yield (state[0], max(state[1] - 1, 0)), symbol, 1.0

    return Transducer((MATCH, 0), arcs)


def build_scope_transducer(trigger: str, window_size: int, factor: float) -> Transducer:
    """Build a transducer that scales a match by ``factor`` when it is in a trigger's scope.

    The scope is the ``window_size`` words that follow a ``trigger`` symbol.
    """

    def arcs(remaining: int, symbol: str) -> Iterator[Arc]:
        weight = factor if remaining and symbol == MATCH else 1.0
        yield (
            window_size if symbol == trigger else max(remaining - 1, 0)
        ), symbol, weight

    return Transducer(0, arcs)


@cache
def clause_scorer(weights: GrammarWeights) -> Callable[[str], float]:
    """Compose the grammar into a function that maps a clause's symbols to its weight."""
    transducers = (
        build_insult_transducer(weights),
        build_threat_transducer(weights),
        build_target_transducer(weights),
        build_scope_transducer(NEGATION, _SHORT_RANGE_WORDS, weights.negated),
        build_scope_transducer(REPORT, _LONG_RANGE_WORDS, weights.reported),
    )
    score = reduce(Transducer.then, transducers).best_weight
    cached_score = lru_cache(1 << 16)(score)
    # Long clauses are unlikely to repeat, so caching them would only waste memory.
    return lambda clause: (
        cached_score(clause) if len(clause) <= _MAX_CACHED_LENGTH else score(clause)
    )


_HEAD_WORD_PATTERN = re.compile(f"[{INSULT}{SLIGHT}{HARM}]")
_LONG_GAP_PATTERN = re.compile(f"{OTHER}{{{_LONG_RANGE_WORDS},}}")
_CLAUSE_PATTERN = re.compile(f"[^{BREAK}{OTHER}][^{BREAK}]*")


def extract_candidate_clauses(symbols: str) -> list[str]:
    """Return the clauses of a text that contain a word the grammar can match.

    Unpunctuated text is split only at gaps too long for any pattern to span.
    """
    if not _HEAD_WORD_PATTERN.search(symbols):
        return []
    return list(
        filter(
            _HEAD_WORD_PATTERN.search,
            _CLAUSE_PATTERN.findall(_LONG_GAP_PATTERN.sub(BREAK, symbols)),
        )
    )

"""A weighted pattern grammar for abusive clauses, composed from five small transducers.

A lexicon maps a clause's tokens to word classes. The insult and threat transducers rewrite class
patterns as matches. The target, negation and reported-speech transducers then flag and reweight the
matches in their scope, so "you are an idiot", "you are not an idiot" and "they called me an idiot"
get different weights from the same cue.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import numpy as np
import regex

from lockweave.llm.text import Characters
from lockweave.llm.transducers import Arc, Transducer

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+(?:['’][\p{L}]+)*"
# A lexicon entry ending in this wildcard is a stem that matches any word with that prefix.
SUFFIX_WILDCARD = "*"
SHORTEST_STEM, LONGEST_STEM = 3, 12

# Common English words and punctuation by class. Labelled documents add insults in any language.
WORD_CLASSES = {
    "insult": """asshole assholes bastard bastards bitch bitches clown clowns coward cretin
        degenerate dickhead dimwit disgusting dumb dumbass filth fool fools freak fucker halfwit
        idiot idiotic idiots imbecile jackass jerk loser losers lowlife moron moronic morons
        motherfucker pathetic prick scum scumbag shithead slut stupid trash twat vermin vile wanker
        whore worthless""",
    "harm": "beat behead choke destroy hurt kill lynch murder punch shoot stab strangle torture",
    "fate": "bleed burn die hang rot suffer",
    "intent": "deserve deserves go going gonna hope i'll must shall should want we'll will",
    "target": """he he's her him she she's them they they're u you you'll you're your yourself
        yourselves""",
    "negation": """ain't aren't can't cannot didn't doesn't don't isn't neither never no nobody nor
        not shouldn't wasn't weren't won't wouldn't""",
    "report": """according accused alleged called claimed claims quoted reported said says shouted
        testified threatened told tweeted wrote yelled""",
    "emphasis": "absolute bloody complete damn fucking really so such total totally utter very",
    "link": "a all am an are be is just of the to was were",
    "pause": ", : although but however yet",
}

_CLAUSE_DELIMITERS = [ord(char) for char in "\n.!?;。！？"]
_TOKEN_PATTERN = regex.compile(
    rf"""({WORD_PATTERN}|[,:])|(?<!\w)(["“„«‘'])(?=\w)|["”“»’']"""
)
_ALPHABET = (*WORD_CLASSES, "word", "quote", "unquote")
_FILLERS = ("link", "emphasis", "intent", "negation")
# Number of non-filler words after a trigger word before its scope ends.
_SCOPE_WORDS = 3


class Match(NamedTuple):
    """An insult or threat match, with context flags set by downstream transducers."""

    kind: str
    aimed: bool = False
    negated: bool = False
    reported: bool = False


@dataclass(frozen=True)
class Weights:
    """Arc weights, relative to an insult with no modifiers."""

    aimed: float = 3.0
    negated: float = 0.1
    reported: float = 0.2
    emphasised: float = 1.25
    threat: float = 1.5
    without_intent: float = 0.2
    without_victim: float = 0.1


def compose_grammar(weights: Weights) -> Transducer:
    """Compose the five transducers into a single transducer."""

    def match_insult(emphasised: bool, symbol: str) -> Arc:
        if symbol == "insult":
            return True, Match("insult"), weights.emphasised if emphasised else 1.0
        return symbol == "emphasis" or emphasised and symbol == "link", symbol, 1.0

    def match_threat(state: tuple[int, int], symbol: str | Match) -> Arc:
        intent_scope, harm_scope = state
        if symbol == "target" and harm_scope:
            weight = weights.threat * (1.0 if intent_scope else weights.without_intent)
            return (0, 0), Match("threat", aimed=True), weight
        if symbol == "fate" and intent_scope:
            return (0, 0), Match("threat"), weights.threat
        if symbol == "harm":
            return (intent_scope, 1), symbol, 1.0
        return (
            (
                _remaining_scope(intent_scope, symbol, "intent"),
                _remaining_scope(harm_scope, symbol, "harm"),
            ),
            symbol,
            1.0,
        )

    def mark_targeted(scope: int, symbol: str | Match) -> Arc:
        if not isinstance(symbol, Match):
            return _remaining_scope(scope, symbol, "target"), symbol, 1.0
        if scope or symbol.aimed:
            return scope, symbol._replace(aimed=True), weights.aimed
        return scope, symbol, weights.without_victim if symbol.kind == "threat" else 1.0

    def mark_negated(scope: int, symbol: str | Match) -> Arc:
        if scope and isinstance(symbol, Match):
            return scope, symbol._replace(negated=True), weights.negated
        return _remaining_scope(scope, symbol, "negation"), symbol, 1.0

    def mark_reported_speech(in_scope: bool, symbol: str | Match) -> Arc:
        if in_scope and isinstance(symbol, Match):
            return True, symbol._replace(reported=True), weights.reported
        return (
            symbol in ("report", "quote") or in_scope and symbol != "unquote",
            symbol,
            1.0,
        )

    return (
        Transducer(False, match_insult)
        .then(Transducer((0, 0), match_threat))
        .then(Transducer(0, mark_targeted))
        .then(Transducer(0, mark_negated))
        .then(Transducer(False, mark_reported_speech))
    )


def _remaining_scope(remaining: int, symbol: str | Match, trigger: str) -> int:
    """Return the number of words left in the last ``trigger``'s scope after reading ``symbol``."""
    if symbol == trigger:
        return _SCOPE_WORDS
    if symbol in ("pause", "report", "quote", "unquote"):
        return 0
    return remaining if symbol in _FILLERS else max(remaining - 1, 0)


def lexicon_lookup_keys(word: str) -> list[str]:
    """Return the lexicon keys that would match a word, most specific first."""
    stem_lengths = range(min(len(word), LONGEST_STEM), SHORTEST_STEM - 1, -1)
    return [word, *(word[:length] + SUFFIX_WILDCARD for length in stem_lengths)]


class Clause(NamedTuple):
    """Weighted matches in the character span ``[start, end)`` of the text at index ``row``."""

    row: int
    start: int
    end: int
    matches: list[tuple[Match, float]]


class ClauseMatcher:
    """Runs the composed grammar on clauses. ``insults`` maps each word or stem to its strength."""

    def __init__(self, insults: Mapping[str, float], weights: Weights):
        self._arcs = compose_grammar(weights).tabulate(_ALPHABET)
        self._insults = dict(insults)
        self._beginnings = {cue[:SHORTEST_STEM] for cue in insults}
        self._classes = {
            word: word_class
            for word_class, words in WORD_CLASSES.items()
            if word_class != "insult"
            for word in words.split()
        }
        self._cues = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in [
            *insults,
            *WORD_CLASSES["harm"].split(),
            *WORD_CLASSES["fate"].split(),
        ]:
            self._cues.add_word(cue.removesuffix(SUFFIX_WILDCARD))
        self._cues.make_automaton()

    def clauses(self, characters: Characters) -> Iterator[Clause]:
        """Yield matching clauses. Only clauses with a word that starts with a cue can match."""
        text = characters.joined
        hits = [
            end
            for end, length in self._cues.iter(text)
            if not text[end - length].isalpha()
        ]
        boundaries = np.concatenate(
            ([-1], np.flatnonzero(np.isin(characters.codes, _CLAUSE_DELIMITERS)))
        )
        end_indices = np.unique(np.searchsorted(boundaries, hits))
        rows = np.searchsorted(characters.bounds, boundaries[end_indices], "right") - 1
        spans = np.stack(
            (
                rows,
                characters.bounds[rows],
                boundaries[end_indices - 1] + 1,
                boundaries[end_indices],
            )
        )
        for row, row_offset, start, end in spans.T.tolist():
            if matches := self._transduce(text[start:end]):
                yield Clause(row, start - row_offset, end - row_offset, matches)

    def _transduce(self, clause: str) -> list[tuple[Match, float]]:
        state, matches = 0, []
        for word, opening_quote in _TOKEN_PATTERN.findall(clause):
            quote_symbol = "quote" if opening_quote else "unquote"
            symbol, strength = self._classify(word) if word else (quote_symbol, 1.0)
            state, output, weight = self._arcs[state][symbol]
            if not isinstance(output, str):
                matches.append((output, strength * weight))
        return matches

    def _classify(self, word: str) -> tuple[str, float]:
        if word_class := self._classes.get(word.replace("’", "'")):
            return word_class, 1.0
        if word[:SHORTEST_STEM] in self._beginnings:
            for key in lexicon_lookup_keys(word):
                if key in self._insults:
                    return "insult", self._insults[key]
        return "word", 1.0

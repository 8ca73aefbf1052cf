"""Fuzzy matching of words against a lexicon.

Intersecting a Levenshtein automaton with the lexicon's trie gives an NFA with states (trie node,
edit count). The DFA is built lazily by subset construction, so a cached transition costs one table
lookup per character, and matching is vectorized over a batch of words.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

from shopdex.llm.text import Spans

STEM_WILDCARD = "*"
MAX_EDITS = 2

# Maps leetspeak digits to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457", "oieast")
# The DFA state cache is cleared when it exceeds this size, to bound memory usage.
_MAX_STATES = 100_000
_DEAD, _START, _UNSEEN = 0, 1, -1
_FOREIGN, _ANY, _NOTHING = 0, -1, -2

# NFA state: (trie node, edit count, character required to complete a pending transposition).
_Position = tuple[int, int, int]


def allowed_edits(term: str) -> int:
    """Return the maximum edit distance for a term.

    Stems must match exactly, as must short terms, which are one edit away from too many words.
    """
    return 0 if term.endswith(STEM_WILDCARD) else (len(term) >= 5) + (len(term) >= 8)


class Lexicon:
    """Fuzzy matcher for lowercase terms. A stem (ending in ``*``) prefix-matches any longer word.

    An edit is an insertion, deletion, substitution or adjacent transposition. An exact match takes
    precedence, then the longest stem, then the lowest edit distance; ties go to the first term.
    """

    def __init__(self, terms: Sequence[str]):
        self.terms = terms
        normalized_terms = [
            term.removesuffix(STEM_WILDCARD).translate(_LEETSPEAK_TABLE)
            for term in terms
        ]
        codes = {
            ord(letter): n
            for n, letter in enumerate(sorted(set("".join(normalized_terms))), 1)
        }
        self._width = len(codes) + 1
        codes |= {
            digit: codes.get(letter, _FOREIGN)
            for digit, letter in _LEETSPEAK_TABLE.items()
        }
        self._codes = np.full(max(codes) + 2, _FOREIGN)
        self._codes[list(codes)] = list(codes.values())
        self._reach = max(map(len, normalized_terms), default=0) + MAX_EDITS + 1

        self._children: list[dict[int, int]] = [{}]
        self._budgets, self._term_at = [MAX_EDITS], {}
        for term_id, (term, normalized) in enumerate(zip(terms, normalized_terms)):
            self._insert(term_id, term, [codes[ord(letter)] for letter in normalized])
        self._forget_states()

    def match(self, letters: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's matching term index (-1 if none) and edit distance."""
        if len(self._states) > _MAX_STATES:
            self._forget_states()
        final_states = np.full(len(words), _START)
        active = np.arange(len(words))
        states = final_states.copy()
        offsets = words.starts
        ends = words.ends
        for _ in range(self._reach):
            codes = self._codes.take(letters[offsets], mode="clip")
            final_states[active] = states = self._advance(states, codes)
            live = np.flatnonzero((states != _DEAD) & (offsets + 1 < ends))
            active = active[live]
            states = states[live]
            offsets = offsets[live] + 1
            ends = ends[live]
        term_ids, edits = self._verdicts[final_states].T
        return term_ids, edits

    def _insert(self, term_id: int, term: str, path: list[int]) -> None:
        node, is_stem = 0, term.endswith(STEM_WILDCARD)
        for code in path + [_ANY] * is_stem:
            if code not in self._children[node]:
                self._children[node][code] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
            node = self._children[node][code]
            self._budgets[node] = max(self._budgets[node], allowed_edits(term))
        if is_stem:
            self._children[node][_ANY] = node
        self._term_at.setdefault(node, term_id)

    def _forget_states(self) -> None:
        self._states: list[frozenset[_Position]] = []
        self._numbers: dict[frozenset[_Position], int] = {}
        self._moves = np.empty((0, self._width), np.int32)
        self._verdicts = np.empty((0, 2), np.int32)
        self._number(frozenset())
        self._number(self._closure([(0, 0, _NOTHING)]))

    def _advance(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        transitions = states * self._width + codes
        next_states = self._moves.take(transitions)
        cache_misses = np.flatnonzero(next_states == _UNSEEN)
        for transition in np.unique(transitions[cache_misses]).tolist():
            state, code = divmod(transition, self._width)
            next_state = self._number(
                self._closure(list(self._read(self._states[state], code)))
            )
            self._moves[state, code] = next_state
        next_states[cache_misses] = self._moves.take(transitions[cache_misses])
        return next_states

    def _read(self, state: frozenset[_Position], code: int) -> Iterator[_Position]:
        for node, edits, pending in state:
            if pending != _NOTHING:
                if pending == code:
                    yield node, edits, _NOTHING
                continue
            yield node, edits + 1, _NOTHING
            for label, child in self._children[node].items():
                yield child, edits + (label not in (code, _ANY)), _NOTHING
                if code in self._children[child]:
                    yield self._children[child][code], edits + 1, label

    def _closure(self, positions: list[_Position]) -> frozenset[_Position]:
        """Compute the epsilon closure over deletions, keeping minimum edit counts within budget."""
        min_edits: dict[tuple[int, int], int] = {}
        for node, edits, pending in positions:
            if edits < min_edits.get((node, pending), self._budgets[node] + 1):
                min_edits[node, pending] = edits
                if pending == _NOTHING:
                    positions += [
                        (c, edits + 1, pending) for c in self._children[node].values()
                    ]
        return frozenset(
            (node, edits, pending) for (node, pending), edits in min_edits.items()
        )

    def _number(self, state: frozenset[_Position]) -> int:
        if state not in self._numbers:
            state_id = self._numbers[state] = len(self._states)
            self._states.append(state)
            if state_id == len(self._moves):
                padding = ((0, state_id + 1), (0, 0))
                self._moves = np.pad(self._moves, padding, constant_values=_UNSEEN)
                self._verdicts = np.pad(self._verdicts, padding)
            self._verdicts[state_id] = self._best_term(state)
        return self._numbers[state]

    def _best_term(self, state: frozenset[_Position]) -> tuple[int, int]:
        def sort_key(candidate: tuple[int, int]) -> tuple:
            term_id, edits = candidate
            is_stem = self.terms[term_id].endswith(STEM_WILDCARD)
            return edits, is_stem, -len(self.terms[term_id]) * is_stem, term_id

        completed = [
            (node, edits) for node, edits, pending in state if pending == _NOTHING
        ]
        candidates = [
            (self._term_at[node], edits)
            for node, edits in completed
            if node in self._term_at
        ]
        matches = [
            (n, edits)
            for n, edits in candidates
            if edits <= allowed_edits(self.terms[n])
        ]
        return min(matches, key=sort_key, default=(-1, 0))


@lru_cache(maxsize=2)
def load_lexicon(terms: tuple[str, ...]) -> Lexicon:
    """Return a lexicon cached per process, so that later tasks reuse its DFA states."""
    return Lexicon(terms)

"""Cross parsing (Ziv and Merhav, 1993): splitting a text into the longest phrases found in a reference text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Characters are UTF-16 code units. The most frequent in the reference text map to symbols 1 and up, the rest to 0.
CODE_UNIT_DTYPE = np.dtype("<u2")
_MAX_SYMBOLS = 256
_UNKNOWN_SYMBOL = 0


def to_code_units(text: str) -> np.ndarray:
    """Encode a string as an array of UTF-16 code units."""
    return np.frombuffer(text.encode("utf-16-le", "surrogatepass"), CODE_UNIT_DTYPE)


def build_suffix_automaton(symbols: Sequence[int]) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton. Paths from state 0 are exactly the input's substrings.

    Uses the online construction of Blumer et al. (1985), which creates fewer than two states per symbol.
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0
    for symbol in symbols:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][symbol]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions


@dataclass(frozen=True)
class PhraseCounter:
    """A reference text's suffix automaton as a dense transition table, where every mismatch starts a new phrase.

    The first rows are phrase-start states, one per symbol, followed by the automaton's own states.
    Parsing takes one lookup per character and counts phrases as visits to the phrase-start states.
    """

    symbols: np.ndarray
    table: np.ndarray
    known_length: int

    @classmethod
    def of(cls, reference_text: str) -> "PhraseCounter":
        code_units = to_code_units(reference_text)
        alphabet, counts = np.unique(code_units, return_counts=True)
        alphabet = alphabet[np.argsort(-counts, kind="stable")][: _MAX_SYMBOLS - 1]
        n_symbols = len(alphabet) + 1
        symbols = np.full(1 << 16, _UNKNOWN_SYMBOL, np.uint8)
        symbols[alphabet] = np.arange(1, n_symbols)

        transitions = build_suffix_automaton(symbols[code_units].tolist())
        n_rows = n_symbols + len(transitions)
        table = np.tile(
            np.arange(n_symbols, dtype=np.min_scalar_type(n_rows)), (n_rows, 1)
        )
        for state, targets in enumerate(transitions):
            for symbol, target in targets.items():
                if symbol != _UNKNOWN_SYMBOL:
                    table[n_symbols + state, symbol] = n_symbols + target
        table[1:n_symbols] = table[table[n_symbols, 1:]]
        return cls(symbols, table, len(code_units))

    def parse(self, char_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Parse all columns of a character matrix in one vectorized pass.

        Returns per-column counts of phrases and of unknown characters, which are outside the reference alphabet
        and belong to no phrase.
        """
        n_symbols = self.table.shape[1]
        flat_table = self.table.ravel()
        states = np.full(char_matrix.shape[1], _UNKNOWN_SYMBOL, self.table.dtype)
        n_starts, n_unknown = np.zeros((2, char_matrix.shape[1]), np.int32)
        for code_units in char_matrix:
            states = flat_table.take(
                states * np.intp(n_symbols) + self.symbols.take(code_units)
            )
            n_starts += states < n_symbols
            n_unknown += states == _UNKNOWN_SYMBOL
        return n_starts - n_unknown, n_unknown

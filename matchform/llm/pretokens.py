r"""Vectorized, regex-free pre-tokenization for byte-level BPE.

The splits match those of the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character maps to a symbol based on its class and at most two characters of lookahead, and
each symbol defines a state transition function. Function composition is associative, so a prefix
scan computes the state before every character in a logarithmic number of array operations.
"""

from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

from matchform.llm import characters
from matchform.llm.characters import Characters


class _Symbol(IntEnum):
    LETTER = 0
    NUMBER = 1
    SIGN = 2
    WHITE = 3
    LAST_BLANK = 4  # U+0020 before a non-whitespace character
    LAST_WHITE = 5  # other whitespace before a non-whitespace character
    SHORT_QUOTE = 6  # the apostrophe of 's, 't, 'm or 'd
    LONG_QUOTE = 7  # the apostrophe of 're, 've or 'll
    END = 8


class _State(IntEnum):
    CLOSED = 0
    LETTERS = 1
    NUMBERS = 2
    SIGNS = 3
    WHITE = 4
    AFTER_BLANK = 5
    ONE_TO_GO = 6  # inside a contraction
    TWO_TO_GO = 7


# The state after a symbol that starts a pre-token.
_START_STATES = {
    _Symbol.LETTER: _State.LETTERS,
    _Symbol.NUMBER: _State.NUMBERS,
    _Symbol.SIGN: _State.SIGNS,
    _Symbol.WHITE: _State.WHITE,
    _Symbol.LAST_BLANK: _State.AFTER_BLANK,
    _Symbol.LAST_WHITE: _State.CLOSED,
    _Symbol.SHORT_QUOTE: _State.ONE_TO_GO,
    _Symbol.LONG_QUOTE: _State.TWO_TO_GO,
    _Symbol.END: _State.CLOSED,
}
_CLASS_SYMBOLS = {
    characters.LETTER: _Symbol.LETTER,
    characters.NUMBER: _Symbol.NUMBER,
    characters.MARK: _Symbol.SIGN,
    characters.WHITE: _Symbol.WHITE,
    characters.OTHER: _Symbol.SIGN,
}
_CONTRACTIONS = {
    _Symbol.SHORT_QUOTE: ("s", "t", "m", "d"),
    _Symbol.LONG_QUOTE: ("re", "ve", "ll"),
}


def _transition(state: _State, symbol: _Symbol) -> tuple[_State, bool]:
    """Return the next state and whether the symbol starts a new pre-token."""
    if state is _State.TWO_TO_GO:
        return _State.ONE_TO_GO, False
    if state is _State.ONE_TO_GO:
        return _State.CLOSED, False
    if symbol in _CONTRACTIONS and state in (_State.SIGNS, _State.AFTER_BLANK):
        return _State.SIGNS, False
    next_state = _START_STATES[symbol]
    continues = state is _State.AFTER_BLANK or (
        state is next_state and state is not _State.CLOSED
    )
    return next_state, not continues


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables over the transition functions of all symbol sequences.

    Single-symbol functions come first. The first table composes two functions. The second tells
    whether a symbol starts a pre-token after a function has been applied to the start state.
    """
    symbol_functions = [
        tuple(_transition(state, symbol)[0] for state in _State) for symbol in _Symbol
    ]
    functions, seen = list(symbol_functions), set(symbol_functions)
    for function in functions:
        unseen = {
            tuple(step[state] for state in function) for step in symbol_functions
        } - seen
        functions += sorted(unseen)
        seen |= unseen
    # Encode each function as an integer lookup key whose digits are its target states.
    targets = np.array(functions)
    powers = len(_State) ** np.arange(len(_State))
    sorted_keys = np.sort(targets @ powers)
    order = np.argsort(targets @ powers)
    compositions = order[np.searchsorted(sorted_keys, targets[:, targets] @ powers)]
    is_start = [
        [_transition(fn[_State.CLOSED], symbol)[1] for symbol in _Symbol]
        for fn in functions
    ]
    return compositions.T.astype(np.uint16), np.array(is_start)


def _prefix_scan(functions: np.ndarray, compositions: np.ndarray) -> np.ndarray:
    """Compose every prefix by recursively scanning adjacent pairs, then filling in the rest."""
    prefixes = functions.astype(compositions.dtype)
    if len(functions) > 1:
        prefixes[1::2] = _prefix_scan(
            compositions[functions[:-1:2], functions[1::2]], compositions
        )
        prefixes[2::2] = compositions[prefixes[1:-1:2], functions[2::2]]
    return prefixes


def _to_symbols(chars: Characters) -> np.ndarray:
    symbol_by_class = np.array(
        [_CLASS_SYMBOLS[kind] for kind in sorted(_CLASS_SYMBOLS)], np.uint8
    )
    symbols = symbol_by_class.take(chars.classes)
    is_whitespace = chars.classes == characters.WHITE
    run_ends = np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:])
    symbols[run_ends] = np.where(
        chars.codes[run_ends] == ord(" "), _Symbol.LAST_BLANK, _Symbol.LAST_WHITE
    )
    apostrophes = np.flatnonzero(chars.codes == ord("'"))
    for symbol, suffixes in _CONTRACTIONS.items():
        for suffix in suffixes:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[chars.codes[matches + offset] == ord(letter)]
            symbols[matches] = symbol
    symbols[chars.separators] = _Symbol.END
    return symbols


@dataclass(frozen=True)
class PreTokens:
    """Pre-tokens for a batch of texts. Text `i` maps to `pieces[offsets[i]:offsets[i + 1]]`."""

    pieces: pa.StringArray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "PreTokens":
        chars = Characters.of(texts)
        symbols = _to_symbols(chars)
        compositions, is_start = _build_transition_tables()
        # The last symbol ends a text, so rolling the last prefix to the front gives the start state.
        exclusive_prefixes = np.roll(_prefix_scan(symbols, compositions), 1)
        starts = np.flatnonzero(is_start[exclusive_prefixes, symbols])
        is_text = symbols[starts] != _Symbol.END
        return cls(
            chars.cut(starts).filter(is_text), chars.text_offsets(starts[is_text])
        )

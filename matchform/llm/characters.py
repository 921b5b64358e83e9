"""Vectorized Unicode character classification and word splitting."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The first three classes are word characters.
LETTER, NUMBER, MARK, WHITE, OTHER = range(5)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [
    *range(0x9, 0xE),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]


@cache
def _build_class_table() -> np.ndarray:
    """Map every code point to its class. Letters and numbers use Arrow's newer Unicode tables."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    encodable = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1]
    for codes in np.array_split(encodable, 32):
        characters = list(map(chr, codes.tolist()))
        table[codes[[unicodedata.category(char)[0] == "M" for char in characters]]] = (
            MARK
        )
        table[codes[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
        table[codes[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    table[_WHITE_SPACE] = WHITE
    return table


@dataclass(frozen=True)
class Characters:
    """A batch of concatenated texts, each followed by a space separator."""

    utf8: bytes
    codes: np.ndarray
    classes: np.ndarray
    byte_starts: np.ndarray
    separators: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Characters":
        joined = " ".join([*texts.to_pylist(), ""])
        utf8 = joined.encode()
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        byte_starts = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)
        separators = np.cumsum(pc.utf8_length(texts).to_numpy() + 1) - 1
        return cls(
            utf8, codes, _build_class_table().take(codes), byte_starts, separators
        )

    def cut(self, positions: np.ndarray) -> pa.StringArray:
        """Return the substring from each character position to the next one, or to the end."""
        offsets = np.append(self.byte_starts[positions], len(self.utf8)).astype(
            np.int32
        )
        buffers = pa.py_buffer(offsets), pa.py_buffer(self.utf8)
        return pa.StringArray.from_buffers(len(positions), *buffers)

    def text_offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return list offsets that group ascending character positions by source text."""
        return np.concatenate(
            [[0], np.searchsorted(positions, self.separators)]
        ).astype(np.int32)


def split_words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text into lowercase words: runs of letters, numbers and combining marks."""
    characters = Characters.of(pc.utf8_lower(texts))
    boundaries = np.flatnonzero(np.diff(characters.classes <= MARK, prepend=False))
    segments = characters.cut(boundaries)
    words = segments.take(np.arange(0, len(boundaries), 2))
    return pa.ListArray.from_arrays(characters.text_offsets(boundaries[::2]), words)

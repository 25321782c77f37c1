"""Detect the legacy charset of non-Unicode text.

Any byte is valid Latin-1, so a wrong choice raises no error and just shows '\\x80' for '€'. Each candidate
is scored by decoding the file's non-ASCII bytes and rating how likely those characters are in a public dataset.
"""

import unicodedata
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np

# Size of the leading sample, which takes precedence when scoring charsets.
SAMPLE_BYTES = 512_000
# Candidate charsets, most common first; ties are broken in this order.
CHARSETS = ("latin-1", "windows-1252", "iso-8859-15", "cp850", "mac-roman")
# Non-ASCII letters and symbols expected in Spanish text.
EXPECTED_CHARACTERS = "áéíóúüñçÁÉÍÓÚÜÑÇºª¿¡€‘’“”«»–—…•·°²³½¼¾´µ\xa0"

_EXPECTED = 3
_OTHER_LETTER = 1
_OTHER_SIGN = 0
_IMPOSSIBLE = -10


class CharsetGuess(NamedTuple):
    """A detected charset. ``confidence`` is the fraction of all non-ASCII bytes that decode to expected characters."""

    n_non_ascii_bytes: int
    charset: str
    confidence: float


def _score_byte(byte: int, charset: str) -> int:
    character = bytes([byte]).decode(charset, errors="ignore")
    if not character or unicodedata.category(character) == "Cc":
        return _IMPOSSIBLE
    if character in EXPECTED_CHARACTERS:
        return _EXPECTED
    return _OTHER_LETTER if character.isalpha() else _OTHER_SIGN


_WEIGHTS = np.array(
    [[_score_byte(byte, charset) for byte in range(128, 256)] for charset in CHARSETS]
)


def guess_charset(
    stream: BinaryIO, bom: bytes, sample_bytes: int = SAMPLE_BYTES
) -> CharsetGuess:
    """Detect the charset from the first ``sample_bytes``. Break ties (e.g. an ASCII sample) using the whole file."""
    sample_counts = _count_non_ascii_bytes(stream.read(sample_bytes).removeprefix(bom))
    file_counts = sum(
        map(_count_non_ascii_bytes, iter(partial(stream.read, SAMPLE_BYTES), b"")),
        sample_counts,
    )
    best = max(
        range(len(CHARSETS)),
        key=lambda i: (_WEIGHTS[i] @ sample_counts, _WEIGHTS[i] @ file_counts),
    )
    n_non_ascii = int(file_counts.sum())
    return CharsetGuess(
        n_non_ascii,
        CHARSETS[best],
        int(file_counts[_WEIGHTS[best] == _EXPECTED].sum()) / n_non_ascii,
    )


def _count_non_ascii_bytes(chunk: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)[128:]

"""Word tokenization on ASCII whitespace, and word n-gram hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_replace, trim

from aforo.llm.tasks import lengths_to_offsets, run_indices, splitmix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Any odd number can be the base of a polynomial hash modulo 2**64.
DEFAULT_HASH_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim. Null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), WHITESPACE_PATTERN, " "))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string's bytes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


@dataclass
class Words:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``vocabulary[codes[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. Null texts are treated as empty."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of every word of every text."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and stop of every sliding window of ``width`` words within a text.

        With ``keep_short``, a text with at least one word but fewer than ``width`` produces a single window.
        """
        counts = self.counts
        n_windows = np.maximum(counts - width + 1, (counts > 0) & keep_short)
        text_indices = np.repeat(np.arange(len(counts)), n_windows)
        starts = run_indices(self.bounds[:-1], n_windows)
        return text_indices, starts, starts + np.minimum(counts, width)[text_indices]

    def window_hashes(
        self, starts: np.ndarray, stops: np.ndarray, base: int = DEFAULT_HASH_BASE
    ) -> np.ndarray:
        """Compute Rabin-Karp hashes: each window's word hashes as a polynomial in ``base``, modulo 2**64.

        The rolling hash is vectorized over all windows using prefix sums.
        """
        prefix_sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(self.hashes * _powers(base, len(self.codes)), out=prefix_sums[1:])
        inverse_powers = _powers(pow(base, -1, 1 << 64), len(self.codes))
        return splitmix64(
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))

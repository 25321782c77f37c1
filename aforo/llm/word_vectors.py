"""Word vectors by random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a sparse random index vector of +1 and -1 entries, derived from its hash. Its context vector is the sum
of its neighbours' index vectors across the corpus, so words in similar contexts get similar vectors.

Words are hashed into a fixed-size table, which bounds the model size without dropping any word. Each word has two
features: its spelling and its shape, such as ``Aa,`` or ``A!!``, which generalizes to rare words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aforo.llm.counting import aggregate_count_table
from aforo.llm.tasks import (
    lengths_to_offsets,
    from_binary,
    splitmix64,
    slice_texts,
    to_binary,
)
from aforo.llm.words import Words, hash_strings

DIMENSIONS = 64
SPELLING_ROWS = 1 << 14
SHAPE_ROWS = 1 << 12

# Number of (+1, -1) entry pairs in an index vector.
_SIGN_PAIRS = 2
_POOLING_BATCH_SIZE = 1 << 14


def _byte_classes() -> np.ndarray:
    """Build a lookup table mapping uppercase to 'A', digits to '0', and lowercase and non-ASCII bytes to 'a'."""
    classes = np.arange(256, dtype=np.uint8)
    for first, last, symbol in (
        ("A", "Z", "A"),
        ("a", "z", "a"),
        ("0", "9", "0"),
        ("\x80", "\xff", "a"),
    ):
        classes[ord(first) : ord(last) + 1] = ord(symbol)
    return classes


@dataclass(frozen=True)
class WordVectors:
    """Embedding table with one unit-length or zero vector per spelling or shape hash bucket."""

    table: np.ndarray

    @classmethod
    def learn(cls, texts: DataFrame) -> "WordVectors":
        """Learn context vectors from the left and right neighbours of every word in the ``text`` column."""
        n_rows = SPELLING_ROWS + SHAPE_ROWS

        def add_batch(sums: np.ndarray, batch: pa.RecordBatch) -> None:
            for row_slice in slice_texts(batch["text"]):
                _accumulate_context_vectors(sums, Words.of(batch["text"][row_slice]))

        sums = aggregate_count_table(
            texts.select("text"), n_rows * DIMENSIONS, add_batch
        ).reshape(n_rows, DIMENSIONS)
        # Square-root damping keeps the most frequent neighbours from dominating.
        damped = np.sign(sums) * np.sqrt(np.abs(sums))
        return cls(
            (
                damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
            ).astype(np.float32)
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Pool word vectors into one feature row per text.

        Spellings and shapes each contribute the mean vector, its norm (high when a text has little variety) and the
        mean squared difference between consecutive vectors (low when adjacent words repeat). The last feature is the
        log word count.
        """
        words = Words.of(texts)
        features = []
        for buckets, _ in _hash_word_features(words.vocabulary):
            buckets_per_text = np.split(buckets[words.codes], words.bounds[1:-1])
            features.append(
                np.array(
                    [self._pool_rows(text_buckets) for text_buckets in buckets_per_text]
                )
            )
        return np.column_stack([*features, np.log1p(words.counts)])

    def _pool_rows(self, buckets: np.ndarray) -> np.ndarray:
        vector_sum, squared_diff_sum = np.zeros((2, DIMENSIONS))
        for start in range(0, len(buckets), _POOLING_BATCH_SIZE):
            vectors = self.table.take(
                buckets[start : start + _POOLING_BATCH_SIZE + 1], axis=0
            )
            diffs = vectors[1:] - vectors[:-1]
            vector_sum += vectors[:_POOLING_BATCH_SIZE].sum(axis=0)
            squared_diff_sum += np.einsum("ij,ij->j", diffs, diffs)
        mean = vector_sum / max(len(buckets), 1)
        return np.concatenate(
            [mean, [np.sqrt(mean @ mean)], squared_diff_sum / max(len(buckets) - 1, 1)]
        )


def _hash_word_features(vocabulary: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (bucket indices, hashes) for the words' spellings and for their shapes."""
    spelling_hashes = hash_strings(pc.ascii_lower(vocabulary))
    shapes = _word_shapes(vocabulary).dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    return [
        ((spelling_hashes % SPELLING_ROWS).astype(np.int32), spelling_hashes),
        ((shape_hashes % SHAPE_ROWS + SPELLING_ROWS).astype(np.int32), shape_hashes),
    ]


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Map each word to its byte classes, collapsing runs of the same letter or digit class."""
    raw_bytes, offsets = from_binary(vocabulary, np.uint8)
    classes = _byte_classes()[raw_bytes]
    keep_mask = (classes != np.roll(classes, 1)) | ~np.isin(classes, list(b"Aa0"))
    keep_mask[offsets[:-1]] = True
    return to_binary(classes[keep_mask], lengths_to_offsets(keep_mask)[offsets])


def _accumulate_context_vectors(sums: np.ndarray, words: Words) -> None:
    """Add the index vectors of each word's neighbours to ``sums`` in place.

    A word has one index vector as a left neighbour and another as a right neighbour.
    """
    has_left = np.ones(len(words.codes) + 1, bool)
    has_left[words.bounds] = False
    positions = np.flatnonzero(has_left)
    left = words.codes[positions - 1]
    right = words.codes[positions]
    for buckets, hashes in _hash_word_features(words.vocabulary):
        dimensions = iter(
            np.ascontiguousarray(splitmix64(hashes).view(np.uint8).reshape(-1, 8).T)
            % DIMENSIONS
        )
        for word, neighbour in ((left, right), (right, left)):
            row_offsets = buckets[word] * DIMENSIONS
            for sign in (1, -1) * _SIGN_PAIRS:
                np.add.at(sums, row_offsets + next(dimensions)[neighbour], sign)

"""Shingle sets, b-bit MinHash signatures (Li and König, 2010), and exact matching among a few thousand sets."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aforo.llm.hamming import MultiIndex
from aforo.llm.tasks import (
    lengths_to_offsets,
    from_binary,
    run_indices,
    splitmix64,
    is_run_start,
    to_binary,
)
from aforo.llm.words import Words

SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<smallint>"
SYMBOL_BITS = 16

# Probability that a pair exactly at the similarity threshold has signatures too far apart to match. It drops tenfold
# for roughly every additional 0.015 of similarity.
FALSE_NEGATIVE_RATE = 2e-5

_HASH_BATCH_SIZE = 512
_SYMBOL_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links two texts if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.min_percent <= 100:
            raise ValueError(
                "a shingle needs at least one word, and a link from 50 to 100 percent"
            )

    @cached_property
    def index(self) -> MultiIndex:
        return MultiIndex.for_mismatch_rate(
            1 - self.min_percent / 100, FALSE_NEGATIVE_RATE
        )

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        """Serialize each text's shingle set as a binary value of sorted 64-bit hashes."""
        sets = list(self._sets(texts))
        return to_binary(
            np.concatenate(sets),
            lengths_to_offsets([len(shingles) for shingles in sets]),
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        n_symbols = self.index.n_symbols
        multipliers = (
            splitmix64(np.arange(1, n_symbols + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        minhashes = np.full((len(texts), n_symbols), np.iinfo(np.uint32).max, np.uint32)
        sets = list(self._sets(texts))
        for minhash, shingles in zip(minhashes, sets):
            for start in range(0, len(shingles), _HASH_BATCH_SIZE):
                batch = shingles[start : start + _HASH_BATCH_SIZE, None].astype(
                    np.uint32
                )
                np.minimum(minhash, (batch * multipliers).min(axis=0), out=minhash)
        symbols = ((minhashes * _SYMBOL_MULTIPLIER) >> (32 - SYMBOL_BITS)).astype(
            np.int16
        )
        columns = {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": pa.FixedSizeListArray.from_arrays(
                symbols.ravel(), n_symbols
            ).cast(pa.list_(pa.int16())),
        }
        return pa.record_batch(columns).to_struct_array()

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Return verified edges (``a``, ``b``) that form a spanning forest over a tile's known components.

        The tile holds each document's ``doc_id``, ``signature``, ``shingles`` and current ``component``. Pairs in the
        same component are skipped. The remaining pairs are filtered by the index's maximum Hamming distance, then
        verified against their full shingle sets.
        """
        doc_ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        signatures = (
            pc.list_flatten(tile["signature"]).to_numpy().reshape(len(tile), -1)
        )
        sets = _ShingleSets(*from_binary(tile["shingles"], np.uint64))
        candidates = np.flatnonzero(
            100 * sets.n_shared >= self.min_percent * sets.sizes
        )
        src_ids, dst_ids = [], []
        for i, current in enumerate(candidates[:-1]):
            others = candidates[i + 1 :]
            others = others[components[others] != components[current]]
            max_intersection = np.minimum(sets.n_shared[others], sets.n_shared[current])
            others = others[
                self._is_link(
                    max_intersection, sets.sizes[others] + sets.sizes[current]
                )
            ]
            others = others[
                (signatures[others] != signatures[current]).sum(axis=1)
                <= self.index.max_distance
            ]
            if not len(others):
                continue
            others = others[
                self._is_link(
                    sets.in_common(current, others),
                    sets.sizes[others] + sets.sizes[current],
                )
            ]
            matched_components, first_indices = np.unique(
                components[others], return_index=True
            )
            components[np.isin(components, matched_components)] = components[current]
            src_ids += [doc_ids[current]] * len(first_indices)
            dst_ids += doc_ids[others[first_indices]].tolist()
        return pa.table(
            {"a": pa.array(src_ids, pa.int64()), "b": pa.array(dst_ids, pa.int64())}
        )

    def _is_link(
        self, intersection_size: np.ndarray, size_sum: np.ndarray
    ) -> np.ndarray:
        return 100 * intersection_size >= self.min_percent * (
            size_sum - intersection_size
        )

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        text_ids, starts, stops = words.windows(self.shingle_words, keep_short=True)
        per_text = np.split(
            words.window_hashes(starts, stops),
            np.searchsorted(text_ids, np.arange(1, len(texts))),
        )
        return (hashes[is_run_start(hashes)] for hashes in map(np.sort, per_text))


class _ShingleSets:
    """A tile's shingle sets, pruned to the shingles that occur in more than one set."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        _, codes, doc_frequencies = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_frequencies[codes] > 1
        self._codes = codes[is_shared]
        self._bounds = lengths_to_offsets(is_shared)[offsets]
        self._marks = np.zeros(len(doc_frequencies), bool)
        self.sizes, self.n_shared = np.diff(offsets), np.diff(self._bounds)

    def in_common(self, index: int, others: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each of ``others``, which must have ``n_shared > 0``."""
        query_codes = self._codes[self._bounds[index] : self._bounds[index + 1]]
        self._marks[query_codes] = True
        hits = self._marks[
            self._codes[run_indices(self._bounds[others], self.n_shared[others])]
        ]
        self._marks[query_codes] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.n_shared[others])[:-1], dtype=np.int64
        )

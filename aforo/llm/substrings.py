"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

1. Hash every window of every text. Tasks keep only the lowest ``doc_id`` per hash, so a passage that is common
   across the corpus is shuffled to its hash bucket only once per batch.
2. Group the windows into buckets by hash. If a hash occurs in several documents, all but the lowest ``doc_id`` are
   duplicates. Windows are packed into binary values per batch and bucket, at half the size of one row per window.
3. Search each text for its duplicate hashes and merge the matching windows into maximal intervals.

A window is identified by a 64-bit hash and by its bucket, which is derived from a second hash. Bucket size does not
grow with the corpus, and the probability of a hash collision within a bucket is about 1 in 10**8.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length

from aforo.llm.frames import (
    PassthroughColumns,
    get_struct_fields,
    select_id_and_text,
    materialize,
)
from aforo.llm.tasks import (
    lengths_to_offsets,
    from_binary,
    run_indices,
    split_batches,
    is_run_start,
    batched_text_udf,
    to_binary,
)
from aforo.llm.words import Words
from aforo.operators.partitions import spread, task_count, ensure_parallelism

WINDOW_WORDS = 13

# Target bytes of input text per bucket, and the number of windows a task buffers before deduplicating them.
BUCKET_TEXT_BYTES = 4 << 20
MAX_PENDING_WINDOWS = 1 << 20

_BUCKET_BASE = 0xC2B2AE3D27D4EB4F
_PACKED_WINDOWS_SCHEMA = (
    "bucket bigint, are_repeats boolean, doc_ids binary, hashes binary"
)
_REMOVAL_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, stop: bigint>>"


def remove_repeated_passages(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower ``doc_id``.

    Returns every row with its deduplicated ``text``, plus ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans``: the maximal removed intervals, as zero-based word indices with ``stop`` exclusive. These replace
    input columns of the same names. Windows are matched against the original input. Each word is removed with its
    trailing whitespace; all other bytes are preserved.

    Null texts stay null and have zero words; texts shorter than a window are unchanged. Duplicates within a document,
    or among rows with the same id, are not removed. Rows with a null id are excluded from matching.
    """
    duplicates = materialize(repeated_windows(documents, window), "repeated-windows")
    patterns = (
        spread(duplicates, "doc_id")
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("patterns"))
    )
    passthrough = PassthroughColumns(documents)
    removal_result = batched_text_udf(
        partial(_remove_matching_spans, window=window), _REMOVAL_RESULT_SCHEMA
    )(passthrough["text"].cast("string"), "patterns")
    result_df = passthrough.rows.join(
        patterns, passthrough["doc_id"] == col("doc_id"), "left"
    ).withColumn("cut", removal_result)
    return passthrough.restore(result_df, **get_struct_fields(result_df, "cut"))


def repeated_windows(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    pending_windows: int = MAX_PENDING_WINDOWS,
) -> DataFrame:
    """Return the ``doc_id`` and ``hash`` of every window that also occurs in a document with a lower id."""
    if window < 1:
        raise ValueError("a window must hold at least one word")
    texts = select_id_and_text(documents).dropna()
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_tasks = task_count(documents.sparkSession)
    n_buckets = n_tasks * max(1, math.ceil(n_bytes / BUCKET_TEXT_BYTES / n_tasks))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from _pack_windows_by_bucket(batch, window, n_buckets)

    def find_bucket_duplicates(
        key: tuple[pa.Scalar, ...], parcels: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        windows = map(_unpack_windows, parcels)
        for doc_ids, hashes in (
            windows
            if key[1].as_py()
            else _find_duplicate_windows(windows, pending_windows)
        ):
            yield pa.record_batch({"doc_id": doc_ids, "hash": hashes})

    packed_df = ensure_parallelism(texts, "doc_id").mapInArrow(
        pack_partition, _PACKED_WINDOWS_SCHEMA
    )
    buckets = spread(packed_df, "bucket", "are_repeats").groupBy(
        "bucket", "are_repeats"
    )
    return buckets.applyInArrow(find_bucket_duplicates, "doc_id bigint, hash bigint")


def _pack_windows_by_bucket(
    batch: pa.RecordBatch, window: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack a batch's windows, bucketing first occurrences by hash and known duplicates by id to balance the load."""
    words = Words.of(batch["text"])
    text_indices, starts, stops = words.windows(window)
    doc_ids = batch["doc_id"].to_numpy()[text_indices]
    hashes = words.window_hashes(starts, stops).view(np.int64)
    is_duplicate = _is_duplicate_window(doc_ids, hashes)
    buckets = (
        np.where(
            is_duplicate,
            doc_ids,
            words.window_hashes(starts, stops, _BUCKET_BASE).view(np.int64),
        )
        % n_buckets
    )
    for duplicate_flag in (False, True):
        indices = np.flatnonzero(is_duplicate == duplicate_flag)
        indices = indices[
            np.argsort(
                buckets[indices].astype(np.min_scalar_type(n_buckets)), kind="stable"
            )
        ]
        bucket_starts = np.flatnonzero(is_run_start(buckets[indices]))
        offsets = np.append(bucket_starts, len(indices))
        yield pa.record_batch(
            {
                "bucket": buckets[indices[bucket_starts]],
                "are_repeats": np.full(len(bucket_starts), duplicate_flag),
                "doc_ids": to_binary(doc_ids[indices], offsets),
                "hashes": to_binary(hashes[indices], offsets),
            }
        )


def _unpack_windows(parcels: pa.RecordBatch) -> np.ndarray:
    return np.stack(
        [from_binary(parcels[name], np.int64)[0] for name in ("doc_ids", "hashes")]
    )


def _is_duplicate_window(doc_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs with a lower document id."""
    order = np.argsort(hashes)
    sorted_ids = doc_ids[order]
    is_new_hash = is_run_start(hashes[order])
    min_ids = np.minimum.reduceat(sorted_ids, np.flatnonzero(is_new_hash))
    is_duplicate = np.empty(len(hashes), bool)
    is_duplicate[order] = sorted_ids > min_ids[np.cumsum(is_new_hash) - 1]
    return is_duplicate


def _find_duplicate_windows(
    batches: Iterator[np.ndarray], pending_windows: int
) -> Iterator[np.ndarray]:
    """Yield duplicates incrementally, so memory scales with a bucket's distinct windows, not total occurrences."""
    buffered, n_pending = [], 0
    for windows in batches:
        if n_pending >= pending_windows:
            combined = np.concatenate(buffered, axis=1)
            is_duplicate = _is_duplicate_window(*combined)
            yield combined[:, is_duplicate]
            buffered = [combined[:, ~is_duplicate]]
            n_pending = 0
        buffered.append(windows)
        n_pending += windows.shape[1]
    combined = np.concatenate(buffered, axis=1)
    yield combined[:, _is_duplicate_window(*combined)]


def _remove_matching_spans(
    texts: pa.Array, patterns: pa.ListArray, window: int
) -> pa.StructArray:
    text_bytes, text_offsets = from_binary(texts, np.uint8)
    word_offsets = _word_offsets(text_bytes, text_offsets)
    word_bounds = np.searchsorted(word_offsets, text_offsets)
    text_indices, starts, stops = _removal_intervals(texts, patterns, window)

    byte_starts = word_offsets[word_bounds[text_indices] + starts]
    byte_stops = np.minimum(
        np.append(word_offsets, len(text_bytes))[word_bounds[text_indices] + stops],
        text_offsets[text_indices + 1],
    )
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    deduped_bytes = np.delete(
        text_bytes, run_indices(byte_starts, byte_stops - byte_starts)
    )
    deduped_texts = to_binary(
        deduped_bytes,
        text_offsets - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
    ).view(pa.string())
    spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    columns = {
        "text": pc.if_else(texts.is_valid(), deduped_texts, None),
        "n_words": np.diff(word_bounds),
        "n_removed": np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_offsets, pa.int32()), spans
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _word_offsets(text_bytes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of every word."""
    is_whitespace = (text_bytes == 0x20) | ((text_bytes >= 0x09) & (text_bytes <= 0x0D))
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[text_offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)


def _removal_intervals(
    texts: pa.Array, patterns: pa.ListArray, window: int
) -> np.ndarray:
    """Merge windows matching each text's patterns into maximal word intervals; return text indices, starts, stops."""
    candidate_indices = np.flatnonzero(
        patterns.is_valid().to_numpy(zero_copy_only=False)
    )
    words = Words.of(texts.take(candidate_indices))
    text_indices, starts, stops = words.windows(window)
    hashes = words.window_hashes(starts, stops).view(np.int64)
    hashes_per_text = np.split(
        hashes, np.searchsorted(text_indices, np.arange(1, len(candidate_indices)))
    )
    intervals = [np.empty((3, 0), np.int64)]
    for row_index, text_hashes in zip(candidate_indices, hashes_per_text):
        matches = np.flatnonzero(
            np.isin(text_hashes, patterns[row_index].values.to_numpy())
        )
        if len(matches):
            gaps = np.flatnonzero(np.diff(matches) > window)
            first_matches = matches[np.append(0, gaps + 1)]
            last_matches = matches[np.append(gaps, -1)]
            intervals.append(
                np.stack(
                    [
                        np.full(len(first_matches), row_index),
                        first_matches,
                        last_matches + window,
                    ]
                )
            )
    return np.concatenate(intervals, axis=1)

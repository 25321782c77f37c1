"""Pack documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    repeat,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from aforo.llm.frames import select_id_and_text
from aforo.llm.tasks import lengths_to_offsets, split_batches, to_binary
from aforo.llm.tokens import TOKEN_DTYPE, TextEncoder
from aforo.operators.columns import collect_sorted
from aforo.operators.partitions import estimated_bytes, task_count

SEQUENCE_TOKENS = 2048

# Every partition ends with some partially filled bins, so partitions below both thresholds are merged.
MIN_RUN_DOCUMENTS = 2_000
MIN_RUN_BYTES = 4 << 20

# Documents are split to fill gaps of at least this many tokens, once those gaps can hold all lookahead tokens.
MIN_GAP_TO_FILL = 32
_LOOKAHEAD_TOKENS = 1 << 21

PIECES_SCHEMA = (
    "doc_id bigint, row_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


class SumOfSquaresPacker:
    """Online bin packer that places each item to minimise the sum of squared bin counts per fill level.

    Each bin is one context window. The heuristic keeps a few bins open at many levels, so most later items find an
    exact fit. Near the end of the input, :meth:`place_or_cut` fills those bins instead of leaving them to be padded.
    """

    def __init__(self, capacity: int, least_filled_gap: int | None = None):
        self.capacity = capacity
        # Empty and full bins are not counted, so the first and last entries stay 0.
        self.windows_per_level = np.zeros(capacity + 1, np.int64)
        self._windows_at: list[deque[int]] = [deque() for _ in range(capacity)]
        self._n_windows = 0
        self._least_filled_gap = least_filled_gap or capacity
        self._room_worth_filling = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item without splitting it, and return the bin id and the item's offset in that bin."""
        level = self._best_level(size)
        return self._add(level, size), level

    def place_or_cut(self, size: int, n_lookahead: int) -> tuple[int, int, int]:
        """Like :meth:`place`, but may split the item, and also returns the length placed.

        If the open bins can hold all ``n_lookahead`` upcoming tokens, place as much as fits in the emptiest one.
        """
        if n_lookahead > self._room_worth_filling:
            return *self.place(size), size
        level = int(np.flatnonzero(self.windows_per_level)[0])
        length = min(size, self.capacity - level)
        return self._add(level, length), level, length

    def _add(self, level: int, size: int) -> int:
        if level:
            bin_id = self._windows_at[level].popleft()
            self._count(level, -1)
        else:
            bin_id = self._n_windows
            self._n_windows += 1
        if level + size < self.capacity:
            self._windows_at[level + size].append(bin_id)
            self._count(level + size, 1)
        return bin_id

    def _count(self, level: int, change: int) -> None:
        self.windows_per_level[level] += change
        if self.capacity - level >= self._least_filled_gap:
            self._room_worth_filling += change * (self.capacity - level)

    def _best_level(self, size: int) -> int:
        """Return the best fill level to add to, where 0 opens a new bin. Ties are broken by highest level."""
        source_counts = self.windows_per_level[: self.capacity - size + 1]
        target_counts = self.windows_per_level[size:]
        cost = 2 * target_counts + 1
        cost[-1] = 0
        cost[1:] = np.where(
            source_counts[1:] > 0,
            cost[1:] - 2 * source_counts[1:] + 1,
            np.iinfo(np.int64).max,
        )
        return len(cost) - 1 - int(cost[::-1].argmin())


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    order: Sequence[Column] = (),
    least_filled_gap: int | None = MIN_GAP_TO_FILL,
) -> DataFrame:
    """Tokenise each text, append ``end_id``, and pack the token ids into sequences of at most ``sequence_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` in the document, ``length``, ``ids`` (little-endian uint32),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. A document longer than a sequence is split into
    full sequences and a remainder. Others are only split to fill gaps of at least ``least_filled_gap`` tokens, at
    the end of a partition or when poorly fitting lengths cause gaps to accumulate. Pass None to disable gap filling.

    Each task packs its partition in a single pass. Without ``order`` there is no shuffle and the input partitions
    are used, so they should come from a stored table. With ``order`` the input is range-partitioned, and sequence
    ids increase in that order. Sequence ids are not contiguous across partitions.

    A null or empty text encodes to just ``end_id``. Each row is packed separately, even if its ``doc_id`` is null or
    duplicated; ``row_id`` distinguishes their pieces. Other columns are ignored, and empty input produces no pieces.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = TextEncoder(tokenizer_path, end_id).shared(documents.sparkSession)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(sequence_tokens, least_filled_gap)
        encoded_batches = (
            (batch, *encoder().encode(batch["text"]))
            for batch in split_batches(batches)
        )
        for (batch, token_ids, doc_offsets), n_lookahead in _with_lookahead(
            encoded_batches
        ):
            doc_tokens = np.diff(doc_offsets)
            pieces = np.array(list(_pieces(packer, doc_tokens.tolist(), n_lookahead)))
            doc_idx, starts, bin_ids, offsets, lengths = np.ascontiguousarray(pieces.T)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "row_id": batch["row_id"].take(doc_idx),
                    "start": starts,
                    "length": lengths,
                    "ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                    "doc_tokens": doc_tokens[doc_idx],
                    "sequence_id": (batch["run_no"][0].as_py() << 32) + bin_ids,
                    "offset": offsets,
                }
            )

    id_columns = {
        "run_no": spark_partition_id(),
        "row_id": monotonically_increasing_id(),
    }
    return (
        _range_partition_documents(documents, order)
        .withColumns(id_columns)
        .mapInArrow(pack_partition, PIECES_SCHEMA)
    )


def build_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into sequences: ``sequence_id``, ``n_tokens``, ``n_padding``, ``piece_lengths`` and ``ids``.

    A sequence is padded to ``sequence_tokens`` unless its length is already a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        collect_sorted("offset", struct("length", "ids")).alias("pieces"),
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_tokens - col("n_tokens")
    )
    padding = unhex(
        repeat(
            lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), n_padding.cast("int")
        )
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        n_padding.alias("n_padding"),
        col("pieces.length").alias("piece_lengths"),
        concat(token_ids, padding).alias("ids"),
    )


def _range_partition_documents(
    documents: DataFrame, order: Sequence[Column]
) -> DataFrame:
    n_documents = documents.count()
    max_partitions = max(
        1,
        n_documents // MIN_RUN_DOCUMENTS,
        min(n_documents, estimated_bytes(documents) // MIN_RUN_BYTES),
    )
    if not order:
        return select_id_and_text(documents).coalesce(max_partitions)
    keyed = documents.select(
        "doc_id", "text", struct(*order, xxhash64("doc_id", "text")).alias("turn")
    )
    n_partitions = min(max_partitions, task_count(documents.sparkSession))
    return select_id_and_text(
        keyed.repartitionByRange(n_partitions, "turn").sortWithinPartitions("turn")
    )


def _with_lookahead(encoded_batches: Iterator[tuple]) -> Iterator[tuple[tuple, int]]:
    """Yield each encoded batch with the number of tokens in the lookahead buffer, including its own."""
    buffer, token_counts = deque(), deque()
    for batch in chain(encoded_batches, [None]):
        if batch is not None:
            buffer.append(batch)
            token_counts.append(len(batch[1]))
        while buffer and (
            batch is None or sum(token_counts) - token_counts[0] >= _LOOKAHEAD_TOKENS
        ):
            yield buffer.popleft(), sum(token_counts)
            token_counts.popleft()


def _pieces(
    packer: SumOfSquaresPacker, doc_tokens: list[int], n_lookahead: int
) -> Iterator[tuple[int, ...]]:
    """Yield the document index, start, bin id, offset and length of each piece."""
    for doc_idx, n_tokens in enumerate(doc_tokens):
        start = 0
        while start < n_tokens:
            bin_id, offset, length = packer.place_or_cut(
                min(n_tokens - start, packer.capacity), n_lookahead
            )
            yield doc_idx, start, bin_id, offset, length
            start = start + length
            n_lookahead = n_lookahead - length

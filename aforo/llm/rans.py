"""Token block codec using static, interleaved range asymmetric numeral systems (rANS; Duda, 2013; Giesen, 2014).

Token ``i`` of a block belongs to lane ``i mod n_lanes``. Each lane is a coder with a 64-bit state, and all lanes write
32-bit words to a shared stream, so each step encodes one token per lane. A checkpoint stores the lane states and the
stream offset, and decoding can start from any checkpoint.

Block layout (all values little-endian):

=============  ==========================================================================================
header         ``RANS``, then u32 each: table checksum, document count, non-null id count, token count,
               lane count, checkpoint interval in tokens, word count
documents      the ids, i64 each (documents with a null id come last), then all token counts, u32 each
checkpoints    u64 each: word offset, CRC-32 of the tokens up to the next checkpoint, lane states
words          u32 each
trailer        CRC-32 of all preceding bytes, u32
=============  ==========================================================================================
"""

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from aforo.errors import DataValidationError
from aforo.llm.tasks import lengths_to_offsets
from aforo.llm.tokens import TOKEN_DTYPE

PRECISION_BITS = 22
MAX_LANES = 1024
STEPS_PER_CHECKPOINT = 512

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4s7I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_WORD_BITS = 32
_MIN_STATE = 1 << _WORD_BITS
_MIN_TOKENS_PER_LANE = 256


@dataclass
class FrequencyTable:
    """Token frequencies normalized to a total of 2**22 slots. All blocks of a corpus share one table."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Allocate slots in proportion to ``counts``, with at least one slot for each observed token id."""
        n_slots = 1 << PRECISION_BITS
        is_present = counts > 0
        if is_present.sum() > n_slots:
            raise ValueError(f"at most {n_slots:,} different ids can be coded")
        frequencies = is_present + (
            counts / max(counts.sum(), 1) * (n_slots - is_present.sum())
        ).astype(np.int64)
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def checksum(self) -> int:
        return zlib.crc32(self.frequencies.astype("<u4"))

    @cached_property
    def first_slots(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def slot_owners(self) -> np.ndarray:
        ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(ids, self.frequencies.astype(np.int64))


def encode_block(
    table: FrequencyTable, doc_ids: np.ndarray, lengths: np.ndarray, tokens: np.ndarray
) -> bytes:
    """Encode documents of the given ``lengths`` as one block. Documents without a ``doc_ids`` entry must come last."""
    n_lanes = int(np.clip(len(tokens) // _MIN_TOKENS_PER_LANE, 1, MAX_LANES))
    stride = n_lanes * STEPS_PER_CHECKPOINT
    states = np.full(n_lanes, _MIN_STATE, np.uint64)
    streams, checkpoints = [], []
    # rANS is last-in, first-out, so encode in reverse order.
    for start in reversed(range(0, len(tokens), stride)):
        segment = tokens[start : start + stride].astype(TOKEN_DTYPE)
        streams.insert(0, _encode_segment(table, segment, states))
        checkpoints.insert(
            0, np.concatenate([np.array([0, zlib.crc32(segment)], np.uint64), states])
        )
    word_offsets = lengths_to_offsets([len(stream) for stream in streams])
    for checkpoint, word_offset in zip(checkpoints, word_offsets):
        checkpoint[0] = word_offset

    sizes = (len(lengths), len(doc_ids), len(tokens), n_lanes, stride, word_offsets[-1])
    parts = [
        doc_ids.astype("<i8"),
        lengths.astype("<u4"),
        *(part.astype("<u8") for part in checkpoints),
        *streams,
    ]
    body = struct.pack(_HEADER_FORMAT, _MAGIC, table.checksum, *sizes) + b"".join(
        part.tobytes() for part in parts
    )
    return body + _crc_trailer(body)


def _crc_trailer(body: bytes | memoryview) -> bytes:
    return struct.pack("<I", zlib.crc32(body))


def _encode_segment(
    table: FrequencyTable, tokens: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Encode tokens in reverse, updating ``states`` in place, and return the emitted words in decoding order."""
    frequencies = table.frequencies[tokens]
    first_slots = table.first_slots[tokens]
    if not frequencies.all():
        raise ValueError("the frequency table has no slot for one of the ids")
    words = []
    for start in reversed(range(0, len(tokens), len(states))):
        step = slice(start, start + len(states))
        frequency = frequencies[step]
        active_states = states[: len(frequency)]
        overflow_lanes = np.flatnonzero(
            active_states >> (64 - PRECISION_BITS) >= frequency
        )
        words.append(active_states[overflow_lanes])
        active_states[overflow_lanes] = words[-1] >> _WORD_BITS
        quotient = active_states // frequency
        active_states += (
            (quotient << PRECISION_BITS) - quotient * frequency + first_slots[step]
        )
    return np.concatenate(words[::-1]).astype("<u4")


class Block:
    """A parsed token block. Raises :class:`DataValidationError` if the data is corrupt."""

    def __init__(self, table: FrequencyTable, data: bytes):
        body, trailer = memoryview(data)[:-4], data[-4:]
        if len(body) < _HEADER_BYTES or _crc_trailer(body) != trailer:
            raise DataValidationError("a block of tokens does not match its checksum")
        magic, checksum, *sizes = struct.unpack_from(_HEADER_FORMAT, body)
        n_docs, n_ids, self.n_tokens, n_lanes, self._stride, n_words = sizes
        if (magic, checksum) != (_MAGIC, table.checksum):
            raise DataValidationError(
                "a block of tokens was not written with this frequency table"
            )
        n_checkpoints = -(-self.n_tokens // self._stride)
        section_ends = np.cumsum(
            [8 * n_ids, 4 * n_docs, 8 * n_checkpoints * (n_lanes + 2), 4 * n_words]
        )
        doc_ids, lengths, checkpoints, words, _ = np.split(
            np.frombuffer(body[_HEADER_BYTES:], np.uint8), section_ends
        )
        self.doc_ids = doc_ids.view("<i8")
        self.lengths = lengths.view("<u4")
        self._checkpoints = checkpoints.view("<u8").reshape(-1, n_lanes + 2)
        self._words = words.view("<u4")
        self._table = table

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the tokens in ``[start, stop)``, beginning at the nearest checkpoint at or before ``start``."""
        stop = self.n_tokens if stop is None else stop
        first_segment, n_skipped = divmod(start, self._stride)
        segments = [
            self._decode_segment(index)
            for index in range(first_segment, -(-stop // self._stride))
        ]
        return np.concatenate([np.empty(0, TOKEN_DTYPE), *segments])[
            n_skipped : n_skipped + stop - start
        ]

    def _decode_segment(self, index: int) -> np.ndarray:
        table = self._table
        checkpoint = self._checkpoints[index]
        word_offset = int(checkpoint[0])
        checksum = int(checkpoint[1])
        states = checkpoint[2:].astype(np.uint64)
        tokens = np.empty(
            min(self._stride, self.n_tokens - index * self._stride), TOKEN_DTYPE
        )
        for start in range(0, len(tokens), len(states)):
            active_states = states[: len(tokens) - start]
            slots = active_states & ((1 << PRECISION_BITS) - 1)
            decoded = tokens[start : start + len(active_states)] = (
                table.slot_owners.take(slots.view(np.int64))
            )
            remainder = slots - table.first_slots.take(decoded)
            active_states[:] = (
                table.frequencies.take(decoded) * (active_states >> PRECISION_BITS)
                + remainder
            )
            underflow_lanes = np.flatnonzero(active_states < _MIN_STATE)
            active_states[underflow_lanes] = (
                active_states[underflow_lanes] << _WORD_BITS
            ) | self._words[word_offset : word_offset + len(underflow_lanes)]
            word_offset += len(underflow_lanes)
        if zlib.crc32(tokens) != checksum:
            raise DataValidationError("decoded tokens do not match their checksum")
        return tokens

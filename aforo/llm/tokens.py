"""Encode texts to token ids, without truncation, using a ``tokenizers`` vocabulary file."""

import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aforo.errors import MissingInputError
from aforo.llm.tasks import lengths_to_offsets, share
from aforo.llm.words import Words

# Element type of the binary ``ids`` columns, which store one value per token.
TOKEN_DTYPE = np.dtype("<u4")

# Each cache entry takes about 35 bytes.
WORD_CACHE_SIZE = 1_500_000
_WORDS_PER_BATCH = 10_000

# Most words consist of Latin letters with optional trailing punctuation.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)])))
_PUNCTUATION = '.,;:!?)"*#$%&'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")

# A fast path is only enabled if it matches the full tokenizer's output on these probe texts.
_PLAIN_PROBES = [
    _LETTERS + _PUNCTUATION,
    *(f"Word{mark}{mark}" for mark in _PUNCTUATION),
    "camelCase",
    "Été.",
]
_SPACING_PROBE = " It's  a\ttest,\n\nof 42 (spaced) wörds.\r\n"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


class TextEncoder:
    """Encodes texts to the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    If the tokenizer ignores whitespace between words, each distinct word is encoded once and cached,
    which is several times faster. Otherwise, each text is passed to the tokenizer in full.
    """

    def __init__(
        self, tokenizer_path: str, end_id: int, cached_words: int = WORD_CACHE_SIZE
    ):
        self.end_id = end_id
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._cached_words = cached_words
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def shared(self, spark: SparkSession) -> Callable[[], "TextEncoder"]:
        """Broadcast the encoder. Each worker reuses its word cache across tasks."""
        return share(spark, self)

    def id_count(self) -> int:
        """Return the maximum possible token id plus one."""
        return (
            max(self.end_id, *Tokenizer.from_str(self._definition).get_vocab().values())
            + 1
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. Null texts are treated as empty."""
        if self._ignores_spacing:
            words = Words.of(texts)
            ids_per_word = self._look_up(words.vocabulary.cast(pa.large_binary())).take(
                words.codes
            )
            ids = ids_per_word.flatten().to_numpy()
            offsets = ids_per_word.offsets.to_numpy()[words.bounds]
        else:
            ids_per_text = [
                np.array(self._encode_whole(text), TOKEN_DTYPE)
                for text in _decode_utf8(texts.fill_null(""))
            ]
            ids = np.concatenate(ids_per_text)
            offsets = lengths_to_offsets([len(part) for part in ids_per_text])
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ignores_spacing(self) -> bool:
        word_level_ids = [
            token
            for word in _SPACING_PROBE.split()
            for token in self._encode_whole(word)
        ]
        return self._encode_whole(_SPACING_PROBE) == word_level_ids

    def _encode_whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _encode_word(self) -> Callable[[str], list[int]]:
        """Return a word encoder that passes plain words directly to the tokenizer's model where possible.

        Normalization and pre-tokenization take three times as long as the model itself. The fast path requires a
        tokenizer that preprocesses each character independently and splits letters from punctuation.
        """
        tokenizer = self._tokenizer
        characters = _LETTERS + _PUNCTUATION
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        has_plain_added_tokens = any(
            set(token.content) <= set(characters) for token in added_tokens
        )
        if (
            has_plain_added_tokens
            or tokenizer.normalizer is None
            or tokenizer.pre_tokenizer is None
        ):
            return self._encode_whole
        pre_tokenized = (
            tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(c)
            )
            for c in characters
        )
        char_map = {
            ord(c): "".join(part for part, _ in parts)
            for c, parts in zip(characters, pre_tokenized)
        }
        tokenize = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            match = _PLAIN_WORD.fullmatch(word)
            if match is None:
                return self._encode_whole(word)
            return [
                token.id
                for part in match.groups()
                if part
                for token in tokenize(part.translate(char_map))
            ]

        passes_probes = all(
            encode_word(word) == self._encode_whole(word) for word in _PLAIN_PROBES
        )
        return encode_word if passes_probes else self._encode_whole

    def _look_up(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids for an array of distinct words, encoding and caching any misses.

        A full cache retains its older half, because common words tend to be seen early.
        """
        if len(self._known_words) > self._cached_words:
            self._known_words = self._known_words[: self._cached_words // 2]
            self._known_ids = self._known_ids[: self._cached_words // 2]
        vocab_indices = (
            pc.index_in(self._known_words, value_set=vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[hits]] = hits

        is_miss = cache_indices < 0
        new_words = vocabulary.filter(is_miss)
        cache_indices[is_miss] = len(self._known_words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_BATCH]
            for start in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        new_ids = [
            pa.array(map(self._encode_word, _decode_utf8(batch)), self._known_ids.type)
            for batch in batches
        ]
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)


def _decode_utf8(strings: pa.Array) -> list[str]:
    """Decode strings as UTF-8, replacing malformed sequences (which Spark does not reject) with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]

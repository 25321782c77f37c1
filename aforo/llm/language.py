"""Language identification by cross-parsing entropy.

A text is split into the longest phrases that occur in a language's reference text. Each phrase costs the bits needed
to encode its offset there, which corrects for differences in reference length. The lowest-cost language is predicted.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    lit,
    lower,
    regexp_replace,
    when,
    xxhash64,
)

from aforo.errors import JobError
from aforo.llm.cross_parsing import CODE_UNIT_DTYPE, PhraseCounter, to_code_units
from aforo.llm.frames import PassthroughColumns, get_struct_fields, materialize
from aforo.llm.network import softmax
from aforo.llm.tasks import lengths_to_offsets, share, batched_text_udf
from aforo.operators.expand import expand_rows
from aforo.operators.ranking import top_rows_per_group

UNDETERMINED_LANGUAGE = "und"

EXCERPTS_PER_LANGUAGE = 256
EXCERPT_CHARS = 128
MAX_LANGUAGES = 256

# Texts are split into lanes of this many characters, and thousands of lanes are parsed at once. Each lane starts a
# new phrase, which adds the same overhead for every language.
_LANE_CHARS = 256
_PADDING = 0

# Extra cost, on top of the phrase cost, of encoding an out-of-vocabulary character as a literal.
_LITERAL_BITS = 8

# Softmax temperature. Raw costs are overconfident because a difference of one phrase is often noise.
_BITS_PER_LOG_ODDS = 8


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in descending order of label frequency, with one automaton per language."""

    languages: tuple[str, ...]
    counters: tuple[PhraseCounter, ...]

    def bits(self, texts: list[str]) -> np.ndarray:
        """Return the encoding cost, in bits, of each text in each language."""
        code_units = [to_code_units(text) for text in texts]
        n_chars = np.array([len(text) for text in code_units])
        lane_offsets = lengths_to_offsets(n_chars // _LANE_CHARS + 1)
        padded = np.full(lane_offsets[-1] * _LANE_CHARS, _PADDING, CODE_UNIT_DTYPE)
        for text, start in zip(code_units, lane_offsets * _LANE_CHARS):
            padded[start : start + len(text)] = text
        lanes = np.ascontiguousarray(padded.reshape(-1, _LANE_CHARS).T)
        n_padding = np.diff(lane_offsets) * _LANE_CHARS - n_chars

        costs = []
        for counter in self.counters:
            n_phrases, n_unknown = np.add.reduceat(
                counter.parse(lanes), lane_offsets[:-1], axis=1
            )
            n_unknown = n_unknown - n_padding
            costs.append(
                (n_phrases + n_unknown) * np.log2(counter.known_length + 1)
                + n_unknown * _LITERAL_BITS
            )
        return np.column_stack(costs)

    def predict(self, letters: pa.Array) -> pa.StructArray:
        """Predict the language and its probability for texts preprocessed with :func:`normalize_letters`."""
        is_scorable = letters.is_valid().to_numpy(zero_copy_only=False) & bool(
            self.languages
        )
        label_ids = np.full(len(letters), len(self.languages))
        scores = np.zeros(len(letters))
        if is_scorable.any():
            probabilities = softmax(
                -self.bits(letters.drop_null().to_pylist()) / _BITS_PER_LOG_ODDS
            )
            label_ids[is_scorable], scores[is_scorable] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(label_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def normalize_letters(text: Column) -> Column:
    """Lowercase the text and keep only runs of letters and marks, with one space around each. Null if no letters."""
    normalized = regexp_replace(
        concat(lit(" "), lower(text), lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return when(text.rlike(r"\p{L}"), normalized)


def fit_language_model(
    training_df: DataFrame,
    excerpts_per_language: int = EXCERPTS_PER_LANGUAGE,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Build an automaton for each value of ``lang`` from a bounded sample of its ``text``.

    The sample has at most ``excerpts_per_language`` excerpts of 128 characters, drawn from anywhere in as many
    distinct texts as possible. Texts are deduplicated, and sampling is hash-based and deterministic. Rows with no
    label or no letters are ignored. Raises :class:`JobError` if there are more than ``max_languages`` labels.
    """
    examples = training_df.select(
        col("lang").cast("string").alias("lang"),
        col("text").cast("string").alias("text"),
    )
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    examples = examples.withColumn("lot", xxhash64("text"))
    text_hashes = materialize(
        examples.select("lang", "lot").distinct(), "language-examples"
    )
    language_counts = text_hashes.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = tuple(
        row["lang"] for row in language_counts.limit(max_languages + 1).collect()
    )
    if len(languages) > max_languages:
        raise JobError(f"the column lang holds more than {max_languages} languages")

    sampled_hashes = top_rows_per_group(
        text_hashes, "lang", excerpts_per_language, [col("lot")]
    )
    texts = examples.join(
        broadcast(sampled_hashes), ["lang", "lot"], "left_semi"
    ).distinct()
    excerpts = expand_rows(
        texts,
        _generate_excerpts,
        [normalize_letters(col("text"))],
        "turn int, excerpt string",
        ["lang", "lot"],
    )
    sample = top_rows_per_group(
        excerpts, "lang", excerpts_per_language, [col("turn"), col("lot")]
    )
    reference_texts = defaultdict(str)
    for lang, _, excerpt in sorted(
        sample.select("lang", "row_no", "excerpt").collect()
    ):
        reference_texts[lang] += excerpt
    return LanguageModel(
        languages, tuple(PhraseCounter.of(reference_texts[lang]) for lang in languages)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and its probability ``score``, predicted from each row's full ``text``.

    Only letters are considered. Text that is null or has no letters gets ``und`` and 0, as do all texts if the model
    has no languages. Ties go to the most frequent training label. Every row is scored, including duplicates.
    """
    get_model = share(documents.sparkSession, model)
    predict_udf = batched_text_udf(
        lambda letters: get_model().predict(letters), "lang_pred string, score double"
    )
    passthrough = PassthroughColumns(documents)
    scored = passthrough.rows.withColumn(
        "verdict", predict_udf(normalize_letters(passthrough["text"].cast("string")))
    )
    return passthrough.restore(scored, **get_struct_fields(scored, "verdict"))


def _generate_excerpts(letters: str) -> Iterator[tuple[int, str]]:
    """Split a text into excerpts and enumerate them in a deterministic pseudorandom order, by content hash."""
    excerpts = [
        letters[start : start + EXCERPT_CHARS]
        for start in range(0, len(letters), EXCERPT_CHARS)
    ]
    return enumerate(
        sorted(excerpts, key=lambda excerpt: xxhash.xxh3_64_intdigest(excerpt.encode()))
    )

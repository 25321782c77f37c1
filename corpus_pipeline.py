"""Five-stage pipeline from raw documents to packed training sequences. Each stage is materialized before the next.

A stage is a function of ``(spark, docs, sf_dir)``. All but the last return the ``documents`` schema and drop any
other columns. See each stage's operator for how it handles nulls, duplicate rows and empty tables.

``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`` retains every stage's output and resumes an interrupted run.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from aforo.llm import language, mixing, near_duplicates, packing, queries, substrings
from aforo.llm.cli import stages_main
from aforo.llm.frames import materialize_to, file_order_columns
from aforo.llm.tables import DOCUMENTS
from aforo.llm.tokens import resolve_tokenizer_path
from aforo.operators.partitions import ensure_parallelism
from aforo.storage import scratch_scope, temporary_folder

# Below this threshold, the predicted language is less likely than all others combined.
MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill in missing language labels.

    The model is trained on the labelled documents. If there are none, only documents without letters are dropped.
    """
    docs = docs.select(DOCUMENTS.columns)
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs.filter(language.normalize_letters(col("text")).isNotNull())
    accepted_docs = language.identify_languages(
        ensure_parallelism(docs, "doc_id"), model
    ).filter(col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        DOCUMENTS.columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs.select(DOCUMENTS.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars`` for the modified texts."""
    deduped_docs = substrings.remove_repeated_passages(docs.select(DOCUMENTS.columns))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_docs.withColumn("n_chars", n_chars).select(DOCUMENTS.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in curriculum order, each sampled zero, one or two times."""
    docs = docs.select(DOCUMENTS.columns)
    schedules = mixing.assign_schedules_round_robin(docs, queries.SCHEDULES)
    mixed_docs = mixing.mix_sources(
        docs, schedules, queries.MIX_BUDGET, queries.MAX_EPOCHS
    )
    return mixed_docs.filter(col("n_copies") > 0).select(DOCUMENTS.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training sequence segments with their token ids. Sequence ids follow the stored document order."""
    tokenizer_path = resolve_tokenizer_path(queries.TOKENIZER)
    segments = packing.pack_documents(
        docs, tokenizer_path, queries.PACKED_END_ID, order=file_order_columns(docs)
    )
    return segments.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the latest stage's output is kept on disk."""
    docs = DOCUMENTS.load(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = temporary_folder(spark, name)
        with scratch_scope():
            docs = materialize_to(stage(spark, docs, sf_dir), str(stage_dir))
        if previous_dir is not None:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


if __name__ == "__main__":
    sys.exit(stages_main(STAGES))

"""Queries that run each corpus operator on its full table with production settings. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2

from aforo.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_files,
    url_rules,
)
from aforo.llm.neighbours import PartitionIndex
from aforo.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, WEB_PAGES
from aforo.llm.tokens import resolve_tokenizer_path
from aforo.llm.words import normalize_whitespace
from aforo.operators.partitions import ensure_parallelism
from aforo.storage import temporary_folder

TOKENIZER = "word_bpe_49k.json"
PACKED_END_ID = 1
STORED_END_ID = 2

# Overall weights of 5, 2 and 1: one source decays, one peaks halfway through, and one ramps up late.
SCHEDULES = ((7, 3), (1, 3, 1), (0.5, 0.5, 2.5))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

N_NEIGHBOURS = 20
QUERY_ID_STEP = 20

URL_RULES = (
    ("net", "/", url_rules.BLOCK),
    ("example.net", "/en/", url_rules.ALLOW),
    ("example.com", "/de/", url_rules.BLOCK),
    ("org", "/fr/", url_rules.ALLOW),
)


def in_fold(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(False)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a third of the labels for evaluation."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(3, 1)
    model = quality.fit_quality_model(
        documents, LABELS.load(spark, data_dir).filter(~held_out)
    )
    scored = quality.score_quality(ensure_parallelism(documents, "doc_id"), model)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in a curriculum 1.5 times the corpus size."""
    documents = ensure_parallelism(DOCUMENTS.load(spark, data_dir), "doc_id")
    mixed = mixing.mix_sources(
        documents,
        mixing.assign_schedules_round_robin(documents, SCHEDULES),
        MIX_BUDGET,
        MAX_EPOCHS,
    )
    n_sampled_words = (col("size") * col("n_copies")).alias("taken")
    first_copies = mixed.filter(col("copy_no") == 0).withColumn(
        "first_position", col("position")
    )
    return first_copies.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "first_position"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    documents = DOCUMENTS.load(spark, data_dir)
    held_out = in_fold(4, 2)
    model = language.fit_language_model(documents.filter(~held_out))
    predictions = language.identify_languages(
        ensure_parallelism(documents, "doc_id"), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth id, excluding self-matches."""
    embeddings = EMBEDDINGS.load(spark, data_dir)
    index = PartitionIndex.build(embeddings)
    queries = embeddings.filter(col("vec_id") % QUERY_ID_STEP == 0)
    return index.search(queries, N_NEIGHBOURS, index.probes_for(N_NEIGHBOURS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        DOCUMENTS.load(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER),
        PACKED_END_ID,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents, and return word counts and a digest of each remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    output_dir = str(temporary_folder(spark, "token-files"))
    token_files.write_token_files(
        DOCUMENTS.load(spark, data_dir),
        output_dir,
        resolve_tokenizer_path(TOKENIZER),
        STORED_END_ID,
    )
    reloaded = token_files.read_token_files(spark, output_dir)
    return reloaded.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is retained after deduplication."""
    groups = near_duplicates.near_duplicate_groups(DOCUMENTS.load(spark, data_dir))
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each web page's URL. Unmatched URLs are allowed."""
    return url_rules.apply_url_rules(
        WEB_PAGES.load(spark, data_dir), url_rules.create_rules_df(spark, URL_RULES)
    )


PASSAGE_REMOVAL_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

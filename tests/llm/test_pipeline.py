"""End-to-end tests for the five pipeline stages on a corpus with injected duplicates and edge cases."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

import corpus_pipeline
from aforo.llm.frames import materialize
from aforo.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows, values, write_tables

PASSAGE = generate_text("passage", 55)
CLEAN_DOCS = [
    (
        n,
        generate_text(n, 40 + n, ("en", "de")[n % 2]),
        ("en", "de")[n % 2],
        f"source{n % 3}",
    )
    for n in range(60)
]
INJECTED_DOCS = [
    (100, CLEAN_DOCS[0][1], "en", None),
    (101, CLEAN_DOCS[2][1] + " more", "en", "source0"),
    (102, f"{generate_text(102, 80)} {PASSAGE}", "en", "source0"),
    (103, f"{PASSAGE} {generate_text(103, 80)}", None, "source0"),
    (None, generate_text("no id", 20_000), "en", None),
    CLEAN_DOCS[5],
    *(
        (200 + n, text, "en", "source1")
        for n, text in enumerate([*EDGE_CASE_TEXTS[:3], "12 !!"])
    ),
]


@pytest.fixture(scope="module")
def outputs(spark):
    docs_df = documents(spark, CLEAN_DOCS + INJECTED_DOCS)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = materialize(
            stage(spark, with_conflicting_columns(docs_df), ""), name
        )
    return stage_outputs


def test_intermediate_stages_preserve_document_columns(outputs):
    assert [df.columns for df in outputs.values()][:-1] == [DOCUMENTS.columns] * 4


def test_language_id_drops_only_undetermined_documents_and_fills_missing_labels(
    outputs,
):
    actual = values(outputs["language_id"], "doc_id", "lang")
    assert len(actual) == len(CLEAN_DOCS + INJECTED_DOCS) - 4 and actual[-1] == (
        103,
        "en",
    )


def test_near_dedup_keeps_one_document_per_group(outputs):
    assert values(outputs["near_dedup"], "doc_id") == [None, *range(60), 102, 103]


def test_substring_dedup_removes_only_later_occurrence(outputs):
    before, after = (
        dict(values(outputs[name], "doc_id", "text"))
        for name in ("near_dedup", "substring_dedup")
    )
    assert after == before | {103: generate_text(103, 80)}
    assert values(outputs["substring_dedup"].filter("doc_id = 103"), "n_chars") == [
        len(after[103])
    ]


def test_packs_every_sampled_copy_in_mix_order(outputs):
    mixed_ids = [row["doc_id"] for row in collect_rows(outputs["source_mixing"])]
    packed_ids = [
        row["doc_id"] for row in collect_rows(outputs["packing"].filter("start = 0"))
    ]
    assert packed_ids == mixed_ids and set(Counter(mixed_ids).values()) == {1, 2}


def test_packing_follows_filename_order_and_accepts_unmaterialized_input(spark, out):
    docs_df = documents(spark, CLEAN_DOCS)
    pack = corpus_pipeline.pack_sequences
    docs_df.coalesce(1).write.option("maxRecordsPerFile", 7).parquet(out)
    for input_df in (spark.read.parquet(out), docs_df):
        assert [
            row["doc_id"]
            for row in collect_rows(pack(spark, input_df, "").filter("start = 0"))
        ] == list(range(60))
    lazy_mix_df = corpus_pipeline.mix_sources(spark, spark.read.parquet(out), "")
    assert (
        pack(spark, lazy_mix_df, "").filter("start = 0").count() == lazy_mix_df.count()
    )


def test_all_stages_tolerate_invalid_utf8(spark):
    # Append synthetic bytes that are not valid UTF-8.
    docs_df = documents(spark, CLEAN_DOCS[:4]).withColumn(
        "text", concat("text", lit(b" a\xff\xc3 b").cast("string"))
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
    assert docs_df.count() >= 4


def test_language_id_on_unlabelled_corpus_drops_only_texts_without_letters(spark):
    filtered_df = corpus_pipeline.identify_languages(
        spark, documents(spark, [(1, "text"), (2, "123"), (3, None)]), ""
    )
    assert values(filtered_df, "doc_id") == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, {DOCUMENTS: []})).count() == 0
    )

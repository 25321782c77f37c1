"""Parquet input table definitions for a text corpus."""

from aforo.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int")
EMBEDDINGS = InputTable("embeddings", "vec_id bigint, embedding array<float>")
WEB_PAGES = InputTable("pages", "page_id bigint, url string")

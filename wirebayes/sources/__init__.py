"""Readers and writers: corpus tables, line-delimited files, stop lists, outputs."""

from wirebayes.sources.tables import (
    ARTICLE_TOPICS_SCHEMA,
    ARTICLES_SCHEMA,
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    STOP_WORDS_SCHEMA,
    SUBMISSIONS_SCHEMA,
    read_table,
)

__all__ = [
    "ARTICLES_SCHEMA",
    "ARTICLE_TOPICS_SCHEMA",
    "SUBMISSIONS_SCHEMA",
    "STOP_WORDS_SCHEMA",
    "DOCUMENTS_SCHEMA",
    "LABELS_SCHEMA",
    "read_table",
]

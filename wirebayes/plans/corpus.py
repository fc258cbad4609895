"""The news-topic corpus of one data folder and the views every job builds on.

A ``TopicCorpus`` reads the four tables with their declared schemas and derives,
lazily, the views the jobs share: current articles (latest version of each
doc_id), their tokens, current label sets and cleaned stop lists. Nothing is
computed until a job asks for a result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirebayes.functions.text import drop_short, remove_terms, tokens
from wirebayes.operators.articles import current_articles
from wirebayes.operators.labels import current_topic_labels
from wirebayes.sources.stop_words import stop_terms
from wirebayes.sources.tables import read_table

# Minimum token length of the articles being classified (training keeps all).
MIN_TEST_TOKEN_LEN = 3


class TopicCorpus:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._stop_cache: dict = {}

    # -- tables -----------------------------------------------------------
    @cached_property
    def articles(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "articles")

    @cached_property
    def article_topics(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "article_topics")

    @cached_property
    def submissions(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "submissions")

    @cached_property
    def stop_words(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "stop_words")

    @cached_property
    def reprints(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "reprints")

    @cached_property
    def topic_reviews(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "topic_reviews")

    @cached_property
    def searches(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "searches")

    # -- shared views ------------------------------------------------------
    @cached_property
    def published_lines(self) -> DataFrame:
        """Delivered article lines and the lines of partner outlets together."""
        return self.articles.unionByName(self.reprints)

    @cached_property
    def current(self) -> DataFrame:
        """Current articles: latest version per doc_id."""
        return current_articles(self.articles)

    @cached_property
    def labels(self) -> DataFrame:
        """doc_id, labels of the current label line."""
        return current_topic_labels(self.article_topics).select("doc_id", "labels")

    def stop_terms(self, lists: Sequence[str] | None = None) -> list[str]:
        key = None if lists is None else tuple(sorted(lists))
        if key not in self._stop_cache:
            self._stop_cache[key] = stop_terms(self.stop_words, lists)
        return self._stop_cache[key]

    def docs(self, split: str | None = None) -> DataFrame:
        """Current articles of one split (or all)."""
        return self.current if split is None else self.current.filter(F.col("split") == split)

    def tokens(self, split: str | None = None, stop_lists: Sequence[str] | None | bool = False,
               min_len: int = 1, extra_columns: Sequence[str] = ()) -> DataFrame:
        """doc_id, tokens of current articles.

        ``stop_lists``: False keeps stop words, None removes all lists, or a
        sequence of list names. ``min_len`` drops shorter tokens.
        """
        t = tokens("text")
        if stop_lists is not False:
            t = remove_terms(t, self.stop_terms(stop_lists))
        t = drop_short(t, min_len)
        return self.docs(split).select("doc_id", *extra_columns, t.alias("tokens"))

    def train_tokens(self, stop_lists: Sequence[str] | None | bool = None) -> DataFrame:
        """Training side: stop words removed (all lists by default), no length filter."""
        return self.tokens("train", stop_lists)

    def test_tokens(self, stop_lists: Sequence[str] | None | bool = None) -> DataFrame:
        """Scoring side: stop words removed and tokens shorter than 3 letters dropped."""
        return self.tokens("test", stop_lists, MIN_TEST_TOKEN_LEN)


# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names. The fragments below restate the shared views; queries'
# reference SQL in the job modules is assembled from them.
ASCII_LOWER_SQL = "translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
TOKENS_SQL = (
    "regexp_extract_all(regexp_replace(translate("
    + ASCII_LOWER_SQL.format(x="coalesce(text, '')")
    + ", '''.;:?!', ''), '&quot|&amp', ' ', 'g'), '[a-z]+')"
)
CURRENT_ARTICLES_CTE = """current_articles AS (
  SELECT a.doc_id, a.batch, a.line_no, a.split, a.feed, a.published_at, a.received_at, a.text, v.n_versions
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, batch DESC, line_no DESC) AS rn
        FROM articles) a
  JOIN (SELECT doc_id, count(DISTINCT (batch, line_no)) AS n_versions FROM articles GROUP BY doc_id) v USING (doc_id)
  WHERE a.rn = 1)"""
STOP_TERMS_CTE = """stop_terms AS (
  SELECT DISTINCT trim(term, ' ' || chr(9)) AS term FROM stop_words WHERE trim(term, ' ' || chr(9)) <> '')"""
LABEL_SETS_CTE = """label_sets AS (
  SELECT doc_id,
         list_transform(list_filter(string_split(coalesce(label_line, ''), ','), lambda x: contains(x, 'CAT')),
                        lambda x: """ + ASCII_LOWER_SQL.format(x="x") + """) AS labels
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) AS rn FROM article_topics)
  WHERE rn = 1)"""
DOC_TOKENS_CTE = "doc_tokens AS (SELECT doc_id, split, " + TOKENS_SQL + " AS tokens FROM current_articles)"
CORPUS_CTES = ",\n".join([CURRENT_ARTICLES_CTE, STOP_TERMS_CTE, LABEL_SETS_CTE, DOC_TOKENS_CTE])

INGEST_ARTICLES_SQL = "WITH " + CURRENT_ARTICLES_CTE + "\nSELECT * FROM current_articles"

"""Text jobs over current articles: tokens, term features, word statistics and
approximate summaries. Each public function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirebayes.functions.text import tokens as token_expr
from wirebayes.functions.text import remove_terms
from wirebayes.functions.time import utc_day
from wirebayes.operators import bursts, features, phrases, stats
from wirebayes.operators.articles import current_articles
from wirebayes.operators.common import top_per_group
from wirebayes.operators import tokens as tok
from wirebayes.plans.corpus import CORPUS_CTES, CURRENT_ARTICLES_CTE, TopicCorpus
from wirebayes.sources.stop_words import read_stop_word_list as clean_stop_list

# Relative standard deviation asked of the HyperLogLog++ sketches. The sketch
# error is roughly normal with this deviation, so 0.5% keeps a 2% tolerance at
# four deviations.
VOCABULARY_RSD = 0.005
FEED_VOCABULARY_RSD = 0.01
# Rank accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def read_stop_word_list(spark: SparkSession, data_dir: str, lists=None) -> DataFrame:
    return clean_stop_list(TopicCorpus(spark, data_dir).stop_words, lists)


def normalize_text(spark: SparkSession, data_dir: str, join_hyphens: bool = False) -> DataFrame:
    return tok.normalize_text(TopicCorpus(spark, data_dir).current, join_hyphens)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return TopicCorpus(spark, data_dir).tokens()


def remove_stop_words(spark: SparkSession, data_dir: str, lists=None) -> DataFrame:
    return TopicCorpus(spark, data_dir).tokens(stop_lists=lists)


def drop_short_tokens(spark: SparkSession, data_dir: str, min_len: int = 3) -> DataFrame:
    return TopicCorpus(spark, data_dir).tokens(min_len=min_len)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.document_lengths(TopicCorpus(spark, data_dir).tokens())


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_counts(TopicCorpus(spark, data_dir).tokens())


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_frequency(TopicCorpus(spark, data_dir).tokens())


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.document_frequency(TopicCorpus(spark, data_dir).tokens())


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.inverse_document_frequency(TopicCorpus(spark, data_dir).tokens())


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tf_idf(TopicCorpus(spark, data_dir).tokens(stop_lists=None))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF, IDF and TF-IDF of raw white-space tokens (case and punctuation kept)."""
    return features.tfidf_weights(tok.tokenize_raw(TopicCorpus(spark, data_dir).current))


def top_tfidf_terms(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return features.top_tfidf_terms(TopicCorpus(spark, data_dir).tokens(stop_lists=None), k)


def word_frequencies(spark: SparkSession, data_dir: str, drop_stop_words: bool = True) -> DataFrame:
    """Corpus word counts (hyphens joined) ranked by frequency, stop words removed by default."""
    corpus = TopicCorpus(spark, data_dir)
    t = token_expr("text", join_hyphens=True)
    if drop_stop_words:
        t = remove_terms(t, corpus.stop_terms(None))
    counts = stats.corpus_term_counts(corpus.current.select(t.alias("tokens")))
    return stats.ranked_terms(counts)


def trending_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms of each week that gained most against all earlier weeks.

    Weekly counts are small next to the text, so the running totals of each term are a
    window over its own weeks.
    """
    corpus = TopicCorpus(spark, data_dir)
    week = F.trunc(utc_day("published_at"), "week")
    terms = corpus.tokens(stop_lists=None, extra_columns=["published_at"]).filter("published_at is not null")
    counts = (
        terms.select(week.alias("week"), F.explode("tokens").alias("term"))
        .groupBy("week", "term").agg(F.count("*").alias("n"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    earlier = [Window.unboundedPreceding, -1]
    weeks = terms.select(week.alias("week")).distinct().join(
        counts.groupBy("week").agg(F.sum("n").alias("t")), "week", "left"
    ).withColumn("t", F.coalesce("t", F.lit(0)))
    # One row per week of the corpus.
    in_order = Window.orderBy("week").rowsBetween(*earlier)
    weeks = weeks.select("week", "t", F.sum("t").over(in_order).alias("t_before"))
    v = counts.agg(F.count_distinct("term")).scalar()
    before = F.coalesce(F.sum("n").over(Window.partitionBy("term").orderBy("week").rowsBetween(*earlier)), F.lit(0))
    gain = F.col("n") * (
        F.log((F.col("n") + 1) / (F.col("t") + v)) - F.log((F.col("n_before") + 1) / (F.col("t_before") + v))
    )
    gained = (
        counts.withColumn("n_before", before).join(weeks.filter("t_before is not null"), "week")
        .select("week", "term", "n", "n_before", gain.alias("gain"))
    )
    return top_per_group(
        gained, ["week"], [F.round("gain", 9).desc(), F.col("term").asc()], k, rank_col="rank"
    )


def zipf_stop_words(spark: SparkSession, data_dir: str, top_k: int = 20, base=("english",)) -> DataFrame:
    """Most frequent terms missing from the base stop list: candidates to add to it."""
    corpus = TopicCorpus(spark, data_dir)
    counts = stats.corpus_term_counts(corpus.tokens())
    return stats.zipf_head(counts, clean_stop_list(corpus.stop_words, list(base)), top_k)


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = stats.corpus_term_counts(TopicCorpus(spark, data_dir).tokens())
    return stats.zipf_fit(stats.ranked_terms(counts))


def document_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = TopicCorpus(spark, data_dir)
    lengths = corpus.tokens(extra_columns=["split"]).select("split", F.size("tokens").cast("bigint").alias("n_tokens"))
    summary = stats.length_summary(lengths, ["split"])
    pct = stats.exact_percentiles(lengths, ["split"], [50, 90, 99])
    return summary.join(pct, "split").select(
        "split", "n_articles", "p50", "p90", "p99", "max_tokens", "mean_tokens"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct cleaned terms, with the exact token count."""
    docs = TopicCorpus(spark, data_dir).tokens()
    return docs.select(F.explode("tokens").alias("term")).agg(
        F.approx_count_distinct("term", VOCABULARY_RSD).cast("double").alias("estimate"),
        F.count("*").alias("n_tokens"),
    )


def approx_distinct_terms_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed (NULL its own group): exact article count and a HyperLogLog++ vocabulary estimate.

    Both come from one aggregation: position 0 (or NULL, for an article without
    tokens) marks the first exploded row of each article.
    """
    docs = TopicCorpus(spark, data_dir).tokens(extra_columns=["feed"])
    exploded = docs.select("feed", F.posexplode_outer("tokens").alias("pos", "term"))
    return exploded.groupBy("feed").agg(
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("n_articles"),
        F.approx_count_distinct("term", FEED_VOCABULARY_RSD).cast("double").alias("estimate"),
    )


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent stop-word-free terms.

    Counting is a distributed aggregation with map-side partial counts, so each
    task holds only its own share of the vocabulary and spills beyond memory;
    the top k are taken with a bounded per-task heap. The counts are exact,
    which is within any error bound.
    """
    docs = TopicCorpus(spark, data_dir).tokens(stop_lists=None)
    counts = stats.corpus_term_counts(docs)
    return counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k).select(
        "term", F.col("n").alias("n_est")
    )


def approx_length_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = TopicCorpus(spark, data_dir).tokens(extra_columns=["feed"])
    lengths = docs.select("feed", F.size("tokens").alias("n_tokens"))
    pct = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return lengths.groupBy("feed").agg(F.count("*").alias("n_articles"), pct.alias("p")).select(
        "feed",
        "n_articles",
        F.col("p")[0].cast("bigint").alias("p50"),
        F.col("p")[1].cast("bigint").alias("p90"),
        F.col("p")[2].cast("bigint").alias("p99"),
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = TopicCorpus(spark, data_dir).tokens(extra_columns=["published_at"])
    return stats.vocabulary_growth(docs.filter(F.col("published_at").isNotNull()))


def term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a term was in unusually many articles and reprints."""
    corpus = TopicCorpus(spark, data_dir)
    terms = F.array_distinct(remove_terms(token_expr("text"), corpus.stop_terms(None)))
    dated = current_articles(corpus.published_lines).filter(F.col("published_at").isNotNull())
    return bursts.term_bursts(dated.select(utc_day("published_at").alias("day"), terms.alias("terms")))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed phrases of the news: neighbouring words that occur together more often than chance explains."""
    corpus = TopicCorpus(spark, data_dir)
    return phrases.collocations(corpus.tokens(), corpus.stop_terms(None))


# Reference SQL (DuckDB dialect) for the term features and word statistics.
_TERMS_CTE = """doc_terms AS (
  SELECT d.doc_id, t.term, count(*) AS n, len(d.tokens) AS len
  FROM doc_tokens d, unnest(d.tokens) AS t(term) GROUP BY d.doc_id, t.term, len(d.tokens))"""
DOCUMENT_LENGTHS_SQL = "WITH " + CORPUS_CTES + "\nSELECT doc_id, len(tokens)::BIGINT AS n_tokens FROM doc_tokens"
TERM_COUNTS_SQL = "WITH " + CORPUS_CTES + ",\n" + _TERMS_CTE + "\nSELECT doc_id, term, n FROM doc_terms"
TERM_FREQUENCY_SQL = "WITH " + CORPUS_CTES + ",\n" + _TERMS_CTE + "\nSELECT doc_id, term, n / len AS tf FROM doc_terms"
DOCUMENT_FREQUENCY_SQL = (
    "WITH " + CORPUS_CTES + ",\n" + _TERMS_CTE + "\nSELECT term, count(*) AS df FROM doc_terms GROUP BY term"
)
INVERSE_DOCUMENT_FREQUENCY_SQL = (
    "WITH " + CORPUS_CTES + ",\n" + _TERMS_CTE
    + "\nSELECT term, count(*) AS df, ln((SELECT count(*) FROM doc_tokens) / count(*)) AS idf FROM doc_terms GROUP BY term"
)
TF_IDF_SQL = "WITH " + CORPUS_CTES + """,
kept AS (
  SELECT d.doc_id, t.term FROM doc_tokens d, unnest(d.tokens) AS t(term)
  WHERE t.term NOT IN (SELECT term FROM stop_terms)),
lens AS (SELECT doc_id, count(*) AS len FROM kept GROUP BY doc_id),
terms AS (SELECT doc_id, term, count(*) AS n FROM kept GROUP BY doc_id, term),
dfs AS (SELECT term, count(*) AS df FROM terms GROUP BY term)
SELECT doc_id, term, n / len * ln((SELECT count(*) FROM doc_tokens) / df) AS tfidf
FROM terms JOIN lens USING (doc_id) JOIN dfs USING (term)"""
TFIDF_WEIGHTS_SQL = "WITH " + CURRENT_ARTICLES_CTE + """,
raw AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \\t\\n\\r\\f\\x0B]+') AS tokens FROM current_articles),
terms AS (SELECT r.doc_id, t.term, count(*) AS n, len(r.tokens) AS len
          FROM raw r, unnest(r.tokens) AS t(term) GROUP BY r.doc_id, t.term, len(r.tokens)),
dfs AS (SELECT term, count(*) AS df FROM terms GROUP BY term)
SELECT doc_id, term, n / len AS tf, ln((SELECT count(*) FROM raw) / df) AS idf,
       n / len * ln((SELECT count(*) FROM raw) / df) AS tfidf
FROM terms JOIN dfs USING (term)"""
WORD_FREQUENCIES_SQL = "WITH " + CORPUS_CTES.replace("'''.;:?!'", "'''.;:?!-'") + """,
counts AS (
  SELECT t.term, count(*) AS n FROM doc_tokens d, unnest(d.tokens) AS t(term)
  WHERE t.term NOT IN (SELECT term FROM stop_terms) GROUP BY t.term)
SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM counts"""
ZIPF_STOP_WORDS_SQL = "WITH " + CORPUS_CTES + """,
base AS (SELECT DISTINCT trim(term, ' ' || chr(9)) AS term FROM stop_words WHERE list_name = 'english'),
counts AS (
  SELECT t.term, count(*) AS n FROM doc_tokens d, unnest(d.tokens) AS t(term)
  WHERE t.term NOT IN (SELECT term FROM base) GROUP BY t.term)
SELECT term, n, rank FROM (SELECT term, n, row_number() OVER (ORDER BY n DESC, term) AS rank FROM counts)
WHERE rank <= 20"""
DOCUMENT_LENGTH_PERCENTILES_SQL = "WITH " + CORPUS_CTES + """,
lens AS (SELECT split, len(tokens) AS n FROM doc_tokens),
ranked AS (SELECT split, n, row_number() OVER (PARTITION BY split ORDER BY n) AS pos,
                  count(*) OVER (PARTITION BY split) AS total FROM lens)
SELECT split, count(*) AS n_articles,
       min(CASE WHEN pos * 100 >= total * 50 THEN n END)::BIGINT AS p50,
       min(CASE WHEN pos * 100 >= total * 90 THEN n END)::BIGINT AS p90,
       min(CASE WHEN pos * 100 >= total * 99 THEN n END)::BIGINT AS p99,
       max(n)::BIGINT AS max_tokens, avg(n) AS mean_tokens
FROM ranked GROUP BY split"""

COLLOCATIONS_SQL = "WITH " + CORPUS_CTES + """,
pairs AS (SELECT tokens[i] AS a, tokens[i + 1] AS b, count(*) AS n
          FROM doc_tokens, unnest(range(1, len(tokens))) AS r(i) GROUP BY ALL),
counted AS (
  SELECT a, b, n::DOUBLE AS n, (sum(n) OVER (PARTITION BY a))::DOUBLE AS n_a, (sum(n) OVER (PARTITION BY b))::DOUBLE AS n_b,
         (sum(n) OVER ())::DOUBLE AS t FROM pairs),
scored AS (
  SELECT a, b, n, n_a * n_b / t AS expected,
         2 * (n * ln(n * t / (n_a * n_b))
              + CASE WHEN n_a > n THEN (n_a - n) * ln((n_a - n) * t / (n_a * (t - n_b))) ELSE 0 END
              + CASE WHEN n_b > n THEN (n_b - n) * ln((n_b - n) * t / ((t - n_a) * n_b)) ELSE 0 END
              + CASE WHEN t - n_a - n_b + n > 0
                     THEN (t - n_a - n_b + n) * ln((t - n_a - n_b + n) * t / ((t - n_a) * (t - n_b))) ELSE 0 END) AS strength
  FROM counted)
SELECT a AS word_a, b AS word_b, n::BIGINT AS n, expected, strength FROM scored
WHERE n >= 2 AND n > expected AND strength >= 10.83
  AND a NOT IN (SELECT term FROM stop_terms) AND b NOT IN (SELECT term FROM stop_terms)"""

"""wirebayes: news-topic classification and term statistics on Spark DataFrames.

Everything is expressed with Spark SQL expressions, joins, aggregates and windows,
so the corpus, the model and the results stay distributed.

Layout:
  sources/    reading the corpus tables, line files and stop lists; writing outputs
  functions/  column expressions (text cleaning, tokenising, label parsing, time buckets)
  operators/  DataFrame -> DataFrame building blocks (current rows, tokens, features,
              Naive Bayes, evaluation, statistics)
  plans/      whole jobs over a data folder, each a function of (spark, data_dir)
  streaming/  Structured Streaming jobs that keep tables current from arriving rows
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""Whole jobs over one data folder. Every public job is a function of
(spark, data_dir) returning a DataFrame."""

"""Predefined queries and jobs.

Each takes a SparkSession and a data directory and returns a DataFrame. Other parameters are
keyword arguments with defaults from `defaults`. Jobs that write output accept `out_dir`, which
defaults to a new directory under `spark.checkpoint.dir`. The input tables are never modified.
"""

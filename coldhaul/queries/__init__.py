"""Entry points for running each job and report on a directory of Parquet source tables.

A query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that wrap a job run
it end to end in a new subdirectory of the shared scratch directory and return its stored output.
"""

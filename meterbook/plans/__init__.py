"""Batch jobs. Each takes ``(spark, data_dir, settings)`` and returns its result as a DataFrame.

Each ``NAME_sql`` module defines DuckDB reference queries over the input tables for the jobs in
``NAME``, assuming default settings. The tests compare job output against those queries.
"""

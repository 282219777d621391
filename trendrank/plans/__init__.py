"""Predefined queries over a directory of the shop's tables, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it end to end in a scratch directory and returns its output. Streaming jobs consume a
replay of the stored table. ``sql/`` contains DuckDB reference implementations of most queries, which the tests use
to verify the results.
"""

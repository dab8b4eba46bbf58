"""Predefined queries. Each takes `(spark, sf_dir)`, where `sf_dir` contains the recorded feeds.

Streaming queries replay the recorded feeds through a job and return its output.
Each `*_SQL` constant is the DuckDB reference query for the function next to it; the tests compare
their results.
"""

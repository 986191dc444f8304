"""Predefined queries over a directory of the standard tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. A query that wraps a batch job runs it end
to end, with its files in the shared scratch directory. A query that wraps a stream replays its
table through that stream. The ``*_sql`` modules compute the same results in DuckDB SQL, as an
independent check.
"""

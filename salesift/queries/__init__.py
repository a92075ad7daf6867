"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

The directory holds the tables in ``inputs.INPUT_SCHEMAS`` as ``<name>.parquet``. Queries that
publish take an optional ``output`` directory, which defaults to a session-scoped scratch directory.
"""

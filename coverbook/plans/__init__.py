"""Insurance jobs, organized by domain.

Each module provides functions over DataFrames, tables and paths for use in any Spark application.
It also provides job entry points that take ``(spark, data_dir)``, run those functions on the
input tables in a data directory, write any output to a shared scratch directory and return the
result. Each domain's ``sql`` module holds independent DuckDB reference queries for those results.
"""

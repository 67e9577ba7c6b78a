"""Predefined queries that use the default model. Each takes a SparkSession and an input folder.

The folder contains the input tables as Parquet. Queries that wrap a batch or streaming job run the
actual job end to end, in a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module holds
DuckDB SQL reference implementations of the corresponding queries, and the tests compare the two.
"""

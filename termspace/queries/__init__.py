"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, folder)``.

See ``termspace.sources.tables`` for the input tables. Results have flat schemas, so matrices have one row per entry.
Queries that run a file-based job use a new directory under ``spark.checkpoint.dir`` and return the job's output.
Each ``*_sql`` module provides DuckDB SQL equivalents of the corresponding module as an independent cross-check.
"""

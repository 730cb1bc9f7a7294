"""Predefined queries with the signature ``query(spark, data_dir)``.

``data_dir`` contains the tables listed in :mod:`tidemark.sources.tables`. A query that runs a job gives it a new
directory under ``spark.checkpoint.dir`` and returns the output written there. Each query module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the base tables as ``<name>.parquet`` and is never written to. Queries that run a job create a
new warehouse under ``spark.checkpoint.dir`` and read their results from it. Dates and other settings are keyword
arguments whose defaults are in :mod:`stakeline.queries.common`.
"""

"""Named queries over a directory of Parquet tables, each a function taking ``(spark, data_dir)``.

Queries that persist data write to a scratch directory that exists for the application's lifetime;
call the underlying job to choose the directory. The ``*_sql`` modules define equivalent DuckDB
queries, which the tests use as a reference.
"""

"""Entry points that run each job against a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a
new work directory on shared storage. Where a result can be expressed in SQL, a constant next to
the query holds the DuckDB reference query, and the tests compare the two results.
"""

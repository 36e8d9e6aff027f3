"""Entry points that run each job and report against a data directory.

Each query takes `(spark, data_dir)` and returns a DataFrame. A query that writes data uses its own
sandbox warehouse under the shared checkpoint directory and never modifies the data directory.
`sql/` contains equivalent DuckDB queries, which the tests use to compute the expected results.
"""

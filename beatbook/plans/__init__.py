"""Ready-to-run queries. Each takes a SparkSession and the directory containing the input tables.

A query applies the library's operators to stored tables using the standard parameters. Where the
result can be expressed in SQL, an adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, and
the tests compare the two. Queries that write tables use a new folder under
``spark.checkpoint.dir``.
"""

"""Example jobs and reports over a folder of Parquet tables, each a function taking `(spark, folder)`.

They show how the library's components fit together. Queries that write output use a new workspace
under `spark.checkpoint.dir` and never modify the input tables. Where a result can be expressed in
SQL, the constant after the function holds the equivalent DuckDB query, and the tests compare the two.
"""

"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write output use a new directory in the shared workspace; call the underlying job to choose the
output path. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""

"""Named queries and jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Each ``*_sql`` module provides DuckDB SQL reference implementations of the queries in its sibling
module. The tests compare their results.
"""

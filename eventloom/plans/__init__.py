"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

They run the operators, jobs and streams on the directory's tables without modifying them. Queries
that write use a new warehouse under the shared scratch directory. Each exact query has a
DuckDB SQL reference file alongside it, and the tests check that their results match.
"""

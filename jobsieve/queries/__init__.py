"""Predefined queries that run each job and report against a directory of Parquet tables.

Each public function takes ``(spark, sf_dir)`` and returns a DataFrame. Queries that write tables use a
scratch lake. Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""

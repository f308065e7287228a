"""Predefined queries. Each takes ``(spark, data_dir)``, where ``data_dir`` holds the input tables, and returns a DataFrame.

Queries that write data use a new directory in the shared workspace. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as the reference implementation.
"""

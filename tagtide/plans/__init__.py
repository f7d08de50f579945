"""Predefined queries over a dataset directory.

Each plan is a function ``(spark, data_dir) -> DataFrame`` that runs one analysis or job with its
default settings. If a plan ``name`` can be expressed in SQL, the ``NAME_SQL`` constant next to it
contains the equivalent DuckDB query, and the tests check that both return the same result.
"""

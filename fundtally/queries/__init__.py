"""Predefined queries over a directory of input tables, each called as ``query(spark, data_dir)``.

Queries never modify their inputs. Those that run a job accept a ``store_dir`` and resume when
given the same directory again. If it is omitted, they use a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL for the tests.
"""

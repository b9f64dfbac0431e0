"""Spark jobs, organized into one package per domain.

In each package, the job modules take DataFrames, folders and dates. ``queries`` wraps those jobs as functions of
``(spark, data_dir)`` that read a directory of tables and write only to shared scratch storage. ``expected`` defines
the equivalent DuckDB SQL for the tests.
"""

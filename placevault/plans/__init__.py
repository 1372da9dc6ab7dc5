"""Predefined queries over a folder of tables, each a function of ``(spark, folder)``.

Queries that wrap a job run it end to end in a new scratch folder and return its output, so they
never modify their input tables. Where possible, a ``<name>_sql`` module provides reference DuckDB
SQL for the queries in ``<name>``; the tests compare their results.
"""

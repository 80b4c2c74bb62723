"""Batch jobs, grouped by subject.

A job is a function of ``(spark, tables_dir)`` that returns a DataFrame. Jobs that also write
files take an ``output_dir``, which defaults to a scratch location. That directory itself is never
overwritten: rerunnable jobs overwrite their own named outputs inside it, and other jobs fail
if their output already exists.

A job's steps take DataFrames or paths and can be used independently. Where a job can be expressed
in SQL, ``<job>.sql`` next to its module holds a DuckDB reference query that the tests compare against.
"""

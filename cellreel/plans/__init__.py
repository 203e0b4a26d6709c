"""Batch jobs and reports, grouped by domain.

Each job takes ``(spark, data_dir)``, reads tables from the data directory and returns its result.
Jobs that write also accept an ``output`` or ``state_dir``, which defaults to a scratch directory.
Each package's ``sql`` module holds equivalent DuckDB reference queries for the tests.
"""

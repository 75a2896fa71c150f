"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` read the Parquet tables ``<name>.parquet`` in ``data_dir``.
Jobs that write also take an ``output`` directory, which defaults to scratch space that lasts for the
lifetime of the application. Jobs that call models use the offline models by default.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries that tests compare against.
"""

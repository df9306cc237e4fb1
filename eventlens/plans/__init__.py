"""Named analyses over the event tables.

Each job has a DataFrame form (``*_from``) that takes its input DataFrames
and parameters, and a table form ``job(spark, data_dir)`` that reads the
tables of ``data_dir`` with their fixed schemas.  Reference SQL for DuckDB
sits beside the jobs whose result SQL can state; tests compare the two.
"""

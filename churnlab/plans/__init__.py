"""Whole jobs over the subscriber tables.

Each job function takes ``(spark, data_dir)``, where ``data_dir`` holds the
stored tables as ``<name>.parquet``, and returns a DataFrame.  Reference SQL
constants (``*_SQL``) state the same result in plain SQL over views named
after the tables; the tests run them in DuckDB to check the Spark plans.
"""

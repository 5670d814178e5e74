"""Lakehouse table and stream operations on stock Spark and plain Parquet.

The package is organised by what a data team does with lakehouse tables:

* ``sources``   - reading and writing tables: Parquet, CSV, catalog tables, JSON ingest.
* ``functions`` - column expressions shared by the jobs (clickstream parsing, Z-order keys, dates).
* ``operators`` - DataFrame transforms: relational helpers, row changes and merges, change
  history, schema and constraint checks, file layout jobs, soft deletes and commit-log audits.
* ``plans``     - runnable jobs that read named tables from a folder and return a DataFrame.
* ``streaming`` - Structured Streaming versions of the pipelines.
"""

__all__ = ["session"]

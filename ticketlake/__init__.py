"""Spark-native reporting and data pipeline for service-desk incident tickets.

Every operator is a plain function from DataFrames to a DataFrame, so the same
code serves batch jobs, Structured Streaming micro-batches and tests.

Sub-packages:

* ``functions`` - column expressions (key canonicalisation, period tokens,
  classification policy, hashing, URL parts).
* ``sources`` - readers and writers (Parquet tables, mails, workbooks, row
  messages, JDBC, CSV exports).
* ``operators`` - cleaning, merges, reviewed edits, reports, star schema,
  reshaping and data-quality checks.
* ``streaming`` - Structured Streaming jobs that feed the ticket table.
* ``plans`` - ready-made jobs of ``(spark, data_dir)`` that wire the operators
  to the standard tables with the standard parameters.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]

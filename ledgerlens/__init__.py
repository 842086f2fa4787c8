"""Sales analytics and forecasting on Spark.

The package turns raw sales uploads (spreadsheets with headers of their own)
into one typed, de-duplicated sales table, and builds reports on it: totals,
rankings, monthly series, straight-line forecasts and product trend labels.
It also checks account and sign-up tables in bulk.

Layout:

* ``functions``  column expressions: header normalisation, lenient number and
  date parsing, missing-value tokens, contact-format checks, rounding.
* ``sources``    readers and writers: the stored tables, CSV and Excel files,
  JDBC, and report folders.
* ``operators``  ``DataFrame -> DataFrame`` steps: header layout, validation,
  cleaning, quality profiles, aggregates, forecasts, account checks.
* ``plans``      whole jobs of ``(spark, tables_dir)`` that read the stored
  tables and compose operators into one result.
* ``streaming``  Structured Streaming versions of the load and the admission.
"""

__version__ = "0.1.0"

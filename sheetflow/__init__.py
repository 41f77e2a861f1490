"""sheetflow: turn spreadsheet and CSV sales exports into clean, typed tables on Spark.

The package is organised the way a Spark job is:

* ``sources``   - readers for exports (Parquet, CSV, XLSX workbooks) and database keys
* ``functions`` - column expressions (strict casts, null tokens, NaN handling)
* ``operators`` - DataFrame -> DataFrame steps (dedup, joins, dense index, checks, sync)
* ``sinks``     - writers (CSV, versioned Parquet datasets, JDBC)
* ``plans``     - the sales star (orders, customers, products) and the jobs built on it
* ``streaming`` - Structured Streaming variants of the ingest and model jobs
"""

__version__ = "0.1.0"

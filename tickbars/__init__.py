"""tickbars: intraday price series on Spark.

Captured quote pages become ticks; ticks roll up into one-minute and
five-minute last-price bars; stored tiers are deduplicated, refreshed and
trimmed to a retention date.  Every step is a DataFrame transformation made of
built-in Spark expressions, so the same code runs as a batch job over an
archive and inside Structured Streaming micro-batches.

Sub-packages:

* ``functions`` - column expressions (marker extraction, price and time
  parsing, bucket flooring, ordering keys).
* ``operators`` - DataFrame -> DataFrame steps (filters, rollups, joins,
  ordering, tier maintenance).
* ``sources`` - declared schemas, scans and the date-partitioned tier store.
* ``plans`` - complete jobs that read the tables of a folder and return a
  result, one function per job.
* ``streaming`` - Structured Streaming versions of ingest and refresh.
"""

__version__ = "0.1.0"

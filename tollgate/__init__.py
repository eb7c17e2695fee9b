"""tollgate: batch and streaming jobs for a taxi-trip warehouse, a payment fraud mart
and a product-feed report, written as composable PySpark DataFrame functions.

Subpackages:

* ``functions`` – Column expressions (casts, fingerprints, time arithmetic, labels, exact rounding).
* ``operators`` – reusable DataFrame operators (filters, joins, aggregates, deduplication, top-k,
  data-quality checks).
* ``sources``   – scans of Parquet, CSV and JSON inputs.
* ``tables``    – writers, table layouts and the insert-only / incremental merges.
* ``plans``     – the models and jobs composed from the above.
* ``streaming`` – Structured Streaming versions of the file loads and marts.
"""

__version__ = "0.1.0"

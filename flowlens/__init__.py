"""flowlens: event-stream analytics as composable Spark DataFrame jobs.

Subpackages:

* ``sources``   -- reading tables, topics and text folders (batch and streaming)
* ``functions`` -- column-level helpers: JSON fields, tokenizers, calendar days
* ``operators`` -- DataFrame -> DataFrame building blocks (ordered scans, windows,
  patterns, distinct counts, routing, enrichment)
* ``sinks``     -- idempotent writers for tables, topics, key-value, SQL and cell stores
* ``streaming`` -- running Structured Streaming jobs to the end of their input
* ``plans``     -- the jobs themselves, each a function of ``(spark, data_dir)``
"""

__all__ = ["config"]

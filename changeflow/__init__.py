"""changeflow: keyed record streams and the changing tables derived from them, on Spark.

Batch and Structured Streaming jobs over record logs mirrored into Parquet
(or read from Kafka): word counts, current-preference counts with retractions,
account balance folds, and enrichment of facts from a table that receives
updates and deletes.

Layout:

* ``sources``   - declared log schemas, reading records once, log and changelog sinks
* ``functions`` - per-row column expressions (tokens, vote fields, JSON payloads)
* ``operators`` - reusable DataFrame operators (latest per key, running
  aggregates, lookup and as-of joins)
* ``plans``     - the batch jobs, one function per result
* ``streaming`` - the streaming jobs, restart-safe through checkpoints
"""

__version__ = "0.1.0"

"""vigil: metric anomaly detection on Spark.

Alert definitions name a source table, a metric, series keys and a time
column.  vigil turns each source into keyed time series, fits one model per
series in parallel, scores past and new points against prediction bands,
classifies and explains them, and keeps an upserted results table with an
anomaly feed on top.  Model upkeep (staleness, refits, pruning), the
operation log, zero-filling of sparse series and a sample-size estimate
complete the toolkit.

Layout:

* ``vigil.sources``   - table access and the alert configuration.
* ``vigil.functions`` - column expressions (parsing, statistics, classification).
* ``vigil.operators`` - DataFrame-to-DataFrame building blocks.
* ``vigil.plans``     - named reports over a folder of tables.
* ``vigil.jobs``      - batch jobs that write models, results and the log.
* ``vigil.streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]

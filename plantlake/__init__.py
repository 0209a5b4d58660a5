"""plantlake: controller telemetry captures turned into log and metric tables on Spark.

Sub-packages:

* ``sources``   fixed-schema readers for the capture tables (batch and stream)
* ``functions`` column expressions: binary decoding, time helpers, severities
* ``operators`` DataFrame -> DataFrame building blocks (ring drain, classifier,
  events, pull metrics, heartbeats, symbol discovery, sketches)
* ``plans``     the named jobs and queries, each a function of (spark, data_dir)
* ``sinks``     table writers (partitioned, idempotent reruns, merges, JSON export)
* ``streaming`` Structured Streaming versions of the jobs with keyed state
"""

__version__ = "0.1.0"

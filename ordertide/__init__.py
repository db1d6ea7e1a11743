"""ordertide: order-event analytics on Spark.

An online shop publishes order changes as keyed events in one envelope.
This package builds, validates, encodes, routes, aggregates and stores those
events with DataFrame and Structured Streaming jobs:

* ``functions`` -- column expressions (time parsing, status mapping, ids, money)
* ``sources``   -- reading and writing tables, topic folders and framed Avro
* ``operators`` -- DataFrame -> DataFrame transformations (rollups, windows,
  order state, compaction, retention, dead letters)
* ``streaming`` -- the long-running jobs: stream app, sink, consumers, rollups
* ``plans``     -- ready-made jobs that read the shop's tables from a folder
"""

__version__ = "0.1.0"

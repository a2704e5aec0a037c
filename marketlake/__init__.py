"""marketlake: a Spark-native warehouse for mobile-shop app events, orders and live-video gifts.

The package is a set of plain ``DataFrame -> DataFrame`` transforms plus job functions that read
the source tables from a folder, run the transforms and store their results:

* ``functions``  column expressions (lenient JSON fields, masking, labels, safe ratios, epochs)
* ``operators``  general batch operators (joins, aggregates, top-n, positions within a key, text)
* ``sources``    readers and writers (files, day partitions, catalog tables, packing, key-value)
* ``plans``      the warehouse itself: user behaviour, commerce, type-2 history, gifts, ingestion
* ``streaming``  Structured Streaming jobs: landing, routing, event-time windows, count windows
* ``jobs``       one function per stored report, taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"

"""Windowed counting of keyed integer events on Apache Spark.

Events are ``(client name, integer, event time)`` records.  The jobs in this
package drop events without a client, classify each integer by divisibility
(15 -> FizzBuzz, 5 -> Buzz, 3 -> Fizz, otherwise None) and count each class
per client over tumbling or hopping event-time windows, as final totals or as
an update stream, in batch or with Structured Streaming.  Around that core sit
Spark jobs that decode and encode framed binary topic records, replay the
streaming job's late-data rule exactly, maintain current-totals tables from an
update stream, and generate synthetic events at scale.

Layout:

* ``functions`` -- Column expressions (classes, epoch and ISO time, record codec).
* ``operators`` -- DataFrame -> DataFrame steps (filters, windows, stream time,
  running totals, update-stream checks, settings checks).
* ``sources``   -- table readers, record decoding/encoding, landing, generator.
* ``plans``     -- the composed batch jobs, each a function of (spark, tables_dir).
* ``streaming`` -- the continuous jobs built on Structured Streaming.
"""

__version__ = "0.1.0"

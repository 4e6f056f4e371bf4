"""playtally: Spark jobs for music play events.

Play events are small JSON objects (user, track, genre, event time) that arrive on a
topic or as dropped JSON-lines files. The library decodes them with Spark's built-in
JSON reader, counts plays per genre in event-time tumbling windows, keeps an
append-only CSV results log of partial counts that survives restarts and retries,
and ranks genres by total plays. Every transform is a ``DataFrame -> DataFrame``
function of built-in expressions, so the same code serves batch tables and
Structured Streaming micro-batches.

Packages:

* ``functions`` - column expressions (payload codec, event-time parsing and rendering).
* ``operators`` - DataFrame transforms (window counts, batching, ranking, log upkeep).
* ``sources`` - readers and writers (topic archive, Kafka, event files, results log).
* ``streaming`` - the continuous, backfill and bounded window-count streams.
* ``plans`` - runnable jobs of ``(spark, tables_dir)`` over the service's tables.
"""

__version__ = "0.1.0"

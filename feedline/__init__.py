"""feedline: ingest dated CSV drops against a schema contract, evolve the
schema, publish date-partitioned tables and query them, all as Spark jobs.

Subpackages:

* ``functions`` - column expressions (CSV text, date keys, object keys, ordering).
* ``sources``   - readers: the landing log of uploads, real CSV files, tables.
* ``operators`` - DataFrame to DataFrame steps (conform, stamp, evolve, rank, compare).
* ``sinks``     - publishing a table, exporting results, registering external tables.
* ``plans``     - whole jobs and reports over the feed tables, one function each.
* ``streaming`` - Structured Streaming versions of ingest and event handling.
"""

__version__ = "0.1.0"

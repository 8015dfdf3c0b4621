"""farebox: taxi-trip ELT and analytics on Apache Spark.

The package turns raw monthly trip files, a zone lookup, captured API
responses and a trip message stream into staged, deduplicated, modelled
tables and revenue reports, with data-quality checks and idempotent load
strategies.  Everything is expressed with DataFrames, Spark SQL and
Structured Streaming so that Catalyst plans the work and the same code runs
on a laptop and on a cluster.

Layout
------
functions   Column-level helpers (casts, codes, hashes, time, JSON).
operators   Generic DataFrame operators (projection, joins, aggregation,
            deduplication, ordering, data-quality checks, load strategies,
            batch scoring, vector retrieval).
sources     Readers for trip files, drifting schemas, month ranges,
            captured API responses and JDBC.
sinks       Writers and table helpers (replace, append, partition, cluster).
plans       The trip models and reports composed from the operators.
streaming   Structured Streaming jobs over trip topics.
"""

__version__ = "0.1.0"

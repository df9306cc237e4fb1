"""eventlens: event-stream analytics as Spark DataFrame jobs.

The library turns raw event logs (click-streams, sensor readings, logins,
orders, receipts, marketing and ad events, text lines) into analyses:
keyed running aggregates, time and count windows, late-data handling,
stateful alerts, sequence patterns, stream reconciliation, user-defined
functions and sinks.  Every job is a function that takes DataFrames (or a
folder of tables) and returns a DataFrame, so Catalyst plans the work and
the same code runs on a laptop or a large cluster.

Sub-packages:

* ``sources``   -- readers with fixed schemas (tables, text files, messages)
* ``sinks``     -- writers (CSV, JSON messages, key-value, document index, JDBC)
* ``functions`` -- column expressions shared by the jobs
* ``operators`` -- reusable DataFrame -> DataFrame operators
* ``plans``     -- the named analyses over the event tables
* ``streaming`` -- Structured Streaming forms of the analyses
"""

__version__ = "0.1.0"

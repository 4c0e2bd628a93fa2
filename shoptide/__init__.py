"""shoptide: a Spark-native real-time retail warehouse.

Raw behaviour logs and row-change events go in; fact tables, 10-second
event-time summaries and daily reports come out.  Every job is a plain
DataFrame transformation, so the same code runs as a batch over an
exported topic or, where noted, as a Structured Streaming query.

Layers:

* ``sources``   read message exports, parse and quarantine them, read rules.
* ``functions`` column expressions shared by many jobs (time, money, text).
* ``operators`` the warehouse operators: log split, facts, joins, per-key
  state in batch form, dimensions, window summaries, reports, analytics.
* ``plans``     named jobs over an input folder, one per warehouse table or
  report, and the day-partitioned backfill.
* ``streaming`` Structured Streaming forms with checkpoints.
"""

__version__ = "0.1.0"

"""Maintenance-ticket risk analytics on Spark.

The package turns a history of maintenance tickets into risk scores and reports:

* ``sources``   reads the ticket tables, raw CSV exports and saved tree-ensemble models;
* ``functions`` holds column-level rules (lookups, bands, cyclic encodings, measures);
* ``operators`` holds the building blocks that need more than one expression
  (feature encoding, tree-ensemble scoring, distributed ranks and prefix sums);
* ``plans``     composes them into the reports and batch jobs a data team runs;
* ``streaming`` keeps current-ticket state and scores requests from streams.

Every function takes and returns Spark ``DataFrame`` objects; nothing collects ticket
rows to the driver.  Only small, size-checked state (vocabularies, model nodes) is
brought to the driver and broadcast.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""barlake: keep month-partitioned tables of one-minute market bars current with Spark.

The package is organised by role:

- ``functions``: column expressions (date checks, storage keys, body parsing).
- ``sources``: readers and writers for landed vendor bodies, the bar store and control tables.
- ``operators``: DataFrame-to-DataFrame transformations (bars, requests, assets, ledger, audits).
- ``plans``: jobs that combine operators and write results (ingest, archive, repair, planning),
  plus the named queries that bind them to a folder of input tables.
- ``streaming``: Structured Streaming versions of the ingest and resampling jobs.
"""

__version__ = "0.1.0"

"""promptledger: run prompts through language-model providers and query the call log, on Spark.

The package is organised by role:

- ``schemas``: the fixed Spark schemas of every table the library reads or writes.
- ``session``: session settings the operators rely on (UTC time zone, shared scratch folder).
- ``functions``: column expressions (white space rules, ISO 8601 parsing, display formats, JSON bodies).
- ``sources``: readers and writers (input tables, the partitioned Parquet log store, JSON Lines, JDBC).
- ``operators``: DataFrame-to-DataFrame jobs (filters, listings, reports, audits, latency analytics,
  request validation, model resolution, provider invocation, prompt similarity).
- ``providers``: the provider protocol, the registry and a deterministic dry-run provider.
- ``streaming``: Structured Streaming versions of ingestion, invocation and rollups.
- ``plans``: end-to-end jobs that read the tables of a data folder and run one operator.
"""

__all__ = ["schemas", "session"]

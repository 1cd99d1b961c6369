"""ledgerline: warehouse sync, landing and review jobs as Spark DataFrame pipelines.

The package turns a marketing-CRM sync, a security-scan landing zone, a card-activity
fraud review, a claims finder and a catalog/report toolkit into composable
``DataFrame -> DataFrame`` functions.  Sub-packages:

* ``sources``   -- table loading, file sources and sinks, the versioned table store
* ``functions`` -- column-level helpers (text forms, JSON payloads, dense numbering)
* ``operators`` -- the relational building blocks of each workload
* ``plans``     -- whole jobs that chain operators, read tables and write results
* ``streaming`` -- Structured Streaming forms of the outbox and file ingest
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

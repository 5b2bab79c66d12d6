"""Bulk table maintenance on Spark.

Backfills of missing columns, retention deletes and work-queue updates that can be
planned as a reviewable batch manifest, previewed, applied batch by batch, stopped,
resumed and verified, plus the reports that watch them.

Layers:

* ``bulkops.functions`` - Column expressions (epoch conversion, pending and expiry tests).
* ``bulkops.sources`` - declared schemas, readers and generated lab tables.
* ``bulkops.operators`` - pure DataFrame transforms: fill, delete, claim, checks, reports.
* ``bulkops.plans`` - batch plans: key ranges, exact and approximate ranks, retention bounds.
* ``bulkops.jobs`` - jobs that apply a plan to a partitioned table one committed batch at a time.
* ``bulkops.streaming`` - Structured Streaming consumers of key files and snapshots.
* ``bulkops.ledger`` - the maintenance tasks of the ledger exports, each a function of
  ``(spark, data_dir)``.
"""

__version__ = "0.1.0"

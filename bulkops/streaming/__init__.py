"""Structured Streaming consumers: key files that drive backfills and queues, and
monitoring snapshots.

Every query reads files with a declared schema, keeps its progress in a checkpoint in
the shared folder (so a restart rereads no processed file), and writes its results
from ``foreachBatch`` in a way that a replayed micro-batch cannot count twice.
"""

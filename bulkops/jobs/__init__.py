"""Jobs that apply a batch plan to a partitioned table, one committed batch at a time.

Parquet tables cannot be updated in place, so a batch reads the partitions it touches,
writes their new contents to a fresh directory and switches each partition of the
catalog table to it (or drops it when the batch emptied it). Readers of the table see
either the old or the new directory of a partition. Replaced directories stay on disk,
listed in the run log, until a validated run removes them.
"""

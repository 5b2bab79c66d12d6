"""Maintenance tasks of the ledger database exports.

Each public function takes ``(spark, data_dir)``, reads the exported tables it needs
from ``data_dir`` and returns a DataFrame. Tasks that change a table copy it into a
partitioned table under the session's shared folder first and work on that copy; the
exports themselves are never modified. Constants next to a task, named ``*_SQL``,
state the same result as a plain SQL query over the exports; the tests compare the two.
"""

"""Session helpers: the shared work folder and run identifiers.

Jobs that write (batch runs, staged key sets, stream checkpoints, lineage cuts) put
their files under the folder the cluster names in ``spark.checkpoint.dir``. That folder
is shared by all executors; a machine-local temporary folder would not survive the loss
of the machine that wrote it.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises ``RuntimeError`` when the session names none: the library never falls back to
    a local temporary folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; bulk jobs need a shared folder for their tables"
        )
    return value.rstrip("/")


def new_run_id(operation: str) -> str:
    """A unique, sortable run identifier such as ``backfill-20260701T000000-1a2b3c4d``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{operation}-{stamp}-{uuid.uuid4().hex[:8]}"


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job invocation under the shared folder."""
    return os.path.join(shared_dir(spark), "bulkops", new_run_id(name))


def table_name(prefix: str) -> str:
    """A catalog table name that no other invocation uses."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"

"""The run log: one appended row per applied batch, the durable record of progress."""

from __future__ import annotations

import datetime as _dt
import io
import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bulkops.jobs.fs import exists, write_bytes, write_text
from bulkops.sources.schemas import BATCH_RUN_LOG


def utcnow() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


_ROW = pa.schema(
    [
        ("run_id", pa.string()), ("operation", pa.string()), ("status", pa.string()), ("batch_no", pa.int64()),
        ("rows_claimed", pa.int64()), ("rows_changed", pa.int64()),
        ("started_at", pa.timestamp("us", tz="UTC")), ("finished_at", pa.timestamp("us", tz="UTC")),
        ("replaced_paths", pa.list_(pa.string())),
    ]
)


class RunLog:
    """Append-only Parquet log with the columns of ``batch_run_log``.

    Each run writes under its own folder, so a resumed run starts a new log and keeps
    the old one; :meth:`read` reads one run or, from a parent folder, all of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(
        self,
        run_id: str,
        operation: str,
        status: str,
        batch_no: int,
        rows_claimed: int | None,
        rows_changed: int | None,
        started_at: _dt.datetime,
        finished_at: _dt.datetime | None,
        replaced_paths: list[str] | None,
    ) -> None:
        # One small file a row, written without a Spark job: a run logs thousands of batches.
        row = dict(
            run_id=run_id, operation=operation, status=status, batch_no=int(batch_no), rows_claimed=rows_claimed,
            rows_changed=rows_changed, started_at=started_at, finished_at=finished_at, replaced_paths=replaced_paths,
        )
        out = io.BytesIO()
        pq.write_table(pa.Table.from_pylist([row], schema=_ROW), out)
        write_bytes(self.spark, f"{self.path}/{int(batch_no):09d}-{uuid.uuid4().hex}.parquet", out.getvalue())

    def stop(self, run_id: str, batch_no: int, reason: str) -> None:
        """Record why a run ended before its plan did, in a small file beside the log."""
        write_text(self.spark, f"{self.path}-stopped", json.dumps({"run_id": run_id, "batch_no": batch_no, "reason": reason}))

    def stopped(self) -> dict | None:
        """The run, batch and reason of such a stop."""
        if not exists(self.spark, f"{self.path}-stopped"):
            return None
        return json.loads(self.spark.read.text(f"{self.path}-stopped").first()["value"])

    def read(self) -> DataFrame:
        """The logged rows; empty when the run applied no batch. Pointed at a folder of
        several runs' logs, it reads them all, ready for the run reports."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], BATCH_RUN_LOG)
        return self.spark.read.schema(BATCH_RUN_LOG).option("recursiveFileLookup", "true").parquet(self.path)

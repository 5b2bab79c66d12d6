"""Token totals by source, language and tokenizer version, maintained from signed changes.

An insert adds a document and its tokens, a delete takes both away, and a revised count adds
the difference. Each batch of changes is reduced to one signed row per group and committed
under its own id; committing an id again changes nothing. Totals are the sum over committed
batches, so documents are never counted anew.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

GROUP = ["source", "lang", "tokenizer"]
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(spark: SparkSession, model: bytes, text: Column) -> Column:
    """Number of tokens of a text under a SentencePiece model; null and empty texts have none."""
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = SentencePieceProcessor(model_proto=shared.value).encode
        for texts in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(count, "long")(text)


def signed_changes(changes: DataFrame) -> DataFrame:
    """One signed row per group from changes with columns change, source, lang, tokenizer, tokens
    and old_tokens.

    ``insert`` and ``delete`` count ``tokens``, ``revise`` counts ``tokens - old_tokens``; null
    counts are 0, other changes are an error, and null sources or languages are groups of their own.
    """
    change, tokens = F.lower("change"), F.coalesce("tokens", F.lit(0))
    sign = F.when(change == "insert", 1).when(change == "delete", -1).when(change == "revise", 0)
    known = F.when(sign.isNull(), F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))).otherwise(sign)
    moved = F.when(change == "revise", tokens - F.coalesce("old_tokens", F.lit(0))).otherwise(sign * tokens)
    return (
        changes.select(*GROUP, known.cast("long").alias("documents"), moved.cast("long").alias("tokens"))
        .groupBy(*GROUP)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    )


class TokenRollup:
    """Committed batches of signed changes in one folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _markers(self, batch_id: str) -> str:
        return f"{self.folder}/commits/{urllib.parse.quote(batch_id, safe='')}"

    def _committed(self, batch_id: str) -> bool:
        folder = self._path(self._markers(batch_id))
        return self._fs.exists(folder) and any(f.getLen() > 0 for f in self._fs.listStatus(folder))

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False when a batch of this id is already committed.

        The rows are written first and count only once a marker names them. A marker that was
        created but not written, as a driver that stops in between leaves it, commits nothing, so
        the batch can be sent again. If two attempts commit at the same time, one of them counts.
        """
        if self._committed(batch_id):
            return False
        attempt = uuid.uuid4().hex
        signed_changes(changes).write.parquet(f"{self.folder}/changes/attempt={attempt}")
        file = self._fs.create(self._path(f"{self._markers(batch_id)}/{attempt}"), False)
        file.write(b"committed")
        file.close()
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that still has any."""
        if not self._fs.exists(self._path(f"{self.folder}/commits")):
            return self.spark.createDataFrame([], _DELTA)
        markers = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{self.folder}/commits")
        step = F.split("path", "/")
        counted = markers.where("length > 0").groupBy(F.get(step, F.size(step) - 2)).agg(F.min(F.get(step, F.size(step) - 1)).alias("attempt"))
        rows = self.spark.read.schema(f"{_DELTA}, attempt string").parquet(f"{self.folder}/changes").join(counted, "attempt", "left_semi")
        summed = rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents <> 0 or tokens <> 0")

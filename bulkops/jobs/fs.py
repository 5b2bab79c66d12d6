"""File-system checks through Hadoop's FileSystem, so paths on HDFS or object stores work."""

from __future__ import annotations

import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


#: The ending by which Spark's readers, too, pass over a file that is still being written.
UNFINISHED = "._COPYING_"


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Hadoop's ``Path`` and configuration; looking them up takes longer than most calls on them."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _fs(spark: SparkSession, path: str):
    path_of, conf = _hadoop(spark.sparkContext)
    hp = path_of(path)
    return hp, hp.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    hp, fs = _fs(spark, path)
    return bool(fs.exists(hp))


def delete_dir(spark: SparkSession, path: str) -> bool:
    hp, fs = _fs(spark, path)
    return bool(fs.exists(hp) and fs.delete(hp, True))


def bytes_under(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` (0 when it does not exist), from metadata only."""
    hp, fs = _fs(spark, path)
    if not fs.exists(hp):
        return 0
    return int(fs.getContentSummary(hp).getLength())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a small file in one step: readers see all of it or none.

    Fails if ``path`` exists, so two writers cannot both succeed with the same name.
    """
    hp, fs = _fs(spark, path)
    if fs.exists(hp):
        raise FileExistsError(path)
    part = hp.suffix(f"-{uuid.uuid4().hex}{UNFINISHED}")
    # Without a permission of its own the file gets the usual one; on a local disk, setting one starts a process.
    out = fs.create(part, None, False, 4096, fs.getDefaultReplication(part), fs.getDefaultBlockSize(part), None)
    out.write(bytearray(data))
    out.close()
    if not fs.rename(part, hp):
        raise FileExistsError(path)


def read_texts(spark: SparkSession, folder: str) -> list[str]:
    """The finished small files of a folder, in the order of their names."""
    hp, fs = _fs(spark, folder)
    if not fs.exists(hp):
        return []
    names = sorted(f.getPath().getName() for f in fs.listStatus(hp))
    texts = []
    for name in names:
        if name.startswith(("_", ".")) or name.endswith(UNFINISHED):
            continue
        stream = fs.open(_fs(spark, f"{folder}/{name}")[0])
        texts.append(bytes(stream.readAllBytes()).decode())
        stream.close()
    return texts

"""Versioned, all-or-nothing table writes and the shared work folder.

Every job that writes tables writes them under a fresh version folder and
marks the version complete only after all of its tables are written, so a
reader never sees half a catalog.  A job never writes over one of its own
inputs.  Scratch and checkpoint data live under the shared folder the session
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_VERSION_COMPLETE"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one; otherwise a folder under the session's warehouse
    directory, which a cluster also keeps on shared storage.  The context's
    checkpoint folder is set to it when unset, so ``checkpoint()`` works.
    """
    directory = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not directory:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        directory = f"{warehouse.rstrip('/')}/_reelhouse"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{directory.rstrip('/')}/checkpoints")
    return directory.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/jobs/{job}/{uuid.uuid4().hex}"


def _norm(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else path
    return os.path.normpath(local)


def refuse_overlap(target: str, inputs: Iterable[str]) -> None:
    """Raise before writing when the target is, contains or lies inside an input."""
    t = _norm(target)
    for src in inputs:
        s = _norm(src)
        if t == s or t.startswith(s + os.sep) or s.startswith(t + os.sep):
            raise ValueError(f"refusing to write {target}: it overlaps the input {src}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    return [str(entry.getPath().getName()) for entry in fs.listStatus(jpath)] if fs.exists(jpath) else []


def is_complete(spark: SparkSession, version_dir: str) -> bool:
    return path_exists(spark, f"{version_dir}/{COMPLETE_MARKER}")


def _publish(spark: SparkSession, version_dir: str, attempt: str) -> None:
    """Write the completion marker naming ``attempt``: a temporary file, then a rename."""
    fs, marker = _fs(spark, f"{version_dir}/{COMPLETE_MARKER}")
    _, tmp = _fs(spark, f"{version_dir}/_marker-{attempt}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(attempt.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, marker):
        raise RuntimeError(f"version {version_dir} was completed by another writer")


def _attempt(spark: SparkSession, version_dir: str) -> str:
    fs, marker = _fs(spark, f"{version_dir}/{COMPLETE_MARKER}")
    stream = fs.open(marker)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return str(reader.readLine() or "")
    finally:
        stream.close()


def mark_complete(spark: SparkSession, version_dir: str) -> None:
    """Mark a version whose parts are complete sub-versions of their own (once)."""
    if not is_complete(spark, version_dir):
        _publish(spark, version_dir, "")


def write_version(
    spark: SparkSession,
    version_dir: str,
    tables: dict[str, DataFrame],
    inputs: Iterable[str] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> str:
    """Write each table under a fresh attempt folder of ``version_dir``, then publish it.

    Nothing already on disk is overwritten or removed: an earlier attempt that
    stopped half-way stays where it is, unreferenced, and readers only ever see
    the attempt named by the completion marker.
    """
    refuse_overlap(version_dir, inputs)
    if is_complete(spark, version_dir):
        raise ValueError(f"version {version_dir} is already complete; write a new one")
    attempt = uuid.uuid4().hex
    for name, df in tables.items():
        writer = df.write.mode("errorifexists").format(fmt)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        writer.save(f"{version_dir}/attempt-{attempt}/{name}")
    _publish(spark, version_dir, attempt)
    return version_dir


def table_location(spark: SparkSession, version_dir: str, name: str) -> str:
    """Path of a table of a complete version."""
    if not is_complete(spark, version_dir):
        raise ValueError(f"version {version_dir} is not complete")
    return f"{version_dir}/attempt-{_attempt(spark, version_dir)}/{name}"


def read_version(
    spark: SparkSession, version_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    return spark.read.format(fmt).load(table_location(spark, version_dir, name))

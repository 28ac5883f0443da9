"""Session-level helpers: shared scratch folder, lineage cuts, file-system access."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for lineage cuts and stored tables.

    Taken from the context's checkpoint folder or the ``spark.checkpoint.dir``
    setting.  Only a local-mode session without either gets a fresh temporary
    folder; a cluster session without one is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tickertone-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file under a passing name and rename it, so it appears whole or not at all."""
    fs, jpath = _jvm_fs(spark, path)
    passing = jpath.suffix(f".{uuid.uuid4().hex}.tmp")
    stream = fs.create(passing, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(passing, jpath):
        raise FileExistsError(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def read_small_file(spark: SparkSession, path: str) -> str:
    fs, jpath = _jvm_fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """Digest of the given files' paths, sizes and modification times plus ``extra``.

    A stored result keyed by this digest is reused only for unchanged inputs.
    """
    parts = []
    for path in paths:
        fs, jpath = _jvm_fs(spark, path)
        summary = fs.getContentSummary(jpath)
        status = fs.getFileStatus(jpath)
        parts.append(f"{fs.makeQualified(jpath).toString()}|{summary.getLength()}|{status.getModificationTime()}")
    parts.extend(repr(e) for e in extra)
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()[:20]


def table_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, kept across applications.

    The base of the checkpoint setting is used, not the per-application folder
    Spark creates inside it, so a later run can find an earlier run's tables.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = shared_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{configured.rstrip('/')}/tickertone-tables"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cores when its scan yields fewer splits than cores.

    A small file stored as one row group is read by one task; costly per-row
    text work on it would then run on one core.  Large inputs are left as split.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def run_stamp() -> str:
    """A fresh, sortable folder name for one run's output."""
    import time
    return f"run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

"""Session settings and work folders shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every feedlens job relies on: calendar fields are taken in UTC and
# adaptive execution re-plans joins, coalesces small shuffles and splits skew.
# The web UI stays off unless a caller turns it on through ``conf``.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "feedlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC, the zone every feed time is written in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` shuffle partitions inside the block (unchanged when
    None).  A stateful stream records the value in its checkpoint when it
    first starts, so its state store keeps that many partitions for good."""
    if partitions is None:
        yield
        return
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a single-machine session (``local`` master) without one gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running feedlens jobs")
        root = tempfile.mkdtemp(prefix="feedlens-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/feedlens/{purpose}-{uuid.uuid4().hex[:12]}"


# Folder checks go through Hadoop's FileSystem on the driver, so they work on
# whatever filesystem the cluster uses (HDFS, object stores, local disk).

def _filesystem(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(sc._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    hpath, fs = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file."""
    hpath, fs = _filesystem(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file.  Unlike Spark's readers this sees names that start with ``_``."""
    hpath, fs = _filesystem(spark, path)
    source = fs.open(hpath)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder; empty when it is missing."""
    hpath, fs = _filesystem(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made in this run, if it exists."""
    hpath, fs = _filesystem(spark, path)
    fs.delete(hpath, True)


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """Whether a path glob matches at least one file or folder."""
    hpath, fs = _filesystem(spark, pattern)
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0

"""Writing extracts, and the shared folder that jobs write to.

Extracts are written as immutable snapshots: each write goes to a new
``snapshot-<time>-<id>`` folder inside the target folder, and readers take
the newest snapshot whose write committed (Spark's ``_SUCCESS`` marker). A
rerun therefore replaces what readers see instead of appending to it, a
write stopped half-way never hides the last good extract, and nothing the
caller points at is ever deleted. Old snapshots stay until the owner of
the folder prunes them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PREFIX = "snapshot-"
SUCCESS_MARKER = "_SUCCESS"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def _child(spark: SparkSession, parent: str, name: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(parent), name)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _filesystem(spark, path)
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isDirectory())


def committed_snapshots(spark: SparkSession, target: str) -> list[str]:
    """Committed snapshot folders under ``target``, oldest first."""
    fs, hadoop_path = _filesystem(spark, target)
    if not fs.exists(hadoop_path):
        return []
    found = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(SNAPSHOT_PREFIX):
            if fs.exists(_child(spark, status.getPath().toString(), SUCCESS_MARKER)):
                found.append(name)
    return [f"{target.rstrip('/')}/{name}" for name in sorted(found)]


def latest_snapshot(spark: SparkSession, target: str) -> str | None:
    """The newest committed snapshot under ``target``, or ``None``."""
    snapshots = committed_snapshots(spark, target)
    return snapshots[-1] if snapshots else None


def write_extract(df: DataFrame, target: str, *, sort_within: Sequence[str] | None = None,
                  partition_by: Sequence[str] | None = None, rebalance: bool = True,
                  rebalance_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new snapshot folder under ``target``.

    An extract is a filter over a large scan, so left alone it would write
    one small file per scan split. With ``rebalance`` (the default) its rows
    are first redistributed with Spark's ``rebalance`` hint, which adaptive
    execution turns into evenly sized partitions (splitting skewed ones);
    the shuffle carries only the extract's rows. ``rebalance_by`` clusters
    rows with equal values of those columns into the same files, still
    splitting a value that holds too many rows. ``sort_within`` then sorts
    rows inside each file so that Parquet min/max statistics let later date
    filters skip data. Column names, order and types are kept. Returns the
    snapshot folder.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    folder = f"{target.rstrip('/')}/{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"
    if rebalance_by:
        data = df.hint("rebalance", *rebalance_by)
    else:
        data = df.hint("rebalance") if rebalance else df
    data = data.sortWithinPartitions(*sort_within) if sort_within else data
    writer = data.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def read_extract(spark: SparkSession, target: str) -> DataFrame:
    """Read the newest committed snapshot under ``target``."""
    snapshot = latest_snapshot(spark, target)
    if snapshot is None:
        raise FileNotFoundError(f"no committed extract under {target}")
    return spark.read.parquet(snapshot)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder that jobs write to: the cluster's ``spark.checkpoint.dir``.

    When the setting is absent on a local master (tests, a laptop), a fresh
    temporary folder is made and registered as the checkpoint folder. On a
    cluster the setting is required, since a machine-local folder would not
    be visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortwise-work-"))
    return sc.getCheckpointDir().rstrip("/")


def files_fingerprint(*tables: DataFrame) -> str:
    """A digest of the tables' files: names, sizes and times of change.

    Work kept under it is found again only while no file was added, removed
    or rewritten.
    """
    found = []
    for table in tables:
        for path in sorted(table.inputFiles()):
            fs, hadoop_path = _filesystem(table.sparkSession, path)
            status = fs.getFileStatus(hadoop_path)
            found.append(f"{path} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(found).encode("utf-8")).hexdigest()


def first_file_state(table: DataFrame) -> str:
    """A digest of the table's oldest file.

    It stays the same while files are added and changes when the table is
    written anew, so a stream's progress may be kept under it.
    """
    found = []
    for path in table.inputFiles():
        fs, hadoop_path = _filesystem(table.sparkSession, path)
        status = fs.getFileStatus(hadoop_path)
        found.append((status.getModificationTime(), path, status.getLen()))
    return hashlib.sha1(repr(min(found, default=None)).encode("utf-8")).hexdigest()


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable folder for one job over given inputs, under the shared folder.

    The same job over the same inputs, with the same library version, always
    gets the same folder, so a rerun finds its own earlier progress.
    """
    from cohortwise import __version__

    digest = hashlib.sha1("\x00".join(inputs).encode("utf-8")).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/cohortwise-{__version__}/{job}/{digest}"

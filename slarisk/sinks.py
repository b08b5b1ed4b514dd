"""Where jobs write their tables and stream checkpoints.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(a distributed file system on a cluster), so every executor can read what another
wrote and a restarted job finds its earlier output.  Writing a table and reading it
back also cuts the lineage of a long plan: a lost executor then recomputes from the
written files, not from the raw history.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    When neither is set and Spark runs in local mode (one machine, so a local folder is
    shared by every task), a fresh folder is created and registered as the context's
    checkpoint dir; on a cluster the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        # Spark adds a folder with a random name; outputs must be found again by the next session.
        folder = (spark.sparkContext.getCheckpointDir() or "").rpartition("/")[0]
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="slarisk-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
    return folder.rstrip("/")


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder's ``slarisk`` area."""
    return "/".join([shared_folder(spark), "slarisk", *parts])


def _numbered(spark: SparkSession, folder: str, prefix: str) -> dict[int, bool]:
    """The numbers ``n`` of the folders ``<folder>/<prefix><n>``, and whether each is completely written."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = new_path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []
    return {int(p.getName()[len(prefix) :]): fs.exists(new_path(p, "_SUCCESS")) for p in found if p.getName().startswith(prefix)}


def committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers ``n`` of the completely written tables ``<folder>/<prefix><n>``, ascending."""
    return sorted(n for n, complete in _numbered(spark, folder, prefix).items() if complete)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the newest run of the table at ``path`` and read it back lazily.

    Each run has a folder of its own, ``<path>/run=<n>``.  :func:`read_table` takes the last one that
    was written to its end, so a run replaces the one before only once it is complete, and
    results of earlier runs stay readable.
    """
    spark = df.sparkSession
    target = f"{path}/run={max(_numbered(spark, path, 'run='), default=0) + 1}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(target)
    return spark.read.parquet(target)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that the last complete run of :func:`write_table` left at ``path``."""
    runs = committed(spark, path, "run=")
    if not runs:
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(f"{path}/run={runs[-1]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder: the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_folder(spark) + "/checkpoints")
    return sc.getCheckpointDir()

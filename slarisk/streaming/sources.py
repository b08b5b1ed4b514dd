"""Tables of a data folder read as streams.

A table may be stored as a single Parquet file or as a folder of part files.  A file
stream source needs a folder: a folder table is streamed as it is, and a single-file
table is streamed from its parent folder with a file-name filter.  New files dropped
into a folder table are picked up by later triggers.

A stream source knows files by name and never reads one again.  When a newer export
replaces a single-file table, :func:`feed_version` changes, and with it the folder that
holds the job's checkpoint: the new file is a new feed and is read whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slarisk.sources.tables import table_path


def _status(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)


def feed_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """``parts`` for a table that is a folder of files, else the time and size of its one file."""
    status = _status(spark, table_path(data_dir, name))
    return "parts" if status.isDirectory() else f"file-{status.getModificationTime()}-{status.getLen()}"


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` with the schema of its current files."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _status(spark, path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))

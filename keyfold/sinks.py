"""Sinks: Parquet tables written whole, by partition, or as versions.

Nothing here deletes data.  A table that a rerun must replace is a
:class:`VersionedTable`: each run writes a new version folder and readers take
the newest complete one.  :func:`write_once` makes retried writes idempotent on
any file system: each attempt has a folder of its own, an empty record beside
it is created after all its data, and readers see recorded attempts only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keyfold.session import new_run_dir

ATTEMPT = "attempt-"
RECORD = "_committed-"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> str:
    """Write ``df`` as Parquet at ``path`` (optionally partitioned); return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _fs_path(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _fs_path(spark, path)
    return bool(fs.exists(folder))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly below ``path``; none if there is no such folder."""
    fs, below = _fs_path(spark, f"{path}/*")
    return [status.getPath().getName() for status in fs.globStatus(below) or []]


def set_file_times(spark: SparkSession, folders: str, latest: int) -> None:
    """Set the files' times of change so that they follow the names of their folders, a second apart up to ``latest``."""
    fs, pattern = _fs_path(spark, f"{folders}/*.parquet")
    files = sorted((status.getPath() for status in fs.globStatus(pattern) or []), key=lambda path: path.toString())
    for i, path in enumerate(files):
        fs.setTimes(path, (latest - len(files) + i) * 1000, -1)


def committed_outputs(spark: SparkSession, pattern: str) -> dict[str, str]:
    """Data folders of the finished outputs among the folders matching ``pattern``, by folder name.

    One listing finds all records.  Should two attempts at one output both
    have finished, the same one counts for every reader.
    """
    fs, records = _fs_path(spark, f"{pattern}/{RECORD}*")
    found: dict[str, str] = {}
    for status in fs.globStatus(records) or []:
        folder = status.getPath().getParent()
        data = f"{folder.toString()}/{ATTEMPT}{status.getPath().getName().removeprefix(RECORD)}"
        found[folder.getName()] = min(data, found.get(folder.getName(), data))
    return found


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` below ``path`` unless a finished output is already there.

    What a failed attempt left behind has no record, so readers
    (:func:`committed_outputs`) never see it.  Returns whether it wrote.
    """
    spark = df.sparkSession
    if committed_outputs(spark, path):
        return False
    attempt = uuid.uuid4().hex
    write_table(df, f"{path}/{ATTEMPT}{attempt}", partition_by)
    fs, record = _fs_path(spark, f"{path}/{RECORD}{attempt}")
    fs.create(record, False).close()
    return True


def write_together(outputs: dict[str, DataFrame], path: str, partition_by: dict[str, list[str]] | None = None) -> bool:
    """Write several tables below ``path``, all of them or none, unless a finished attempt is already there.

    One record commits them, so :func:`committed_outputs` gives the folder that
    holds a subfolder for each name.  ``partition_by`` names the columns that
    cut a table into folders of its own.  Returns whether it wrote.
    """
    spark = next(iter(outputs.values())).sparkSession
    if committed_outputs(spark, path):
        return False
    attempt = uuid.uuid4().hex
    for name, df in outputs.items():
        write_table(df, f"{path}/{ATTEMPT}{attempt}/{name}", (partition_by or {}).get(name))
    fs, record = _fs_path(spark, f"{path}/{RECORD}{attempt}")
    fs.create(record, False).close()
    return True


def write_and_read(spark: SparkSession, df: DataFrame, name: str,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work area and read it back.

    Reading back the written table also cuts the lineage: later steps start
    from files, not from recomputation.
    """
    path = write_table(df, f"{new_run_dir(spark, name)}/{name}", partition_by)
    return spark.read.schema(df.schema).parquet(path) if not partition_by else _read_partitioned(
        spark, df, path, partition_by)


def _read_partitioned(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    data_cols = [f for f in df.schema.fields if f.name not in partition_by]
    part_cols = [df.schema[c] for c in partition_by]
    schema = StructType(data_cols + part_cols)
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*df.columns)


class VersionedTable:
    """A table that is replaced by writing a new numbered version folder.

    Readers take the highest finished version, so a merge that fails half-way
    leaves the previous version in place.  Old versions are kept; nothing is
    deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _finished(self) -> dict[int, str]:
        return {int(name.removeprefix("v=")): data
                for name, data in committed_outputs(self.spark, f"{self.path}/v=*").items()}

    def versions(self) -> list[int]:
        return sorted(self._finished())

    def latest_path(self) -> str | None:
        """The data folder of the newest version."""
        finished = self._finished()
        return finished[max(finished)] if finished else None

    def read(self, schema) -> DataFrame | None:
        latest = self.latest_path()
        return None if latest is None else self.spark.read.schema(schema).parquet(latest)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version; the previous ones stay untouched."""
        return self.write_version(df, max(self.versions(), default=0) + 1, partition_by)

    def write_version(self, df: DataFrame, version: int, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as version ``version`` unless that version is already finished."""
        write_once(df, f"{self.path}/v={version:06d}", partition_by)
        return version

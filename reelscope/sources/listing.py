"""List a file area on a local, HDFS or object store.

The folders of one level are listed by the executors at the same time; their
sub-folders are the next level.  Spark's own file sources leave out empty files
and names that start with '_' or '.', so they can't list an area whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.session import store

FOLDERS_PER_TASK = 100


def opened(root: str) -> tuple[fs.FileSystem, str]:
    """The store that a path or URI belongs to, and the path inside it."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(root)


def _entries(folders: DataFrame, root: str) -> DataFrame:
    """(path, folder, size, modified) of everything directly in the given folders; paths are relative to root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(root)
        base = base.rstrip("/")
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}".rstrip("/")))
                yield pa.RecordBatch.from_arrays([
                    pa.array([x.path[len(base) + 1:] for x in found], pa.string()),
                    pa.array([x.type == fs.FileType.Directory for x in found], pa.bool_()),
                    pa.array([x.size for x in found], pa.int64()),
                    pa.array([x.mtime for x in found], pa.timestamp("us", "UTC")),
                ], names=["path", "folder", "size", "modified"])

    return folders.mapInArrow(run, "path string, folder boolean, size long, modified timestamp")


def scan_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """relative_path, size and modification time of every file under ``root``
    (recursively), optionally only those whose name matches ``glob``."""
    levels, folders, n = [], spark.createDataFrame([("",)], "path string"), 1
    while n:
        levels.append(store(_entries(folders.repartition(-(-n // FOLDERS_PER_TASK)), root), "folder-level"))
        folders = levels[-1].where("folder").select("path")
        n = folders.count()
    files = reduce(DataFrame.union, levels).where("NOT folder")
    if glob:
        named = F.udf(lambda path: fnmatchcase(path.rsplit("/", 1)[-1], glob), "boolean", useArrow=True)
        files = files.where(named("path"))
    return files.select(F.col("path").alias("relative_path"), "size", F.col("modified").alias("last_modified"))

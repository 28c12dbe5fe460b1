"""Reading a folder tree of labelled text files, one record per file.

Spark's file sources gather the names of all files in the driver and skip zero-byte files,
which are real (empty) documents here. A corpus may have hundreds of millions of small
files, so folders are listed in tasks instead, one level of the tree at a time, and the
files are read by the tasks that are given their names.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.workspace import fresh_dir

LISTED = "path string, n_bytes long, is_folder boolean"
BATCH_ROWS = 10_000
BATCH_BYTES = 8 << 20
# Files are dealt out to reading tasks by size; opening one costs as much as so many bytes.
TASK_BYTES = 128 << 20
OPEN_BYTES = 256 << 10

FileSystem = Callable[[], fs.FileSystem]


def _listing(file_system: FileSystem):
    """Entries of the folders in each batch. Names starting with '_' or '.' are left out, as
    Spark's own file sources do."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = file_system()
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = [x for x in store.get_file_info(fs.FileSelector(folder)) if not x.base_name.startswith(("_", "."))]
                for at in range(0, len(found), BATCH_ROWS):
                    part = found[at : at + BATCH_ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([x.path for x in part], pa.string()),
                            pa.array([x.size or 0 for x in part], pa.int64()),
                            pa.array([x.type == fs.FileType.Directory for x in part]),
                        ],
                        ["path", "n_bytes", "is_folder"],
                    )

    return entries


def _reading(file_system: FileSystem):
    """The content of the files in each batch, passed on whenever a few megabytes are read."""

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = file_system()
        for batch in batches:
            paths, read, size = [], [], 0
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path) as stream:
                    read.append(stream.read())
                paths.append(path)
                size += len(read[-1])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(read, pa.binary())], ["path", "content"])
                    paths, read, size = [], [], 0
            if paths:
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(read, pa.binary())], ["path", "content"])

    return contents


def list_tree(spark: SparkSession, root: str, file_system: FileSystem) -> DataFrame:
    """(path, n_bytes) of every file below the folder ``root`` of a file system.

    Each level of the tree is one Spark job that lists the folders found by the one before.
    The memory of a task follows the largest single folder, never the tree.
    """
    work, level = fresh_dir(spark, "folder-listing"), 0
    folders = spark.createDataFrame([(root,)], "path string")
    while not folders.isEmpty():
        found = f"{work}/level={level}"
        folders.mapInArrow(_listing(file_system), LISTED).write.parquet(found)
        folders = spark.read.parquet(found).filter("is_folder").select("path")
        folders = folders.repartition(spark.sparkContext.defaultParallelism * 4)
        level += 1
    return spark.read.parquet(work).filter("NOT is_folder").select("path", "n_bytes")


def read_tree(spark: SparkSession, root: str, file_system: FileSystem | None = None) -> DataFrame:
    """Every file under ``root``, recursively: path (relative to root), raw, n_bytes.

    Content is decoded as UTF-8; invalid bytes become U+FFFD. Line breaks are kept, and a
    zero-byte file has raw ''. ``root`` is a path or URI of a store that Arrow reads (local or
    mounted folders, HDFS, S3, Google Cloud Storage). For another store, ``file_system`` makes
    an Arrow file system in each task, and ``root`` is a path in it.
    """
    if file_system is None:
        folder = fs.FileSystem.from_uri(root)[1]
        file_system = lambda: fs.FileSystem.from_uri(root)[0]
    else:
        folder = root
    folder = folder.rstrip("/")
    files = list_tree(spark, folder, file_system)
    size = files.agg(F.sum(F.col("n_bytes") + OPEN_BYTES)).first()[0] or 0
    dealt = files.select("path").repartition(max(1, math.ceil(size / TASK_BYTES), min(files.count(), spark.sparkContext.defaultParallelism)))
    return dealt.mapInArrow(_reading(file_system), "path string, content binary").select(
        F.substring("path", len(folder) + 1, 1 << 30).alias("path"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("raw"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )

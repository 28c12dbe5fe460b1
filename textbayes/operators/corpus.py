"""From a corpus file listing to labelled documents.

A listing may name the same path several times (a file rewritten later). The current
version of a path is its row with the latest ``modified_at`` (ties: larger ``file_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textbayes.functions.keys import doc_key, path_label, path_name, path_segment
from textbayes.functions.text import lines_to_text
from textbayes.operators.limits import MAX_BROADCAST_IDS
from textbayes.workspace import fresh_dir


def _newest_first():
    return [F.col("modified_at").desc(), F.col("file_id").desc()]


def version_ranks(files: DataFrame, *columns: Column) -> DataFrame:
    """(path, file_id, modified_at, columns..., version): version 1 is the current row of its path.

    Only the narrow key columns and ``columns`` are shuffled, never the file contents.
    """
    w = Window.partitionBy("path").orderBy(*_newest_first())
    return files.select("path", "file_id", "modified_at", *columns).withColumn("version", F.row_number().over(w))


def current_files(files: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """Keep only the current row of every path.

    The superseded rows are found on the narrow columns. When their number is within
    ``max_broadcast_ids`` they are removed by a broadcast anti-join, so the file contents
    are never shuffled; otherwise a window over the full rows picks the newest row, and the
    current files are written to the shared folder, so later steps don't shuffle them again.
    """
    superseded = version_ranks(files).filter(F.col("version") > 1).select("file_id")
    n_superseded = superseded.count()
    if n_superseded == 0:
        return files
    if n_superseded <= max_broadcast_ids:
        return files.join(F.broadcast(superseded), "file_id", "left_anti")
    w = Window.partitionBy("path").orderBy(*_newest_first())
    path = fresh_dir(files.sparkSession, "current-files")
    files.withColumn("_version", F.row_number().over(w)).filter("_version = 1").drop("_version").write.parquet(path)
    return files.sparkSession.read.schema(files.schema).parquet(path)


def with_doc_columns(files: DataFrame) -> DataFrame:
    """Add label, doc_name, doc_key and space-joined text to file rows."""
    return files.select(
        "*",
        path_label("path").alias("label"),
        path_name("path").alias("doc_name"),
        doc_key(path_label("path"), path_name("path")).alias("doc_key"),
        lines_to_text("raw").alias("text"),
    )


def corpus_documents(files: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """One labelled document per current path.

    Columns: path, doc_key, label, doc_name, text, plus the listing's file_id, raw,
    n_bytes and modified_at. Null raw (an unreadable file) gives null text and the row
    stays; identical contents under different paths stay separate documents.
    """
    return with_doc_columns(current_files(files, max_broadcast_ids))


def taxonomy(path_col: str = "path"):
    """The taxonomy of a corpus path: its second segment, after the corpus root."""
    return path_segment(path_col, 3)


def path_versions(files: DataFrame) -> DataFrame:
    """One row per distinct path: its current file_id and modified_at, how many rows list
    it and whether those rows disagree on content (null compared as a value)."""
    content = F.coalesce(F.sha2(F.col("raw"), 256), F.lit("<null>"))
    current = F.max_by(F.struct("file_id", "modified_at"), F.struct("modified_at", "file_id"))
    return (
        files.groupBy("path")
        .agg(
            current.alias("cur"),
            F.count(F.lit(1)).alias("n_versions"),
            (F.countDistinct(content) > 1).alias("changed"),
        )
        .select("path", "cur.file_id", "cur.modified_at", "n_versions", "changed")
    )

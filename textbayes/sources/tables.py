"""Fixed schemas of the input tables and a reader that applies them.

Reading with an explicit schema skips inference and fails fast when a file does not
match, and Catalyst still prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CORPUS_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

PACKED_DOCS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("container", T.StringType()),
        T.StructField("record_no", T.LongType()),
    ]
)

MODEL_LINES = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("output", T.StringType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

INCOMING_DOCS = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("doc_name", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("sender", T.StringType()),
    ]
)

CLASS_CATALOG = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("taxonomy", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

LABELS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("quality", T.IntegerType()),
        T.StructField("toxic", T.IntegerType()),
    ]
)

SCHEMAS = {
    "corpus_files": CORPUS_FILES,
    "archive_files": CORPUS_FILES,
    "packed_docs": PACKED_DOCS,
    "model_lines": MODEL_LINES,
    "incoming_docs": INCOMING_DOCS,
    "class_catalog": CLASS_CATALOG,
    "documents": DOCUMENTS,
    "labels": LABELS,
}


# Columns that spread each table's rows evenly when a scan yields too few partitions.
SPREAD_KEYS = {
    "corpus_files": ["path"],
    "archive_files": ["path"],
    "packed_docs": ["container", "record_no"],
    "model_lines": ["model", "file", "line_no"],
    "incoming_docs": ["msg_id"],
    "documents": ["doc_id"],
}


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when it has fewer partitions than the cluster has
    cores, so per-row text work (tokenising, hashing) uses every core.

    A large input already has many partitions and is returned as it is. Hashing on a key
    (rather than round-robin) keeps the partitioning deterministic under task retries.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    keys = SPREAD_KEYS.get(name)
    return spread(df, keys) if keys else df


class Tables:
    """The input tables of one data folder, each read with its fixed schema."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def corpus_files(self) -> DataFrame:
        return read_table(self.spark, self.dir, "corpus_files")

    def archive_files(self) -> DataFrame:
        return read_table(self.spark, self.dir, "archive_files")

    def packed_docs(self) -> DataFrame:
        return read_table(self.spark, self.dir, "packed_docs")

    def model_lines(self) -> DataFrame:
        return read_table(self.spark, self.dir, "model_lines")

    def incoming_docs(self) -> DataFrame:
        return read_table(self.spark, self.dir, "incoming_docs")

    def class_catalog(self) -> DataFrame:
        return read_table(self.spark, self.dir, "class_catalog")

    def documents(self) -> DataFrame:
        return read_table(self.spark, self.dir, "documents")

    def labels(self) -> DataFrame:
        return read_table(self.spark, self.dir, "labels")

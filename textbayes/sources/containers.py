"""Packed containers: many small documents compacted into keyed (class:file, text) records.

The default container is Parquet (key, text); the SequenceFile layout of (Text, Text)
records is also written and read for exchange with older tools. Reading splits each key
into class and file name at the first ':'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textbayes.functions.keys import key_label, key_name
from textbayes.operators.dedup import drop_copies

CONTAINER_SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("text", T.StringType())])


def pack_documents(docs: DataFrame, target: str, fmt: str = "parquet", files: int | None = None) -> dict:
    """Write documents (doc_key, text) as container records at a new ``target``.

    Documents with null text (unreadable files) are skipped and counted; empty texts are
    kept as empty records. ``files`` sets the number of container files (default: one
    per partition). Returns {'packed': n, 'skipped_unreadable': n}.
    """
    metrics = [
        F.count(F.when(F.col("text").isNotNull(), 1)).alias("packed"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("skipped_unreadable"),
    ]
    records = docs.filter(F.col("text").isNotNull()).select(F.col("doc_key").alias("key"), "text")
    if files:
        records = records.repartition(files)
    if fmt == "parquet":
        # Counted while writing: observed metrics are reported by DataFrame actions.
        obs = Observation("pack")
        observed = docs.observe(obs, *metrics)
        records = observed.filter(F.col("text").isNotNull()).select(F.col("doc_key").alias("key"), "text")
        if files:
            records = records.repartition(files)
        records.write.mode("errorifexists").parquet(target)
        return dict(obs.get)
    if fmt == "sequencefile":
        records.rdd.map(lambda r: (r["key"], r["text"])).saveAsSequenceFile(target)
        return docs.agg(*metrics).first().asDict()
    raise ValueError(f"unknown container format {fmt!r}")


def read_container(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Container records (key, text) read in parallel."""
    if fmt == "parquet":
        return spark.read.schema(CONTAINER_SCHEMA).parquet(path)
    if fmt == "sequencefile":
        return spark.createDataFrame(spark.sparkContext.sequenceFile(path), CONTAINER_SCHEMA)
    raise ValueError(f"unknown container format {fmt!r}")


def packed_records(packed: DataFrame) -> DataFrame:
    """Packed records, once each, with the key split into label and doc_name.

    Rows equal in (container, record_no) are repeated ingests of one record and are kept
    once. Records sharing a key stay separate. Text is returned unchanged.
    """
    once = drop_copies(packed, ["container", "record_no"])
    return once.select(
        "container", "record_no", "key", key_label("key").alias("label"), key_name("key").alias("doc_name"), "text"
    )

"""Preparing a text corpus for training: keep good documents, clean them, and pack them into windows.

Each stage takes a session, the documents so far and the folder of the other tables. ``run`` chains the
stages over the documents table and writes what each one returns, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textbayes.llm import queries
from textbayes.llm.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labels, doesn't reject."""
    return queries.good_documents(spark, docs, tables_dir)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has; those left without text go."""
    return queries.documents_without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Texts are also compared as they were before lines were dropped from them: a near copy has lost
    the lines that it shares with the first one, and what is left of it would pass for a text of its own."""
    return queries.distinct_documents(docs, read_table(spark, tables_dir, "documents"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return queries.documents_without_benchmark_passages(spark, docs, tables_dir)


def pack_windows(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in training windows."""
    return queries.packed(docs)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed windows of the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

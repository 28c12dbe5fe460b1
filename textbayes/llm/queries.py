"""Whole jobs over the corpus tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.llm import (
    decontamination,
    fingerprints,
    importance_sampling,
    language_model,
    license_scan,
    line_dedup,
    main_text,
    near_duplicates,
    packing,
    quality,
    secret_scan,
    source_divergence,
    vector_search,
)
from textbayes.llm.tables import read_table, saved, unused_names


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one to keep."""
    return near_duplicates.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses as repeats, and a digest of the text that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document by kind and place."""
    docs = read_table(spark, tables_dir, "documents")
    ratios = secret_scan.train_character_models(secret_scan.labelled_samples(docs))
    found = secret_scan.scan_secrets(docs, ratios)
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
        F.sha2(places(F.filter(spans, lambda span: span["kind"] != "random")), 256).alias("base_sha256"),
        places(spans).alias("spans"),
    )


def licenses_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document names."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), vector_search.quantized("embedding").alias("vector")
    )
    return vector_search.top_k(vectors, vectors.where("id % 100 = 0"))


def packed(documents: DataFrame) -> DataFrame:
    """``documents`` cut into pieces and packed into training windows; TOKENIZER_DIR holds the tokenizer."""
    return packing.pack(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training windows."""
    return packed(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, tables_dir, "documents").withColumn("trained", ~held_out)
    return language_model.score_texts(docs).withColumn("held_out", held_out)


def _labelled(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Texts and labels of up to ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of their id.

    The choice is made on ids alone, so no text is shuffled, and its bound makes it safe to broadcast.
    """
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("good")).where("good is not null")
    present = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    chosen = present.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(quality.TRAINING_DOCUMENTS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learned from the labels of four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.train_quality(_labelled(spark, docs.where(~held_out), tables_dir))
    scored = quality.score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.ACCEPTED).cast("int").alias("predicted")
    )


def benchmark_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and the place."""
    return decontamination.find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Rows of ``documents`` that a model learned from all labels accepts."""
    model = quality.train_quality(_labelled(spark, documents, tables_dir))
    (score,) = unused_names(documents, "score")
    return quality.score_quality(documents, model, score).where(F.col(score) >= quality.ACCEPTED).select(documents.columns)


def documents_without_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` after line deduplication, with n_chars following the text; rows that lose all their lines go."""
    cleaned = line_dedup.drop_repeated_lines(documents).where("n_dropped < n_lines")
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(documents.columns)


def distinct_documents(documents: DataFrame, originals: DataFrame | None = None) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; rows without doc_id stay.

    ``originals`` (doc_id, text) may hold the texts before cleaning. Copies are then also recognised by the
    lines that cleaning took from them, so that no rest of a copy stays. Of the originals' groups, the
    smallest doc_id that is still among ``documents`` stays.
    """
    texts = documents.select("doc_id", "text")
    groups = near_duplicates.near_duplicate_groups(texts if originals is None else texts.union(originals.select("doc_id", "text")))
    rows = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("rows"))
    members = saved(groups.select("doc_id", "component_id").distinct().join(rows, "doc_id"), "members")
    firsts = saved(members.groupBy("component_id").agg(F.min("doc_id").alias("first")), "first-members")
    members = members.join(firsts, "component_id").select("doc_id", "rows", (F.col("doc_id") == F.col("first")).alias("stays"))
    repeated = saved(members.where("not stays or rows > 1"), "copies")
    kept = documents.join(repeated.select("doc_id"), "doc_id", "left_anti").select(documents.columns)
    again = documents.join(repeated.where("stays").select("doc_id"), "doc_id", "left_semi").select(documents.columns)
    return kept.union(again.dropDuplicates(["doc_id"]))


def documents_without_benchmark_passages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Rows of ``documents`` in which no benchmark item was found."""
    leaks = decontamination.find_benchmark_passages(documents, read_table(spark, tables_dir, "benchmark"))
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(documents.columns)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"), main_text.train_blocks())


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return source_divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn so that their words resemble the benchmark's."""
    return importance_sampling.resample_towards(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits at most."""
    return fingerprints.fingerprint_groups(read_table(spark, tables_dir, "documents"))

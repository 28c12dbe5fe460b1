"""Jobs over models saved earlier as text lines (``model_lines``).

Each line row carries the model (training run) it belongs to, the output kind
('term_counts' or 'doc_counts'), the part file and the line number. All models are
handled together in the same jobs, keyed by the model column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.operators.dedup import drop_copies
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.sources.model_text import scan_count_lines
from textbayes.sources.tables import Tables
from textbayes.functions.text import lines_to_text
from textbayes.workspace import fresh_dir


def term_counts_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid term-count lines, parsed; malformed ones are written to a quarantine table."""
    lines = Tables(spark, tables_dir).model_lines()
    return scan_count_lines(lines, "term_counts", quarantine=fresh_dir(spark, "count_line_quarantine"))


def _saved_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> NaiveBayesModel:
    lines = Tables(spark, tables_dir).model_lines()
    terms = scan_count_lines(lines, "term_counts").select("model", "label", "term", "n")
    docs = scan_count_lines(lines, "doc_counts").select("model", "label", F.col("n").alias("n_docs"))
    return NaiveBayesModel.from_counts(docs, terms, keys=["model"], path=path, require_docs=False)


def rebuild_model_from_count_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size and per-class token totals of every saved model, from its
    term-count lines alone. The rebuilt tables are written per model."""
    lines = Tables(spark, tables_dir).model_lines()
    terms = scan_count_lines(lines, "term_counts").groupBy("model", "label", "term").agg(
        F.sum("n").cast("bigint").alias("n")
    )
    vocab = terms.groupBy("model").agg(F.countDistinct("term").alias("vocab_size"))
    totals = terms.groupBy("model", "label").agg(
        F.sum("n").cast("bigint").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    target = fresh_dir(spark, "rebuilt_models")
    terms.select("model", "term").distinct().write.mode("errorifexists").parquet(f"{target}/vocabulary")
    totals.write.mode("errorifexists").parquet(f"{target}/token_totals")
    totals = spark.read.parquet(f"{target}/token_totals")
    return totals.join(vocab, "model").select("model", "label", "n_tokens", "n_terms", "vocab_size")


def merge_saved_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts of all saved models added up per (label, term)."""
    lines = Tables(spark, tables_dir).model_lines()
    terms = scan_count_lines(lines, "term_counts")
    return terms.groupBy("label", "term").agg(
        F.sum("n").cast("bigint").alias("n"), F.countDistinct("model").alias("n_models")
    )


def incoming_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming documents once per msg_id, with space-joined text."""
    msgs = drop_copies(Tables(spark, tables_dir).incoming_docs(), ["msg_id"])
    return msgs.withColumn("text", lines_to_text("body"))


def classify_with_saved_text_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct incoming message classified by every saved text model."""
    model = _saved_model(spark, tables_dir)
    msgs = incoming_messages(spark, tables_dir).select("msg_id", "text")
    return predict(model, msgs, "msg_id", across_models=True).select("model", "msg_id", "predicted", "score")

"""Jobs over a corpus file listing (``corpus_files``) and its class catalog.

The shared steps: resolve repeated listings to the current file of each path, turn
files into labelled documents (label = parent folder), split them by a seeded hash of the
path (about 80/20 in every class), fit the model on the training side and score the test
side. Each ``*_job(spark, tables_dir)`` runs one report or pipeline over the whole tables.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.keys import path_label, path_name, doc_key
from textbayes.functions.text import legacy_text, lines_to_text, space_tokens, whitespace_tokens
from textbayes.operators import checks, evaluation, sketches
from textbayes.operators.corpus import corpus_documents, path_versions, taxonomy
from textbayes.operators.cross_validation import fold_models
from textbayes.operators.model import NaiveBayesModel, counts_for_models
from textbayes.operators.ordering import top_n_per_group, with_global_position
from textbayes.operators.pairing import attach_stats
from textbayes.operators.scoring import (
    best_class,
    class_posteriors,
    document_class_grid,
    document_lengths,
    predict,
    prediction_margin,
    score_documents,
    token_log_likelihoods,
    top_k,
)
from textbayes.operators.split import exact_stratified_split, hash_split, select_classes
from textbayes.sources.tables import Tables
from textbayes.workspace import fresh_dir


class CorpusRun:
    """The documents, split and model of one corpus listing, built once per job."""

    def __init__(self, spark: SparkSession, tables_dir: str, tokenizer: str = "whitespace"):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.tokenizer = tokenizer

    @cached_property
    def files(self) -> DataFrame:
        return self.tables.corpus_files()

    @cached_property
    def documents(self) -> DataFrame:
        return corpus_documents(self.files)

    @cached_property
    def split(self) -> DataFrame:
        return hash_split(self.documents, "path")

    @property
    def train(self) -> DataFrame:
        return self.split.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.split.filter(F.col("side") == "test")

    @cached_property
    def model(self) -> NaiveBayesModel:
        return NaiveBayesModel.fit(self.train, tokenizer=self.tokenizer)

    def scores(self) -> DataFrame:
        return score_documents(self.model, self.test, "path")

    def predictions(self) -> DataFrame:
        """path, label (true), predicted, score for every test document."""
        return predict(self.model, self.test, ["path", "label"])


# ---------------------------------------------------------------- documents and split
def corpus_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current file of every path as a labelled document."""
    return CorpusRun(spark, tables_dir).documents.select("path", "doc_key", "label", "doc_name", "text")


def train_test_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of every document: bucket of MD5('42:' + path) < 8000 is training."""
    return CorpusRun(spark, tables_dir).split.select("path", "label", "bucket", "side")


def copy_aware_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A split by the text instead of the path: exact copies stay on one side, so the test side
    holds only unseen texts. Documents without text are split by their path."""
    docs = CorpusRun(spark, tables_dir).documents
    return hash_split(docs, F.coalesce("text", "path")).select("path", "label", "bucket", "side")


def exact_stratified_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly ceil(0.8 n) training documents per class, in seeded hash order."""
    docs = CorpusRun(spark, tables_dir).documents
    return exact_stratified_split(docs).select("path", "label", "rank", "side")


def corpus_current_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each listed path, how many versions it has and whether they differ."""
    return path_versions(Tables(spark, tables_dir).corpus_files())


def doc_key_from_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, file name and class:file key of every listed file, from its path alone."""
    files = Tables(spark, tables_dir).corpus_files()
    return files.select(
        "file_id",
        path_label("path").alias("label"),
        path_name("path").alias("doc_name"),
        doc_key(path_label("path"), path_name("path")).alias("doc_key"),
    )


def lines_to_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file's lines joined by the default rule and by the old packer's rule."""
    files = Tables(spark, tables_dir).corpus_files()
    return files.select("file_id", lines_to_text("raw").alias("text"), legacy_text("raw").alias("legacy_text"))


def legacy_pack_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text the old packer would have stored for every readable current file."""
    docs = CorpusRun(spark, tables_dir).documents.filter(F.col("raw").isNotNull())
    return docs.select("path", F.col("doc_key").alias("key"), legacy_text("raw").alias("legacy_text"))


def _token_rows(docs: DataFrame, toks) -> DataFrame:
    return docs.select("path", F.posexplode(toks).alias("pos", "term")).select(
        "path", (F.col("pos") + 1).cast("bigint").alias("position"), "term"
    )


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's whitespace tokens with their 1-based positions."""
    docs = CorpusRun(spark, tables_dir).documents.filter(F.col("text").isNotNull())
    return _token_rows(docs, whitespace_tokens("text"))


def tokenize_space_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens under the legacy single-space rule."""
    docs = CorpusRun(spark, tables_dir).documents.filter(F.col("text").isNotNull())
    return _token_rows(docs, space_tokens("text"))


def null_document_guard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'empty' for documents without a body, which training and scoring leave out."""
    return checks.null_document_status(CorpusRun(spark, tables_dir).documents)


# ---------------------------------------------------------------- model tables
def train_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class counts, prior, vocabulary size and unseen-term likelihood of the model.

    The four count tables are saved to a new folder before the summary is read back.
    """
    return CorpusRun(spark, tables_dir).model.summary()


def class_doc_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.doc_counts.select("label", "n_docs")


def class_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.term_counts.select("label", "term", "n")


def vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.vocabulary().select("term")


def vocabulary_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.vocabulary_size().select("vocab_size")


def class_token_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.token_totals()


def class_priors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.priors()


def term_likelihoods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return CorpusRun(spark, tables_dir).model.likelihoods()


def sorted_output_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts numbered in export order (class, then term, by UTF-8 bytes)."""
    counts = CorpusRun(spark, tables_dir).model.term_counts.select("label", "term", "n")
    return with_global_position(counts, ["label", "term"])


def top_terms_per_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent training terms of every class."""
    counts = CorpusRun(spark, tables_dir).model.term_counts
    return top_n_per_group(counts, ["label"], [F.col("n").desc(), F.col("term").asc()], 10).select(
        "label", "rank", "term", "n"
    )


# ---------------------------------------------------------------- scoring
def doc_class_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log score of every test document under every candidate class."""
    return CorpusRun(spark, tables_dir).scores()


def doc_class_scores_space_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with single-space tokens in both training and scoring."""
    return CorpusRun(spark, tables_dir, tokenizer="space").scores()


def doc_class_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test document paired with every candidate: log prior, ln(T_c + V), length."""
    run = CorpusRun(spark, tables_dir)
    lengths = document_lengths(run.test, "path", tokenizer=run.tokenizer)
    return document_class_grid(run.model, lengths, "path").select(
        "path", "candidate", "log_prior", "log_denominator", "doc_tokens"
    )


def token_likelihoods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every test token's log likelihood under every candidate class."""
    run = CorpusRun(spark, tables_dir)
    return token_log_likelihoods(run.model, run.test, "path")


def predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable class and its score for every test document (null for null text)."""
    return CorpusRun(spark, tables_dir).predictions().select("path", "predicted", "score")


def best_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-1 class and score of every scored test document."""
    return best_class(CorpusRun(spark, tables_dir).scores(), "path")


def top_k_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best classes of each test document."""
    return top_k(CorpusRun(spark, tables_dir).scores(), "path", 3)


def prediction_margin_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap between the best and the second-best class score of each test document."""
    return prediction_margin(CorpusRun(spark, tables_dir).scores(), "path")


def class_posteriors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class scores of each test document normalised to probabilities."""
    return class_posteriors(CorpusRun(spark, tables_dir).scores(), "path")


def predictions_by_name(run: CorpusRun) -> DataFrame:
    """The single best (document, class) score among same-named test documents wins."""
    scores = score_documents(run.model, run.test, ["path", "doc_name"])
    best = best_class(scores.drop("path"), "doc_name")
    counts = run.test.filter(F.col("text").isNotNull()).groupBy("doc_name").agg(F.count(F.lit(1)).alias("n_docs"))
    return best.join(counts, "doc_name").select("doc_name", F.col("best").alias("predicted"), "n_docs")


def predict_by_doc_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions grouped by file name alone, as legacy outputs were."""
    return predictions_by_name(CorpusRun(spark, tables_dir))


def run_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents read and rows emitted by prediction per document and per file name."""
    run = CorpusRun(spark, tables_dir)
    outputs = {"doc": predict(run.model, run.test, ["path"]), "doc_name": predictions_by_name(run)}
    docs_in = run.test.select("path").count()
    rows = [(mode, docs_in, output.count()) for mode, output in outputs.items()]
    return spark.createDataFrame(rows, "mode string, docs_in bigint, rows_out bigint")


def unknown_term_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each test document's tokens that lie outside the training vocabulary."""
    run = CorpusRun(spark, tables_dir)
    return checks.unknown_term_share(run.test, run.model, "path")


# ---------------------------------------------------------------- evaluation
def train_and_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run: documents, split, model, predictions for every test document.

    Writes the model tables, the predictions as 'doc_key TAB predicted' lines and as a
    table, and counts documents read and predictions written.
    """
    import logging

    from textbayes.plans.pipeline import run_corpus_pipeline

    out = run_corpus_pipeline(spark, Tables(spark, tables_dir).corpus_files(), fresh_dir(spark, "train_and_classify"))
    logging.getLogger(__name__).info("train_and_classify: %s", out.counts)
    return out.predictions.select("path", "label", "predicted")


def holdout_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = CorpusRun(spark, tables_dir).predictions()
    return evaluation.accuracy(preds).select("n_test", "n_scored", "n_correct", "accuracy")


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.confusion_matrix(CorpusRun(spark, tables_dir).predictions())


def per_class_precision_recall_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    confusion = evaluation.confusion_matrix(CorpusRun(spark, tables_dir).predictions())
    return evaluation.precision_recall(confusion)


def cross_validated_accuracy_job(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """k-fold accuracy (fold = bucket mod k); each fold's model is trained on the others.

    All k models are counted in one pass over the corpus (one conditional count per
    model), so no document is tokenised more than once for training, however many folds.
    Each document is then scored by its own fold's model only.
    """
    run = CorpusRun(spark, tables_dir)
    model, docs = fold_models(run.split, folds)
    preds = predict(model, docs, ["path", "label"])
    return evaluation.accuracy(preds, by=["fold"]).select("fold", "n_test", "n_scored", "n_correct", "accuracy")


def learning_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on the fixed test side (bucket >= 8000) for training shares 0.1 .. 0.8.

    The eight nested training sets (bucket < 10000 * share) are counted in one pass, and
    every test document is tokenised once and scored by all eight models.
    """
    run = CorpusRun(spark, tables_dir)
    docs = run.split
    members = {1000 * i: F.col("bucket") < 1000 * i for i in range(1, 9)}
    model = NaiveBayesModel.from_combined_counts(counts_for_models(docs, "cut", members), keys=["cut"])
    test = docs.filter(F.col("bucket") >= 8000).select("path", "label", "text")
    preds = predict(model, test, ["path", "label"], across_models=True)
    acc = evaluation.accuracy(preds, by=["cut"])
    n_train = model.doc_counts.groupBy("cut").agg(F.sum("n_docs").cast("bigint").alias("n_train"))
    return acc.join(n_train, "cut", "left").select(
        (F.col("cut") / F.lit(10000.0)).alias("share"),
        F.coalesce("n_train", F.lit(0)).cast("bigint").alias("n_train"),
        "n_correct",
        "accuracy",
    )


def per_taxonomy_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model per taxonomy; each test document is classified within its own taxonomy."""
    run = CorpusRun(spark, tables_dir)
    docs = run.split.withColumn("taxonomy", taxonomy("path"))
    model = NaiveBayesModel.fit(docs.filter("side = 'train'"), keys=["taxonomy"])
    preds = predict(model, docs.filter("side = 'test'"), ["path"])
    return preds.select("path", "taxonomy", "predicted")


def active_class_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and predict only over documents of active catalog classes."""
    run = CorpusRun(spark, tables_dir)
    active = run.tables.class_catalog().filter(F.col("status") == "active").select("label").distinct()
    docs = run.split.join(active, "label", "left_semi")
    model = NaiveBayesModel.fit(docs.filter("side = 'train'"))
    preds = predict(model, docs.filter("side = 'test'"), ["path", "label"])
    return preds.select("path", "label", "predicted")


def select_classes_job(spark: SparkSession, tables_dir: str, taxonomy_name: str = "Country", min_docs: int = 10) -> DataFrame:
    """Catalog classes of one taxonomy with at least ``min_docs`` readable documents."""
    run = CorpusRun(spark, tables_dir)
    return select_classes(run.documents, run.tables.class_catalog(), taxonomy_name, min_docs)


# ---------------------------------------------------------------- corpus checks
def train_test_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents whose exact text also appears on the training side."""
    return checks.train_test_overlap(CorpusRun(spark, tables_dir).split)


def file_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File names used under two or more classes."""
    return checks.file_name_collisions(CorpusRun(spark, tables_dir).documents)


def corpus_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class documents, empty and unreadable files, token statistics and bytes."""
    return checks.corpus_profile(CorpusRun(spark, tables_dir).documents)


def path_layout_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First problem of every listed file; problem rows are also written to a quarantine
    table, and the number of files per issue is logged."""
    import logging

    t = Tables(spark, tables_dir)
    found = fresh_dir(spark, "path_layout_issues")
    checks.path_layout_issues(t.corpus_files(), t.class_catalog()).write.parquet(found)
    issues = spark.read.parquet(found)
    counts = checks.quarantine_with_counts(issues, fresh_dir(spark, "path_layout_quarantine"))
    logging.getLogger(__name__).info("corpus files per issue: %s", counts)
    return issues


# ---------------------------------------------------------------- approximate profiles
def approx_vocabulary_size_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms in the whole corpus."""
    docs = CorpusRun(spark, tables_dir).documents
    return sketches.approx_distinct_terms(docs).select(F.col("est").alias("est_vocab_size"))


def approx_class_distinct_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct terms per class."""
    docs = CorpusRun(spark, tables_dir).documents
    return sketches.approx_distinct_terms(docs, ["label"]).select("label", F.col("est").alias("est_terms"))


def approx_top_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most frequent terms of the corpus."""
    docs = CorpusRun(spark, tables_dir).documents
    return sketches.heavy_terms(docs, 100).select("term", F.col("n").cast("double").alias("est_n"))


def approx_doc_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of document length per class."""
    docs = CorpusRun(spark, tables_dir).documents
    return sketches.length_quantiles(docs, "label")


# ---------------------------------------------------------------- further reports
def leak_free_holdout_accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy with and without test documents whose exact text also occurs on
    the training side: one row per subset ('all', 'unseen_text')."""
    run = CorpusRun(spark, tables_dir)
    preds = run.predictions()
    leaked = checks.train_test_overlap(run.split).select("path")
    flagged = preds.join(leaked.withColumn("_leak", F.lit(True)), "path", "left")
    both = flagged.withColumn("subset", F.lit("all")).unionByName(
        flagged.filter(F.col("_leak").isNull()).withColumn("subset", F.lit("unseen_text"))
    )
    return evaluation.accuracy(both, by=["subset"]).select("subset", "n_test", "n_scored", "n_correct", "accuracy")


def class_distinctive_terms_job(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The terms that most favour each class: ln P(t | c) - ln P(t | not c), both add-one
    smoothed over the vocabulary, top ``n`` per class (ties by term)."""
    model = CorpusRun(spark, tables_dir).model
    per_term = model.term_counts.groupBy("term").agg(F.sum("n").alias("n_all"))
    stats = model.class_stats.select("label", "n_tokens", "vocab_size")
    all_tokens = model.class_stats.agg(F.sum("n_tokens").alias("t_all"))
    rows = attach_stats(model.term_counts.join(per_term, "term").join(stats, "label"), all_tokens, [])
    ratio = F.log((F.col("n") + 1) / (F.col("n_tokens") + F.col("vocab_size"))) - F.log(
        (F.col("n_all") - F.col("n") + 1) / (F.col("t_all") - F.col("n_tokens") + F.col("vocab_size"))
    )
    scored = rows.select("label", "term", "n", ratio.alias("log_ratio"))
    return top_n_per_group(scored, ["label"], [F.col("log_ratio").desc(), F.col("term").asc()], n).select(
        "label", "rank", "term", "n", "log_ratio"
    )

"""Saved models and streams stay right when a job fails, stops or runs again."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from textbayes.operators.corpus import corpus_documents
from textbayes.operators.model import EmptyTrainingSetError, NaiveBayesModel
from textbayes.operators.scoring import score_documents
from textbayes.operators.split import hash_split
from textbayes.plans import corpus
from textbayes.plans.incremental import incremental_model_update
from textbayes.sources.tables import CORPUS_FILES, Tables
from textbayes.streaming import training
from textbayes.streaming.incoming import stream_dedup
from textbayes.streaming.sinks import write_batch
from textbayes.streaming.training import stream_train_on_files

DOCS = "label string, text string"


def figures(model):
    return {r.label: (r.n_docs, r.n_tokens, r.n_terms, r.vocab_size) for r in model.summary().collect()}


def test_rejected_overwrite_keeps_the_saved_model(spark, tmp_path):
    path = str(tmp_path / "model")
    first = figures(NaiveBayesModel.fit(spark.createDataFrame([("a", "x y")], DOCS), path=path))
    with pytest.raises(EmptyTrainingSetError):
        NaiveBayesModel.fit(spark.createDataFrame([("a", None)], DOCS), path=path, overwrite=True)
    with pytest.raises(FileExistsError):
        NaiveBayesModel.fit(spark.createDataFrame([("b", "z")], DOCS), path=path)
    assert figures(NaiveBayesModel.load(spark, path)) == first
    NaiveBayesModel.fit(spark.createDataFrame([("b", "z")], DOCS), path=path, overwrite=True)
    assert figures(NaiveBayesModel.load(spark, path)) == {"b": (1, 1, 1, 1)}


@pytest.mark.parametrize("files", [1, 5])
def test_every_message_comes_through_in_any_order_and_after_a_restart(spark, odd_dir, tmp_path, files):
    messages = spark.read.parquet(f"{odd_dir}/incoming_docs.parquet")
    feed, sink, state = (str(tmp_path / name) for name in ("feed", "sink", "state"))
    late = F.col("msg_id") % 2 == 0
    messages.where(~late).repartition(files).write.parquet(feed)
    stream_dedup(spark, feed, sink, state)
    messages.where(late).union(messages.limit(20)).repartition(files).write.mode("append").parquet(feed)
    got = [r.msg_id for r in stream_dedup(spark, feed, sink, state).select("msg_id").collect()]
    want = {r.msg_id for r in messages.where("msg_id is not null").select("msg_id").collect()}
    assert sorted(x for x in got if x is not None) == sorted(want)


def test_training_runs_twice_and_goes_on_with_new_files(spark, tables_dir, tmp_path):
    files = Tables(spark, tables_dir).corpus_files()
    full = figures(corpus.CorpusRun(spark, tables_dir).model)
    cutoff = datetime(2026, 4, 1, tzinfo=timezone.utc)
    for _ in range(2):
        assert figures(incremental_model_update(spark, files, cutoff, str(tmp_path / "merge"))) == full
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    old = F.col("modified_at") < F.lit(cutoff)
    files.where(old).write.parquet(feed)
    assert figures(stream_train_on_files(spark, feed, work)) == figures(stream_train_on_files(spark, feed, work))
    files.where(~old).write.mode("append").parquet(feed)
    assert figures(stream_train_on_files(spark, feed, work)) == full


@pytest.mark.parametrize("written", [False, True])
def test_training_goes_on_after_a_stop_in_the_middle_of_a_batch(spark, tmp_path, monkeypatch, written):
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    day = lambda n: datetime(2026, 1, n, tzinfo=timezone.utc)
    path = lambda label, i: f"/corpus/Country/{label}/{i}.txt"
    first = [(i, path("ab"[i % 2], i), f"old{i}\nword\n", 1, day(1)) for i in range(20)]
    second = [(100 + i, path("ab"[i % 2], i), f"new{i}\nword", 1, day(2)) for i in range(0, 20, 3)]
    second += [(200, path("b", 1), "older than what is known", 1, datetime(2025, 1, 1, tzinfo=timezone.utc)), (201, path("a", 50), None, 1, day(2))]
    spark.createDataFrame(first, CORPUS_FILES).coalesce(1).write.parquet(feed)
    stream_train_on_files(spark, feed, work)
    spark.createDataFrame(second, CORPUS_FILES).coalesce(1).write.mode("append").parquet(feed)

    def stopping(changes, sink, batch_id):
        if written:
            write_batch(changes, sink, batch_id)
        else:
            changes.count()
        raise RuntimeError("stopped in the middle of a batch")

    monkeypatch.setattr(training, "write_batch", stopping)
    with pytest.raises(Exception, match="stopped in the middle"):
        stream_train_on_files(spark, feed, work)
    monkeypatch.undo()
    files = spark.createDataFrame(first + second, CORPUS_FILES)
    want = NaiveBayesModel.fit(hash_split(corpus_documents(files), "path").filter("side = 'train'"))
    model = stream_train_on_files(spark, feed, work)
    assert figures(model) == figures(want)
    counts = lambda m: {(r.label, r.term): r.n for r in m.term_counts.collect()}
    assert counts(model) == counts(want)


def test_small_models_score_without_moving_terms(spark, tmp_path):
    model = NaiveBayesModel.fit(spark.createDataFrame([("a", "x y"), ("b", "y z")], DOCS), path=str(tmp_path / "model"))
    scores = score_documents(model, spark.createDataFrame([("1", "x x q")], "doc_id string, text string"), "doc_id")
    plan = scores._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "term" not in exchanges[0]


def test_documents_stay_whole_when_sub_models_score_them(spark):
    train = [(0, "a", "x y"), (0, "b", "y z"), (1, "a", "x"), (1, "b", "z z")]
    model = NaiveBayesModel.fit(spark.createDataFrame(train, "fold int, label string, text string"), keys=["fold"])
    model._term_rows = 6_000_000  # as many weights as five folds of a large corpus have
    docs = spark.createDataFrame([(0, "1", "x x q"), (1, "2", "z")], "fold int, doc_id string, text string")
    plan = score_documents(model, docs, "doc_id")._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert sum("doc_id" in line for line in exchanges) == 1 and not any("term" in line for line in exchanges)


def test_documents_stay_whole_when_every_sub_model_scores_them(spark):
    train = [(1000, "a", "x y"), (1000, "b", "y z"), (2000, "a", "x y"), (2000, "b", "y z z")]
    model = NaiveBayesModel.fit(spark.createDataFrame(train, "cut int, label string, text string"), keys=["cut"])
    model._term_rows = 6_000_000  # as many weights as eight nested training sets of a large corpus have
    scores = score_documents(model, spark.createDataFrame([("1", "x x q")], "doc_id string, text string"), "doc_id", across_models=True)
    plan = scores._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "term#" in line for line in plan.split("\n"))
    assert scores.count() == 4

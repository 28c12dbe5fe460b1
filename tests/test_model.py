"""The model and scoring on the textbook example and edge cases."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from textbayes.operators.model import EmptyTrainingSetError, NaiveBayesModel
from textbayes.operators.scoring import best_class, predict, score_documents, token_log_likelihoods

TRAIN = [
    ("d1", "china", "Chinese Beijing Chinese"),
    ("d2", "china", "Chinese Chinese Shanghai"),
    ("d3", "china", "Chinese Macao"),
    ("d4", "other", "Tokyo Japan Chinese"),
]
TEST = [
    ("t1", "Chinese Chinese Chinese Tokyo Japan", Fraction(81, 268912), Fraction(8, 59049), "china"),
    ("t2", "Tokyo Japan", Fraction(3, 784), Fraction(1, 81), "other"),
    ("t3", "zz zz", Fraction(3, 784), Fraction(1, 324), "china"),
    ("t4", "zz zz zz", Fraction(3, 10976), Fraction(1, 2916), "other"),
    ("t5", "", Fraction(3, 4), Fraction(1, 4), "china"),
    ("t6", "chinese chinese chinese", Fraction(3, 10976), Fraction(1, 2916), "other"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return NaiveBayesModel.fit(spark.createDataFrame(TRAIN, "doc_id string, label string, text string"))


def test_golden_model(golden):
    rows = {r.label: r for r in golden.summary().collect()}
    assert rows["china"].n_docs == 3 and rows["china"].n_tokens == 8 and rows["china"].vocab_size == 6
    assert rows["china"].prior == 0.75 and rows["other"].prior == 0.25
    assert rows["china"].unseen_likelihood == pytest.approx(1 / 14)
    assert rows["other"].unseen_likelihood == pytest.approx(1 / 9)
    lik = {(r.label, r.term): (r.n, r.likelihood) for r in golden.likelihoods().collect()}
    assert lik[("china", "Chinese")] == (5, pytest.approx(3 / 7))
    assert lik[("other", "Japan")] == (1, pytest.approx(2 / 9))
    assert len(lik) == 7


def test_golden_scores_and_predictions(spark, golden):
    test = spark.createDataFrame([(t[0], t[1]) for t in TEST], "doc_id string, text string")
    scores = {(r.doc_id, r.candidate): r.score for r in score_documents(golden, test, "doc_id").collect()}
    preds = {r.doc_id: r.predicted for r in predict(golden, test, "doc_id").collect()}
    for doc_id, _, china, other, winner in TEST:
        assert scores[(doc_id, "china")] == pytest.approx(math.log(china), abs=1e-9)
        assert scores[(doc_id, "other")] == pytest.approx(math.log(other), abs=1e-9)
        assert preds[doc_id] == winner


def test_space_tokenizer_scores_empty_token(spark):
    model = NaiveBayesModel.fit(spark.createDataFrame(TRAIN, "doc_id string, label string, text string"), tokenizer="space")
    test = spark.createDataFrame([("t5", "")], "doc_id string, text string")
    scores = {r.candidate: r.score for r in score_documents(model, test, "doc_id").collect()}
    assert scores["china"] == pytest.approx(math.log(3 / 56))
    assert scores["other"] == pytest.approx(math.log(1 / 36))


def test_per_token_view_sums_to_scores(spark, golden):
    test = spark.createDataFrame([(t[0], t[1]) for t in TEST], "path string, text string")
    per_token = token_log_likelihoods(golden, test, "path").groupBy("path", "candidate").agg(F.sum("log_likelihood").alias("s"))
    priors = {r.label: math.log(r.prior) for r in golden.priors().collect()}
    scores = {(r.path, r.candidate): r.score for r in score_documents(golden, test, "path").collect()}
    for r in per_token.collect():
        assert priors[r.candidate] + r.s == pytest.approx(scores[(r.path, r.candidate)], abs=1e-9)


def test_ties_go_to_smaller_label(spark):
    model = NaiveBayesModel.fit(spark.createDataFrame([("1", "b", "y"), ("2", "a", "x")], "doc_id string, label string, text string"))
    row = predict(model, spark.createDataFrame([("q", "z")], "doc_id string, text string"), "doc_id").first()
    assert row.predicted == "a"
    assert row.score == pytest.approx(math.log(1 / 6))


def test_class_without_tokens_is_never_a_candidate(spark):
    model = NaiveBayesModel.fit(
        spark.createDataFrame(TRAIN + [("d5", "blank", " ")], "doc_id string, label string, text string")
    )
    priors = {r.label: r.prior for r in model.priors().collect()}
    assert priors == {"china": 0.6, "other": 0.2, "blank": 0.2}
    test = spark.createDataFrame([("t5", "")], "doc_id string, text string")
    assert {r.candidate for r in score_documents(model, test, "doc_id").collect()} == {"china", "other"}


def test_null_text_gets_null_prediction(spark, golden):
    test = spark.createDataFrame([("n", None), ("t2", "Tokyo Japan")], "doc_id string, text string")
    preds = {r.doc_id: (r.predicted, r.score) for r in predict(golden, test, "doc_id").collect()}
    assert preds["n"] == (None, None)
    assert preds["t2"][0] == "other"


def test_large_counts_do_not_overflow(spark):
    counts = spark.createDataFrame([("A", "x", 2_000_000_000), ("A", "y", 2_000_000_000)], "label string, term string, n bigint")
    docs = spark.createDataFrame([("A", 1)], "label string, n_docs bigint")
    model = NaiveBayesModel.from_counts(docs, counts)
    assert model.token_totals().first().n_tokens == 4_000_000_000


def test_empty_training_side_fails(spark):
    with pytest.raises(EmptyTrainingSetError):
        NaiveBayesModel.fit(spark.createDataFrame([("1", "a", None)], "doc_id string, label string, text string"))


def test_priors_and_likelihoods_are_distributions(spark, golden):
    assert sum(r.prior for r in golden.priors().collect()) == pytest.approx(1.0)
    stats = {r.label: (r.n_tokens + r.vocab_size, r.vocab_size) for r in golden.class_stats.collect()}
    for label, (den, v) in stats.items():
        seen = [r.likelihood for r in golden.likelihoods().filter(F.col("label") == label).collect()]
        assert sum(seen) + (v - len(seen)) / den == pytest.approx(1.0)


def test_predictions_do_not_depend_on_partitioning(spark, golden):
    test = spark.createDataFrame([(t[0], t[1]) for t in TEST], "doc_id string, text string")
    a = sorted(predict(golden, test.repartition(1), "doc_id").collect())
    b = sorted(predict(golden, test.repartition(5, "text"), "doc_id").collect())
    assert [(r.doc_id, r.predicted) for r in a] == [(r.doc_id, r.predicted) for r in b]


def test_best_class_by_name_merges_same_named_files(spark, golden):
    test = spark.createDataFrame(
        [("china:t.txt", "t.txt", TEST[0][1]), ("other:t.txt", "t.txt", TEST[1][1])], "key string, doc_name string, text string"
    )
    scores = score_documents(golden, test, ["key", "doc_name"])
    per_doc = {r.key: r.best for r in best_class(scores, "key").collect()}
    assert per_doc == {"china:t.txt": "china", "other:t.txt": "other"}
    merged = best_class(scores.drop("key"), "doc_name").collect()
    assert [(r.doc_name, r.best) for r in merged] == [("t.txt", "other")]


def test_scoring_plan_has_no_cartesian_product_or_python(spark, golden):
    test = spark.createDataFrame([(t[0], t[1]) for t in TEST], "doc_id string, text string")
    plan = predict(golden, test, "doc_id")._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_salted_shuffle_path_scores_the_same(spark, golden, monkeypatch):
    import textbayes.operators.scoring as scoring

    test = spark.createDataFrame([(t[0], t[1]) for t in TEST] + [("n", None)], "doc_id string, text string")
    broadcast = {(r.doc_id, r.candidate): r.score for r in score_documents(golden, test, "doc_id").collect()}
    monkeypatch.setattr(scoring, "weights_fit_broadcast", lambda model: False)
    monkeypatch.setattr(scoring, "HOT_TERMS", 2)
    salted = {(r.doc_id, r.candidate): r.score for r in scoring.score_documents(golden, test, "doc_id").collect()}
    assert salted.keys() == broadcast.keys()
    for k, v in broadcast.items():
        assert salted[k] == pytest.approx(v, abs=1e-12)


def test_training_plan_is_jvm_only_with_partial_aggregation(spark):
    from textbayes.operators.model import combined_counts

    train = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    plan = combined_counts(train)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "partial_count" in plan

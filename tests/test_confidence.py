"""Abstaining, calibration, deciding terms and drift against plain Python over a small corpus."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textbayes.operators import checks, confidence, limits, scoring
from textbayes.operators.model import NaiveBayesModel
from textbayes.plans import confidence as jobs
from textbayes.plans import corpus, incoming

TRAIN = [("a", "red red blue the"), ("a", "red green the the"), ("b", "blue blue sky the"), ("c", "sky green the")]
TEST = [("1", "a", "red red the"), ("2", "b", "blue sky sky new"), ("3", "c", "the"), ("4", "a", ""), ("5", "b", None)]


def likelihoods(train):
    counts = {}
    for label, text in train:
        counts.setdefault(label, Counter()).update(text.split())
    size = len({t for c in counts.values() for t in c})
    return {label: (lambda t, c=c: math.log((c[t] + 1) / (sum(c.values()) + size))) for label, c in counts.items()}


def ranked(text):
    """(score, label) of every class, best first."""
    docs = Counter(label for label, _ in TRAIN)
    terms = likelihoods(TRAIN)
    found = [(math.log(docs[c] / len(TRAIN)) + sum(terms[c](t) for t in text.split()), c) for c in docs]
    return sorted(found, key=lambda x: (-round(x[0], 6), x[1]))


@pytest.fixture(scope="module")
def model(spark):
    return NaiveBayesModel.fit(spark.createDataFrame(TRAIN, "label string, text string"))


@pytest.fixture(scope="module")
def test_docs(spark):
    return spark.createDataFrame(TEST, "path string, label string, text string")


@pytest.fixture(scope="module")
def scores(model, test_docs):
    return scoring.score_documents(model, test_docs, ["path", "label"])


def test_abstaining_counts(scores):
    margins = scoring.prediction_margin(scores, ["path", "label"])
    got = {r.threshold: r for r in confidence.coverage_by_threshold(confidence.abstaining(margins)).collect()}
    assert sorted(got) == list(confidence.MARGINS)
    for threshold, row in got.items():
        best = [(label, ranked(text)) for _, label, text in TEST if text is not None]
        answered = [(label, r[0][1]) for label, r in best if round(r[0][0] - r[1][0], 6) >= threshold]
        assert (row.n_scored, row.n_answered, row.n_correct) == (4, len(answered), sum(x == y for x, y in answered))
        assert row.accuracy == (pytest.approx(row.n_correct / row.n_answered) if answered else None)


def test_single_candidate_is_always_answered(spark):
    margins = spark.createDataFrame([("a", "a", None)], "label string, predicted string, margin double")
    assert all(r.n_answered == 1 for r in confidence.coverage_by_threshold(confidence.abstaining(margins)).collect())
    empty = confidence.coverage_by_threshold(confidence.abstaining(margins.limit(0))).collect()
    assert len(empty) == len(confidence.MARGINS) and all(r.n_scored == 0 and r.coverage is None for r in empty)


def test_calibration_buckets(scores):
    want = {}
    for _, label, text in TEST:
        if text is not None:
            found = ranked(text)
            share = 1 / sum(math.exp(score - found[0][0]) for score, _ in found)
            want.setdefault(min(9, int(round(share, 6) * 10)), []).append((share, found[0][1] == label))
    got = {r.bucket: r for r in confidence.calibration(scores, ["path", "label"]).collect()}
    assert got.keys() == want.keys()
    for bucket, docs in want.items():
        assert (got[bucket].n_docs, got[bucket].n_correct) == (len(docs), sum(right for _, right in docs))
        assert got[bucket].mean_confidence == pytest.approx(sum(share for share, _ in docs) / len(docs))


def deciding(model, docs):
    margins = scoring.prediction_margin(scoring.score_documents(model, docs, "path"), "path").drop("margin")
    return {(r.path, r.rank): (r.term, r.n, pytest.approx(r.contribution)) for r in confidence.deciding_terms(model, docs, margins).collect()}


def token_rows(model, docs):
    return {(r.path, r.position, r.candidate): round(r.log_likelihood, 9) for r in scoring.token_log_likelihoods(model, docs).collect()}


def test_deciding_terms(model, test_docs):
    terms, want = likelihoods(TRAIN), {}
    for path, _, text in TEST:
        if text:
            (_, best), (_, second) = ranked(text)[:2]
            found = [(n * (terms[best](t) - terms[second](t)), t, n) for t, n in Counter(text.split()).items()]
            found = sorted((-round(x, 6), t, n, x) for x, t, n in found if round(x, 6) > 0)
            want |= {(path, i + 1): (t, n, x) for i, (_, t, n, x) in enumerate(found[:5])}
    assert deciding(model, test_docs) == want


def test_deciding_terms_do_not_move_the_counts_of_all_classes(model, test_docs, capsys):
    margins = scoring.prediction_margin(scoring.score_documents(model, test_docs, "path"), "path").drop("margin")
    capsys.readouterr()
    confidence.deciding_terms(model, test_docs, margins).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("log_counts" in columns for columns in moved)


def test_shuffled_and_broadcast_joins_agree(model, test_docs, monkeypatch):
    def all_results():
        shares = {r.path: (r.n_tokens, r.n_unknown) for r in checks.unknown_term_share(test_docs, model).collect()}
        found = {r.path: r.predicted for r in scoring.predict(model, test_docs, "path").collect()}
        return token_rows(model, test_docs), shares, found

    small = all_results()
    assert small[1] == {"1": (3, 0), "2": (4, 1), "3": (1, 0), "4": (0, 0)}
    terms = likelihoods(TRAIN)
    assert small[0] == {
        (path, i + 1, c): round(terms[c](t), 9) for path, _, text in TEST for i, t in enumerate((text or "").split()) for c in terms
    }
    monkeypatch.setattr(scoring, "MAX_BROADCAST_TERM_ROWS", 0)
    assert limits.MAX_BROADCAST_TERM_ROWS > 0
    assert all_results() == small


def test_likelihoods_are_looked_up_per_term_not_per_row(model, test_docs, capsys):
    capsys.readouterr()
    scoring.token_log_likelihoods(model, test_docs).explain()
    rows = capsys.readouterr().out.split("BroadcastExchange")[0]
    assert "Generate posexplode" in rows and "log_counts" not in rows


def test_a_common_word_is_spread(spark, model):
    rows = spark.range(1000).select(F.col("id").alias("path"), F.lit("the").alias("term"))
    spread, weights = scoring.spread_hot_terms(model, rows, model.vocabulary().select("term"), ["path"])
    assert spread.select("_salt").distinct().count() == scoring.MAX_SALTS
    assert spread.join(weights, ["term", "_salt"], "left_semi").count() == 1000


def test_drift(spark, model):
    later = [("a", "red new"), ("b", "blue blue sky the"), ("d", "other")]
    new = NaiveBayesModel.fit(spark.createDataFrame(later, "label string, text string"))
    terms = {t for _, text in TRAIN + later for t in text.split()}

    def shares(train, label):
        counts = Counter(t for c, text in train if c == label for t in text.split())
        return {t: (counts[t] + 1) / (sum(counts.values()) + len(terms)) for t in terms}

    got = {r.label: r for r in confidence.model_drift(model, new).collect()}
    assert got.keys() == {"a", "b", "c", "d"}
    assert got["a"].old_prior == 0.5 and got["a"].prior_change == pytest.approx(1 / 3 - 1 / 2)
    assert got["c"].new_prior == 0 and got["c"].divergence is None and got["d"].divergence is None
    for label in "ab":
        p, q = shares(TRAIN, label), shares(later, label)
        want = sum(x * math.log(2 * x / (x + y)) + y * math.log(2 * y / (x + y)) for x, y in ((p[t], q[t]) for t in terms)) / 2
        assert got[label].divergence == pytest.approx(want, abs=2e-9)
    back = {r.label: r for r in confidence.model_drift(new, model).collect()}
    assert all(back[x].divergence == got[x].divergence and back[x].prior_change == pytest.approx(-got[x].prior_change) for x in got)


def test_copies_stay_on_one_side(spark, tables_dir):
    docs = corpus.corpus_documents_job(spark, tables_dir).select("path", "text")
    split = corpus.copy_aware_split_job(spark, tables_dir)
    sides = split.join(docs, "path").where("text is not null").groupBy("text").agg(F.countDistinct("side").alias("sides"))
    assert split.count() == docs.count() and sides.where("sides > 1").count() == 0
    assert 0.7 < split.where("side = 'train'").count() / split.count() < 0.9


def test_reports_agree_with_accuracy(spark, tables_dir):
    overall = corpus.holdout_accuracy_job(spark, tables_dir).first()
    buckets = jobs.posterior_calibration_job(spark, tables_dir).collect()
    assert (sum(r.n_docs for r in buckets), sum(r.n_correct for r in buckets)) == (overall.n_scored, overall.n_correct)
    curve = sorted(jobs.abstaining_predict_job(spark, tables_dir).collect())
    assert curve[0].coverage == 1 and curve[0].accuracy == pytest.approx(overall.accuracy)
    assert all(x.coverage >= y.coverage for x, y in zip(curve, curve[1:]))
    assert jobs.explain_predictions_job(spark, tables_dir).groupBy("path").count().agg(F.max("count")).first()[0] == 5
    assert all(r.divergence is None or 0 <= r.divergence <= math.log(2) for r in jobs.saved_model_drift_job(spark, tables_dir).collect())


def test_class_mix_shift_covers_every_class(spark):
    # Made up: one feed follows the priors, one sends a single class, one has no prediction.
    preds = [("even", "A")] * 3 + [("even", "B")] + [("odd", "C")] * 2 + [("odd", None), ("silent", None)]
    priors = spark.createDataFrame([("A", 0.75), ("B", 0.25), ("C", 0.0)], "label string, prior double")
    shifts = confidence.class_mix_shift(spark.createDataFrame(preds, "sender string, predicted string"), priors, ["sender"])
    got = {(r.sender, r.label): (r.n, r.share, r["shift"], r.distance) for r in shifts.collect()}
    assert got == {
        ("even", "A"): (3, 0.75, 0.0, 0.0),
        ("even", "B"): (1, 0.25, 0.0, 0.0),
        ("even", "C"): (0, 0.0, 0.0, 0.0),
        ("odd", "A"): (0, 0.0, -0.75, 1.0),
        ("odd", "B"): (0, 0.0, -0.25, 1.0),
        ("odd", "C"): (2, 1.0, 1.0, 1.0),
    }


def test_sender_mix_job_sums_to_one(spark, odd_dir):
    rows = incoming.sender_class_mix_job(spark, odd_dir).groupBy("sender", "day").agg(
        F.sum("share").alias("share"), F.sum("prior").alias("prior"), F.max("distance").alias("distance")
    ).collect()
    assert rows and all(abs(r.share - 1) < 1e-9 and abs(r.prior - 1) < 1e-9 and 0 <= r.distance <= 1 for r in rows)

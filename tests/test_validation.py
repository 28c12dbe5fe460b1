"""Cross-validation reports, tuned smoothing and weekly retraining against plain versions on small
made-up documents."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from textbayes.operators import scoring
from textbayes.operators.cross_validation import accuracy_by_smoothing, misfiled_documents, tuned_model
from textbayes.operators.model import NaiveBayesModel, counts_for_models
from textbayes.operators.scoring import predict
from textbayes.operators.walk_forward import walk_forward_accuracy, weekly_counts, with_replacement_time
from textbayes.plans import corpus, validation
from textbayes.workspace import fresh_dir

WORDS = {"sea": "boat wave fish sail salt".split(), "air": "wing cloud pilot wind sail".split(), "land": "road tree field wind stone".split()}


def made_up(seed, n):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.choice(list(WORDS))
        words = [rng.choice(WORDS[label] if rng.random() < 0.6 else sum(WORDS.values(), [])) for _ in range(rng.randrange(1, 7))]
        rows.append((f"p{i}", label, " ".join([*words, f"rare{rng.randrange(30)}"])))
    return rows


def plain_scores(train, text, a=1.0):
    """Score of ``text`` under each class of the (label, text) pairs ``train``."""
    docs, terms = Counter(label for label, _ in train), {label: Counter() for label, _ in train}
    for label, known in train:
        terms[label].update(known.split())
    size = len({word for counts in terms.values() for word in counts})
    return {
        label: math.log(docs[label] / len(train))
        + sum(math.log((counts[w] + a) / (sum(counts.values()) + a * size)) for w in text.split())
        for label, counts in terms.items()
        if counts
    }


def best(scores):
    return min(((-round(score, 6), label) for label, score in scores.items()), default=(0, None))[1]


def with_buckets(spark, rows):
    docs = spark.createDataFrame(rows, "path string, label string, text string")
    return docs.withColumn("bucket", F.substring("path", 2, 9).cast("int"))


def test_misfiled_documents_match_a_plain_version(spark):
    # Made up: one class has a single document, so the model that judges it doesn't know the class.
    rows = made_up(3, 60) + [("p60", "alone", "boat wave"), ("p61", "sea", None), ("p62", "sea", "")]
    want = {}
    for i, (path, label, text) in enumerate(rows):
        if text is not None:
            scores = plain_scores([(c, t) for j, (_, c, t) in enumerate(rows) if j % 5 != i % 5 and t is not None], text)
            if best(scores) != label:
                want[path] = (label, best(scores), scores[best(scores)] - scores[label] if label in scores else None)
    got = {r.path: (r.label, r.predicted, r.margin) for r in misfiled_documents(with_buckets(spark, rows), "path").collect()}
    assert got.keys() == want.keys() and "p60" in got and len(got) > 5
    for path, (label, predicted, margin) in want.items():
        assert got[path][:2] == (label, predicted)
        assert got[path][2] is None if margin is None else math.isclose(got[path][2], margin, abs_tol=1e-9)


def test_large_fold_models_judge_documents_without_moving_their_terms(spark, monkeypatch):
    monkeypatch.setattr(NaiveBayesModel, "term_rows", lambda self: 6_000_000)
    plan = misfiled_documents(with_buckets(spark, made_up(3, 20)), "path")._jdf.queryExecution().executedPlan().toString()
    assert not any("Exchange hashpartitioning" in line and "term#" in line for line in plan.split("\n"))


def test_models_too_large_to_broadcast_at_once_score_in_several_passes(spark, monkeypatch):
    docs, strengths = with_buckets(spark, made_up(3, 60)), [0.1, 1.0]
    model = NaiveBayesModel.from_combined_counts(
        counts_for_models(docs, "cut", {n: F.col("bucket") < n for n in (20, 40, 60)}), keys=["cut"]
    )

    def all_results():
        found = [misfiled_documents(docs, "path"), accuracy_by_smoothing(docs, "path", strengths), predict(model, docs, "path", across_models=True)]
        return [sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in row) for row in rows.collect()) for rows in found]

    def moved(*args):
        raise AssertionError("terms are shuffled")

    want = all_results()
    monkeypatch.setattr(scoring, "MAX_BROADCAST_TERM_ROWS", model.class_stats.agg(F.max("n_terms")).first()[0] + 40)
    monkeypatch.setattr(scoring, "spread_hot_terms", moved)
    assert all_results() == want


def test_a_task_counts_the_terms_of_a_bounded_amount_of_text(spark, monkeypatch):
    monkeypatch.setattr(scoring, "TEXT_PER_TASK", 100)
    docs = spark.createDataFrame([(i, "boat " * 20) for i in range(50)], "id int, _text string")
    assert scoring._kept_together(docs, ["id"], 3).rdd.getNumPartitions() == 50


def test_many_classes_are_scored_in_more_tasks(spark):
    docs = spark.range(500).select("id", F.lit("boat").alias("_text"))
    assert scoring._kept_together(docs, ["id"], 20_000).rdd.getNumPartitions() >= 50


def test_smoothing_is_chosen_by_cross_validation_and_saved(spark):
    rows, strengths = made_up(4, 50), [0.01, 1.0, 20.0]
    correct = {
        a: sum(
            best(plain_scores([(c, t) for j, (_, c, t) in enumerate(rows) if j % 5 != i % 5], text, a)) == label
            for i, (_, label, text) in enumerate(rows)
        )
        for a in strengths
    }
    assert len(set(correct.values())) > 1
    docs, path = with_buckets(spark, rows), fresh_dir(spark, "tuned-test")
    model, tried = tuned_model(docs, "path", strengths, path=path)
    assert {r.smoothing: r.n_correct for r in tried} == correct
    chosen = max(strengths, key=lambda a: (correct[a], a))
    saved = NaiveBayesModel.load(spark, path)
    assert model.smoothing == saved.smoothing == chosen and saved.keys == []
    seen = saved.likelihoods().first()
    terms = Counter(word for _, label, text in rows if label == seen.label for word in text.split())
    size = len({word for _, _, text in rows for word in text.split()})
    assert math.isclose(seen.likelihood, (terms[seen.term] + chosen) / (sum(terms.values()) + chosen * size))


def test_all_smoothing_strengths_read_the_documents_once(spark):
    found = accuracy_by_smoothing(with_buckets(spark, made_up(4, 20)), "path", [0.1, 1.0, 2.0])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and len(found.collect()) == 3


def test_walk_forward_matches_a_plain_version(spark):
    monday = datetime(2026, 1, 5, tzinfo=timezone.utc)
    rng = random.Random(5)
    # Made up: rewritten files, some at midnight between two weeks, and messages from the first week on.
    files = []
    for i, (path, label, text) in enumerate(made_up(6, 60)):
        at = monday + (timedelta(weeks=rng.randrange(4)) if i % 6 == 0 else timedelta(hours=rng.randrange(24 * 28)))
        files.append((i, f"{label}/{int(path[1:]) % 25}", label, None if i % 11 == 0 else text, at))
    messages = [(i, label, text, monday + timedelta(hours=rng.randrange(24 * 35))) for i, (_, label, text) in enumerate(made_up(7, 40))]
    messages += [(98, "sea", "boat", monday), (99, "air", "", monday + timedelta(weeks=6))]

    want = {}
    for week in range(7):
        start = monday + timedelta(weeks=week)
        current = {}
        for file_id, path, label, text, at in sorted(files, key=lambda f: (f[4], f[0])):
            if at < start:
                current[path] = (label, text)
        train = [doc for doc in current.values() if doc[1] is not None] + [(c, t) for _, c, t, at in messages if at < start]
        own = [(c, t) for _, c, t, at in messages if start <= at < start + timedelta(weeks=1)]
        if own:
            found = [best(plain_scores(train, t)) for _, t in own]
            scored = sum(f is not None for f in found)
            want[start.date()] = (len(train), len(own), scored, sum(f == c for f, (c, _) in zip(found, own)))

    listing = with_replacement_time(spark.createDataFrame(files, "file_id long, path string, label string, text string, modified_at timestamp"))
    history = listing.withColumnsRenamed({"modified_at": "known_from", "replaced_at": "known_until"})
    feed = spark.createDataFrame(messages, "msg_id long, label string, text string, sent_at timestamp")
    got = walk_forward_accuracy(history, feed, "msg_id").collect()
    assert {r.week: (r.n_train, r.n_messages, r.n_scored, r.n_correct) for r in got} == want
    assert want[monday.date()][0] == 0 and [r.accuracy for r in got if r.n_scored == 0] == [None]


def test_jobs_over_the_tables_agree_with_each_other(spark, tables_dir):
    audited = validation.label_audit_job(spark, tables_dir).count()
    wrong = corpus.cross_validated_accuracy_job(spark, tables_dir).agg(F.sum(F.col("n_scored") - F.col("n_correct"))).first()[0]
    assert audited == wrong > 0
    tuned = validation.tune_and_train_job(spark, tables_dir).collect()
    assert [r.chosen for r in tuned].count(True) == 1 and len(tuned) == 5
    assert all((r.test_accuracy is not None) == r.chosen for r in tuned)


def test_weekly_job_reads_odd_tables(spark, odd_dir):
    weeks = validation.walk_forward_accuracy_job(spark, odd_dir).collect()
    assert len({r.week for r in weeks}) == len(weeks) > 0
    assert all(r.n_correct <= r.n_scored <= r.n_messages for r in weeks)


def test_weekly_counts_are_running_sums(spark, capsys):
    rng = random.Random(3)
    spans = [(first, rng.randrange(first, 10), rng.choice("ab"), rng.choice(["x", "y", None]), rng.randrange(1, 4)) for first in range(10) for _ in range(4)]
    weeks, want = [2, 3, 7, 9], Counter()
    for first, last, label, term, n in spans:
        want.update({(week, label, term): n for week in weeks if first <= week <= last})
    counts = spark.createDataFrame(spans, "first_week int, last_week int, label string, term string, n long")
    got = weekly_counts(counts, spark.createDataFrame([(week,) for week in weeks], "week int"), F.lit(9))
    capsys.readouterr()
    got.explain()
    # Only the changes are shuffled, before they are repeated for every week.
    moved = [line for line in capsys.readouterr().out.split("\n") if "Exchange hashpartitioning" in line]
    assert len(moved) == 1 and "week" not in moved[0]
    assert sorted(map(str, ((r.week, r.label, r.term, r.n) for r in got.collect()))) == sorted(str((*key, n)) for key, n in want.items())

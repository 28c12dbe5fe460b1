"""Jobs without a single reference statement: splits, incremental updates, evaluation,
approximate profiles, keyed sub-models and the shared-documents classifiers."""

import math

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from textbayes.operators import evaluation
from textbayes.operators.split import TooFewClassesError, exact_stratified_split, select_classes
from textbayes.plans import corpus, incoming, incremental, packed, shared_documents
from textbayes.plans import reference_sql as R


def test_exact_split_shares(spark):
    docs = spark.createDataFrame([(f"/c/{l}/{i}", l) for l in "ab" for i in range(7 if l == "a" else 1)], "path string, label string")
    rows = exact_stratified_split(docs).collect()
    train = {l: sum(1 for r in rows if r.label == l and r.side == "train") for l in "ab"}
    assert train == {"a": math.ceil(0.8 * 7), "b": 1}
    assert sorted(r.rank for r in rows if r.label == "a") == list(range(1, 8))


def test_select_classes_needs_two(spark):
    docs = spark.createDataFrame([("A", "x")] * 3 + [("B", "y")], "label string, text string")
    catalog = spark.createDataFrame([("A", "Country", "active"), ("B", "Country", "active")], "label string, taxonomy string, status string")
    with pytest.raises(TooFewClassesError):
        select_classes(docs, catalog, min_docs=2)
    assert {r.label for r in select_classes(docs, catalog, min_docs=1).collect()} == {"A", "B"}


def test_incremental_update_equals_full_retrain(spark, tables_dir):
    merged = {r.label: tuple(r) for r in incremental.incremental_model_update_job(spark, tables_dir).collect()}
    full = {r.label: tuple(r) for r in corpus.train_model_job(spark, tables_dir).collect()}
    assert merged.keys() == full.keys()
    for label in full:
        for a, b in zip(merged[label], full[label]):
            assert a == pytest.approx(b) if isinstance(a, float) else a == b


def test_precision_recall(spark):
    confusion = spark.createDataFrame([("a", "a", 3), ("a", "b", 1), ("b", "b", 2), ("c", "b", 1)], "label string, predicted string, n bigint")
    got = {r.label: r for r in evaluation.precision_recall(confusion).collect()}
    assert (got["a"].tp, got["a"].fp, got["a"].fn) == (3, 0, 1)
    assert got["b"].precision == pytest.approx(0.5) and got["b"].recall == pytest.approx(1.0)
    assert got["c"].precision is None and got["c"].recall == 0.0 and got["c"].f1 is None


def test_cross_validation_folds_partition_the_corpus(spark, tables_dir):
    folds = corpus.cross_validated_accuracy_job(spark, tables_dir).collect()
    n_docs = corpus.corpus_documents_job(spark, tables_dir).count()
    assert sorted(r.fold for r in folds) == [0, 1, 2, 3, 4]
    assert sum(r.n_test for r in folds) == n_docs
    assert all(0 <= r.accuracy <= 1 for r in folds)


def test_learning_curve_matches_single_models(spark, tables_dir):
    curve = {r.share: r for r in corpus.learning_curve_job(spark, tables_dir).collect()}
    assert sorted(curve) == [pytest.approx(0.1 * i) for i in range(1, 9)]
    con = duck(tables_dir)
    n_train_80 = con.execute(f"WITH {R.CURRENT_DOCUMENTS} SELECT count(*) FROM sides WHERE side = 'train' AND text IS NOT NULL").fetchone()[0]
    assert curve[0.8].n_train == n_train_80
    acc = corpus.holdout_accuracy_job(spark, tables_dir).first()
    assert curve[0.8].n_correct == acc.n_correct


def test_per_taxonomy_candidates_stay_in_taxonomy(spark, tables_dir):
    preds = corpus.per_taxonomy_models_job(spark, tables_dir)
    docs = corpus.CorpusRun(spark, tables_dir).documents.select("path", F.col("label").alias("true"))
    trained = corpus.CorpusRun(spark, tables_dir).split.filter("side = 'train'").select(
        F.split("path", "/")[2].alias("taxonomy"), "label").distinct()
    bad = preds.filter("predicted IS NOT NULL").join(
        trained.withColumnRenamed("label", "predicted"), ["taxonomy", "predicted"], "left_anti")
    assert bad.count() == 0
    assert preds.count() == corpus.predict_job(spark, tables_dir).count()
    assert docs.count() > 0


def test_sketches_within_bounds(spark, tables_dir):
    con = duck(tables_dir)
    exact_v = con.execute(f"WITH {R.CURRENT_DOCUMENTS} SELECT count(DISTINCT t) FROM (SELECT unnest(regexp_extract_all(text, {R.TOKEN_PATTERN})) AS t FROM documents)").fetchone()[0]
    est = corpus.approx_vocabulary_size_job(spark, tables_dir).first().est_vocab_size
    assert abs(est - exact_v) <= 0.02 * exact_v
    exact_q = con.execute(f"""WITH {R.CURRENT_DOCUMENTS}
        SELECT label, list_sort(list(len(regexp_extract_all(text, {R.TOKEN_PATTERN})))) FROM documents WHERE text IS NOT NULL GROUP BY label""").fetchall()
    lengths = dict(exact_q)
    for r in corpus.approx_doc_length_quantiles_job(spark, tables_dir).collect():
        ls = lengths[r.label]
        n = len(ls)
        ranks = [i + 1 for i, v in enumerate(ls) if v == r.value]
        assert any(abs(k - r.q * n) <= 0.01 * n + 1 for k in ranks), (r.label, r.q)


def test_flagship_accuracy(spark):
    import os

    rows = shared_documents.language_of_documents_job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).collect()
    assert len(rows) == 200 and sum(r.lang == r.predicted for r in rows) == 194


def test_packed_run_and_incoming_batch(spark, tables_dir):
    preds = packed.train_and_classify_packed_job(spark, tables_dir)
    assert preds.filter("predicted IS NOT NULL").count() > 0
    batch = incoming.classify_incoming_batch_job(spark, tables_dir)
    n_msgs = spark.read.parquet(f"{tables_dir}/incoming_docs.parquet").select("msg_id").distinct().count()
    assert batch.count() == n_msgs == batch.select("msg_id").distinct().count()


def test_leak_free_accuracy_subsets(spark, tables_dir):
    rows = {r.subset: r for r in corpus.leak_free_holdout_accuracy_job(spark, tables_dir).collect()}
    overall = corpus.holdout_accuracy_job(spark, tables_dir).first()
    assert tuple(rows["all"])[1:] == tuple(overall)
    n_leaked = corpus.train_test_overlap_job(spark, tables_dir).count()
    assert rows["unseen_text"].n_test == overall.n_test - n_leaked


def test_distinctive_terms_brute_force(spark, tables_dir):
    model = corpus.CorpusRun(spark, tables_dir).model
    counts = [tuple(r) for r in model.term_counts.select("label", "term", "n").collect()]
    stats = {r.label: (r.n_tokens, r.vocab_size) for r in model.class_stats.collect()}
    per_term, t_all = {}, sum(t for t, _ in stats.values())
    for _, term, n in counts:
        per_term[term] = per_term.get(term, 0) + n
    best = {}
    for label, term, n in counts:
        t, v = stats[label]
        r = math.log((n + 1) / (t + v)) - math.log((per_term[term] - n + 1) / (t_all - t + v))
        best.setdefault(label, []).append((-r, term))
    got = corpus.class_distinctive_terms_job(spark, tables_dir).collect()
    for label, items in best.items():
        items.sort()
        want_terms = [term for _, term in items[:10]]
        got_terms = [r.term for r in sorted((r for r in got if r.label == label), key=lambda r: r.rank)]
        assert got_terms[:5] == want_terms[:5], label


def test_fold_models_equal_direct_fits(spark, tables_dir):
    from textbayes.operators.model import NaiveBayesModel
    from textbayes.operators.scoring import predict

    folds = {r.fold: r for r in corpus.cross_validated_accuracy_job(spark, tables_dir).collect()}
    docs = corpus.CorpusRun(spark, tables_dir).split.withColumn("fold", F.col("bucket") % 5)
    for f in (0, 3):
        model = NaiveBayesModel.fit(docs.filter(F.col("fold") != f))
        preds = predict(model, docs.filter(F.col("fold") == f), ["path", "label"])
        acc = evaluation.accuracy(preds).first()
        assert (folds[f].n_test, folds[f].n_scored, folds[f].n_correct) == (acc.n_test, acc.n_scored, acc.n_correct)


def test_learning_curve_small_share_equals_direct_fit(spark, tables_dir):
    from textbayes.operators.model import NaiveBayesModel
    from textbayes.operators.scoring import predict

    curve = {round(r.share, 1): r for r in corpus.learning_curve_job(spark, tables_dir).collect()}
    docs = corpus.CorpusRun(spark, tables_dir).split
    model = NaiveBayesModel.fit(docs.filter(F.col("bucket") < 3000))
    preds = predict(model, docs.filter(F.col("bucket") >= 8000), ["path", "label"])
    acc = evaluation.accuracy(preds).first()
    assert curve[0.3].n_correct == acc.n_correct
    assert curve[0.3].n_train == docs.filter("bucket < 3000 AND text IS NOT NULL").count()


def test_scoring_across_models_equals_pairing_each_model(spark, tables_dir):
    from textbayes.operators.pairing import pair_with
    from textbayes.operators.scoring import predict
    from textbayes.plans.saved_models import _saved_model, incoming_messages

    model = _saved_model(spark, tables_dir)
    msgs = incoming_messages(spark, tables_dir).select("msg_id", "text")
    models = model.class_stats.select("model").distinct()
    paired = pair_with(msgs, models, models.count(), small_id="model", row_ids=["msg_id"])
    want = {(r.model, r.msg_id): (r.predicted, r.score) for r in predict(model, paired, "msg_id").collect()}
    got = {(r.model, r.msg_id): (r.predicted, r.score) for r in predict(model, msgs, "msg_id", across_models=True).collect()}
    assert got.keys() == want.keys()
    for k, (p, s) in want.items():
        assert got[k][0] == p
        assert (s is None and got[k][1] is None) or got[k][1] == pytest.approx(s, abs=1e-9)


def test_path_issue_counts_match_rows(spark, tables_dir):
    import os
    import tempfile

    from textbayes.operators import checks
    from textbayes.sources.tables import Tables

    t = Tables(spark, tables_dir)
    issues = checks.path_layout_issues(t.corpus_files(), t.class_catalog())
    target = os.path.join(tempfile.mkdtemp(prefix="textbayes-q-"), "q")
    counts = checks.quarantine_with_counts(issues, target)
    rows = issues.groupBy("issue").count().collect()
    assert {r.issue: r["count"] for r in rows} == {k: v for k, v in counts.items() if v}
    assert spark.read.parquet(target).count() == sum(v for k, v in counts.items() if k != "ok")

"""Ranking, margins, posteriors, sub-corpora, sketches and large-data branches, against plain results."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from textbayes.operators import checks
from textbayes.operators.corpus import current_files
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.pairing import pair_with
from textbayes.operators.scoring import predict
from textbayes.plans import corpus, incoming, packed, shared_documents
from textbayes.plans import reference_sql as R


@pytest.fixture(scope="module")
def scores(spark, tables_dir):
    """path -> [(candidate, score)], best first."""
    found = defaultdict(list)
    for row in corpus.doc_class_scores_job(spark, tables_dir).collect():
        found[row.path].append((row.candidate, row.score))
    return {path: sorted(rows, key=lambda r: (-round(r[1], 6), r[0])) for path, rows in found.items()}


def test_top_three_classes(spark, tables_dir, scores):
    got = {(r.path, r["rank"]): r.candidate for r in corpus.top_k_classes_job(spark, tables_dir).collect()}
    assert got == {(path, i + 1): c for path, rows in scores.items() for i, (c, _) in enumerate(rows[:3])}


def test_margins(spark, tables_dir, scores):
    rows = corpus.prediction_margin_job(spark, tables_dir).collect()
    assert {r.path for r in rows} == scores.keys()
    for r in rows:
        (best, x), (second, y) = scores[r.path][:2]
        assert (r.predicted, r.runner_up) == (best, second) and r.margin == pytest.approx(x - y, abs=1e-6)


def test_posteriors(spark, tables_dir, scores):
    got = {(r.path, r.candidate): r.probability for r in corpus.class_posteriors_job(spark, tables_dir).collect()}
    assert len(got) == sum(map(len, scores.values()))
    for path, rows in scores.items():
        total = sum(math.exp(s - rows[0][1]) for _, s in rows)
        assert all(got[path, c] == pytest.approx(math.exp(s - rows[0][1]) / total, abs=1e-9) for c, s in rows)


def test_candidates_cover_every_pair(spark, tables_dir, scores):
    rows = corpus.doc_class_candidates_job(spark, tables_dir).collect()
    assert {(r.path, r.candidate) for r in rows} == {(path, c) for path, found in scores.items() for c, _ in found}
    assert len(rows) == sum(map(len, scores.values()))
    texts = {r.path: r.text for r in corpus.corpus_documents_job(spark, tables_dir).collect()}
    space = {9, 10, 11, 12, 13, 32}
    for r in rows[::97]:
        padded = " " + texts[r.path]
        assert r.doc_tokens == sum(ord(a) in space and ord(b) not in space for a, b in zip(padded, padded[1:]))


def test_only_active_classes_are_trained_and_tested(spark, tables_dir):
    active = {r.label for r in spark.read.parquet(f"{tables_dir}/class_catalog.parquet").where("status = 'active'").collect()}
    rows = corpus.active_class_model_job(spark, tables_dir).collect()
    test_side = corpus.train_test_split_job(spark, tables_dir).where("side = 'test'").collect()
    assert {r.path for r in rows} == {r.path for r in test_side if r.label in active}
    assert {r.predicted for r in rows} - {None} <= active


@pytest.mark.parametrize("job, target, right, total", [
    (shared_documents.quality_of_documents_job, "quality", 74, 76),
    (shared_documents.toxicity_of_documents_job, "toxic", 59, 76),
])
def test_binary_labels_of_documents(spark, tables_dir, job, target, right, total):
    rows = job(spark, tables_dir).collect()
    assert (sum(str(r[target]) == r.predicted for r in rows), len(rows)) == (right, total)


def test_sources_are_learned_from_the_other_side(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rows = shared_documents.source_of_documents_job(spark, tables_dir).collect()
    assert 0.1 < len(rows) / docs.count() < 0.3
    assert {r.predicted for r in rows} <= {r.source for r in docs.select("source").distinct().collect()}


def test_messages_with_a_body_are_classified(spark, tables_dir):
    messages = spark.read.parquet(f"{tables_dir}/incoming_docs.parquet")
    rows = incoming.classify_incoming_learned_job(spark, tables_dir).collect()
    assert sorted(r.msg_id for r in rows) == sorted(r.msg_id for r in messages.where("body is not null").select("msg_id").distinct().collect())
    labels = {r.msg_id: r.label for r in messages.where("label is not null").collect()}
    known = [r.predicted == labels[r.msg_id] for r in rows if r.msg_id in labels]
    assert sum(known) / len(known) > 0.5


def test_accuracy_by_sender(spark):
    messages = spark.createDataFrame([(1, "x", "a"), (2, "x", "b"), (3, "x", None), (4, "y", "a")], "msg_id long, sender string, label string")
    predictions = spark.createDataFrame([(1, "a"), (2, "a"), (3, "a"), (4, None)], "msg_id long, predicted string")
    got = {tuple(r) for r in incoming.accuracy_by_sender(predictions, messages).collect()}
    assert got == {("x", 2, 2, 1, 0.5), ("y", 1, 0, 0, None)}


def test_packed_predictions_equal_a_direct_fit(spark, tables_dir):
    split = packed.packed_split(spark, tables_dir)
    model = NaiveBayesModel.fit(split.where("side = 'train'"))
    want = predict(model, split.where("side = 'test'"), ["container", "record_no"]).collect()
    got = packed.train_and_classify_packed_job(spark, tables_dir).collect()
    assert {(r.container, r.record_no, r.predicted) for r in got} == {(r.container, r.record_no, r.predicted) for r in want}
    assert len(got) == len(want)


def test_files_and_packs_add_up(spark, tables_dir):
    sides = corpus.CorpusRun(spark, tables_dir).train, packed.packed_split(spark, tables_dir).where("side = 'train'")
    want = Counter(r.label for side in sides for r in side.where("text is not null").select("label").collect())
    assert {r.label: r.n_docs for r in packed.train_on_files_and_packs_job(spark, tables_dir).collect()} == want


def test_frequent_and_distinct_terms(spark, tables_dir):
    words = f"SELECT label, unnest(regexp_extract_all(text, {R.TOKEN_PATTERN})) AS t FROM documents"
    con = duck(tables_dir)
    top = con.execute(f"WITH {R.CURRENT_DOCUMENTS} SELECT t, count(*) FROM ({words}) GROUP BY t ORDER BY 2 DESC, 1 LIMIT 100").fetchall()
    assert sorted(r.est_n for r in corpus.approx_top_terms_job(spark, tables_dir).collect()) == sorted(float(n) for _, n in top)
    exact = dict(con.execute(f"WITH {R.CURRENT_DOCUMENTS} SELECT label, count(DISTINCT t) FROM ({words}) GROUP BY label").fetchall())
    for r in corpus.approx_class_distinct_terms_job(spark, tables_dir).collect():
        assert abs(r.est_terms - exact.get(r.label, 0)) <= 0.03 * exact.get(r.label, 0)


def test_current_files_are_the_same_beyond_the_broadcast_bound(spark, tables_dir):
    files = corpus.CorpusRun(spark, tables_dir).files
    small, large = (sorted(r.file_id for r in current_files(files, bound).collect()) for bound in (2_000_000, 0))
    assert small == large and len(small) < files.count()


def test_pairs_are_the_same_beyond_the_broadcast_bound(spark):
    rows, small = spark.range(50).toDF("a"), spark.range(7).select(F.col("id").cast("string").alias("label"))
    pairs = pair_with(rows, small, 7, row_ids=["a"], max_broadcast=2)
    assert pairs.count() == pairs.distinct().count() == 350


def test_checks_shuffle_no_texts(spark, tables_dir, capsys):
    files = spark.read.parquet(f"{tables_dir}/corpus_files.parquet")
    catalog = spark.read.parquet(f"{tables_dir}/class_catalog.parquet")
    records = spark.read.parquet(f"{tables_dir}/packed_docs.parquet")
    docs = files.selectExpr("path", "raw AS text", "'x' AS label", "if(file_id % 2 = 0, 'train', 'test') AS side")
    for found in (checks.path_layout_issues(files, catalog), checks.packed_key_issues(records), checks.train_test_overlap(docs)):
        found.explain("formatted")
        moved = re.findall(r"\) (?:Broadcast)?Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
        assert moved and not any(re.search(r"\b(raw|text)#", columns) for columns in moved)

"""Semi-supervised training, model promotion and feature selection against plain versions on
small made-up documents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from textbayes.operators import scoring
from textbayes.operators.feature_selection import limited_models, ranked_terms
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.promotion import retrain_and_promote
from textbayes.operators.scoring import predict
from textbayes.operators.semi_supervised import fit_with_unlabelled
from textbayes.plans import corpus, incoming
from textbayes.plans.feature_selection import feature_selection_curve_job
from textbayes.workspace import fresh_dir

WORDS = {"sea": "boat wave fish sail salt".split(), "air": "wing cloud pilot wind sail".split(), "land": "road tree field wind stone".split()}


def made_up(seed, n, labels=tuple(WORDS)):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = rng.choice(labels)
        words = [rng.choice(WORDS[label] if rng.random() < 0.7 else sum(WORDS.values(), [])) for _ in range(rng.randrange(1, 9))]
        rows.append((i, label, " ".join([*words, f"rare{rng.randrange(40)}"])))
    return rows


class PlainModel:
    """Counts in dictionaries; ``rows`` hold (weight by label, words)."""

    def __init__(self, rows, labels):
        self.docs, self.terms = Counter(), {label: Counter() for label in labels}
        for weights, words in rows:
            for label, weight in weights.items():
                self.docs[label] += weight
                for word in words:
                    self.terms[label][word] += weight
        self.vocabulary = {word for _, words in rows for word in words}

    def scores(self, words):
        out = {}
        for label, terms in self.terms.items():
            if terms:
                size = sum(terms.values()) + len(self.vocabulary)
                out[label] = math.log(self.docs[label] / sum(self.docs.values())) + sum(math.log((terms[w] + 1) / size) for w in words)
        return out

    def chances(self, words):
        scores = self.scores(words)
        shifted = {label: math.exp(score - max(scores.values())) for label, score in scores.items()}
        return {label: value / sum(shifted.values()) for label, value in shifted.items()}

    def best(self, words):
        return min((-round(score, 6), label) for label, score in self.scores(words).items())[1]


def test_semi_supervised_model_matches_a_plain_version(spark):
    labelled, unlabelled = made_up(1, 12), [(i, text) for i, _, text in made_up(2, 40)] + [(90, ""), (91, None)]
    known = [({label: 1}, text.split()) for _, label, text in labelled]
    plain = PlainModel(known, WORDS)
    for _ in range(3):
        guessed = [(plain.chances(text.split()), text.split()) for _, text in unlabelled if text is not None]
        plain = PlainModel(known + guessed, WORDS)
    path = fresh_dir(spark, "semi-supervised-test")
    fit_with_unlabelled(
        spark.createDataFrame(labelled, "id int, label string, text string"), spark.createDataFrame(unlabelled, "id int, text string"), "id", 3, path=path
    )
    model = NaiveBayesModel.load(spark, path)
    rows = {r.label: r for r in model.summary().collect()}
    assert rows.keys() == set(WORDS)
    for label, row in rows.items():
        assert row.n_docs == pytest.approx(plain.docs[label]) and row.vocab_size == len(plain.vocabulary)
        assert row.n_tokens == pytest.approx(sum(plain.terms[label].values()))
        assert row.prior == pytest.approx(plain.docs[label] / 53)
    terms = {(r.label, r.term): r.n for r in model.term_counts.collect()}
    assert terms == pytest.approx({(label, t): n for label, own in plain.terms.items() for t, n in own.items() if n})
    got = {r.id: r.predicted for r in predict(model, spark.createDataFrame(unlabelled, "id int, text string"), "id").collect()}
    assert got == {i: None if text is None else plain.best(text.split()) for i, text in unlabelled}


def test_semi_supervised_totals_over_the_corpus(spark, tables_dir):
    got = incoming.semi_supervised_train_job(spark, tables_dir, rounds=2).collect()
    labelled = corpus.CorpusRun(spark, tables_dir).train.filter("text IS NOT NULL")
    unknown = incoming.incoming_messages(spark, tables_dir).filter("label IS NULL AND text IS NOT NULL")
    texts = labelled.select("text").union(unknown.select("text"))
    n_docs, n_tokens = texts.agg(F.count("*"), F.sum(F.size(F.regexp_extract_all("text", F.lit(r"[^ \t\n\x0B\f\r]+"), 0)))).first()
    assert sum(r.n_docs for r in got) == pytest.approx(n_docs) and sum(r.n_tokens for r in got) == pytest.approx(n_tokens)
    assert sum(r.prior for r in got) == pytest.approx(1.0)


@pytest.mark.parametrize("helpful", [True, False])
def test_only_a_better_model_is_published(spark, helpful):
    rows = made_up(3, 30, ("sea", "air"))
    # The unhelpful documents are deliberately filed under the wrong class.
    swapped = {"sea": "air", "air": "sea", "land": "sea"}
    new = [(i, label if helpful else swapped[label], text) for i, label, text in made_up(4, 60)]
    judges = made_up(5, 60)
    frame = lambda part: spark.createDataFrame(part, "id int, label string, text string")
    path = fresh_dir(spark, "promotion-test")
    NaiveBayesModel.fit(frame(rows), path=path)
    got = {r.model: r for r in retrain_and_promote(path, frame(new), frame(judges), "id").collect()}
    plain = {"current": rows, "candidate": rows + new}
    for name, docs in plain.items():
        model = PlainModel([({label: 1}, text.split()) for _, label, text in docs], {label for _, label, _ in docs})
        n_correct = sum(model.best(text.split()) == label for _, label, text in judges)
        assert (got[name].n_docs, got[name].n_scored, got[name].n_correct) == (len(docs), 60, n_correct)
        assert got[name].accuracy == pytest.approx(n_correct / 60)
    assert got["candidate"].published == helpful and got["current"].published != helpful
    assert NaiveBayesModel.load(spark, path).summary().agg(F.sum("n_docs")).first()[0] == (90 if helpful else 30)


def test_promotion_without_judges_keeps_the_current_model(spark):
    rows = spark.createDataFrame(made_up(3, 10), "id int, label string, text string")
    path = fresh_dir(spark, "promotion-test")
    NaiveBayesModel.fit(rows, path=path)
    got = {r.model: (r.n_docs, r.accuracy, r.published) for r in retrain_and_promote(path, rows, rows.filter("false"), "id").collect()}
    assert got == {"current": (10, None, True), "candidate": (20, None, False)}


def test_promotion_over_the_corpus_publishes_one_model(spark, tables_dir):
    rows = {r.model: r for r in incoming.retrain_and_promote_job(spark, tables_dir).collect()}
    assert [r.published for r in rows.values()].count(True) == 1
    assert rows["candidate"].published == (rows["candidate"].n_correct > rows["current"].n_correct)
    assert rows["candidate"].n_docs > rows["current"].n_docs and rows["candidate"].n_scored == rows["current"].n_scored > 0


def plain_ranking(rows):
    docs = [(label, set(text.split())) for _, label, text in rows]
    labels, n = Counter(label for label, _ in docs), len(docs)
    out = []
    for term in {t for _, terms in docs for t in terms}:
        share, information = sum(term in terms for _, terms in docs) / n, 0.0
        for label, size in labels.items():
            both = sum(own == label and term in terms for own, terms in docs)
            for p, e in ((both / n, share), ((size - both) / n, 1 - share)):
                information += p * math.log(p / (size / n * e)) if p else 0
        out.append((-round(information, 12), term.encode()))
    return [(term.decode(), -information) for information, term in sorted(out)]


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_feature_selection_matches_a_plain_version(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_TERM_ROWS", broadcast_rows)
    train = [*made_up(6, 80), (80, "sea", ""), (81, "air", "every"), (82, "sea", "Ünlü every every")]
    test = [*made_up(7, 40), (40, "sea", ""), (41, "air", "unheard of"), (42, "air", None)]
    train_docs, test_docs = [spark.createDataFrame(part, "id int, label string, text string") for part in (train, test)]
    ranking = ranked_terms(train_docs, fresh_dir(spark, "ranking-test"))
    want = plain_ranking(train)
    got = [(r.term, r.information) for r in ranking.orderBy("rank").collect()]
    assert [t for t, _ in got] == [t for t, _ in want] and [x for _, x in got] == pytest.approx([x for _, x in want], abs=1e-11)
    assert sorted(r["rank"] for r in ranking.collect()) == list(range(1, len(want) + 1))

    models = limited_models(NaiveBayesModel.fit(train_docs), ranking, [3, 10, 500])
    preds = {(r.k, r.id): r.predicted for r in predict(models, test_docs, "id", across_models=True, known_only=True).collect()}
    for k in (3, 10, 500):
        kept = {term for term, _ in want[:k]}
        model = PlainModel([({label: 1}, [w for w in text.split() if w in kept]) for _, label, text in train], WORDS)
        plain = {i: None if text is None else model.best([w for w in text.split() if w in kept]) for i, _, text in test}
        assert {i: preds[k, i] for i in plain} == plain


def test_feature_selection_over_the_corpus(spark, tables_dir):
    rows = {r.k: r for r in feature_selection_curve_job(spark, tables_dir).collect()}
    assert sorted(rows) == [100, 1000, 10_000] and all(r.vocab_size <= k for k, r in rows.items())
    scored = corpus.CorpusRun(spark, tables_dir).test.filter("text IS NOT NULL").count()
    assert all(r.n_scored == scored and r.accuracy == r.n_correct / scored for r in rows.values())

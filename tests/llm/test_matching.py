"""Near duplicates, benchmark passages and vector search against brute force on small made-up rows."""

import random

import numpy as np
import pytest

from textbayes.llm import decontamination, vector_search
from textbayes.llm.decontamination import common_subsequence, find_benchmark_passages
from textbayes.llm.near_duplicates import linked_groups, near_duplicate_groups, signature
from textbayes.llm.vector_search import products, quantized, top_k
from textbayes.llm.words import mix

DOCS = "doc_id long, text string, n_shingles string, component_id string"


def sentence(rng, n):
    return [f"w{rng.randrange(4000)}" for _ in range(n)]


def brute_groups(rows):
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        runs = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        sets.setdefault(doc_id, []).append(runs)
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = any(x and y and 100 * len(x & y) >= 75 * len(x | y) for x in sets[a] for y in sets[b])
                if linked and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(25):
        words = sentence(rng, rng.choice([1, 4, 5, 6, 60, 300]))
        rows.append((3 * i, " ".join(words)))
        for j in (1, 2):
            edited = list(words)
            for _ in range(rng.choice([0, 1, 2, 3, 8])):
                edited[rng.randrange(len(edited))] = "EDIT"
            rows.append((3 * i + j, rng.choice(["\n", " ", "  "]).join(edited).upper()))
    rows += [(500, None), (501, ""), (502, " \n"), rows[3], (504, "long " * 30_000)]
    frame = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCS)
    got = near_duplicate_groups(frame).collect()
    want = brute_groups(rows)
    assert len(got) == len(rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in got} == {(i, g, i == g) for i, g in want.items()}
    assert {r.doc_id: r.n_shingles for r in got}[500] == 0


def test_near_duplicates_of_odd_tables(spark):
    assert near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0
    rows = [(None, "a b c d e f", "", ""), (None, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (7, "other words here", "", ""), (3, "other words here", "", "")]
    got = near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True), (0, 0, True), (3, 3, True), (7, 3, False), (7, 3, False)]


def test_texts_of_one_document_link_their_near_copies(spark):
    one, other = [" ".join(sentence(random.Random(seed), 80)) for seed in (1, 2)]
    rows = [(10, one), (10, other), (1, one + " end"), (2, other + " end")]
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 1), (10, 1), (10, 1)]


def test_signature_agreement_estimates_similarity():
    elements = mix(np.arange(3000, dtype=np.uint64))
    same = np.mean([np.mean(signature(elements[i : i + 800]) == signature(elements[i + 200 : i + 1000])) for i in range(0, 2000, 100)])
    assert abs(same - 0.6) < 0.03


def test_groups_follow_chains():
    base = np.arange(100, dtype=np.uint64)
    assert linked_groups([5, 2, 9, 1], [base, base + np.uint64(10), base + np.uint64(20), base + np.uint64(500)]) == {1: 1, 2: 2, 5: 2, 9: 2}


def test_benchmark_passages_are_found_in_any_case_and_place(spark):
    rng = random.Random(5)
    items = [(i, " ".join(sentence(rng, 12 + i))) for i in range(30)]
    docs = [(100 + i, " ".join(sentence(rng, rng.choice([0, 3, 70, 200])))) for i in range(60)]
    leaks = [(i, f"{' '.join(sentence(rng, 50 + i))}, {items[i][1].upper()}! {' '.join(sentence(rng, 7 * i))}") for i in range(30)]
    loose = items[20][1].split()
    loose[3:7] = ["so", "to", "speak"]
    docs += leaks + leaks[:2] + [(50, " ".join(loose)), (51, None), (None, items[3][1])]
    frame = spark.createDataFrame([(*row, 1.0) for row in docs], "doc_id long, text string, overlap double")
    got = find_benchmark_passages(frame, spark.createDataFrame([*items, (None, "a b"), (90, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in got.collect()) == [(i, i) for i in range(30)] + [(50, 20)]


def test_verbatim_benchmark_items_of_any_length_are_found(spark):
    rng = random.Random(8)
    items = [(i, " ".join(sentence(rng, n))) for i, n in enumerate([5, 8, 10, 41, 500, 2000] * 3)]
    docs = [(i, " ".join([*sentence(rng, 13 * i), text, *sentence(rng, 90)])) for i, text in items]
    docs += [(100 + i, " ".join(sentence(rng, 2500))) for i in range(5)]
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.overlap) for r in found.collect()) == [(i, i, 1.0) for i, _ in items]


def test_paraphrases_are_found_as_by_comparing_everything(spark, monkeypatch):
    """Each document holds an item with up to half of its words replaced; its answer may be gone too."""
    monkeypatch.setattr(decontamination, "BLOCK_PARTS", 30)  # several passes
    rng = random.Random(9)
    items, docs = [], []
    for i in range(60):
        words = sentence(rng, rng.randrange(15, 60))
        items.append((i, " ".join(words), " ".join(words[4:6])))
        for at in rng.sample(range(len(words)), int(len(words) * rng.uniform(0.1, 0.55))):
            if i % 5 == 0 or at not in (4, 5):
                words[at] = rng.choice(sentence(rng, 1))
        docs.append((i, " ".join([*sentence(rng, rng.randrange(200)), *words, *sentence(rng, rng.randrange(200))])))
    want = set()
    for doc_id, text in docs:
        for item_id, item, answer in items:
            item, text_words = item.split(), text.split()
            numbers = {word: n for n, word in enumerate(dict.fromkeys(item + text_words))}
            shared = common_subsequence(*[np.array([numbers[w] for w in words]) for words in (item, text_words)]) / len(item)
            if shared >= 0.75 or shared >= 0.5 and set(answer.split()) <= set(text_words):
                want.add((doc_id, item_id))
    found = find_benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string, answer string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= want and len(got) >= 0.9 * len(want) > 30


def test_latent_space_learns_related_words_from_the_corpus(spark):
    """Two words that only occur in the corpus, always with the same others, are close; unrelated ones aren't."""
    frequencies = np.ones(1 << decontamination.FEATURE_BITS)
    rng = random.Random(1)
    passages = [([topic * 100 + rng.randrange(12) for _ in range(20)], False) for topic in range(1, 9) for _ in range(40)]
    texts = spark.createDataFrame([*passages, (list(range(3000, 3020)), True)], "words array<long>, item boolean")
    features, basis = decontamination.latent_space(texts, frequencies)
    row = lambda word: basis[np.searchsorted(features, word)][-9:]  # the strongest directions: a topic each, and the item
    cosine = lambda a, b: row(a) @ row(b) / np.linalg.norm(row(a)) / np.linalg.norm(row(b))
    assert cosine(101, 105) > 0.9 and abs(cosine(101, 205)) < 0.2


def test_latent_space_learns_from_every_document(spark, monkeypatch):
    learned, latent_space = [], decontamination.latent_space

    def watched(texts, *args):
        learned.append(texts.where("not item").count())
        return latent_space(texts, *args)

    monkeypatch.setattr(decontamination, "latent_space", watched)
    docs = spark.range(10_000).selectExpr("id as doc_id", "concat('a', id % 90, ' b', id % 70, ' c', id % 50) as text")
    items = spark.createDataFrame([(1, "a5 b5 c5")], "item_id long, text string")
    found = find_benchmark_passages(docs, items).where("overlap = 1")
    assert sorted(r.doc_id for r in found.collect()) == [5, 3155, 6305, 9455] and learned == [10_000]


def test_benchmark_passages_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, items).count() == 0
    assert find_benchmark_passages(docs.where("false"), spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0


def test_common_subsequence():
    assert common_subsequence(np.array([1, 2, 3, 4, 5]), np.array([9, 1, 3, 8, 2, 4, 4, 5])) == 4


@pytest.mark.parametrize("scale", [1, 1 << 40])
def test_top_k_matches_brute_force(spark, scale):
    rng = np.random.default_rng(2)
    vectors = {i: (rng.integers(-3, 4, 4) * (scale if i % 2 else 1)).tolist() for i in range(300)}
    rows = [(i, v) for i, v in vectors.items()] + [(5, vectors[5]), (400, None), (None, [1, 1, 1, 1]), (401, [1, 2])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>")
    got = top_k(frame, frame.where("id % 50 = 0"), 10)
    want = set()
    for query in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in got.collect()} == want
    assert top_k(frame.where("false"), frame).count() == 0


def test_top_k_over_many_shards_and_tiles(spark, monkeypatch):
    for name, value in {"SHARD_ROWS": 7, "TILE_ROWS": 5, "GROUP_PARTS": 3, "FAN_IN": 2}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(4)
    vectors = {i: rng.integers(-1, 2, 3).tolist() for i in range(400)}  # many ties
    frame = spark.createDataFrame([*vectors.items(), (900, []), (901, [])], "id long, vector array<long>")
    want = {(900, 1, 901, 0), (901, 1, 900, 0)}
    for query in range(0, 400, 4):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query)
        want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:6])}
    assert {tuple(r) for r in top_k(frame, frame.where("id % 4 = 0 or id > 400"), 6).collect()} == want


def test_vectors_with_odd_components_are_null(spark):
    rows = [(1, [0.5, -0.0001]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (5, None)]
    got = spark.createDataFrame(rows, "id long, v array<float>").select("id", quantized("v").alias("q")).collect()
    assert {r.id: r.q for r in got} == {1: [512, -1], 2: None, 3: None, 4: None, 5: None}
    assert products(np.array([[2**40]]), np.array([[2**20]]))[0, 0] == 2**60

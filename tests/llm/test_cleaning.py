"""Line deduplication, quality and page text on small made-up rows."""

import random
import time

import numpy as np
import pytest

from textbayes.llm.crf import best_labels, marginals
from textbayes.llm.line_dedup import drop_repeated_lines
from textbayes.llm.main_text import block_features, blocks, example_page, extract_main_text, main_texts, train_blocks
from textbayes.llm.quality import score_quality, train_quality


def test_repeated_lines_stay_in_the_smallest_document_only(spark):
    rows = [
        (3, "A shared line here\nown three\n\nA shared line here"),
        (1, "  a SHARED line here\t\nown one\nshort"),
        (2, "short\nÉcole commune et longue\nown two"),
        (4, "école commune et longue\nÉcole commune et longue "),
        (5, None), (6, ""), (None, "A shared line here"), (3, "A shared line here\nown three\n\nA shared line here"),
    ]
    frame = spark.createDataFrame([(*r, "keep", 9) for r in rows], "doc_id long, text string, lines string, n_lines int")
    got = sorted(((r.doc_id or 0, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(frame).collect()))
    assert got == [
        (0, "A shared line here", 1, 0), (1, "  a SHARED line here\t\nown one\nshort", 3, 0), (2, "short\nÉcole commune et longue\nown two", 3, 0),
        (3, "own three\n", 4, 2), (3, "own three\n", 4, 2), (4, "école commune et longue", 2, 1), (5, "", 1, 0), (6, "", 1, 0),
    ]
    assert drop_repeated_lines(frame.where("false")).count() == 0
    assert [r.n_dropped for r in drop_repeated_lines(frame, min_documents=5).where("doc_id = 3").collect()] == [0, 0]


def brute_chain(emissions, steps):
    n = len(emissions)
    paths = [[path >> i & 1 for i in range(n)] for path in range(2**n)]
    weigh = lambda p: np.prod([emissions[i][p[i]] for i in range(n)]) * np.exp(sum(steps[a][b] for a, b in zip(p, p[1:])))
    weights = np.array([weigh(p) for p in paths])
    return (weights[:, None] * np.array(paths)).sum(0) / weights.sum(), paths[int(weights.argmax())]


def test_chain_inference_matches_all_paths():
    rng = np.random.default_rng(4)
    lengths = np.array([3, 1, 5, 2])
    emissions, steps = rng.uniform(0.05, 1, (11, 2)), rng.normal(size=(2, 2))
    found, _ = marginals(emissions, steps, lengths)
    labels = best_labels(emissions, steps, lengths)
    for end, n in zip(np.cumsum(lengths), lengths):
        chance, path = brute_chain(emissions[end - n : end], steps)
        assert np.allclose(found[end - n : end], chance)
        assert labels[end - n : end].tolist() == path


def test_quality_is_learned_from_labels(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8)))
    good = lambda: "\n".join(" ".join(word() for _ in range(rng.randint(3, 30))).capitalize() + "." for _ in range(rng.randint(1, 8)))
    bad = lambda: rng.choice([f"{word()} " * 60, " | ".join(word() for _ in range(40)), " ".join(f"{word().upper()}!!" for _ in range(30))])
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(300)]
    frame = spark.createDataFrame([*rows, (900, "no label", None)], "doc_id long, text string, good int")
    model = train_quality(frame.where("doc_id < 200 or doc_id = 900"))
    scored = score_quality(frame, model).collect()
    assert np.mean([(r.score >= 0.3) == (r.good == 1) for r in scored if 200 <= r.doc_id < 300]) > 0.95
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "\n\n", "x"), (4, "word " * 50_000, "x")], "doc_id long, text string, score string")
    assert all(0 <= r.score <= 1 for r in score_quality(odd, model).collect())
    assert train_quality(frame.where("false")) is None
    assert [r.score for r in score_quality(odd, None).collect()] == [0.5] * 4


@pytest.fixture(scope="module")
def model():
    return train_blocks()


def test_pages_of_unseen_layouts(model):
    rng, right = random.Random(77), []
    for _ in range(100):
        page, main = example_page(rng)
        found = {text for text, _, _ in blocks(page)}
        assert main <= found
        right.append(set(main_texts([page], model)[0].split("\n")) == main)
    assert np.mean(right) > 0.9
    assert len(block_features(blocks("<p>a</p>"))[0]) == len(block_features(blocks("<nav><a>b</a></nav>"))[0])


def test_a_self_closing_drawing_hides_no_text():
    found = blocks('<p>one <svg class="icon"/>two</p><p>three</p><svg><text>no</text></svg><p>four</p>')
    assert [text for text, _, _ in found] == ["one two", "three", "four"]


def test_page_text(spark, model):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></li></ul></nav>"
        "<article><h1>Fish &amp; chips</h1><!-- <p>no</p> --><p>One \n two <b>bo</b>ld.<br><p>It costs 3 &lt; 4 pounds in most places.</article>"
        "<footer>&copy; somebody</footer></body"
    )
    rows = [(1, "u", page, 5), (2, None, None, 5), (3, "u", "", 5), (None, "u", "<p", 5), (1, "u", page, 5)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int"), model).collect()
    text = "Fish & chips\nOne two bold.\nIt costs 3 < 4 pounds in most places."
    assert [(r.page_id, r.text, r.n_chars) for r in got] == [(1, text, len(text)), (2, "", 0), (3, "", 0), (None, "", 0), (1, text, len(text))]


def test_page_ids_stay_exact_beside_null_ones(spark, model):
    rows = [(2**60 + 1, "u", "<p>x</p>"), (None, "u", None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), model).collect()
    assert {r.page_id for r in got} == {2**60 + 1, None}


@pytest.mark.parametrize("part", ["<div ", "<div class='a'>x", "<div><p>x", "<!-- ", "<"])
def test_badly_closed_pages_take_linear_time(part):
    started = time.monotonic()
    block_features(blocks("<p>first</p>" + part * (1_000_000 // len(part))))
    assert time.monotonic() - started < 30

"""The similarity join against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from textbayes.operators.corpus import corpus_documents
from textbayes.operators.near_copies import near_copies_in, phrase_frequencies, phrase_sets, rarest_phrases
from textbayes.operators.split import hash_split
from textbayes.plans.near_copies import near_copy_leaks_job
from textbayes.sources.tables import Tables

DOCS = "path string, label string, text string"


def plain_phrases(text):
    toks = [t for t in text.translate(dict.fromkeys(b"\t\n\x0b\f\r", " ")).split(" ") if t]
    return frozenset(tuple(toks[i : i + 3]) for i in range(max(1, len(toks) - 2))) if toks else frozenset()


def plain_near_copies(docs, others, percent):
    sets = [(plain_phrases(text), label) for _, label, text in others if text]
    out = set()
    for path, label, text in docs:
        own = plain_phrases(text or "")
        found = [(len(own & s) / len(own | s), other) for s, other in sets if own and s and 100 * len(own & s) >= percent * len(own | s)]
        if found:
            out.add((path, len(found), Counter(other for _, other in found)[label], max(found)[0]))
    return out


def edited(rng):
    """Made-up documents: reprints of a few texts with edits, many of them with one footer."""
    originals = [[f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 3, 4, 20, 60, 150]))] for _ in range(12)]
    footer, rows = [f"f{i}" for i in range(25)], []
    for i in range(160):
        words = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            at = rng.randrange(len(words))
            words[at : at + rng.choice([0, 1, 1, 2])] = [f"e{rng.randrange(9)}"]
        words += footer if rng.random() < 0.4 else []
        rows.append((f"/c/{i}", rng.choice("abc"), rng.choice([" ", "\n", "  "]).join(words)))
    return rows


@pytest.mark.parametrize("percent", [70, 50, 100])
def test_near_copies_equal_a_comparison_of_all_pairs(spark, percent):
    rows = edited(random.Random(percent))
    docs = [*rows[:70], ("/c/null", "a", None), ("/c/empty", "a", ""), ("/c/blank", "a", " \t"), ("/c/case", "a", rows[80][2].upper())]
    others = [*rows[70:], ("/o/null", "a", None), ("/o/long", "a", "long " * 30_000), ("/o/none", "b", "")]
    got = near_copies_in(spark.createDataFrame(docs, DOCS), spark.createDataFrame(others, DOCS), "path", percent).collect()
    assert len(got) == len({r.path for r in got})
    assert {tuple(r) for r in got} == plain_near_copies(docs, others, percent)


def test_near_copies_of_empty_tables(spark):
    docs = spark.createDataFrame([("1", "a", "x y z")], DOCS)
    assert near_copies_in(docs, docs.filter("false")).count() == near_copies_in(docs.filter("false"), docs).count() == 0


def test_leaks_of_the_corpus_equal_a_comparison_of_all_pairs(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    docs = hash_split(corpus_documents(tables.corpus_files().unionByName(tables.archive_files())), "path")
    rows = docs.select("side", "path", "label", "text").collect()
    test, train = ([tuple(r)[1:] for r in rows if r.side == side] for side in ("test", "train"))
    assert {tuple(r) for r in near_copy_leaks_job(spark, odd_dir).collect()} == plain_near_copies(test, train, 70)


def test_phrases_are_ordered_where_their_set_is_read(spark, capsys):
    sets = phrase_sets(spark.createDataFrame(edited(random.Random(5)), DOCS), ["path"])
    first = rarest_phrases(sets, 70, phrase_frequencies(sets))
    assert first.count() > 0
    capsys.readouterr()
    first.explain()
    assert "Exchange" not in capsys.readouterr().out

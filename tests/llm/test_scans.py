"""Secrets and licences in small texts. All credentials here are made up for the tests."""

import random
import re
import string
import time

import pytest

from textbayes.llm.license_scan import _automaton, evaluate, postfix, scan_licenses, scan_text
from textbayes.llm.secret_scan import labelled_samples, scan_secrets, train_character_models

RANDOM = "q7Xz0PbW4kLs9VtR2mYc8NdJ"  # made up
TEXTS = [
    f'é𝒳 api_key = "{"a1" * 12}" then PASSWORD: hunter22 and token=abc', "AKIA" + "Q1" * 8 + " AKIASHORT", "deadbeef" * 3 + "\n" + "f" * 23,
    f"see {RANDOM} there", "an_ordinary_identifier_2_of_the_program", None, "", "password=token: abcdefgh secret==abcdef",
]


@pytest.fixture(scope="module")
def ratios(spark):
    words = "the ordinary words of a program with some identifiers like read_table and user_name or connected_components"
    return train_character_models(labelled_samples(spark.createDataFrame([(i, words) for i in range(50)], "doc_id long, text string")))


def base_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_secret_spans(spark, ratios):
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(frame, ratios).collect()}
    for i, text in enumerate(TEXTS):
        assert [s for s in got[i] if s[0] != "random"] == base_spans(text or "")
    assert [s for spans in got.values() for s in spans if s[0] == "random"] == [("random", 4, 4 + len(RANDOM))]
    assert scan_secrets(frame.where("false"), ratios).count() == 0


def test_license_expressions():
    assert postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert postfix("(MIT OR GPL-2.0) AND isc */") == ["mit", "gpl-2.0", "or", "isc", "and"]
    assert evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl-3"}, 1.0)
    assert evaluate("MIT AND GPL-3.0-only WITH Classpath-exception-2.0") == ({"mit", "gpl-3"}, 0.0)
    assert evaluate(") or") == (set(), 0.0)


@pytest.mark.parametrize("expression, found", [
    ("MIT.", ({"mit"}, 1.0)), ("MIT. And more text", ({"mit"}, 1.0)), ("LGPL-2.1-or-later", ({"lgpl"}, 0.0)), ("AGPL-3.0-or-later */", ({"agpl-3"}, 0.0)),
    ("EPL-2.0 OR Zlib", ({"epl-2.0", "zlib"}, 1.0)), ("(BSL-1.0 AND EPL-2.0).", ({"bsl-1.0", "epl-2.0"}, 0.0)), ("CC-BY-4.0", ({"cc-by-4.0"}, 1.0)),
    ("LicenseRef-Own-1", ({"licenseref-own-1"}, 0.0)), ("NONE", (set(), 0.0)), ("-->", (set(), 0.0)), ("...", (set(), 0.0)),
])
def test_license_identifiers_of_any_name(expression, found):
    assert evaluate(expression) == found


def test_each_license_tag_counts_once():
    text = "SPDX-License-Identifier: MIT\n" * 3 + "SPDX-License-Identifier: GPL-3.0-only\n" + "gnu lesser general public license"
    assert scan_text(text, _automaton())[5:] == ("gpl-3,lgpl,mit", 3 / 5)


def test_license_scan(spark):
    texts = [
        "Released UNDER the MIT-License. Under the MIT license", "CC BY-NC 4.0", "// SPDX-License-Identifier: Apache-2.0 OR ISC", None, "",
        "é apache_license, version 2.0", "word " * 40_000 + "cc by nc",
    ]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, labels int")
    got = [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in scan_licenses(frame).orderBy("doc_id").collect()]
    assert got == [
        (9, 2, 1, 5, "mit", "mit"), (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (8, 0, None, None, "", "apache-2,isc"), (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""), (6, 1, 1, 1, "apache-2", "apache-2"), (40_003, 1, 40_000, 40_000, "cc-by-nc", "cc-by-nc"),
    ]
    assert scan_licenses(frame.where("false")).count() == 0


def test_random_strings_without_digits_and_of_any_length(spark, ratios):
    rng = random.Random(2)
    letters = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(40)]  # made up
    names = ["_".join(rng.choices("read table user name connected components ordinary words of program".split(), k=5)) for _ in range(40)]
    long = "".join(rng.choices(string.ascii_letters + string.digits, k=1_000_000))  # made up
    frame = spark.createDataFrame(list(enumerate([*letters, *names, long])), "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in scan_secrets(frame, ratios).collect()}
    assert time.monotonic() - started < 60
    assert all(found[i] == [("random", 0, 24)] for i in range(40)) and found[80] == [("random", 0, 1_000_000)]
    assert not any(found[40 + i] for i in range(40))


def test_license_scan_keeps_large_ids_beside_null_ones(spark):
    frame = spark.createDataFrame([(2**60 + 1, "cc by nc"), (None, "x")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in scan_licenses(frame).collect()} == {2**60 + 1, None}

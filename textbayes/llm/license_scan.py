"""Licence notices and identifier expressions in texts.

One Aho-Corasick automaton finds notice phrases and ``SPDX-License-Identifier`` tags in a single pass
over a text's words. The expression behind a tag is read by the shunting-yard method, with ``with``
binding tighter than ``and``, and ``and`` tighter than ``or``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that decide a label wherever their words stand consecutively.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notice phrases and the labels they stand for.
NOTICE_PHRASES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
# Licence identifiers of expressions (lower case) and their labels. Any other identifier is its own label.
IDENTIFIERS = {
    "mit": "mit", "apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc", "cc-by-sa-4.0": "cc-by-sa", "cc0-1.0": "cc0",
    "gpl-2.0-only": "gpl-2", "gpl-2.0-or-later": "gpl-2", "gpl-2.0": "gpl-2", "gpl-3.0-only": "gpl-3", "gpl-3.0-or-later": "gpl-3",
    "gpl-3.0": "gpl-3", "lgpl-2.0-only": "lgpl", "lgpl-2.0-or-later": "lgpl", "lgpl-2.0": "lgpl", "lgpl-2.1-only": "lgpl",
    "lgpl-2.1-or-later": "lgpl", "lgpl-2.1": "lgpl", "lgpl-3.0-only": "lgpl", "lgpl-3.0-or-later": "lgpl", "lgpl-3.0": "lgpl",
    "agpl-3.0-only": "agpl-3", "agpl-3.0-or-later": "agpl-3", "agpl-3.0": "agpl-3", "mpl-2.0": "mpl-2",
    "bsd-2-clause": "bsd", "bsd-3-clause": "bsd", "isc": "isc", "unlicense": "unlicense",
}
TAG = "spdx license identifier"
# Whether text under the label may be copied, changed and used commercially with no more than a notice.
PERMISSIVE = {
    "mit", "apache-2", "bsd", "isc", "cc0", "unlicense", "0bsd", "mit-0", "zlib", "libpng", "libpng-2.0", "bsl-1.0", "cc-by-3.0", "cc-by-4.0",
    "apache-1.1", "bsd-1-clause", "bsd-2-clause-patent", "bsd-3-clause-clear", "blueoak-1.0.0", "curl", "hpnd", "ncsa", "postgresql",
    "psf-2.0", "python-2.0", "unicode-3.0", "unicode-dfs-2016", "upl-1.0", "wtfpl", "x11",
}
# What a tag holds where no licence is named.
NO_LICENSE = {"none", "noassertion"}

_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_IDENTIFIER = re.compile(r"(?:documentref-[a-z0-9.-]+:)?[a-z0-9](?:[a-z0-9.-]*[a-z0-9])?")
_BINDING = {"or": 1, "and": 2, "with": 3}
# Words are runs of digits, ASCII letters and characters beyond ASCII; A-Z is lower-cased.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def postfix(expression: str) -> list[str]:
    """A licence expression in postfix order. A full stop or a part that can't belong to it ends it."""
    out, stack, operand_next = [], [], True
    for token in _TOKEN.findall(expression.lower()):
        if token in _BINDING:
            if operand_next:
                break
            while stack and stack[-1] != "(" and _BINDING[stack[-1]] >= _BINDING[token]:
                out.append(stack.pop())
            stack.append(token)
            operand_next = True
        elif token == ")":
            if operand_next or "(" not in stack:
                break
            while stack[-1] != "(":
                out.append(stack.pop())
            stack.pop()
        elif not operand_next:
            break
        elif token == "(":
            stack.append(token)
        else:
            out.append(token.rstrip("."))
            operand_next = False
            if token.endswith("."):
                break
    if operand_next and stack and stack[-1] in _BINDING:
        stack.pop()
    return out + [token for token in reversed(stack) if token != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels named by an expression, and its openness: ``or`` takes its freer side, ``and`` the stricter one."""
    values: list[tuple[set[str], float]] = []
    for token in postfix(expression):
        if token in _BINDING:
            if len(values) < 2:
                break
            (right, y), (left, x) = values.pop(), values.pop()
            values.append((left, x) if token == "with" else (left | right, max(x, y) if token == "or" else min(x, y)))
        else:
            name = token.rstrip("+")
            named = _IDENTIFIER.fullmatch(name) and name not in NO_LICENSE
            label = IDENTIFIERS.get(name, name) if named else None
            values.append(({label}, float(label in PERMISSIVE)) if label else (set(), 0.0))
    return values[-1] if values else (set(), 0.0)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    """(words, base places, first and last word of those, base labels, all labels, score) of one text."""
    words = text.encode().translate(_FOLD).split()
    joined = f" {b' '.join(words).decode()} "
    places, base, labels, openness = [], set(), set(), []
    seen, at, tagged = 0, 0, False
    for end, phrase in automaton.iter(joined):
        seen, at = seen + joined.count(" ", at, end + 1), end + 1
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase)
        if label:
            places.append(seen - phrase.count(" ") - 2)
            base.add(label)
        label = label or NOTICE_PHRASES[phrase]
        labels.add(label)
        openness.append(float(label in PERMISSIVE))
    for tag in _TAG_LINE.finditer(text.lower()) if tagged else ():
        named, value = evaluate(tag[1])
        labels |= named
        openness += [value] if named else []
    score = sum(openness) / len(openness) if openness else 0.0
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text) with the licences its whole text names.

    ``n_words`` counts words; ``n_base`` counts the places of base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest of them (null without any); ``base_labels`` and
    ``labels`` list distinct labels in order. ``score`` is the share of notices and expressions that
    are permissive, 0 without any. A null text is empty. Null ids stay null, and repeated rows give
    repeated results. Other columns are ignored.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton()
        for batch in batches:
            rows = [scan_text(text or "", automaton) for text in batch.column(1).to_pylist()]
            found = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], ["doc_id", *names])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )

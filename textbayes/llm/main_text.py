"""The main text of web pages, by a conditional random field over their text blocks.

A page is cut into leaf blocks at the borders of block-level elements. Each block is described by its
ancestors' tags and class names and by its text. A linear-chain field trained on labelled pages tells
article blocks from menus, adverts, notices, forms, comments and the like; Viterbi picks the labels.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.llm.crf import ChainModel, best_labels, train

TRAINING_PAGES = 400

BLOCK_TAGS = set(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary table tbody td"
    " tfoot th thead title tr ul".split()
)
VOID_TAGS = set("area base br col embed hr img input link meta source track wbr".split())
HIDDEN_TAGS = ("script", "style", "noscript", "template", "textarea", "svg", "iframe", "title")
# Ancestor tags that a block is described by.
KNOWN_TAGS = "article main section nav header footer aside form button label ul li table figure p h1 h2 h3 blockquote pre div".split()
# Parts of class names and ids that hint at what an element holds.
HINTS = {
    "text": "article content post entry story body main text prose",
    "menu": "nav menu breadcrumb tabs toolbar pagination",
    "advert": "ad ads advert sponsor promo banner",
    "side": "sidebar side related widget recommended trending",
    "notice": "cookie notice consent alert popup modal newsletter subscribe",
    "comment": "comment comments reply replies discussion respond",
    "edge": "footer copyright legal header masthead topbar",
}
_HINT_OF = {word: hint for hint, words in HINTS.items() for word in words.split()}

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?/][^>]*>""", re.S)
_CUT_TAG = re.compile(r"<[a-zA-Z/!?][^>]*+\Z")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in HIDDEN_TAGS}


@lru_cache(maxsize=20_000)
def _hints(attributes: str) -> frozenset[str]:
    words = re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower())
    return frozenset(_HINT_OF[word] for word in words if word in _HINT_OF)


class OpenElements:
    """The block-level elements open at some place of a page, as running counts.

    Opening, closing and describing them takes the same time at any depth."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, frozenset[str]]] = []
        self.places: dict[str, list[int]] = {}
        self.hinted: list[int] = []
        self.hints = dict.fromkeys(HINTS, 0)

    def last(self, *tags: str) -> int:
        """The place of the innermost open element with one of ``tags``; -1 if there is none."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def open(self, tag: str, hints: frozenset[str]) -> None:
        self.places.setdefault(tag, []).append(len(self.stack))
        if hints:
            self.hinted.append(len(self.stack))
        for hint in hints:
            self.hints[hint] += 1
        self.stack.append((tag, hints))

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it."""
        while len(self.stack) > place:
            tag, hints = self.stack.pop()
            self.places[tag].pop()
            if hints:
                self.hinted.pop()
            for hint in hints:
                self.hints[hint] -= 1

    def described(self) -> tuple[bool, ...]:
        """Whether each known tag is open, each hint is given by any open element, and by the nearest with hints."""
        nearest = self.stack[self.hinted[-1]][1] if self.hinted else ()
        return (*(bool(self.places.get(tag)) for tag in KNOWN_TAGS), *(n > 0 for n in self.hints.values()), *(hint in nearest for hint in HINTS))


def blocks(page: str) -> list[tuple[str, int, tuple[bool, ...]]]:
    """(text, characters inside links, description of the ancestors) of each leaf block with text, in page order.

    White space is one space; character references are decoded. An open paragraph or list item ends where
    the next one starts, and a tag cut off at the end is dropped. The time grows with the page's length,
    however badly its elements are closed.
    """
    found, ancestors, parts, linked, links, at = [], OpenElements(), [], 0, 0, 0
    markup_end = page.rfind(">") + 1

    def close() -> None:
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            found.append((text, min(linked, len(text)), ancestors.described()))
        parts, linked = [], 0

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            parts.append(piece)
            linked += len(piece) if links else 0

    while match := _MARKUP.search(page, at, markup_end):
        add(page[at : match.start()])
        at = match.end()
        if not match[2]:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(page)
            continue
        tag, ending = match[2].lower(), match[1]
        if tag == "svg" and match[0].endswith("/>"):
            continue
        if tag in HIDDEN_TAGS and not ending:
            end = _HIDDEN_ENDS[tag].search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag == "br":
            parts.append(" ")
        if tag == "a":
            links = 0 if ending else 1
        if tag not in BLOCK_TAGS:
            continue
        close()
        if ending or tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option"):
            inner = ancestors.last(tag)
            if inner >= 0 and (ending or inner > ancestors.last("ul", "ol", "table", "dl", "select")):
                ancestors.close(inner)
        if not ending and tag not in VOID_TAGS:
            ancestors.open(tag, _hints(match[3]) if match[3] else frozenset())
    add(_CUT_TAG.sub("", page[at:]))
    close()
    return found


def block_features(found: list[tuple[str, int, tuple[bool, ...]]]) -> np.ndarray:
    """A row of numbers for each block."""
    return np.array([
        (*ancestors, np.log1p(len(text)), linked / len(text), text[-1] in ".!?:\"'", "©" in text, text.count(" ") < 3)
        for text, linked, ancestors in found
    ], float)


def example_page(rng: random.Random) -> tuple[str, set[str]]:
    """A made-up page in one of many layouts, and its article blocks, for training."""
    numbers = iter(range(10_000))

    def words(low: int, high: int) -> str:
        body = " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
        return f"{body.capitalize()} {next(numbers)}".strip() + f"{rng.choice(['.', '.', '.', ''])}"

    def other(kind: str) -> str:
        name = rng.choice(HINTS[kind].split())
        mark = rng.choice([f' class="{name}"', f' id="{name}"', f' class="x-{name} box"'])
        if kind == "menu":
            items = "".join(f'<li><a href="/{i}">{words(0, 2)}</a></li>' for i in range(rng.randint(2, 8)))
            return rng.choice([f"<nav><ul>{items}</ul></nav>", f"<div{mark}><ul>{items}</ul></div>", f"<nav{mark}>{items}</nav>"])
        inner = "".join(rng.choice(["<p>{}</p>", "<div>{}</div>", "<p><a href='#'>{}</a></p>", "{}"]).format(words(1, 30)) for _ in range(rng.randint(1, 3)))
        tag = {"edge": ["footer", "header", "div"], "side": ["aside", "div"], "notice": ["div", "form", "section"]}.get(kind, ["div", "section"])
        chosen = rng.choice(tag)
        return f"<{chosen}{mark if chosen in ('div', 'section') or rng.random() < 0.5 else ''}>{inner}</{chosen}>"

    main = []

    def paragraph(shape: str) -> str:
        main.append(words(*rng.choice([(0, 3), (3, 15), (15, 120)])))
        return shape.format(main[-1])

    pieces = [paragraph(rng.choice(["<h1>{}</h1>", "<h2>{}</h2>"]))]
    for _ in range(rng.randint(1, 14)):
        pieces.append(paragraph(rng.choice(["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<pre>{}</pre>"])))
        if rng.random() < 0.06:
            pieces.append(other(rng.choice(["advert", "side", "notice"])))
    name = rng.choice(HINTS["text"].split())
    start, end = rng.choice([("<article>", "</article>")] * 3 + [("<main>", "</main>"), (f'<div class="{name}">', "</div>"), (f'<section id="{name}">', "</section>"), ("<main><article>", "</article></main>")])
    before = [other(kind) for kind in rng.sample(["menu", "advert", "edge", "notice", "side"], rng.randint(0, 4))]
    after = [other(kind) for kind in rng.sample(["comment", "advert", "edge", "notice", "side", "menu"], rng.randint(0, 4))]
    inside = [other("comment")] if rng.random() < 0.15 else []
    return "<html><body>" + "".join([*before, start, *pieces, *inside, end, *after]) + "</body></html>", set(main)


def train_blocks(pages: Iterator[tuple[str, set[str]]] | None = None) -> ChainModel:
    """A block model from labelled pages (html, texts of its article blocks); from made-up layouts by default."""
    rng = random.Random(11)
    features, labels, lengths = [], [], []
    for page, main in pages or (example_page(rng) for _ in range(TRAINING_PAGES)):
        found = blocks(page)
        if found:
            features.append(block_features(found))
            labels += [text in main for text, _, _ in found]
            lengths.append(len(found))
    return train(np.concatenate(features), np.array(labels, int), np.array(lengths))


def main_texts(pages: list[str], model: ChainModel) -> list[str]:
    """The article blocks of each page, joined by line feeds."""
    found = [blocks(page) for page in pages]
    lengths = np.array([len(page) for page in found])
    if not lengths.sum():
        return [""] * len(pages)
    features = np.concatenate([block_features(page) for page in found if page])
    labels = best_labels(model.emissions(features), model.steps, lengths[lengths > 0])
    ends = np.cumsum(lengths)
    return ["\n".join(b[0] for b, label in zip(page, labels[end - len(page) : end]) if label) for page, end in zip(found, ends)]


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    ``n_chars`` counts code points. A null or empty page, or one without an article, has an empty text.
    Null ids and urls stay null; repeated rows give repeated results. Other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                texts = main_texts([page or "" for page in part.column(2).to_pylist()], model)
                found = [pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], *found], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(
        extract, "page_id long, url string, text string, n_chars long"
    )

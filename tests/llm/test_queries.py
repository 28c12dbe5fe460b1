"""The ready-made jobs and the pipeline on small made-up tables, against plain versions of their results."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import pytest

import corpus_pipeline
from textbayes.llm import queries

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_tables():
    """Good documents have sentences, bad ones junk; some are near copies, hold a benchmark item or a secret."""
    rng = random.Random(12)
    sentence = lambda n: " ".join(f"w{rng.randrange(3000)}" for _ in range(n)).capitalize() + "."
    benchmark = [(i, sentence(25)) for i in range(6)]
    documents, labels = [], []
    for i in range(120):
        lines = [sentence(rng.randrange(12, 25)) for _ in range(10)]
        good = i % 6 != 5
        if not good:
            lines = ["click here $$$ " + "!? " * rng.randrange(5, 9) + str(rng.random()) for _ in range(10)]
        if i % 20 == 3:
            lines[4] = benchmark[i // 20][1]
        if i % 20 == 7:
            lines[2] += f' api_key = "{rng.getrandbits(96):024x}"'  # made up
        if i % 3 == 0:
            lines.append("  The same footer stands under many texts ")
        documents.append((i, "\n".join(lines)))
        labels.append((i, int(good), 0))
    copies = {}
    for i in range(200, 240):
        source = rng.choice([d for d in documents[:120] if d[0] % 6 != 5])
        lines = source[1].split("\n")
        for at in rng.sample(range(10), 4):  # one more word in some lines
            lines[at] = lines[at].replace(" ", " edited ", 1)
        documents.append((i, "\n".join(lines)))
        copies[i] = source[0]
    documents += [(300, None), (301, ""), (302, "Under the MIT license\n" + documents[0][1].upper())]
    return documents, labels, benchmark, copies


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    documents, labels, benchmark, copies = made_up_tables()
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en", "web", len(text or "")) for i, text in documents]
    for name, part, schema in (
        ("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", labels, "doc_id long, quality int, toxic int"),
        ("benchmark", benchmark, "item_id long, text string"),
    ):
        spark.createDataFrame(part, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, dict(documents), copies


def test_deduplicated_lines(spark, tables):
    folder, texts, _ = tables
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in queries.deduplicated_lines(spark, folder).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 100


def test_secrets_in_documents(spark, tables):
    folder, texts, _ = tables
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for r in queries.secrets_in_documents(spark, folder).collect():
        text = texts[r.doc_id] or ""
        found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        places = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]
        assert (r.n_assign, r.n_access, r.n_hex) == (sum(x[3] == "assign" for x in found), 0, sum(x[3] == "hex" for x in found))
        assert r.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest() and set(places) <= set(r.spans.split(","))  | {""}


def test_licenses_in_documents(spark, tables):
    folder, texts, _ = tables
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in queries.licenses_in_documents(spark, folder).collect()}
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) for i, text in texts.items()}
    assert got == {i: (len(own), 1, 0, 0, "mit") if i == 302 else (len(own), 0, None, None, "") for i, own in words.items()}


def test_quality_scores(spark, tables):
    folder, texts, _ = tables
    rows = queries.quality_scores(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    assert all(r.predicted == (r.doc_id % 6 != 5) for r in rows if r.held_out and r.doc_id < 120)


def test_language_model_scores(spark, tables):
    folder, texts, _ = tables
    tokens = {i: [*(text or "").translate(LOWER).split(), None] for i, text in texts.items()}
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(t for i, own in tokens.items() if not held_out[i] for t in own)
    size = counts.total() + len(counts) + 1
    for r in queries.language_model_scores(spark, folder).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(own), sum(t in counts for t in own), counts.total())
        assert r.base_score == pytest.approx(sum(log10((counts[t] + 1) / size) for t in own))


def test_pipeline_leaves_no_rest_of_a_copy(spark, tables):
    folder, texts, copies = tables
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "tested-stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    runs = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, (t or "").lower().split()) for i, t in texts.items())}
    assert all(len(runs[i] & runs[j]) >= 0.75 * len(runs[i] | runs[j]) for i, j in copies.items())
    good = {i for i in range(120) if i % 6 != 5}
    assert kept["quality"] >= good | copies.keys() and not kept["quality"] & {i for i in range(120) if i % 6 == 5}
    assert kept["near duplicates"] & (good | copies.keys() | {302}) == good
    leaked = {i for i in good if i % 20 == 3}
    assert kept["decontamination"] & good == good - leaked
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed == kept["decontamination"]

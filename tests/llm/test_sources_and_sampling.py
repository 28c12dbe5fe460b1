"""Source divergence, resampling and fingerprint groups against plain versions on small made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from textbayes.llm import source_divergence as divergence
from textbayes.llm.fingerprints import NEARBY, fingerprint, fingerprint_groups, golay_keys, similar_fingerprints, syndromes
from textbayes.llm.importance_sampling import resample_towards, run_crcs
from textbayes.llm.source_divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for lang in {row[0] for row in rows}:
        kept = sorted(t for t, n in documents[lang].items() if n >= 3)
        groups = {s: [c[t] for t in kept] for (own, s), c in counts.items() if own == lang}
        groups[None] = [sum(c) for c in zip(*groups.values())] if kept else []
        shares = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(kept)) for n in c] for s, c in groups.items()}
        for s in groups.keys() - {None}:
            pairs = [(-sum((p - q) ** 2 // q for p, q in zip(shares[s], shares[o])), o.encode()) for o in groups if o not in (s, None)]
            out |= {(lang, s, "pair", o.decode(), -v, i + 1) for i, (v, o) in enumerate(sorted(pairs))}
            terms = [(-((p - q) ** 2 // q), t.encode()) for t, n, p, q in zip(kept, groups[s], shares[s], shares[None]) if n and p > q]
            out |= {(lang, s, "term", t.decode(), -v, i + 1) for i, (v, t) in enumerate(sorted(terms)[:top])}
    return out


def divergence_rows():
    rng = random.Random(4)
    words = [*"abcd", "Ähre", "straße", "eightlet", "ninelette", "sixteenletterssx", "seventeenletterss", "x" * 40, "y" * 3000, "日本語の文章です", "Upper", "uPPER"]
    rows = [(rng.choice(["en", "de", None]), f"s{rng.randrange(6)}", rng.choice([" ", "1", "\n"]).join(rng.choices(words, k=rng.randrange(30)))) for _ in range(200)]
    return rows + [("en", None, None), ("en", "silent", " 12 "), ("fr", "one", "rare words"), ("fr", "two", ""), ("xx", "alone", "a a a")] + rows[:3]


@pytest.mark.parametrize("small_tasks", [False, True])
def test_source_divergence_matches_a_plain_version(spark, monkeypatch, small_tasks):
    if small_tasks:
        monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
        monkeypatch.setattr(divergence, "BLOCK_CELLS", 5)
    rows = divergence_rows()
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "lang string, source string, text string, n int, term int")
    got = [tuple(r) for r in source_divergence(frame, top_terms=6).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_divergence(rows, 6)


def test_source_divergence_of_an_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def plain_sample(rows, target, percent, least):
    features = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER)) for i, text in rows}
    bucket = lambda words: [zlib.crc32(w.encode()) % 10000 for w in words]
    corpus = Counter(b for words in features.values() for b in bucket(words))
    wanted = Counter(b for text in target for b in bucket(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10000) / ((corpus[b] + 1) * (wanted.total() + 10000))))
    out = {}
    for i, words in features.items():
        weight = sum(map(gain, bucket(words))) // len(words) if words else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(words), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    order = sorted((-score, i) for i, (n, _, score) in out.items() if n >= least)
    ranks = {i: rank + 1 for rank, (_, i) in enumerate(order[: percent * len(order) // 100])}
    return {(i, *row, ranks.get(i)) for i, row in out.items()}


def test_resampling_matches_a_plain_version(spark):
    rng = random.Random(6)
    words = ["Paris", "capital", "of", "été", "x_y", "42", "river", "日本語", *[f"w{i}" for i in range(60)]]
    rows = [(7 * i - 50, " ".join(rng.choices(words[rng.randrange(40):], k=rng.choice([0, 5, 25, 90])))) for i in range(150)]
    rows += [(5000, None), (5001, ""), (5002, "-- !"), (5003, "long " * 50_000), (2**60 + 1, rows[9][1])]
    target = ["Capital of Paris", "river 42, river 43", None, ""]
    got = resample_towards(spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, rank int"), spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in got.collect()} == plain_sample(rows, target, 10, 20)


def test_resampling_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample_towards(none, none).count() == 0
    repeated = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    got = resample_towards(repeated, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3] and len({r.score for r in got}) == 2


def test_crcs_of_runs_equal_those_of_joined_words():
    texts = [b"one  two\tthree, \xc3\xa9t\xc3\xa9 " + b"z" * 5000 + b" end", b"", b"-", b"a", b"a b"]
    words = [re.findall(rb"[0-9a-z\x80-\xff]+", text) for text in texts]
    crcs, sizes, n_words = run_crcs(texts, 3)
    want = [[zlib.crc32(b" ".join(own[i : i + n])) for n in (1, 2, 3) for i in range(len(own) - n + 1)] for own in words]
    assert crcs.tolist() == sum(want, []) and sizes.tolist() == list(map(len, want)) and n_words.tolist() == list(map(len, words))


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    """The smallest id linked with each id over marks that differ in two bits at most."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            for b in marks:
                if group[a] < group[b] and (marks[a] ^ marks[b]).bit_count() <= 2:
                    group[b], changed = group[a], True
    return group


def test_fingerprint_groups_match_a_plain_version(spark):
    rng = random.Random(7)
    rows = []
    for i in range(40):
        words = [f"w{rng.randrange(900)}" for _ in range(rng.choice([1, 2, 3, 4, 200, 500]))]
        rows.append((3 * i, " ".join(words)))
        words[rng.randrange(len(words))] = "EDIT"
        rows += [(3 * i + 1, "\n".join(words)), (3 * i + 2, " \t".join(words).upper())]
    rows += [(-4, None), (900, ""), (901, " \n"), (2**60 + 1, rows[5][1])]
    frame = spark.createDataFrame([(*row, "x") for row in [*rows, (None, rows[5][1])]], "doc_id long, text string, mark string")
    got = fingerprint_groups(frame).collect()
    marks = {i: plain_fingerprint(text) for i, text in rows}
    want = {(i, f"{marks[i]:016x}", group) for i, group in plain_components(marks).items()}
    assert len(got) == len(rows) + 1 and {tuple(r) for r in got} == want | {(None, f"{marks[5]:016x}", None)}
    assert fingerprint_groups(frame.where("false")).count() == 0


@pytest.mark.parametrize("max_lookups", [1, 256])
def test_crowded_fingerprints_are_linked_like_others(spark, max_lookups):
    rng = random.Random(8)
    marks = {0: 0, 1: (1 << 64) - 1}
    for i in range(2, 400):
        marks[i] = marks[rng.randrange(i)] ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 3, 3, 4])))
    distinct = {mark: i for i, mark in sorted(marks.items(), reverse=True)}
    marks = {i: mark for mark, i in distinct.items()}
    rows = [(i, mark - (1 << 64) if mark >> 63 else mark) for i, mark in marks.items()]
    links = similar_fingerprints(spark.createDataFrame(rows, "id long, mark long"), max_lookups).collect()
    assert all((marks[r.a] ^ marks[r.b]).bit_count() <= 2 for r in links)
    group = {i: i for i in marks}
    for _ in marks:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    assert group == plain_components(marks)


def test_golay_keys_find_all_marks_within_two_bits():
    rng = np.random.default_rng(1)
    marks = rng.integers(0, 1 << 64, 2000, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (2, 2000)).astype(np.uint64)
    lookups, filed = golay_keys(marks), golay_keys(marks ^ flips[0] ^ flips[1])[:, :, 0]
    assert all(set(a.ravel()) & set(b) for a, b in zip(lookups, filed))
    assert sorted(set((NEARBY >= 0).sum(axis=1))) == [1, 6] and not syndromes(np.array([0b110001110101])).any()


def test_fingerprint_of_a_text_longer_than_a_slice():
    text = " ".join(f"w{i * i % 9973}" for i in range(70_000))
    assert fingerprint(text.encode()) == plain_fingerprint(text)

"""Packing and language-model scores: exact round trips and brute-force counts."""

import math
import os
import zlib
from collections import Counter

import numpy as np

from textbayes.llm.language_model import score_texts
from textbayes.llm.packing import TIERS, WordIds, pack, plan_windows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    texts = [
        "It's here, we'll see. Don't!! 'quoted' a.'s b,'t ..'x '..y", "…!é,a “b”, c—d 3.14 x_y @#", "<|endoftext|> x <|startoftext|>a",
        "\x1c\x1d \x00 a b　c é, İI ẞ ﬁ", "", " \n", "a" * 300 + "!" * 90,
        "<|endoftext|> Hello World", "Hello <| World |> HELLO hello",
    ]
    for text, ids in zip(texts, WordIds(TOKENIZER).encode(texts)):
        assert np.frombuffer(ids, np.uint32).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_every_token_lies_in_one_piece_and_one_window(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    texts = {i: "some words, of text. " * (i * i % 97) for i in range(120)} | {500: None, 501: "", 502: "long " * 9000}
    frame = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(None, "no id", 0)], "doc_id long, text string, length int")
    rows = pack(frame, TOKENIZER).collect()
    pieces, windows = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        windows.setdefault(r.sequence_id, []).append(r)
    for doc_id, text in texts.items():
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc_id], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for window in windows.values():
        at = 0
        for r in sorted(window, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window[0].window_tokens and window[0].window_tokens in TIERS
    assert pack(frame.where("false"), TOKENIZER).count() == 0


def test_windows_are_nearly_full():
    rng = np.random.default_rng(1)
    counts = Counter(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048).tolist())
    plan = plan_windows(counts)
    assert {length: int(n) for length, n in plan.groupby("length")["n"].sum().items()} == dict(counts)
    first = plan[plan["offset"] == 0]
    assert (plan["n"] * plan["length"]).sum() > 0.99 * (first["n"] * first["tier"]).sum()


def test_language_model_counts_and_scores(spark):
    texts = {i: ["the cat sat", "THE dog\tsat on the mat", "a cat\n\nran", ""][i % 4] for i in range(40)}
    texts |= {100: "the cat sat", 101: "sat the cat", 102: None, 103: "unseen words"}
    frame = spark.createDataFrame([(i, t, i < 40, 1.0) for i, t in texts.items()], "doc_id long, text string, trained boolean, score double")
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in texts.items()}
    counts = Counter(word for i in range(40) for word in tokens[i])
    total = sum(counts.values())
    got = {r.doc_id: r for r in score_texts(frame).collect()}
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score <= 0
    assert got[100].score > got[101].score
    assert score_texts(frame.where("false")).count() == 0
    untrained = score_texts(frame.where("doc_id > 50")).collect()
    assert all(r.n_known == 0 and r.score == 0 == r.train_tokens for r in untrained)


def test_packed_ids_stay_exact_beside_null_ones(spark):
    frame = spark.createDataFrame([(2**60 + 1, "some words"), (None, "other words")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in pack(frame, TOKENIZER).collect()} == {2**60 + 1, None}

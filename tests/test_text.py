"""Line joining, tokenising, keys and hash buckets."""

from pyspark.sql import functions as F

from textbayes.functions import (
    doc_key,
    hash_bucket,
    key_label,
    key_name,
    legacy_text,
    lines_to_text,
    path_label,
    path_name,
    space_tokens,
    whitespace_tokens,
)

LINES = [
    ("a\nb\nc\n", "a b c", "b c null "),
    ("a\r\nb\r\n", "a b", "b null "),
    ("a\rb", "a b", "b null "),
    ("a", "a", "null "),
    ("a\n\nb\n", "a  b", " b null "),
    ("a\n\n", "a ", " null "),
    ("\n", "", "null "),
    ("", "", ""),
    ("a\n\r", "a ", " null "),
]


def test_lines_to_text_and_legacy(spark):
    df = spark.createDataFrame([(r,) for r, _, _ in LINES] + [(None,)], "raw string")
    rows = df.select(lines_to_text("raw").alias("t"), legacy_text("raw").alias("l")).collect()
    for (raw, text, legacy), row in zip(LINES, rows):
        assert row.t == text, raw
        assert row.l == legacy, raw
    assert rows[-1].t is None and rows[-1].l is None


TOKENS = [
    ("a b ", ["a", "b"], ["a", "b"]),
    (" a", ["a"], ["", "a"]),
    ("a  b", ["a", "b"], ["a", "", "b"]),
    ("", [], [""]),
    (" ", [], []),
    ("a\tb", ["a", "b"], ["a\tb"]),
    ("A a.", ["A", "a."], ["A", "a."]),
    ("x\x0by\x0cz\r\nw", ["x", "y", "z", "w"], ["x\x0by\x0cz\r\nw"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TOKENS], "text string")
    rows = df.select(whitespace_tokens("text").alias("w"), space_tokens("text").alias("s")).collect()
    for (text, ws, sp), row in zip(TOKENS, rows):
        assert row.w == ws, repr(text)
        assert row.s == sp, repr(text)


def test_unicode_tokens_kept_exact(spark):
    # NFC and NFD spellings of the same word are different terms.
    nfc, nfd = "café", "café"
    df = spark.createDataFrame([(f"{nfc} {nfd} 漢字 \U0001f600",)], "text string")
    assert df.select(whitespace_tokens("text")).first()[0] == [nfc, nfd, "漢字", "\U0001f600"]


def test_keys_from_paths_and_packed_keys(spark):
    paths = spark.createDataFrame(
        [("/c/Country/CANA/1.txt",), ("/c/CANA/sub/1.txt",), ("/corpus/Country/B b/x+y %.txt",)], "path string"
    )
    got = paths.select(doc_key(path_label("path"), path_name("path"))).collect()
    assert [r[0] for r in got] == ["CANA:1.txt", "sub:1.txt", "B b:x+y %.txt"]
    keys = spark.createDataFrame([("A:x:y",), ("nokey",), ("A:",)], "key string")
    got = keys.select(key_label("key"), key_name("key")).collect()
    assert [tuple(r) for r in got] == [("A", "x:y"), ("nokey", "nokey"), ("A", "")]


def test_hash_bucket_matches_md5_rule(spark):
    import hashlib

    ids = ["/corpus/Country/A/1.txt", "x", "éè"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(hash_bucket("id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 10000 for i in ids]
    assert got == want
    assert df.select(hash_bucket(F.lit(7))).first()[0] == int(hashlib.md5(b"42:7").hexdigest()[:8], 16) % 10000

"""Writing and reading the model, containers, text exports, folder trees and predictions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.sources.containers import pack_documents, read_container
from textbayes.sources.folders import read_tree
from textbayes.sources.model_text import read_model_text_lines, scan_count_lines, write_model_text
from textbayes.sources.predictions import write_prediction_lines

TRAIN = [("d1", "china", "Chinese Beijing Chinese"), ("d2", "china", "Chinese Chinese Shanghai"),
         ("d3", "china", "Chinese Macao"), ("d4", "other", "Tokyo Japan Chinese")]


def _new_dir():
    return os.path.join(tempfile.mkdtemp(prefix="textbayes-test-"), "out")


def test_model_save_and_load_predict_the_same(spark):
    train = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    path = _new_dir()
    model = NaiveBayesModel.fit(train, path=path)
    loaded = NaiveBayesModel.load(spark, path)
    test = spark.createDataFrame([("t1", "Chinese Tokyo"), ("t2", "Japan zz")], "doc_id string, text string")
    assert sorted(predict(model, test, "doc_id").collect()) == sorted(predict(loaded, test, "doc_id").collect())
    with pytest.raises(Exception):
        NaiveBayesModel.fit(train, path=path)
    NaiveBayesModel.fit(train, path=path, overwrite=True)


def test_text_export_golden_and_round_trip(spark):
    train = spark.createDataFrame(TRAIN, "doc_id string, label string, text string")
    target = _new_dir()
    write_model_text(NaiveBayesModel.fit(train), target)
    lines = read_model_text_lines(spark, target)
    terms = [r.line for r in lines.filter("output = 'term_counts'").orderBy("position").collect()]
    assert terms == [
        "china\tBeijing\t1", "china\tChinese\t5", "china\tMacao\t1", "china\tShanghai\t1",
        "other\tChinese\t1", "other\tJapan\t1", "other\tTokyo\t1",
    ]
    docs = [r.line for r in lines.filter("output = 'doc_counts'").orderBy("position").collect()]
    assert docs == ["china\t3", "other\t1"]


def test_awkward_terms_survive_a_text_round_trip(spark):
    # The space tokenizer produces an empty term; the others are odd but legal terms.
    train = spark.createDataFrame([("1", "A", ' "q" null a\\b  x')], "doc_id string, label string, text string")
    model = NaiveBayesModel.fit(train, tokenizer="space")
    target = _new_dir()
    write_model_text(model, target)
    lines = spark.read.text(f"{target}/term_counts").select(
        F.lit("m").alias("model"), F.lit("f").alias("file"), F.lit(1).cast("bigint").alias("line_no"),
        F.lit("term_counts").alias("output"), F.col("value").alias("line"))
    back = {(r.label, r.term, r.n) for r in scan_count_lines(lines).collect()}
    assert back == {(r.label, r.term, r.n) for r in model.term_counts.collect()}
    assert ("A", "", 2) in back and ("A", '"q"', 1) in back and ("A", "a\\b", 1) in back


def test_export_rejects_tabs(spark):
    counts = spark.createDataFrame([("A", "x\ty", 1)], "label string, term string, n bigint")
    model = NaiveBayesModel.from_counts(spark.createDataFrame([("A", 1)], "label string, n_docs bigint"), counts)
    with pytest.raises(Exception):
        write_model_text(model, _new_dir())


def test_bad_count_lines_fail_or_are_dropped(spark):
    rows = [("m", "term_counts", "f", 1, "A\tx\t2"), ("m", "term_counts", "f", 2, ""),
            ("m", "term_counts", "f", 3, "A\ty"), ("m", "term_counts", "f", 4, "B\tz\t1\r"),
            ("m", "term_counts", "f", 5, "C\tw\t12x"), ("m", "term_counts", "f", 6, " \t ")]
    lines = spark.createDataFrame(rows, "model string, output string, file string, line_no bigint, line string")
    quarantine = _new_dir()
    got = scan_count_lines(lines, quarantine=quarantine).collect()
    assert [(r.label, r.term, r.n) for r in sorted(got, key=lambda r: r.line_no)] == [("A", "x", 2), ("B", "z", 1)]
    assert sorted(r.line_no for r in spark.read.parquet(quarantine).collect()) == [3, 5]
    with pytest.raises(Exception):
        scan_count_lines(lines, strict=True).collect()


def test_pack_and_read_containers(spark):
    docs = spark.createDataFrame(
        [("A:1.txt", "a b"), ("A:2.txt", ""), ("B:3.txt", None)], "doc_key string, text string"
    )
    target = _new_dir()
    counts = pack_documents(docs, target)
    assert counts == {"packed": 2, "skipped_unreadable": 1}
    assert sorted(tuple(r) for r in read_container(spark, target).collect()) == [("A:1.txt", "a b"), ("A:2.txt", "")]
    seq = _new_dir()
    pack_documents(docs, seq, fmt="sequencefile")
    assert sorted(tuple(r) for r in read_container(spark, seq, fmt="sequencefile").collect()) == [("A:1.txt", "a b"), ("A:2.txt", "")]


def test_read_tree(spark):
    root = tempfile.mkdtemp(prefix="textbayes-tree-")
    files = {"Country/CANA/1.txt": b"a\nb\n", "Country/B b/x+y %.txt": b"c", "Country/CANA/empty.txt": b"",
             "Country/CANA/extra/2.txt": b"d\xffe", "Industry/I1/été.txt": b"f"}
    for rel, content in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)
    got = {r.path: (r.raw, r.n_bytes) for r in read_tree(spark, root).collect()}
    assert got["/Country/CANA/1.txt"] == ("a\nb\n", 4)
    assert got["/Country/B b/x+y %.txt"] == ("c", 1)
    assert got["/Country/CANA/empty.txt"] == ("", 0)
    assert got["/Country/CANA/extra/2.txt"] == ("d�e", 3)
    assert len(got) == 5


def test_prediction_lines_respect_overwrite(spark):
    preds = spark.createDataFrame([("A:1", "A"), ("B:2", None)], "doc_key string, predicted string")
    target = _new_dir()
    write_prediction_lines(preds, target)
    assert sorted(r.value for r in spark.read.text(target).collect()) == ["A:1\tA", "B:2\t"]
    with pytest.raises(Exception):
        write_prediction_lines(preds, target)
    write_prediction_lines(preds, target, overwrite=True)

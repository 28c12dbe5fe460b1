"""Jobs over previously packed container records (``packed_docs``).

Records are (key 'class:file', text, container, record_no); repeated ingests of a
record are copies and count once. A record's id is (container, record_no).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textbayes.functions.keys import key_label, key_name
from textbayes.operators import checks
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.scoring import predict
from textbayes.operators.split import hash_split
from textbayes.sources.containers import packed_records
from textbayes.sources.tables import Tables
from textbayes.workspace import fresh_dir

def record_id():
    """A packed record's id as text: container + '#' + record_no."""
    return F.concat(F.col("container"), F.lit("#"), F.col("record_no").cast("string"))


def packed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packed record once, with its key split into label and file name."""
    return packed_records(Tables(spark, tables_dir).packed_docs())


def doc_key_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct packed key split at its first ':'."""
    keys = Tables(spark, tables_dir).packed_docs().select("key").distinct()
    return keys.select("key", key_label("key").alias("label"), key_name("key").alias("doc_name"))


def packed_key_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First problem of every packed record; problem records go to a quarantine table."""
    issues = checks.packed_key_issues(packed_records(Tables(spark, tables_dir).packed_docs()))
    issues.filter(F.col("issue") != "ok").write.mode("errorifexists").parquet(fresh_dir(spark, "packed_quarantine"))
    return issues


def legacy_packed_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag records written by the old packer (trailing ' null ' marker)."""
    records = packed_records(Tables(spark, tables_dir).packed_docs())
    return records.select("container", "record_no", checks.legacy_marker("text").alias("legacy"))


def packed_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed records with bucket and side from MD5('42:' + container + '#' + record_no)."""
    return hash_split(packed_records(Tables(spark, tables_dir).packed_docs()), record_id())


def train_and_classify_packed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the training records and label every test record (text used unchanged)."""
    split = packed_split(spark, tables_dir)
    target = fresh_dir(spark, "packed_run")
    model = NaiveBayesModel.fit(split.filter("side = 'train'"), path=f"{target}/model")
    preds = predict(model, split.filter("side = 'test'"), ["container", "record_no", "label"])
    preds.write.mode("errorifexists").parquet(f"{target}/predictions")
    return spark.read.parquet(f"{target}/predictions").select("container", "record_no", "label", "predicted")


def train_on_files_and_packs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model over the training sides of the corpus listing and the packed records."""
    from textbayes.plans.corpus import CorpusRun

    files_train = CorpusRun(spark, tables_dir).train.select("label", "text")
    packs_train = packed_split(spark, tables_dir).filter("side = 'train'").select("label", "text")
    return NaiveBayesModel.fit(files_train.unionByName(packs_train)).summary()

"""Keeping model counts current while corpus files arrive as a stream.

Spark's state store remembers the current version of every path, partitioned by a hash of
the path. A micro-batch looks up the state of its own paths only. A file that is newer than
the version remembered adds its counts, and the replaced version's counts are taken back.

Each batch's count changes are written to a folder of its own, and a replayed batch doesn't
write them again, so nothing counts twice. After every run the changes so far
are folded into one table of totals, so the next run reads that and the newer changes.

The state holds the text of each current file. On a long-running stream, use Spark's RocksDB
state store, which keeps it on disk and compacts it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from textbayes.functions.keys import path_label
from textbayes.functions.text import lines_to_text, tokens
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.split import hash_split
from textbayes.sources.tables import CORPUS_FILES
from textbayes.streaming.sinks import write_batch
from textbayes.workspace import path_exists

STATE = "modified_at long, file_id long, text string"
CHANGES = "path string, text string, sign int"


def _replace_version(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The texts that one path's new rows add (sign 1) and replace (sign -1)."""
    rows = [row for batch in batches for row in batch[["modified_at", "file_id", "text"]].itertuples(index=False, name=None)]
    newest = max(rows, key=lambda row: row[:2])
    old = state.get if state.exists else None
    if old is None or newest[:2] > old[:2]:
        state.update(newest)
        texts = [(newest[2], 1)] + ([(old[2], -1)] if old else [])
        yield pd.DataFrame([(key[0], *text) for text in texts], columns=["path", "text", "sign"])


def changed_texts(files: DataFrame) -> DataFrame:
    """(path, text, sign) from a stream of listed files: each path's new current text, and the
    one it replaces. Rows older than the version known, or repeated, change nothing."""
    rows = files.select("path", F.unix_micros("modified_at").alias("modified_at"), "file_id", lines_to_text("raw").alias("text"))
    return rows.groupBy("path").applyInPandasWithState(_replace_version, CHANGES, STATE, "update", GroupStateTimeout.NoTimeout)


def count_changes(texts: DataFrame, tokenizer: str = "whitespace") -> DataFrame:
    """(label, term, n): signed counts of the training side's texts; a null term counts documents."""
    docs = hash_split(texts.filter(F.col("text").isNotNull()), "path").filter("side = 'train'")
    terms = F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens("text", tokenizer)))
    return docs.select(path_label("path").alias("label"), "sign", terms.alias("term")).groupBy("label", "term").agg(F.sum("sign").alias("n"))


def fold_changes(spark: SparkSession, work_dir: str) -> DataFrame:
    """The sum of all count changes written so far, saved for the next call to start from."""
    folds, through = f"{work_dir}/folds", -1
    changes = spark.read.schema("label string, term string, n long, batch_id long").parquet(f"{work_dir}/count_changes")
    total = changes.drop("batch_id").limit(0)
    if path_exists(spark, folds):
        last = spark.read.parquet(folds).orderBy(F.desc("folded_at")).first()
        through, total = last.through, spark.read.parquet(last.totals)
    newer = changes.filter(F.col("batch_id") > through)
    newest = newer.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return total
    totals = f"{work_dir}/totals/through={newest}-{time.time_ns()}"
    counts = total.unionByName(newer.drop("batch_id")).groupBy("label", "term").agg(F.sum("n").alias("n"))
    counts.filter(F.col("n") > 0).write.parquet(totals)
    row = spark.range(1).select(F.lit(newest).alias("through"), F.lit(totals).alias("totals"), F.lit(time.time_ns()).alias("folded_at"))
    row.write.mode("append").parquet(folds)
    return spark.read.parquet(totals)


def stream_train_on_files(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 8) -> NaiveBayesModel:
    """Consume the new files of a folder of corpus listings and return the current model.

    Another run on the same ``work_dir`` goes on from the checkpoint, even if the last one
    stopped in the middle of a batch, and publishes a new version of the model."""
    files = spark.readStream.schema(CORPUS_FILES).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(count_changes(batch), f"{work_dir}/count_changes", batch_id)

    query = (
        changed_texts(files)
        .writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return NaiveBayesModel.from_combined_counts(fold_changes(spark, work_dir), path=f"{work_dir}/model", overwrite=True)

"""The multinomial Naive Bayes model, kept as count tables.

For class c: N_c training documents, n_ct occurrences of term t, T_c = sum of n_ct and
V distinct training terms. Then

    prior P(c)        = N_c / N                      (not smoothed)
    P(t | c)          = (n_ct + 1) / (T_c + V)       (add-one smoothing)
    unseen term       = 1 / (T_c + V)                (also for terms outside the vocabulary)
    score(d, c)       = ln P(c) + sum over tokens t of d of ln P(t | c)

Another smoothing strength a gives (n_ct + a) / (T_c + a V). It is saved with the model.

Only observed (class, term) pairs are stored, never the dense classes x vocabulary grid.
A model may hold several independent sub-models told apart by key columns (one per
taxonomy, fold or training share); each sub-model has its own priors, V and classes, and
all of them are fitted and applied in the same Spark jobs.

Fitting writes the count tables to storage and reads them back, so scoring starts from a
short lineage and survives lost executors.
"""

from __future__ import annotations

import copy
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textbayes.functions.text import tokens
from textbayes.operators.pairing import attach_stats
from textbayes.workspace import fresh_dir, path_exists


class EmptyTrainingSetError(ValueError):
    """Raised when a model would be fitted on no documents."""


# The four saved tables. Document and term counts are the two partitions of one counts
# folder (counts/kind=doc_counts, counts/kind=term_counts); token_totals holds every
# per-class figure (T_c and the rest).
COUNTS = "counts"
DOC_COUNTS = "doc_counts"
TERM_COUNTS = "term_counts"
VOCABULARY = "vocabulary"
TOKEN_TOTALS = "token_totals"
# One row for each complete version of a saved model; the newest one counts.
PUBLISHED = "published"
CLASS_COLUMNS = ("label", "n_docs", "n_tokens", "n_terms", "total_docs", "vocab_size", "tokenizer", "smoothing")


def _read_counts(spark: SparkSession, path: str, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The saved document counts (keys..., label, n_docs) and term counts (keys..., label, term, n)."""
    schema = spark.read.parquet(f"{path}/{COUNTS}").schema
    key_fields, count = [schema[k] for k in keys], T.StructField("n", schema["n"].dataType)
    doc_schema = T.StructType(key_fields + [T.StructField("label", T.StringType()), count])
    term_schema = T.StructType(key_fields + [T.StructField("label", T.StringType()), T.StructField("term", T.StringType()), count])

    def part(kind: str, part_schema: T.StructType) -> DataFrame:
        folder = f"{path}/{COUNTS}/kind={kind}"
        if path_exists(spark, folder):
            return spark.read.schema(part_schema).parquet(folder)
        return spark.createDataFrame([], part_schema)

    docs = part(DOC_COUNTS, doc_schema).select(*keys, "label", F.col("n").alias("n_docs"))
    return docs, part(TERM_COUNTS, term_schema)


def combined_counts(
    docs: DataFrame, group_cols=(), label_col: str = "label", text_col: str = "text", tokenizer: str = "whitespace"
) -> DataFrame:
    """Document and term counts in one aggregation: (groups..., label, term, n), where
    the row with a null term counts the group's documents of that class."""
    group_cols = list(group_cols)
    rows = docs.filter(F.col(text_col).isNotNull()).select(
        *group_cols,
        F.col(label_col).alias("label"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens(text_col, tokenizer))).alias("term"),
    )
    return rows.groupBy(*group_cols, "label", "term").agg(F.count(F.lit(1)).alias("n"))


def counts_for_models(
    docs: DataFrame,
    model_col: str,
    members: dict,
    label_col: str = "label",
    text_col: str = "text",
    tokenizer: str = "whitespace",
) -> DataFrame:
    """Combined counts of several models whose training sets overlap, from one pass.

    ``members`` maps each model's id to a boolean column over ``docs`` that says whether a
    document trains that model (for example fold != 2, or bucket < 3000). Every token is
    counted once, with one conditional count per model, and the result is stacked into
    (model_col, label, term, n) rows; a null term holds document counts.
    """
    ids = list(members)
    rows = docs.filter(F.col(text_col).isNotNull()).select(
        F.col(label_col).alias("label"),
        *[members[m].alias(f"_in{i}") for i, m in enumerate(ids)],
        F.explode(F.concat(F.array(F.lit(None).cast("string")), tokens(text_col, tokenizer))).alias("term"),
    )
    per_model = rows.groupBy("label", "term").agg(
        *[F.count(F.when(F.col(f"_in{i}"), 1)).alias(f"_n{i}") for i in range(len(ids))]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("m"), F.col(f"_n{i}").alias("n")) for i, m in enumerate(ids)])
    )
    return (
        per_model.select("label", "term", stacked.alias("_s"))
        .select(F.col("_s.m").alias(model_col), "label", "term", F.col("_s.n").cast("bigint").alias("n"))
        .filter(F.col("n") > 0)
    )


@dataclass
class NaiveBayesModel:
    """A fitted model: the count tables plus per-class statistics.

    ``class_stats`` has one row per class of each sub-model: keys..., label, n_docs,
    n_tokens, n_terms, total_docs, vocab_size (n_docs is null for a class that has term
    counts but no document count, as in models read back from text lines). It is saved
    as the token_totals table.
    """

    spark: SparkSession
    doc_counts: DataFrame
    term_counts: DataFrame
    class_stats: DataFrame
    keys: list[str] = field(default_factory=list)
    tokenizer: str = "whitespace"
    path: str | None = None
    smoothing: float = 1.0

    # ----------------------------------------------------------------- fitting
    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label_col: str = "label",
        text_col: str = "text",
        keys: list[str] = (),
        tokenizer: str = "whitespace",
        path: str | None = None,
        overwrite: bool = False,
        smoothing: float = 1.0,
    ) -> "NaiveBayesModel":
        """Count the training documents and save the model tables under ``path``.

        ``path`` defaults to a fresh folder in the shared work folder. An existing
        ``path`` is replaced only when ``overwrite`` is set; otherwise the write fails.
        Raises EmptyTrainingSetError when no document has text.
        """
        keys = list(keys)
        # One pass over the text: every document adds one null-term row (its document
        # count) beside its tokens, and a single aggregation yields both count tables.
        counts = combined_counts(docs, keys, label_col, text_col, tokenizer)
        return cls._save(counts, keys, tokenizer, path, overwrite, require_docs=True, smoothing=smoothing)

    @classmethod
    def from_combined_counts(
        cls, counts: DataFrame, keys: list[str] = (), tokenizer: str = "whitespace", path: str | None = None, overwrite: bool = False
    ) -> "NaiveBayesModel":
        """Save a model from combined counts (keys..., label, term, n), one row per
        (keys, label, term), where a null term holds the class's document count.

        Counts may be fractional (double), as when a document counts partly in several
        classes. The saved tables and per-class figures then hold doubles as well."""
        return cls._save(counts, list(keys), tokenizer, path, overwrite, require_docs=True)

    @classmethod
    def from_counts(
        cls,
        doc_counts: DataFrame,
        term_counts: DataFrame,
        keys: list[str] = (),
        tokenizer: str = "whitespace",
        path: str | None = None,
        overwrite: bool = False,
        require_docs: bool = True,
        publish: bool = True,
        smoothing: float = 1.0,
    ) -> "NaiveBayesModel":
        """Build and save a model from document counts (keys, label, n_docs) and term
        counts (keys, label, term, n). Counts of a repeated pair are added up.

        With ``publish=False`` the model is saved beside the one published under ``path``,
        which stays in place until ``publish`` is called on the new one."""
        keys = list(keys)
        doc_rows = doc_counts.select(*keys, "label", F.lit(None).cast("string").alias("term"), F.col("n_docs").cast("bigint").alias("n"))
        term_rows = term_counts.select(*keys, "label", "term", F.col("n").cast("bigint").alias("n"))
        counts = doc_rows.unionByName(term_rows).groupBy(*keys, "label", "term").agg(F.sum("n").cast("bigint").alias("n"))
        return cls._save(
            counts, keys, tokenizer, path, overwrite or not publish, require_docs=require_docs, publish=publish, smoothing=smoothing
        )

    @classmethod
    def _save(
        cls,
        counts: DataFrame,
        keys: list[str],
        tokenizer: str,
        path: str | None,
        overwrite: bool,
        require_docs: bool,
        publish: bool = True,
        smoothing: float = 1.0,
    ) -> "NaiveBayesModel":
        """Write combined counts (null term = document count) as the doc_counts and
        term_counts tables, then the vocabulary and the per-class token totals.

        Every save writes a version folder of its own and publishes it last, so a save that
        fails or stops half-way leaves the model published before it in place."""
        spark = counts.sparkSession
        root = path or fresh_dir(spark, "model")
        if not overwrite and path_exists(spark, f"{root}/{PUBLISHED}"):
            raise FileExistsError(f"{root} holds a model; pass overwrite=True to replace it")
        version = f"version-{uuid.uuid4().hex[:12]}"
        path, mode = f"{root}/{version}", "errorifexists"
        count_type = "double" if isinstance(counts.schema["n"].dataType, T.DoubleType) else "bigint"
        kind = F.when(F.col("term").isNull(), F.lit(DOC_COUNTS)).otherwise(F.lit(TERM_COUNTS))
        # Totals are observed while the tables are written, so they cost no extra pass.
        doc_obs = Observation("doc_counts")
        counts.observe(
            doc_obs, F.coalesce(F.sum(F.when(F.col("term").isNull(), F.col("n"))), F.lit(0)).alias("total_docs")
        ).withColumn("kind", kind).write.mode(mode).partitionBy("kind").parquet(f"{path}/{COUNTS}")
        total_docs = doc_obs.get["total_docs"]
        if require_docs and total_docs == 0:
            raise EmptyTrainingSetError("the training side has no documents with text")
        doc_counts, term_counts = _read_counts(spark, path, keys)

        vocab_obs = Observation("vocabulary")
        term_counts.select(*keys, "term").distinct().observe(vocab_obs, F.count(F.lit(1)).alias("vocab_size")).write.mode(
            mode
        ).parquet(f"{path}/{VOCABULARY}")
        totals = term_counts.groupBy(*keys, "label").agg(
            F.sum("n").cast(count_type).alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
        )
        classes = doc_counts.join(totals, keys + ["label"], "full")
        if keys:
            vocab = spark.read.parquet(f"{path}/{VOCABULARY}").groupBy(*keys).agg(F.count(F.lit(1)).alias("vocab_size"))
            n_docs = doc_counts.groupBy(*keys).agg(F.sum("n_docs").cast(count_type).alias("total_docs"))
            stats = vocab.join(n_docs, keys, "full").select(
                *keys,
                F.coalesce("vocab_size", F.lit(0)).cast("bigint").alias("vocab_size"),
                F.coalesce("total_docs", F.lit(0)).cast(count_type).alias("total_docs"),
            )
        else:
            stats = spark.createDataFrame(
                [(int(vocab_obs.get["vocab_size"]), total_docs)], f"vocab_size bigint, total_docs {count_type}"
            )
        classes = attach_stats(classes, stats, keys).select(
            *keys,
            "label",
            "n_docs",
            F.coalesce("n_tokens", F.lit(0)).cast(count_type).alias("n_tokens"),
            F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
            "total_docs",
            "vocab_size",
            F.lit(tokenizer).alias("tokenizer"),
            F.lit(float(smoothing)).alias("smoothing"),
        )
        classes.write.mode(mode).parquet(f"{path}/{TOKEN_TOTALS}")
        model = cls(
            spark=spark,
            doc_counts=doc_counts,
            term_counts=term_counts,
            class_stats=spark.read.parquet(f"{path}/{TOKEN_TOTALS}").drop("tokenizer", "smoothing"),
            keys=keys,
            tokenizer=tokenizer,
            path=path,
            smoothing=float(smoothing),
        )
        if publish:
            model.publish()
        return model

    # ----------------------------------------------------------------- storage
    def publish(self) -> None:
        """Make this saved version the one that ``load`` finds under its model path."""
        root, version = self.path.rsplit("/", 1)
        row = self.spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("published_at"))
        row.write.mode("append").parquet(f"{root}/{PUBLISHED}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        """Load the model last published under ``path`` from its tables alone.

        The per-class table (token_totals) records the tokenizer and the smoothing strength
        (1 in models saved without one); any column beyond the known per-class ones is a
        sub-model key.
        """
        newest = spark.read.parquet(f"{path}/{PUBLISHED}").orderBy(F.desc("published_at"), "version").first()
        path = f"{path}/{newest.version}"
        classes = spark.read.parquet(f"{path}/{TOKEN_TOTALS}")
        keys = [c for c in classes.columns if c not in CLASS_COLUMNS]
        first = [row.asDict() for row in classes.limit(1).collect()]
        doc_counts, term_counts = _read_counts(spark, path, keys)
        return cls(
            spark=spark,
            doc_counts=doc_counts,
            term_counts=term_counts,
            class_stats=classes.drop("tokenizer", "smoothing"),
            keys=keys,
            tokenizer=first[0]["tokenizer"] if first else "whitespace",
            path=path,
            smoothing=first[0].get("smoothing", 1.0) if first else 1.0,
        )

    def with_smoothing(self, smoothing: float) -> "NaiveBayesModel":
        """The same counts under another smoothing strength; nothing is saved."""
        other = copy.copy(self)
        other.smoothing = float(smoothing)
        return other

    def term_rows(self) -> int:
        """Number of stored (class, term) pairs, counted once per model object."""
        if not hasattr(self, "_term_rows"):
            self._term_rows = self.term_counts.count()
        return self._term_rows

    def vocabulary(self) -> DataFrame:
        """Distinct training terms (keys..., term)."""
        if self.path:
            return self.spark.read.parquet(f"{self.path}/{VOCABULARY}")
        return self.term_counts.select(*self.keys, "term").distinct()

    def token_totals(self) -> DataFrame:
        """T_c for classes with at least one token (keys..., label, n_tokens)."""
        return self.class_stats.filter(F.col("n_tokens") > 0).select(*self.keys, "label", "n_tokens")

    def vocabulary_size(self) -> DataFrame:
        """V per sub-model (keys..., vocab_size)."""
        return self.class_stats.select(*self.keys, "vocab_size").distinct()

    # ----------------------------------------------------------------- views
    def _size(self) -> Column:
        """T_c / a + V. Dividing the counts by the strength a turns every formula into add-one smoothing."""
        return F.col("n_tokens") / F.lit(self.smoothing) + F.col("vocab_size")

    def _log_prior(self) -> Column:
        return F.coalesce(F.log(F.col("n_docs") / F.col("total_docs")), F.lit(0.0)).alias("log_prior")

    def combined_counts(self) -> DataFrame:
        """Both count tables in one: (keys..., label, term, n), a null term for documents."""
        docs = self.doc_counts.select(*self.keys, "label", F.lit(None).cast("string").alias("term"), F.col("n_docs").alias("n"))
        return docs.unionByName(self.term_counts.select(*self.keys, "label", "term", "n"))

    def summary(self) -> DataFrame:
        """One row per class with at least one training document: label, n_docs,
        n_tokens, n_terms, prior, vocab_size, unseen_likelihood."""
        return self.class_stats.filter(F.col("n_docs").isNotNull()).select(
            *self.keys,
            "label",
            "n_docs",
            "n_tokens",
            "n_terms",
            (F.col("n_docs") / F.col("total_docs")).alias("prior"),
            "vocab_size",
            (F.lit(1.0) / self._size()).alias("unseen_likelihood"),
        )

    def priors(self) -> DataFrame:
        """label, n_docs and the unsmoothed prior n_docs / N."""
        return self.summary().select(*self.keys, "label", "n_docs", "prior")

    def likelihoods(self) -> DataFrame:
        """(label, term, n, likelihood = (n + a) / (T_c + a V)) for observed pairs."""
        stats = self.class_stats.select(*self.keys, "label", self._size().alias("_den"))
        return self.term_counts.join(stats, self.keys + ["label"]).select(
            *self.keys, "label", "term", "n", ((F.col("n") / F.lit(self.smoothing) + 1) / F.col("_den")).alias("likelihood")
        )

    def candidates(self) -> DataFrame:
        """Classes that can be predicted (those with tokens): keys..., label, log_prior
        (0 when the class has no document count) and log_denominator = ln(T_c / a + V)."""
        return self.class_stats.filter(F.col("n_tokens") > 0).select(
            *self.keys, "label", self._log_prior(), F.log(self._size()).alias("log_denominator")
        )

    def numbered_candidates(self, strengths: list[float]) -> DataFrame:
        """The candidates with a number each, ``class``, ``log_denominators`` for the smoothing ``strengths``,
        and how many terms the class (``n_terms``) and its model (``vocab_size``) have."""
        return self.class_stats.filter(F.col("n_tokens") > 0).select(
            *self.keys,
            "label",
            self._log_prior(),
            F.array(*[F.log(self.with_smoothing(a)._size()) for a in strengths]).alias("log_denominators"),
            F.row_number().over(Window.orderBy(*self.keys, "label")).alias("class"),
            "n_terms",
            "vocab_size",
        )

    def term_weights(self) -> DataFrame:
        """(keys..., term, label, log_count = ln(n_ct / a + 1)): the part of a token's log
        likelihood that differs from an unseen term's."""
        return self.term_counts.select(*self.keys, "term", "label", F.log1p(F.col("n") / F.lit(self.smoothing)).alias("log_count"))

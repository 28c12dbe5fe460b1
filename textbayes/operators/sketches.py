"""Cheap corpus profiles: distinct-term and length estimates that read the corpus once.

All are mergeable sketches computed with partial aggregation (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), so their cost per task is bounded however
skewed the classes are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import tokens


def approx_distinct_terms(docs: DataFrame, by=(), text_col: str = "text", rsd: float = 0.005, tokenizer: str = "whitespace") -> DataFrame:
    """HyperLogLog++ estimate of distinct terms, overall or per group (rsd = relative std. dev.).

    Groups whose documents have no tokens get 0.
    """
    by = list(by)
    toks = docs.filter(F.col(text_col).isNotNull()).select(*by, F.explode_outer(tokens(text_col, tokenizer)).alias("term"))
    return toks.groupBy(*by).agg(F.approx_count_distinct("term", rsd).cast("double").alias("est"))


def heavy_terms(docs: DataFrame, n: int = 100, text_col: str = "text", tokenizer: str = "whitespace") -> DataFrame:
    """The ``n`` most frequent terms with their counts.

    Term counts are combined map-side, so each task ships one row per distinct term it
    saw; the final top-n keeps the counts exact.
    """
    counts = (
        docs.filter(F.col(text_col).isNotNull())
        .select(F.explode(tokens(text_col, tokenizer)).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(n)


def length_quantiles(docs: DataFrame, by, quantiles=(0.5, 0.9, 0.99), text_col: str = "text", accuracy: int = 10000, tokenizer: str = "whitespace") -> DataFrame:
    """Approximate quantiles of document length in tokens per group: by..., q, value.

    ``accuracy`` bounds the rank error at about n / accuracy.
    """
    by = [by] if isinstance(by, str) else list(by)
    lengths = docs.filter(F.col(text_col).isNotNull()).select(*by, F.size(tokens(text_col, tokenizer)).alias("len"))
    qs = list(quantiles)
    agg = lengths.groupBy(*by).agg(F.percentile_approx("len", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select(*by, F.explode(pairs).alias("_p")).select(
        *by, F.col("_p.q").alias("q"), F.col("_p.value").cast("bigint").alias("value")
    )

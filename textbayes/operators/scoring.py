"""Scoring documents against a fitted model and choosing classes.

Scores are computed in sparse form. Seen and unseen terms share the denominator
T_c + V and ln(0 + 1) = 0, so

    score(d, c) = ln P(c) - len(d) * ln(T_c + V) + sum over terms t of d seen in c of tf(d, t) * ln(n_ct + 1)

The sum comes from an equi-join of term frequencies with the observed term counts on the
term and one aggregation per (document, class); the first two terms are then added from the
(small, size-checked) table of classes. No document is ever crossed with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textbayes.functions.text import tokens
from textbayes.operators.model import NaiveBayesModel
from textbayes.operators.limits import MAX_BROADCAST_BYTES, MAX_BROADCAST_CLASSES, MAX_BROADCAST_TERM_ROWS
from textbayes.operators.pairing import pair_with
from textbayes.workspace import fresh_dir

# Scores are compared after rounding to this many decimals, so that summation noise
# between engines or plans never decides a ranking; ties go to the smaller label.
RANK_DECIMALS = 6


def _ids(id_cols) -> list[str]:
    return [id_cols] if isinstance(id_cols, str) else list(id_cols)


def document_term_frequencies(
    docs: DataFrame, id_cols, text_col: str = "text", tokenizer: str = "whitespace", keys=()
) -> DataFrame:
    """Term frequencies per document: keys..., ids..., term, tf.

    Documents with null text are left out. Each document's tokens are counted inside the
    task that read it (map-side partial aggregation), so only distinct (document, term)
    pairs are shuffled.
    """
    ids, keys = _ids(id_cols), list(keys)
    return (
        docs.filter(F.col(text_col).isNotNull())
        .select(*keys, *ids, F.explode(tokens(text_col, tokenizer)).alias("term"))
        .groupBy(*keys, *ids, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_lengths(docs: DataFrame, id_cols, text_col: str = "text", tokenizer: str = "whitespace", keys=()) -> DataFrame:
    """Token count of every document with text: keys..., ids..., n_tokens. No shuffle."""
    ids, keys = _ids(id_cols), list(keys)
    return docs.filter(F.col(text_col).isNotNull()).select(
        *keys, *ids, F.size(tokens(text_col, tokenizer)).cast("bigint").alias("n_tokens")
    )


def _candidates_checked(model: NaiveBayesModel) -> tuple[DataFrame, int]:
    cands = model.candidates()
    return cands, cands.count()


def document_class_grid(model: NaiveBayesModel, doc_rows: DataFrame, id_cols, candidates=None) -> DataFrame:
    """Pair documents (ids..., n_tokens) with every candidate class of their sub-model.

    Returns keys..., ids..., candidate, log_prior, log_denominator, doc_tokens.
    """
    ids = _ids(id_cols)
    cands, n = candidates or _candidates_checked(model)
    cands = cands.withColumnRenamed("label", "candidate")
    pairs = pair_with(doc_rows, cands, n, keys=model.keys, small_id="candidate", row_ids=ids)
    return pairs.select(
        *model.keys,
        *ids,
        "candidate",
        "log_prior",
        "log_denominator",
        F.col("n_tokens").alias("doc_tokens"),
    )


# The most copies of a hot term's weights, and of the candidates, in a shuffled join.
MAX_SALTS = 64


# Sentinel terms start with a space, which no token of either tokenizer can contain.
SENTINEL_PREFIX = " "
# The most frequent model terms whose join rows are spread over salts; the list is
# bounded by this size, so it can always be broadcast.
HOT_TERMS = 1024
# Estimated bytes of a broadcast term besides its text, and of each of its weights by class number or name.
TERM_BYTES = 128
NUMBERED_WEIGHT_BYTES = 12
NAMED_WEIGHT_BYTES = 32
# The most (document, class) sums that one task should hold, and the most bytes of text it should count terms of.
SUMS_PER_TASK = 1 << 17
TEXT_PER_TASK = 8 << 20
# The most passes over the documents, each with as many classes as can be broadcast, before terms are shuffled instead.
MAX_PASSES = 32


def vocabulary_weights(model: NaiveBayesModel) -> DataFrame:
    """(keys..., term, label, log_likelihood) for every vocabulary term in every candidate class."""
    cands, n = _candidates_checked(model)
    pairs = pair_with(model.vocabulary(), cands, n, keys=model.keys, small_id="label", row_ids=["term"])
    seen = pairs.join(model.term_weights(), [*model.keys, "term", "label"], "left")
    log_likelihood = F.coalesce("log_count", F.lit(0.0)) - F.col("log_denominator")
    return seen.select(*model.keys, "term", "label", log_likelihood.alias("log_likelihood"))


def _within_bounds(weights: int, term_bytes: float, weight_bytes: int = NUMBERED_WEIGHT_BYTES) -> bool:
    return weights <= MAX_BROADCAST_TERM_ROWS and term_bytes + weight_bytes * weights <= MAX_BROADCAST_BYTES


def _fit_broadcast(model: NaiveBayesModel, weights: int, weight_bytes: int) -> bool:
    """Whether one row per vocabulary term, with so many weights of classes in all, is within the bounds of ``limits``."""
    if weights > MAX_BROADCAST_TERM_ROWS:
        return False
    size = model.vocabulary().agg(F.sum(F.octet_length("term") + TERM_BYTES)).first()[0] or 0
    return _within_bounds(weights, size, weight_bytes)


def weights_fit_broadcast(model: NaiveBayesModel, weight_bytes: int = NUMBERED_WEIGHT_BYTES) -> bool:
    """Whether the weights of all (class, term) pairs may be broadcast: their counted number
    and their estimated bytes are within the bounds of ``limits``."""
    return _fit_broadcast(model, model.term_rows(), weight_bytes)


def vocabulary_weights_fit_broadcast(model: NaiveBayesModel) -> bool:
    """The same for weights of every vocabulary term in every class."""
    weights = model.class_stats.agg(F.sum("vocab_size")).first()[0] or 0
    return _fit_broadcast(model, weights, NUMBERED_WEIGHT_BYTES)


def hot_terms(model: NaiveBayesModel, n: int = HOT_TERMS) -> DataFrame:
    """(term, _salts) for the model's ``n`` most frequent terms, at most ``n`` rows: the keys
    that would pile up in one task of a shuffled join. A term gets a salt for each thousandth
    of all occurrences it has, up to ``MAX_SALTS``."""
    totals = model.term_counts.groupBy("term").agg(F.sum("n").alias("_n_all"))
    total = model.class_stats.agg(F.sum("n_tokens")).first()[0] or 1
    salts = F.least(F.lit(MAX_SALTS), F.ceil(F.col("_n_all") * 1000 / total)).cast("int")
    return totals.orderBy(F.col("_n_all").desc(), F.col("term")).limit(n).select("term", salts.alias("_salts"))


def spread_hot_terms(model: NaiveBayesModel, rows: DataFrame, weights: DataFrame, row_ids) -> tuple[DataFrame, DataFrame]:
    """Both sides of a shuffled join on the term with a ``_salt`` column to join on as well.

    Each row of a hot term takes one of the term's salts by its ids, and the term's weights are
    repeated for every salt, so a word found in most documents is spread over many tasks.
    """
    hot = F.broadcast(hot_terms(model))
    salt = F.pmod(F.xxhash64(*row_ids), F.col("_salts"))
    every_salt = F.sequence(F.lit(0), F.col("_salts") - 1)
    is_hot = F.col("_salts").isNotNull()
    rows = rows.join(hot, "term", "left").withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    weights = weights.join(hot, "term", "left").withColumn(
        "_salt", F.explode(F.when(is_hot, every_salt).otherwise(F.array(F.lit(0))))
    )
    return rows.drop("_salts"), weights.drop("_salts")


def ready_to_join(
    model: NaiveBayesModel, rows: DataFrame, weights: DataFrame, row_ids, every_class: bool = False
) -> tuple[DataFrame, DataFrame]:
    """``rows`` and per-term ``weights`` of the model to be joined on (term, _salt): the weights
    are broadcast when their size is within bounds, otherwise hot terms are spread. With
    ``every_class`` a term has a weight in each class, not only in those where it was seen."""
    if vocabulary_weights_fit_broadcast(model) if every_class else weights_fit_broadcast(model, NAMED_WEIGHT_BYTES):
        return rows.withColumn("_salt", F.lit(0)), F.broadcast(weights.withColumn("_salt", F.lit(0)))
    return spread_hot_terms(model, rows, weights, row_ids)


def _by_class_number(weights: DataFrame, classes: DataFrame, keys, group_cols) -> DataFrame:
    """``weights`` (keys..., term, label, weight) as one row per term: group_cols..., term, weights by class number."""
    numbers = classes.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("label").alias("_label"), "class")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*keys, "label"]]
    few = classes.count() <= MAX_BROADCAST_CLASSES
    numbered = weights.join(F.broadcast(numbers) if few else numbers, same)
    entries = F.collect_list(F.struct("class", F.col("weight").cast("double")))
    return numbered.groupBy(*group_cols, "term").agg(F.map_from_entries(entries).alias("weights"))


def _counts_by_class_number(model: NaiveBayesModel, classes: DataFrame, group_cols) -> DataFrame:
    """The model's term counts as one row per term, written once per model to the shared folder."""
    known = model.__dict__.setdefault("_counts_by_class", {})
    grouping = tuple(group_cols)
    if grouping not in known:
        path = fresh_dir(model.spark, "counts-by-class")
        counts = model.term_counts.withColumnRenamed("n", "weight")
        _by_class_number(counts, classes, model.keys, group_cols).write.parquet(path)
        known[grouping] = model.spark.read.parquet(path)
    return known[grouping]


def _kept_together(docs: DataFrame, ids: list[str], n_classes: int) -> DataFrame:
    """``docs`` partitioned by their ids, so that their terms and scores are added up without another
    shuffle, in enough partitions that none has many more than ``SUMS_PER_TASK`` scores or ``TEXT_PER_TASK`` bytes."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    size = docs.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("_text")), F.lit(0)).alias("bytes")).first()
    tasks = max(size.n * n_classes / SUMS_PER_TASK, size.bytes / TEXT_PER_TASK)
    return docs.repartition(max(parallelism, math.ceil(tasks)), *ids)


def _class_ranges(model: NaiveBayesModel, classes: DataFrame, known_only: bool) -> list[tuple[int, int]]:
    """Ranges (first, last) of class numbers whose weights can be broadcast one range after the other.

    Empty if a class alone is over the bounds of ``limits`` or more than ``MAX_PASSES`` ranges are needed.
    """
    n_classes = classes.count()
    if vocabulary_weights_fit_broadcast(model) if known_only else weights_fit_broadcast(model):
        return [(1, n_classes)]
    if n_classes > MAX_BROADCAST_CLASSES:
        return []
    term_bytes = model.vocabulary().agg(F.avg(F.octet_length("term") + TERM_BYTES)).first()[0] or 0
    ranges, first, weights, terms = [], 1, 0, {}
    for row in classes.select("class", "n_terms", "vocab_size", F.array(*[F.col(k).cast("string") for k in model.keys]).alias("model")).orderBy("class").collect():
        own, of = row.vocab_size if known_only else row.n_terms, tuple(row.model)
        # Classes of one model share its terms.
        more = {**terms, of: min(row.vocab_size, terms.get(of, 0) + own)}
        if weights and not _within_bounds(weights + own, term_bytes * sum(more.values())):
            ranges.append((first, row["class"] - 1))
            first, weights, more = row["class"], 0, {of: own}
        weights, terms = weights + own, more
        if not _within_bounds(weights, term_bytes * sum(terms.values())):
            return []
    ranges.append((first, n_classes))
    return ranges if 1 < len(ranges) <= MAX_PASSES else []


def score_documents(
    model: NaiveBayesModel,
    docs: DataFrame,
    id_cols,
    text_col: str = "text",
    across_models: bool = False,
    known_only: bool = False,
    summary: Callable[[DataFrame], DataFrame] = lambda scores: scores,
) -> DataFrame:
    """Log score of every document with text under every candidate of its sub-model.

    ``docs`` must carry the model's key columns when the model has keys, and each
    document is scored by its own sub-model. With ``across_models`` the documents carry
    no keys and each one is scored by every sub-model; its text is still read and
    tokenised once. Returns keys..., ids..., candidate, score. Unknown terms are scored at
    1 / (T_c + V), or left out of the documents with ``known_only``; an empty document
    scores its log prior. A ``summary`` is returned instead as in ``scores_by_smoothing``.
    """

    def one_score(scores: DataFrame) -> DataFrame:
        return summary(scores.select(*model.keys, *_ids(id_cols), "candidate", F.col("scores")[0].alias("score")))

    return scores_by_smoothing(model, docs, id_cols, [model.smoothing], text_col, across_models, known_only, one_score)


def scores_by_smoothing(
    model: NaiveBayesModel,
    docs: DataFrame,
    id_cols,
    strengths: list[float],
    text_col: str = "text",
    across_models: bool = False,
    known_only: bool = False,
    summary: Callable[[DataFrame], DataFrame] = lambda scores: scores,
) -> DataFrame:
    """Like ``score_documents``, with the scores under each of the smoothing ``strengths`` in an array ``scores``.

    The text is read and tokenised once. Besides its terms, every document emits one sentinel
    term, which carries its length and meets every class. A term's weights are one row, a map by
    class number, so that models of many classes are small enough to broadcast. Then a document
    stays in one task, and nothing but its text is shuffled. A larger model takes several such
    passes, each with some of the classes. Only if a single class is too large, or too many passes
    would be needed, are the weights joined by a shuffle on the term.

    With a ``summary`` of scores per document, each pass's summary is returned instead of its scores.
    Several passes give a document several rows, which the caller has to combine.
    """
    passes = [summary(scores) for scores in _score_passes(model, docs, _ids(id_cols), strengths, text_col, across_models, known_only)]
    # Several are written one after the other, so that only one's weights are in memory.
    if len(passes) == 1:
        return passes[0]
    spark = passes[0].sparkSession
    work = fresh_dir(spark, "scores")
    for i, scores in enumerate(passes):
        scores.write.parquet(f"{work}/pass={i}")
    return spark.read.schema(passes[0].schema).parquet(*[f"{work}/pass={i}" for i in range(len(passes))])


def _score_passes(
    model: NaiveBayesModel, docs: DataFrame, ids: list[str], strengths: list[float], text_col: str, across_models: bool, known_only: bool
) -> list[DataFrame]:
    """The scores of ``scores_by_smoothing``, those of some classes in each table."""
    doc_keys = [] if across_models else model.keys
    classes = model.numbered_candidates(strengths)
    docs = docs.filter(F.col(text_col).isNotNull()).select(*doc_keys, *ids, F.col(text_col).alias("_text"))
    ranges = _class_ranges(model, classes, known_only)
    if len(ranges) < 2:
        return [_class_scores(model, docs, ids, strengths, doc_keys, classes, known_only, bool(ranges))]
    passes = []
    for first, last in ranges:
        some = classes.filter(F.col("class").between(first, last))
        own = docs.join(F.broadcast(some.select(*doc_keys).distinct()), doc_keys, "left_semi") if doc_keys else docs
        passes.append(_class_scores(model, own, ids, strengths, doc_keys, some, known_only, True, (first, last)))
    return passes


def _class_scores(
    model: NaiveBayesModel,
    docs: DataFrame,
    ids: list[str],
    strengths: list[float],
    doc_keys: list[str],
    classes: DataFrame,
    known_only: bool,
    broadcast: bool,
    numbers: tuple[int, int] | None = None,
) -> DataFrame:
    """Scores of ``docs`` (doc_keys..., ids..., _text) under ``classes``, which have the ``numbers`` from first to last (None: all)."""
    keys, n_classes = model.keys, classes.count()
    if broadcast:
        docs = _kept_together(docs, ids, n_classes)
    salts = 1 if broadcast else MAX_SALTS
    sentinel = F.concat(F.lit(SENTINEL_PREFIX), F.pmod(F.xxhash64(*doc_keys, *ids), F.lit(salts)).cast("string"))
    rows = docs.select(*doc_keys, *ids, tokens("_text", model.tokenizer).alias("_toks")).select(
        *doc_keys,
        *ids,
        F.size("_toks").cast("bigint").alias("n_tokens"),
        F.explode(F.concat(F.array(sentinel), F.col("_toks"))).alias("term"),
    )
    is_sentinel = F.col("term").startswith(SENTINEL_PREFIX)
    tf = rows.groupBy(*doc_keys, *ids, "term").agg(
        F.count(F.lit(1)).alias("tf"), F.sum(F.when(is_sentinel, F.col("n_tokens")).otherwise(0)).alias("n_tokens")
    )

    # For one strength the weights are ready to add up; for several they are counts.
    if known_only:
        likelihoods = vocabulary_weights(model).withColumnRenamed("log_likelihood", "weight")
        weights = _by_class_number(likelihoods, classes, keys, doc_keys)
    else:
        weights = _counts_by_class_number(model, model.numbered_candidates(strengths), doc_keys)
        if numbers:
            own = F.map_filter("weights", lambda number, _: number.between(*numbers))
            weights = weights.withColumn("weights", own).filter(F.size("weights") > 0)
        if len(strengths) == 1:
            log_counts = F.transform_values("weights", lambda _, n: F.log1p(n / F.lit(float(strengths[0]))))
            weights = weights.withColumn("weights", log_counts)
    no_weight = F.map_from_entries(F.collect_list(F.struct("class", F.lit(0.0)))).alias("weights")
    every_salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt")
    every_class = classes.groupBy(*doc_keys).agg(no_weight).select(*doc_keys, "weights", every_salt)
    every_class = every_class.select(*doc_keys, F.concat(F.lit(SENTINEL_PREFIX), F.col("_salt").cast("string")).alias("term"), "weights")
    weights = weights.unionByName(every_class)

    if broadcast:
        joined = tf.join(F.broadcast(weights), doc_keys + ["term"])
    else:
        tf, weights = spread_hot_terms(model, tf, weights, doc_keys + ids)
        joined = tf.join(weights, doc_keys + ["term", "_salt"])
    parts = joined.select(
        *doc_keys,
        *ids,
        "tf",
        "n_tokens",
        F.when(is_sentinel, F.col("tf")).otherwise(0).alias("n_docs"),
        F.explode("weights").alias("class", "weight"),
    )
    ready = known_only or len(strengths) == 1
    added = [F.col("weight") if ready else F.log1p(F.col("weight") / F.lit(float(a))) for a in strengths]
    sums = parts.groupBy(*doc_keys, *ids, "class").agg(
        F.sum("n_docs").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        *[F.sum(F.col("tf") * part).alias(f"_sum{i}") for i, part in enumerate(added)],
    )
    named = classes.select("class", *[k for k in keys if k not in doc_keys], F.col("label").alias("candidate"), "log_prior", "log_denominators")
    length = F.lit(0) if known_only else F.col("n_tokens")
    scores = [
        F.col(f"_sum{i}") + F.col("n_docs") * F.col("log_prior") - length * F.col("log_denominators")[i] for i in range(len(strengths))
    ]
    scored = sums.join(F.broadcast(named) if n_classes <= MAX_BROADCAST_CLASSES else named, "class")
    return scored.select(*keys, *ids, "candidate", F.array(*scores).alias("scores"))


def rank_key(score_col: str = "score", label_col: str = "candidate"):
    """Ordering for 'best first': score rounded to RANK_DECIMALS descending, then label."""
    return [F.round(F.col(score_col), RANK_DECIMALS).desc(), F.col(label_col).asc()]


def best_class(scores: DataFrame, id_cols, keys=(), label_col: str = "candidate", presence: DataFrame | None = None) -> DataFrame:
    """Top-1 candidate per document: ids..., best, score (unrounded).

    The winner has the greatest score rounded to RANK_DECIMALS; ties go to the smallest
    label in byte order. Computed as one aggregation with map-side partial results. Rows
    of ``presence`` (ids only) make every listed document appear, with nulls when it has
    no score.
    """
    ids, keys = _ids(id_cols), list(keys)
    order = F.struct(
        (-F.round(F.col("score"), RANK_DECIMALS)).alias("k"), F.col(label_col).alias("best"), F.col("score")
    )
    rows = scores.select(*keys, *ids, order.alias("_o"))
    if presence is not None:
        rows = rows.unionByName(presence.select(*keys, *ids, F.lit(None).cast(rows.schema["_o"].dataType).alias("_o")))
    return rows.groupBy(*keys, *ids).agg(F.min("_o").alias("_o")).select(*keys, *ids, "_o.best", "_o.score")


def predict(
    model: NaiveBayesModel,
    docs: DataFrame,
    id_cols,
    text_col: str = "text",
    across_models: bool = False,
    known_only: bool = False,
) -> DataFrame:
    """The most probable class of every document: ids..., predicted, score.

    Documents with null text (or whose sub-model has no candidate) get null predicted
    and score. ``id_cols`` may include columns that only ride along, such as the true
    label, as long as they are fixed per document. With ``across_models`` every
    document is predicted by every sub-model, and with ``known_only`` tokens outside the
    vocabulary are left out (see ``score_documents``).
    """
    ids, keys = _ids(id_cols), model.keys
    scores = score_documents(model, docs, ids, text_col, across_models, known_only, lambda scores: best_class(scores, ids, keys))
    presence = docs.select(*keys, *ids) if not across_models else _pair_with_models(model, docs.select(*ids), ids)
    best = best_class(scores, ids, keys, "best", presence)
    return best.withColumnRenamed("best", "predicted")


def _pair_with_models(model: NaiveBayesModel, rows: DataFrame, ids) -> DataFrame:
    """Every row once per sub-model (the model list is checked before it is broadcast)."""
    models = model.class_stats.select(*model.keys).distinct()
    return pair_with(rows, models, models.count(), small_id=model.keys[0], row_ids=ids)


def top_k(scores: DataFrame, id_cols, k: int = 3, keys=()) -> DataFrame:
    """The k best candidates per document, ranked from 1: ids..., rank, candidate, score."""
    from pyspark.sql import Window

    ids, keys = _ids(id_cols), list(keys)
    w = Window.partitionBy(*keys, *ids).orderBy(*rank_key())
    return (
        scores.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("rank") <= k)
        .select(*keys, *ids, "rank", "candidate", "score")
    )


def prediction_margin(scores: DataFrame, id_cols) -> DataFrame:
    """Best and runner-up candidate per document and the gap between their scores."""
    ids = _ids(id_cols)
    top = top_k(scores, ids, 2)
    return top.groupBy(*ids).agg(
        F.max(F.when(F.col("rank") == 1, F.col("candidate"))).alias("predicted"),
        F.max(F.when(F.col("rank") == 2, F.col("candidate"))).alias("runner_up"),
        (F.max(F.when(F.col("rank") == 1, F.col("score"))) - F.max(F.when(F.col("rank") == 2, F.col("score")))).alias(
            "margin"
        ),
    )


def class_posteriors(scores: DataFrame, id_cols) -> DataFrame:
    """Scores normalised per document with a max shift: exp(s - m) / sum exp(s' - m)."""
    from pyspark.sql import Window

    ids = _ids(id_cols)
    w = Window.partitionBy(*ids)
    shifted = scores.withColumn("_e", F.exp(F.col("score") - F.max("score").over(w)))
    return shifted.select(*ids, "candidate", (F.col("_e") / F.sum("_e").over(w)).alias("probability"))


def token_log_likelihoods(model: NaiveBayesModel, docs: DataFrame, id_col: str = "path", text_col: str = "text") -> DataFrame:
    """Per-token view of scoring: one row per (document, token position, candidate) with
    the token's log likelihood ln((n_ct + 1) / (T_c + V)), n_ct = 0 when unseen.

    Positions start at 1. This view is as large as tokens x classes and is meant for
    inspecting scores; ``score_documents`` computes the same sums without it. A term's
    likelihoods in all classes are looked up once, and each of its tokens then lists them.
    """
    keys = model.keys
    toks = docs.filter(F.col(text_col).isNotNull()).select(
        *keys, id_col, F.posexplode(tokens(text_col, model.tokenizer)).alias("pos", "term")
    ).select(*keys, id_col, (F.col("pos") + 1).cast("bigint").alias("position"), "term")
    # One row per sub-model: its candidates, and the log likelihood of an unseen term in each.
    listed = F.sort_array(F.collect_list(F.struct("label", (-F.col("log_denominator")).alias("unseen"))))
    classes = model.candidates().groupBy(*keys).agg(listed.alias("_c")).select(
        *keys, F.col("_c.label").alias("_candidates"), F.col("_c.unseen").alias("_unseen")
    )
    n = classes.count()
    seen = pair_with(class_counts_of_terms(model), classes, n, keys=keys, small_id="_candidates", row_ids=["term"])
    log_count = F.transform("_candidates", lambda label: F.coalesce(F.try_element_at("log_counts", label), F.lit(0.0)))
    likelihoods = F.zip_with(log_count, "_unseen", lambda count, unseen: count + unseen)
    weights = seen.select(*keys, "term", likelihoods.alias("_likelihoods"))
    toks, weights = ready_to_join(model, toks, weights, [*keys, id_col, "position"], every_class=True)
    known = toks.join(weights, keys + ["term", "_salt"], "left").drop("_salt")
    rows = pair_with(known, classes, n, keys=keys, small_id="_candidates", row_ids=[id_col, "position"])
    each = F.posexplode(F.coalesce("_likelihoods", "_unseen")).alias("_i", "log_likelihood")
    return rows.select(*keys, id_col, "position", "_candidates", "term", each).select(
        *keys, id_col, "position", F.get("_candidates", F.col("_i")).alias("candidate"), "term", "log_likelihood"
    )


def class_counts_of_terms(model: NaiveBayesModel) -> DataFrame:
    """(keys..., term, log_counts): ln(n_ct + 1) by class for each term, at most one entry per class."""
    entries = F.collect_list(F.struct("label", "log_count"))
    return model.term_weights().groupBy(*model.keys, "term").agg(F.map_from_entries(entries).alias("log_counts"))


def log_count_in(label_col: str) -> Column:
    """The entry of ``log_counts`` for a class; 0 for a term never seen in it."""
    return F.coalesce(F.try_element_at("log_counts", F.col(label_col)), F.lit(0.0))

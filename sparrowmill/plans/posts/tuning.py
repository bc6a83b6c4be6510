"""Tune the document frequency limits and smoothing of complement naive Bayes by cross-validation.

Posts are tokenised once, and all folds and limits are fitted in the same passes. Limits that select
the same vocabulary share a model, with each smoothing value evaluated as an additional column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, inline, when

from sparrowmill.functions.values import nested_literal
from sparrowmill.operators.metrics import class_scores
from sparrowmill.operators.naive_bayes import Complement, classify
from sparrowmill.operators.sampling import stratified_folds
from sparrowmill.operators.tfidf import (
    frequency_limits,
    idf,
    look_up_terms,
    vector_length,
)
from sparrowmill.plans.posts.classifiers import bayes_labels
from sparrowmill.plans.posts.corpus import Corpus
from sparrowmill.session import run_concurrently
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import create_literal_df

TIE_TOLERANCE = 1e-9


class Hyperparameters(NamedTuple):
    min_share: Decimal
    max_share: Decimal
    alpha: Decimal


class FoldFit(NamedTuple):
    """Configuration of one cross-validation model: held-out fold, training set size and doc_freq range."""

    held_out: int
    posts: int
    lowest: int
    highest: int


@dataclass(frozen=True)
class ParamGrid:
    min_shares: Sequence[str] = ("0", "0.005", "0.01")
    max_shares: Sequence[str] = ("1", "0.97", "0.95")
    alphas: Sequence[str] = ("0.1", "0.5", "1")
    folds: int = 3

    def settings(self) -> list[Hyperparameters]:
        return [
            Hyperparameters(*map(Decimal, values))
            for values in product(self.min_shares, self.max_shares, self.alphas)
        ]


def cross_validate(corpus: Corpus, grid: ParamGrid) -> dict[Hyperparameters, float]:
    """Return each parameter set's mean macro F1 over the non-empty folds, refitting vocabulary and IDF per fold."""
    posts = corpus.train_posts.select("post_id", "label", "counts")
    posts = posts.withColumn(
        "fold", stratified_folds(posts, "post_id", "label", grid.folds)
    )
    train_doc_freqs = array(
        *[count_if(col("fold") != fold) for fold in range(grid.folds)]
    )
    by_term = posts.select("fold", inline("counts")).groupBy("term")
    frequencies = checkpoint(by_term.agg(train_doc_freqs.alias("without")))
    posts_with_freqs, fold_sizes, max_doc_freqs = run_concurrently(
        posts.sparkSession,
        lambda: checkpoint(look_up_terms(posts, frequencies)),
        lambda: dict(posts.groupBy("fold").count().collect()),
        lambda: frequencies.agg(
            *[F.max(col("without")[fold]) for fold in range(grid.folds)]
        ).first(),
    )
    params_by_fit: dict[FoldFit, list[Hyperparameters]] = defaultdict(list)
    for params, fold in product(grid.settings(), sorted(fold_sizes)):
        train_size = corpus.train_size - fold_sizes[fold]
        min_freq, max_freq = frequency_limits(
            params.min_share, params.max_share, train_size
        )
        params_by_fit[
            FoldFit(fold, train_size, min_freq, min(max_freq, max_doc_freqs[fold] or 0))
        ].append(params)

    scores = _score_fits(
        list(params_by_fit), [Decimal(alpha) for alpha in grid.alphas], posts_with_freqs
    )
    fold_scores = defaultdict(list)
    for fit, param_sets in params_by_fit.items():
        for params in param_sets:
            fold_scores[params].append(scores[fit, params.alpha])
    return {params: fmean(values) for params, values in fold_scores.items()}


def _score_fits(
    fits: list[FoldFit], alphas: list[Decimal], posts: DataFrame
) -> dict[tuple[FoldFit, Decimal], float]:
    """Return the macro F1 on the held-out fold for each fit and alpha.

    Each term entry's ``without`` array holds its doc_freq excluding each fold, so all of a post's
    vectors can be computed without another join.
    """
    models = nested_literal(
        [{"model": index, **fit._asdict()} for index, fit in enumerate(fits)],
        "array<struct<model: int, held_out: int, posts: bigint, lowest: bigint, highest: bigint>>",
    )

    def compute_idf(entry: Column) -> Column:
        doc_freq = entry["without"][col("held_out")]
        in_vocabulary = doc_freq.between(col("lowest"), col("highest"))
        return when(in_vocabulary, idf(doc_freq, col("posts"))).otherwise(0.0)

    model_posts = posts.select("*", inline(models)).withColumn(
        "is_train", col("fold") != col("held_out")
    )
    entry = col("entry")
    weights = (
        model_posts.withColumn("length", vector_length(col("counts"), compute_idf))
        .withColumn("entry", explode("counts"))
        .where(compute_idf(entry) > 0)
        .withColumns(
            {
                "term": entry["term"],
                "weight": entry["count"] * compute_idf(entry) / col("length"),
            }
        )
    )
    variants = {
        f"alpha_{index}": Complement(float(alpha)) for index, alpha in enumerate(alphas)
    }
    wide_predictions = classify(model_posts, weights, "post_id", variants)
    predictions = wide_predictions.unpivot(
        ["model", "label"], list(variants), "variant", "predicted"
    )
    scores = class_scores(
        predictions, ["model", "variant"], "label", "predicted"
    ).collect()
    alpha_by_variant = dict(zip(variants, alphas))
    return {
        (fits[row.model], alpha_by_variant[row.variant]): row.macro_f1 for row in scores
    }


def refit_and_score(corpus: Corpus, params: Hyperparameters) -> float | None:
    """Refit on the full training set with ``params`` and return the macro F1 on the test set."""
    limits = frequency_limits(params.min_share, params.max_share, corpus.train_size)
    predictions = bayes_labels(
        checkpoint(corpus.vectors(limits)),
        {"predicted": Complement(float(params.alpha))},
    )
    return class_scores(predictions, [], "label", "predicted").first().macro_f1


def grid_search(corpus: Corpus, grid: ParamGrid = ParamGrid()) -> DataFrame:
    """Return one row of scores per parameter set, refitting the best and evaluating it on the test set.

    Ties are broken by smaller alpha, then by wider document frequency limits.
    """
    scores = cross_validate(corpus, grid)
    candidates = [
        params
        for params, score in scores.items()
        if score >= max(scores.values()) - TIE_TOLERANCE
    ]
    best = min(
        candidates,
        key=lambda params: (params.alpha, -params.max_share, params.min_share),
        default=None,
    )
    return create_literal_df(
        corpus.posts.sparkSession,
        [
            (
                *params,
                scores.get(params),
                params == best,
                refit_and_score(corpus, best) if params == best else None,
            )
            for params in grid.settings()
        ],
        "min_share decimal(4,3), max_share decimal(4,3), alpha decimal(4,3), "
        "cv_macro_f1 double, is_best boolean, test_macro_f1 double",
    )


def post_bayes_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cross-validated macro F1 for 27 complement naive Bayes parameter sets, and the best one's test score."""
    return grid_search(Corpus.stored(spark, data_dir))

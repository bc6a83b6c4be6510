"""Train and save a topic classifier with custom stop words, and use it to label raw posts."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline_outer,
    isnull,
    lit,
    ln,
    lower,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from sparrowmill.functions.arrays import argmax_label, term_counts
from sparrowmill.functions.text import message_body, terms
from sparrowmill.operators.joins import lookup_join
from sparrowmill.operators.tfidf import term_weights, weigh_terms
from sparrowmill.plans.posts.corpus import Corpus
from sparrowmill.sources.outputs import OutputFolder
from sparrowmill.sources.scratch import checkpoint

SMOOTHING = 1.0


def run_topic_training(
    raw_posts: DataFrame, stop_words: DataFrame, model_dir: str
) -> DataFrame:
    """Fit complement naive Bayes on the training posts, excluding the words in the ``line`` column of ``stop_words``.

    The stop word list can be any size. Saves and returns a single table with one row per stop word and one per
    vocabulary term. Vocabulary rows include the term's IDF and its total weight per label.
    """
    outputs = OutputFolder(raw_posts.sparkSession, model_dir)
    corpus = Corpus(raw_posts.where(col("split") == "train"), stop_words=())
    stop_terms = checkpoint(
        stop_words.select(lower("line").alias("term")).dropna().distinct()
    )
    vocabulary = checkpoint(
        corpus.vocabulary.select("term", "idf").join(stop_terms, "term", "left_anti")
    )
    weights = term_weights(
        weigh_terms(corpus.posts.select("post_id", "label", "counts"), vocabulary)
    )
    weight_sums = checkpoint(
        weights.groupBy("term", "label").agg(F.sum("weight").alias("mass"))
    )
    term_totals = weight_sums.groupBy("term").agg(
        F.sum("mass").alias("in_all"),
        map_from_entries(collect_list(struct("label", "mass"))).alias("in_label"),
    )
    model_terms = vocabulary.join(term_totals, "term").unionByName(
        stop_terms, allowMissingColumns=True
    )
    saved_terms = outputs.write("topic_terms", model_terms)
    label_weights = weight_sums.unionByName(
        corpus.posts.select("label"), allowMissingColumns=True
    )
    label_totals = sorted(
        label_weights.groupBy("label").agg(zeroifnull(F.sum("mass"))).collect()
    )
    outputs.save(
        "topic_model",
        {
            "terms": outputs.path_of("topic_terms"),
            "size": vocabulary.count(),
            "labels": label_totals,
        },
    )
    return saved_terms


def run_topic_labelling(raw_posts: DataFrame, model_dir: str) -> DataFrame:
    """Predict labels for posts (post_id, text) using only the saved model, and write them to ``model_dir``.

    Each post gets the label with the lowest complement log-likelihood (``fit``). Ties go to the smallest label.
    """
    spark = raw_posts.sparkSession
    outputs = OutputFolder(spark, model_dir)
    model = outputs.load("topic_model")
    label_totals = dict(model["labels"])
    weight = col("count") * col("idf")

    def score_complement(label: int) -> Column:
        complement_weight = col("in_all") - zeroifnull(
            try_element_at("in_label", lit(label))
        )
        smoothed_total = (
            sum(label_totals.values())
            - label_totals[label]
            + SMOOTHING * max(model["size"], 1)
        )
        log_prob = ln(complement_weight + SMOOTHING) - math.log(smoothed_total)
        return zeroifnull(F.sum(weight * log_prob) / sqrt(F.sum(weight * weight)))

    postings = checkpoint(
        raw_posts.select(
            "post_id", inline_outer(term_counts(terms(message_body(col("text")))))
        )
    )
    post_terms = lookup_join(
        postings,
        spark.read.parquet(model["terms"]).withColumn("is_listed", lit(True)),
        ["term"],
        "left",
    )
    is_stop_word = col("is_listed") & isnull("idf")
    scores = post_terms.groupBy("post_id").agg(
        zeroifnull(F.sum(when(is_stop_word, col("count"))))
        .cast("int")
        .alias("stopped_terms"),
        count("idf").cast("int").alias("known_terms"),
        array(*map(score_complement, label_totals)).cast("array<double>").alias("fits"),
    )
    labels = lit(list(label_totals)).cast("array<int>")
    predictions = scores.withColumn(
        "predicted_label", argmax_label(labels, transform("fits", lambda score: -score))
    )
    best_score = try_element_at(map_from_arrays(labels, "fits"), col("predicted_label"))
    return outputs.write(
        "topic_labels", predictions.withColumn("fit", best_score).drop("fits")
    )

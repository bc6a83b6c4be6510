"""Test that search and classifier shuffle volume scales with input size, not with the amount of computation."""

import uuid

import numpy as np
from sparrowmill.operators import dense_search
from sparrowmill.plans.posts import sql
from sparrowmill.sources.scratch import checkpoint
from sparrowmill.sources.tables import create_literal_df


def run_with_shuffle_count(spark, job_fn):
    """Run a job and return its result and the total number of shuffle records written by its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        result = job_fn().toArrow()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stages = {
        stage
        for job in jobs
        for stage in job.stageIds
        if sc.statusTracker().getStageInfo(stage)
    }
    return result, sum(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def count_stored_vector_tables(checkpoint_spy):
    return sum(
        "vector" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )


def test_word_vectors_are_not_replicated_to_every_probed_cell(spark):
    vectors = enumerate(np.random.default_rng(0).normal(size=(1000, 20)).tolist())
    vectors_df = create_literal_df(spark, vectors, "word int, vector array<double>")
    result, shuffle_records = run_with_shuffle_count(
        spark, lambda: dense_search.approximate_neighbours(vectors_df, 3)
    )
    assert len(result) == 1000 and 0 < shuffle_records < 20 * len(result)

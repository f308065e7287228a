"""Test the overhead and aggregated sums of distributed model training. All data is synthetic."""

import gc
from dataclasses import replace

import numpy as np
from pytest import approx

from tickvane.models import boosting

FEATURE_NAMES = ["a", "b", "c"]


def make_noisy_rows(spark, num_rows: int):
    features_df = spark.range(num_rows, numPartitions=2).selectExpr(
        *(f"rand({seed}) AS {name}" for seed, name in enumerate(FEATURE_NAMES))
    )
    return features_df.selectExpr("*", "int(a + rand(100) > 1) AS label")


def test_training_pass_freezes_most_worker_gc_objects(spark):
    tasks_rdd = spark.sparkContext.parallelize(range(2), 2)
    gc_counts_rdd = tasks_rdd.map(
        lambda task_id: (
            task_id,
            np.array([len(gc.get_objects()), gc.get_freeze_count()]),
        )
    )
    assert [
        tracked < frozen
        for tracked, frozen in boosting._summed(gc_counts_rdd, 2).values()
    ] == [True, True]

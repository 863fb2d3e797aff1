"""Results must not depend on block size, partitioning or arrival order."""

from __future__ import annotations

import tempfile

from helpers import assert_same_rows, spark_rows
from swaykit.operators import samples
from swaykit.plans.study import StudyPlan
from swaykit.streaming import ingest as streams


def test_block_size_does_not_change_samples(spark, data_dir):
    folder = f"{data_dir}/odd"
    plans = [StudyPlan(spark, folder, block_bits=b) for b in (1, 4, samples.DEFAULT_BLOCK_BITS)]
    results = [spark_rows(p.stored_samples) for p in plans]
    assert results[0] == results[1] == results[2]


def test_block_partials_equal_sums_over_samples(spark, data_dir):
    folder = f"{data_dir}/odd"
    for bits in (1, 3, samples.DEFAULT_BLOCK_BITS):
        plan = StudyPlan(spark, folder, block_bits=bits)
        direct = spark_rows(plan.path_metrics)
        summed = spark_rows(samples.trial_path_metrics(plan.samples, plan.dt))
        assert_same_rows(direct, summed)


def test_repartitioned_lines_give_the_same_samples(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plan = StudyPlan(spark, folder)
    shuffled = StudyPlan(spark, folder, lines=plan.lines.repartition(13))
    assert spark_rows(plan.samples) == spark_rows(shuffled.samples)


def test_path_length_is_translation_invariant(spark, data_dir):
    from pyspark.sql import functions as F
    folder = f"{data_dir}/sf0.001"
    plan = StudyPlan(spark, folder)
    moved = plan.lines.withColumn("fields", F.transform("fields", lambda v: v + F.lit(1000.0)))
    base = {r["trial_id"]: r["path_length"] for r in plan.path_metrics.collect()}
    other = {r["trial_id"]: r["path_length"]
             for r in StudyPlan(spark, folder, lines=moved).path_metrics.collect()}
    assert base.keys() == other.keys()
    for k, v in base.items():
        assert v != v or abs(v - other[k]) <= 1e-6 * max(1.0, abs(v))


def test_streaming_restart_adds_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="swaykit-stream-")
    first = spark_rows(streams.streaming_ingest(spark, folder, work_dir=work))
    again = spark_rows(streams.streaming_ingest(spark, folder, work_dir=work))
    batch = spark_rows(StudyPlan(spark, folder).stored_samples.select(*first and streams.SAMPLE_COLUMNS))
    assert first == again == batch

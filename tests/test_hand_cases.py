"""Small cases worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedpulse.operators.subsample import SampleTooLarge
from feedpulse.plans import aa, audience, catalog, experiments
from tests.helpers import DAY, experiment_rows, feed_rows, message_rows, ts


def acts(user, arm, likes, views):
    return [{"user_id": user, "exp_group": arm, "action": a, "post_id": i} for a, n in (("like", likes), ("view", views)) for i in range(n)]


def three_arms(spark):
    registry = experiment_rows(spark, [
        (1, "a", 1, "control", DAY, DAY), (1, "a", 2, "treatment", DAY, DAY), (1, "a", 3, "treatment", DAY, DAY),
        (2, "b", 7, "control", DAY, DAY), (2, "b", 8, "treatment", DAY, DAY),
    ])
    feed = feed_rows(spark, acts(1, 1, 1, 2) + acts(2, 1, 0, 2) + acts(3, 2, 1, 4) + acts(4, 3, 3, 4) + acts(5, 3, 1, 4))
    return feed, experiments.experiments_from_registry(registry)


def test_all_arms_and_empty_experiments_are_tested(spark):
    feed, exps = three_arms(spark)
    units = experiments.experiment_units(feed, exps)
    assert sorted((u.exp_group, u.user_id, u.ctr) for u in units.collect()) == [(1, 1, 0.5), (1, 2, 0.0), (2, 3, 0.25), (3, 4, 0.75), (3, 5, 0.25)]
    rows = experiments.welch_by_role(experiments.paired(units, exps), "ctr").collect()
    got = {(r.experiment_id, r.control, r.treatment): (r.n_control, r.n_treatment, r.mean_control, r.mean_treatment) for r in rows}
    assert got == {(1, 1, 2): (2, 1, 0.25, 0.25), (1, 1, 3): (2, 2, 0.25, 0.5), (2, 7, 8): (0, 0, None, None)}
    tests = experiments.deterministic_tests(experiments.paired(units, exps)).where("experiment_id = 2").collect()
    assert len(tests) == 5 and all((r.n_control, r.n_treatment, r.p_value) == (0, 0, None) for r in tests)
    with pytest.raises(ValueError, match="2 treatment arms"):
        _ = exps[0].treatment


def test_smoothed_ctr_by_hand(spark):
    feed, exps = three_arms(spark)
    rows = {r.user_id: r.smoothed_ctr for r in experiments.smoothed_ctr(experiments.experiment_units(feed, exps)).collect()}
    # arm 1 has 1 like in 4 views: (1 + 5 * 0.25) / (2 + 5)
    assert rows[1] == pytest.approx(2.25 / 7) and rows[2] == pytest.approx(1.25 / 7)


def test_equal_losses_share_a_rank(spark):
    day = dt.date(2024, 6, 8)
    rows = [{"user_id": u, "os": "a", "time": ts(day - dt.timedelta(days=1 + u % 7))} for u in range(8)] + [{"user_id": 1, "os": "a", "time": ts(day)}]
    rows += [{"user_id": 90, "os": "b", "time": ts(day - dt.timedelta(days=1))}]
    got = {r.dimension_value: (r.dau, r.loss_rank) for r in audience.audience_drop(feed_rows(spark, rows), day, ["os"]).collect()}
    assert got == {"a": (1, 1), "b": (0, 1)} or got["a"][1] == got["b"][1]


def test_empty_campaign_cohort_has_a_row(spark):
    rows = {r.cohort: r.users for r in audience.cohort_quality(feed_rows(spark, [{"user_id": 1}]), "tv", DAY, DAY).collect()}
    assert rows == {"campaign": 0, "other": 1}


def test_arm_without_eligible_units_fails(spark):
    units = spark.createDataFrame([(2, u, 0.5) for u in range(9)], "exp_group int, user_id long, ctr double")
    with pytest.raises(SampleTooLarge):
        aa.aa_pvalues_from_units(units, 2, 3, size=5, replicates=3, seed=1)


def test_registered_aa_jobs_at_small_size(spark, data_root):
    folder = f"{data_root}/sf0.01"
    samples = catalog.aa_subsamples(spark, folder, size=20, replicates=30, seed=1)
    sizes = samples.groupBy("exp_group", "replicate").agg(F.count_distinct("user_id").alias("n"), F.count(F.lit(1)).alias("m")).collect()
    assert len(sizes) == 60 and all(r.n == r.m == 20 for r in sizes)
    run = catalog.aa_test_run(spark, folder, size=20, replicates=30, seed=1).first()
    assert (run.sample_size, run.replicates, run.valid_pvalues) == (20, 30, 30)


def write_logs(spark, folder, feed):
    feed_rows(spark, feed).write.mode("overwrite").parquet(f"{folder}/feed_actions.parquet")
    message_rows(spark, [{"user_id": 4, "time": ts(DAY)}]).write.mode("overwrite").parquet(f"{folder}/message_actions.parquet")


def test_days_without_rows_replace_what_was_stored(spark, scratch):
    write_logs(spark, scratch, [{"user_id": 1}, {"user_id": 2, "time": ts(DAY + dt.timedelta(days=1))}])
    later = DAY + dt.timedelta(days=1)
    assert catalog.daily_slices_etl(spark, scratch, DAY + dt.timedelta(days=9)).count() == 0
    assert catalog.daily_slices_backfill(spark, scratch, DAY, later).where(F.col("event_date") == later).count() == 3
    write_logs(spark, scratch, [{"user_id": 1}])
    assert catalog.daily_slices_backfill(spark, scratch, DAY, later).where(F.col("event_date") == later).count() == 0


def test_corrected_rows_leave_no_old_copy(spark, scratch):
    write_logs(spark, scratch, [{"user_id": 1}, {"user_id": 2, "action": "wave"}])
    assert sorted(r.reject_reason is None for r in catalog.feed_actions_ingest(spark, scratch).collect()) == [False, True]
    write_logs(spark, scratch, [{"user_id": 1}, {"user_id": 2}])
    assert [r.reject_reason for r in catalog.feed_actions_ingest(spark, scratch).collect()] == [None, None]


def test_stream_counts_once_after_its_output_was_removed(spark, scratch):
    import shutil

    from feedpulse.session import dataset_tables
    from feedpulse.streaming import jobs

    write_logs(spark, scratch, [{"user_id": 1}])
    assert [r.messages for r in jobs.messenger_activity_stream(spark, scratch).collect()] == [1]
    shutil.rmtree(f"{dataset_tables(spark, scratch).removeprefix('file:')}/streams/messenger_activity/output")
    message_rows(spark, [{"user_id": 5, "time": ts(DAY)}]).write.mode("append").parquet(f"{scratch}/message_actions.parquet")
    assert [r.messages for r in jobs.messenger_activity_stream(spark, scratch, max_files_per_trigger=1).collect()] == [2]

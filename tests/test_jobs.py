"""Jobs without a SQL statement of their result: round trips, laws and statistical bounds."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.plans import aa, catalog, experiments, kpis, rerun, slices
from feedpulse.sources.logs import read_feed, read_messages


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_feed_report_round_trip(spark, sf):
    rep = catalog.feed_report(spark, sf).collect()
    assert len(rep) == 1
    r = rep[0]
    snap = catalog.feed_kpis(spark, sf).first()
    assert (r.observation_date, r.dau, r.likes, r.views, r.ctr) == (snap.observation_date, snap.dau, snap.likes, snap.views, snap.ctr)
    series = catalog.feed_kpi_series(spark, sf).collect()
    assert r.period_start == min(s.observation_date for s in series)
    assert r.period_end == max(s.observation_date for s in series)
    assert r.observation_date.strftime("%d/%m/%Y") in r.report_text
    again = catalog.feed_report(spark, sf).collect()
    assert [tuple(x) for x in again] == [tuple(r)]


def test_app_report_round_trip(spark, sf):
    r = catalog.app_report(spark, sf).first()
    f = catalog.feed_kpis_dod(spark, sf).first()
    m = catalog.messenger_kpis_dod(spark, sf).first()
    x = catalog.cross_service_dau_dod(spark, sf).first()
    assert (r.likes, r.likes_diff, r.views, r.views_diff, r.unique_posts, r.post_diff) == (
        f.likes, f.likes_diff, f.views, f.views_diff, f.unique_posts, f.post_diff)
    assert (r.messages_sent, r.messages_diff, r.dau, r.dau_diff) == (m.messages_sent, m.messages_diff, x.dau, x.dau_diff)
    assert r.period_end == r.observation_date


def test_empty_day_snapshot_has_one_row(spark, sf):
    feed = read_feed(spark, sf)
    r = kpis.feed_kpis(feed, "2030-01-02").collect()
    assert len(r) == 1 and (r[0].dau, r[0].likes, r[0].views, r[0].ctr) == (0, 0, 0, None)
    d = kpis.feed_kpis_dod(feed, "2030-01-02").first()
    assert d.likes == 0 and d.likes_diff is None


def test_daily_etl_rerun_replaces_only_its_day(spark, sf, scratch):
    feed, msgs = read_feed(spark, sf), read_messages(spark, sf)
    path = f"{scratch}/slices"
    day = catalog.latest_event_day(feed)
    prev = day - dt.timedelta(days=1)
    catalog.run_daily_etl(spark, sf, prev, path)
    first = catalog.run_daily_etl(spark, sf, day, path).count()
    second = catalog.run_daily_etl(spark, sf, day, path).count()
    table = spark.read.parquet(path)
    assert first == second == table.where(F.col("event_date") == day).count()
    assert table.where(F.col("event_date") == prev).count() == slices.daily_slices(feed, msgs, prev, prev).count()


def test_backfill_equals_union_of_single_days(spark, sf):
    feed, msgs = read_feed(spark, sf), read_messages(spark, sf)
    lo = dt.date(2024, 6, 10)
    hi = lo + dt.timedelta(days=2)
    ranged = {tuple(r) for r in slices.daily_slices(feed, msgs, lo, hi).collect()}
    singles = set()
    for k in range(3):
        d = lo + dt.timedelta(days=k)
        singles |= {tuple(r) for r in slices.daily_slices(feed, msgs, d, d).collect()}
    assert ranged == singles


def test_late_rerun_law(spark, sf, scratch):
    feed, msgs = read_feed(spark, sf), read_messages(spark, sf)
    mark = catalog.default_mark(spark, sf)
    out = rerun.rerun_late_days(spark, feed, msgs, mark, f"{scratch}/t", f"{scratch}/marks")
    days = rerun.affected_days(feed, msgs, mark)
    assert {r.event_date for r in out.collect()} == set(days)
    new_mark = rerun.last_mark(spark, f"{scratch}/marks")
    assert rerun.affected_days(feed, msgs, new_mark) == []
    again = rerun.rerun_late_days(spark, feed, msgs, new_mark, f"{scratch}/t", f"{scratch}/marks")
    assert again.count() == 0


def test_ingest_law_and_rerun(spark, sf):
    first = catalog.feed_actions_ingest(spark, sf)
    n = read_feed(spark, sf).count()
    assert first.count() == n
    reasons = {r.reject_reason for r in first.select("reject_reason").distinct().collect()}
    assert reasons <= {None, "missing_field", "bad_action"}
    assert catalog.feed_actions_ingest(spark, sf).count() == n
    m = catalog.message_actions_ingest(spark, sf)
    assert m.count() == read_messages(spark, sf).count()
    assert m.where(F.col("receiver_id").isNull()).select("reject_reason").distinct().collect()[0][0] == "missing_receiver"


def test_dedup_law(spark, sf):
    d = catalog.feed_actions_dedup(spark, sf)
    assert d.agg(F.sum("deliveries")).first()[0] == read_feed(spark, sf).count()
    keys = [c for c in d.columns if c not in ("received_at", "deliveries")]
    assert d.count() == d.select(*keys).distinct().count()


def test_experiment_tests_all_matches_single_jobs(spark, sf):
    allx = {(r.experiment_id, r.test): r for r in catalog.experiment_tests_all(spark, sf).collect()}
    assert len(allx) == 15
    w = catalog.welch_ttest_ctr(spark, sf).first()
    assert allx[(2, "welch_ctr")].statistic == pytest.approx(w.t)
    assert allx[(2, "welch_ctr")].p_value == pytest.approx(w.p_value)
    mw = catalog.mann_whitney_ctr(spark, sf).first()
    assert allx[(2, "mann_whitney_ctr")].statistic == pytest.approx(mw.u)
    b = catalog.bucket_mann_whitney(spark, sf).first()
    assert allx[(2, "mann_whitney_bucket_ctr")].p_value == pytest.approx(b.p_value)


def test_ab_test_run_rows(spark, sf):
    rows = {r.test: r for r in catalog.ab_test_run(spark, sf).collect()}
    assert set(rows) == set(experiments.TEST_NAMES) | {"bootstrap_ctr"}
    s = catalog.smoothed_ttest(spark, sf).first()
    assert rows["welch_smoothed_ctr"].statistic == pytest.approx(s.t)
    boot = rows["bootstrap_ctr"]
    assert boot.statistic is None and boot.ci_low < boot.ci_high
    assert boot.reject == (boot.ci_low > 0 or boot.ci_high < 0)


def test_poisson_bootstrap_against_numpy(spark, sf):
    """Replicate CTRs agree in mean and spread with a NumPy bootstrap using true Poisson(1) weights."""
    units = catalog._ab_units(spark, sf).persist()
    reps = catalog.poisson_bootstrap(spark, sf).collect()
    r = 2000
    assert len(reps) == 2 * r
    assert {(x.exp_group, x.replicate) for x in reps} == {(a, k) for a in (1, 2) for k in range(1, r + 1)}
    rng = np.random.default_rng(0)
    for arm in (1, 2):
        vals = np.array([x.ctr for x in reps if x.exp_group == arm])
        lk = np.array([(u.likes, u.views) for u in units.where(F.col("exp_group") == arm).collect()], dtype=float)
        w = rng.poisson(1.0, (20000, len(lk)))
        ref = (w @ lk[:, 0]) / (w @ lk[:, 1])
        s = vals.std(ddof=1)
        assert abs(vals.mean() - ref.mean()) <= 4 * s / math.sqrt(r) + 4 * ref.std() / math.sqrt(len(ref))
        assert abs(s - ref.std()) <= 0.1 * ref.std()
        g = lk[:, 0].sum() / lk[:, 1].sum()
        se = math.sqrt(((lk[:, 0] - g * lk[:, 1]) ** 2).sum()) / lk[:, 1].sum()
        assert abs(s - se) <= 0.2 * se
    units.unpersist()


def _aa_units(spark, n_per_arm=800, seed=1):
    # made-up experiment units for the test: CTR noise identical in both arms
    rng = random.Random(seed)
    rows = []
    for arm in (2, 3):
        for u in range(n_per_arm):
            views = rng.randint(1, 40)
            likes = sum(rng.random() < 0.2 for _ in range(views))
            rows.append((arm, arm * 100000 + u, likes, views, likes / views))
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double")


def test_aa_false_positive_rate_and_uniform_pvalues(spark):
    units = _aa_units(spark)
    r = 1500
    pv1 = aa.aa_pvalues_from_units(units, 2, 3, size=300, replicates=r, seed=5).persist()
    fpr = aa.false_positive_rate(pv1).first()
    assert fpr.replicates == r and fpr.valid == r
    assert fpr.fpr_percent == round(100 * fpr.rejected / fpr.valid, 2)
    hist = aa.pvalue_histogram(pv1).collect()
    assert len(hist) == 50 and sum(h.pvalues for h in hist) == r
    a = np.sort([x.p_value for x in pv1.collect()])
    b = np.sort([x.p_value for x in aa.aa_pvalues_from_units(units, 2, 3, size=300, replicates=r, seed=99).collect()])
    grid = np.linspace(0, 1, 201)
    gap = max(abs(np.searchsorted(a, g, side="right") / r - np.searchsorted(b, g, side="right") / r) for g in grid)
    assert gap < 0.07


def test_aa_moments_equal_sample_rows(spark):
    units = _aa_units(spark, 600, seed=2)
    via_rows = aa.aa_pvalues(aa.aa_subsamples(units, 200, 40, 3), 2, 3)
    via_moments = aa.aa_pvalues_from_units(units, 2, 3, 200, 40, 3)
    a = {x.replicate: x.p_value for x in via_rows.collect()}
    b = {x.replicate: x.p_value for x in via_moments.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-6) for k in a)


@pytest.mark.parametrize("size", [20, 280, 300])
def test_samples_of_equal_values_have_no_pvalue(spark, size):
    """Arms where nearly everyone has CTR 0 (or another value): some samples hold one value only."""
    rows = [(arm, arm * 1000 + u, common if u >= 12 else 0.1 * u) for arm, common in ((2, 0.0), (3, 0.3)) for u in range(300)]
    units = spark.createDataFrame(rows, "exp_group int, user_id long, ctr double")
    via_rows = {x.replicate: x.p_value for x in aa.aa_pvalues(aa.aa_subsamples(units, size, 60, 3), 2, 3).collect()}
    via_moments = {x.replicate: x.p_value for x in aa.aa_pvalues_from_units(units, 2, 3, size, 60, 3).collect()}
    assert via_rows.keys() == via_moments.keys() and len(via_rows) == 60
    assert [k for k, p in via_rows.items() if p is None] == [k for k in via_rows if via_moments[k] is None]
    assert size != 20 or 0 < sum(p is None for p in via_rows.values()) < 60
    same = units.withColumn("ctr", F.lit(0.7) * 1.1)
    assert all(x.p_value is None for x in aa.aa_pvalues_from_units(same, 2, 3, size, 10, 3).collect())


def test_no_experiments_give_no_rows(spark, sf):
    from feedpulse.plans import monitoring

    feed, messages = catalog._logs(spark, sf)
    assert experiments.experiment_units(feed, []).count() == 0
    assert monitoring.experiment_guardrails(feed, messages, []).count() == 0


def test_power_grows_with_lift(spark):
    units = _aa_units(spark, 700, seed=4)
    rows = sorted(aa.power_check(units, 2, 3, lifts=(0.0, 0.2), size=300, replicates=200, seed=1).collect())
    assert rows[0].lift == 0.0 and rows[1].power > rows[0].power


def test_experiments_are_computed_independently(spark, sf):
    from feedpulse.sources.logs import read_experiments

    feed = read_feed(spark, sf)
    exps = experiments.experiments_from_registry(read_experiments(spark, sf))
    together = {(r.experiment_id, r.test): (r.n_control, r.statistic, r.p_value)
                for r in experiments.deterministic_tests(experiments.paired(experiments.experiment_units(feed, exps), exps)).collect()}
    for e in exps:
        alone = experiments.deterministic_tests(experiments.paired(experiments.experiment_units(feed, [e]), [e])).collect()
        for r in alone:
            n, stat, p = together[(e.experiment_id, r.test)]
            assert n == r.n_control
            assert (stat is None and r.statistic is None) or stat == pytest.approx(r.statistic)
            assert (p is None and r.p_value is None) or p == pytest.approx(r.p_value)


def test_registry_overlap_counts_units_in_each_experiment(spark):
    from tests.helpers import experiment_rows, feed_rows, ts

    d = dt.date(2024, 6, 1)
    # made-up registry: two experiments sharing arm 1 and the same day
    reg = experiment_rows(spark, [
        (1, "a", 1, "control", d, d), (1, "a", 2, "treatment", d, d),
        (2, "b", 1, "control", d, d), (2, "b", 3, "treatment", d, d),
    ])
    feed = feed_rows(spark, [{"user_id": 5, "exp_group": 1, "time": ts(d)}, {"user_id": 6, "exp_group": 3, "time": ts(d)}])
    units = experiments.experiment_units(feed, experiments.experiments_from_registry(reg)).collect()
    assert sorted((u.experiment_id, u.user_id) for u in units) == [(1, 5), (2, 5), (2, 6)]

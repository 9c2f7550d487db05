"""Distributed operators against brute-force versions on small built inputs."""

import random

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from feedpulse.functions.hashing import poisson1, uniform01, xxh64_bucket
from feedpulse.operators.bootstrap import poisson_bootstrap
from feedpulse.operators.describe import describe_by, exact_quantiles
from feedpulse.operators.histogram import shared_edge_histogram
from feedpulse.operators.ranks import dense_index, exclusive_prefix_sum, mid_ranks
from feedpulse.operators.subsample import SampleTooLarge, subsample_without_replacement


def test_xxh64_matches_xxhash_library(spark):
    ids = [0, 1, 2, 7, 123456789012345, 2**63 - 1, -1, -(2**63)]
    want = [xxhash.xxh64_intdigest(i.to_bytes(8, "little", signed=True), seed=0) for i in ids]
    df = spark.createDataFrame([(i,) for i in ids] + [(None,)], "user_id long")
    got = {r.user_id: r.b for r in df.select("user_id", xxh64_bucket("user_id", 50).alias("b")).collect()}
    assert got[None] is None
    assert [got[i] for i in ids] == [w % 50 for w in want]


@pytest.mark.parametrize("ranges", [1, 4])
def test_exclusive_prefix_sum_brute_force(spark, ranges):
    rng = random.Random(3)
    rows = [(g, float(v), rng.randint(0, 9)) for g in (1, 2) for v in rng.sample(range(1000), 60)]
    df = spark.createDataFrame(rows, "g int, v double, c long")
    out = {(r.g, r.v): r.c_below for r in exclusive_prefix_sum(df, "v", ["c"], ["g"], ranges=ranges).collect()}
    for g, v, _ in rows:
        assert out[(g, v)] == sum(c for gg, vv, c in rows if gg == g and vv < v)


@pytest.mark.parametrize("ranges", [1, 3])
def test_mid_ranks_match_pandas(spark, ranges):
    rng = random.Random(5)
    vals = [rng.choice([0.0, 0.1, 0.25, 0.5, 1.0, None]) for _ in range(80)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r.id: r.mid_rank for r in mid_ranks(df, "v", ranges=ranges).collect()}
    s = pd.Series([v for v in vals if v is not None])
    ids = [i for i, v in enumerate(vals) if v is not None]
    want = dict(zip(ids, s.rank(method="average")))
    assert got == pytest.approx(want)
    n = len(ids)
    assert sum(got.values()) == pytest.approx(n * (n + 1) / 2)


@pytest.mark.parametrize("ranges", [1, 5])
def test_dense_index_is_a_bijection(spark, ranges):
    df = spark.createDataFrame([(g, u) for g in (1, 2) for u in range(g * 1000, g * 1000 + 37 * g)], "g int, u long")
    rows = dense_index(df, "u", ["g"], ranges=ranges).collect()
    for g in (1, 2):
        idx = sorted(r.idx for r in rows if r.g == g)
        assert idx == list(range(37 * g))
    again = {(r.g, r.u): r.idx for r in dense_index(df.repartition(7), "u", ["g"], ranges=ranges).collect()}
    assert again == {(r.g, r.u): r.idx for r in rows}


@pytest.mark.parametrize("ranges", [1, 3])
def test_exact_quantiles_linear_interpolation(spark, ranges):
    rng = random.Random(9)
    rows = [(g, float(rng.randint(0, 20))) for g in (1, 2) for _ in range(31 + g)] + [(1, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.q25, r.q50, r.q75) for r in exact_quantiles(df, "v", ["g"], [0.25, 0.5, 0.75], ranges=ranges).collect()}
    for g in (1, 2):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g] == pytest.approx(tuple(np.percentile(vals, [25, 50, 75])))


def test_describe_by(spark):
    df = spark.createDataFrame([(1, 1.0, 2), (1, 3.0, 4), (1, None, 6), (2, 5.0, 1)], "g int, a double, b long")
    rows = {(r.g, r.metric): r for r in describe_by(df, ["a", "b"], ["g"]).collect()}
    r = rows[(1, "a")]
    assert (r["count"], r["mean"], r["min"], r["max"], r["p50"]) == (2, 2.0, 1.0, 3.0, 2.0)
    assert r["std"] == pytest.approx(np.std([1.0, 3.0], ddof=1))
    assert rows[(2, "a")]["std"] is None


def test_histogram_edges_and_empty_bins(spark):
    vals = [0.0, 0.1, 0.2, 0.2, 1.0, None]
    df = spark.createDataFrame([(g, v) for g in (1, None) for v in vals] + [(3, None)], "g int, v double")
    h = shared_edge_histogram(df, "v", ["g"], bins=5).collect()
    assert len(h) == 15
    by = {(r.g, r.bin): r.units for r in h}
    assert by[(1, 0)] == 2 and by[(1, 1)] == 2 and by[(1, 4)] == 1 and by[(None, 4)] == 1
    assert sum(by[(3, b)] for b in range(5)) == 0
    for r in h:
        assert r.bin_low == pytest.approx(r.bin * 0.2) and r.bin_high == pytest.approx((r.bin + 1) * 0.2)


def test_poisson_draws_and_reproducibility(spark):
    df = spark.range(20000).select(poisson1(uniform01(1, F.col("id"))).alias("w"))
    stats = df.agg(F.avg("w").alias("m"), F.var_samp("w").alias("v")).first()
    assert stats.m == pytest.approx(1.0, abs=0.03) and stats.v == pytest.approx(1.0, abs=0.05)
    units = spark.createDataFrame(
        [(a, u, u % 3, 5 + u % 4) for a in (1, 2) for u in range(40)], "exp_group int, user_id long, likes long, views long"
    )
    one = {(r.exp_group, r.replicate): r.ctr for r in poisson_bootstrap(units, replicates=50, seed=3).collect()}
    two = {(r.exp_group, r.replicate): r.ctr for r in poisson_bootstrap(units.repartition(5), replicates=50, seed=3).collect()}
    assert one == two and len(one) == 100


def test_bootstrap_of_alike_units_has_the_spread_of_single_draws(spark):
    units = spark.range(30_000).selectExpr("1 AS exp_group", "id AS user_id", "if(id % 4 = 0, 1L, 0L) AS likes", "if(id % 7 = 0, 0L, 2L) AS views")
    ctr = [r.ctr for r in poisson_bootstrap(units, replicates=3000, seed=1).collect()]
    rows = [((i % 4 == 0) * 1, (i % 7 != 0) * 2) for i in range(30_000)]
    likes, views = map(sum, zip(*rows))
    g = likes / views
    error = sum((a - g * b) ** 2 for a, b in rows) ** 0.5 / views
    mean = sum(ctr) / len(ctr)
    assert mean == pytest.approx(g, abs=4 * error / 3000**0.5)
    assert (sum((x - mean) ** 2 for x in ctr) / 2999) ** 0.5 == pytest.approx(error, rel=0.06)
    unseen = spark.createDataFrame([(1, 5, None, 0)], "exp_group int, user_id long, likes long, views long")
    assert [r.ctr for r in poisson_bootstrap(unseen, replicates=3).collect()] == [None] * 3


@pytest.mark.parametrize("n,size", [(40, 5), (40, 30), (12, 12)])
def test_subsample_without_replacement(spark, n, size):
    units = spark.createDataFrame([(a, a * 1000 + u) for a in (2, 3) for u in range(n)], "exp_group int, user_id long")
    s = subsample_without_replacement(units, size=size, replicates=60, seed=4).collect()
    groups = {}
    for r in s:
        groups.setdefault((r.exp_group, r.replicate), []).append(r.user_id)
    assert len(groups) == 120
    for (a, _), users in groups.items():
        assert len(users) == size == len(set(users))
        assert all(a * 1000 <= u < a * 1000 + n for u in users)
    again = subsample_without_replacement(units.repartition(3), size=size, replicates=60, seed=4).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, s))


def test_subsample_inclusion_is_uniform(spark):
    n, size, reps = 30, 10, 600
    units = spark.createDataFrame([(1, u) for u in range(n)], "exp_group int, user_id long")
    counts = (
        subsample_without_replacement(units, size=size, replicates=reps, seed=8)
        .groupBy("user_id").count().collect()
    )
    mean = reps * size / n
    sd = (reps * (size / n) * (1 - size / n)) ** 0.5
    assert len(counts) == n
    assert all(abs(r["count"] - mean) < 5 * sd for r in counts)


def test_subsample_fails_when_arm_too_small(spark):
    units = spark.createDataFrame([(1, u) for u in range(5)], "exp_group int, user_id long")
    with pytest.raises(SampleTooLarge):
        subsample_without_replacement(units, size=6, replicates=2, seed=1)


@pytest.mark.parametrize("n,size", [(40, 5), (40, 30), (12, 12)])
def test_subsample_moments_equal_sample_rows(spark, n, size):
    from feedpulse.operators.subsample import subsample_moments

    rng = random.Random(n + size)
    units = spark.createDataFrame(
        [(a, a * 1000 + u, rng.random()) for a in (2, 3) for u in range(n)], "exp_group int, user_id long, ctr double"
    )
    rows = subsample_without_replacement(units, size=size, replicates=25, seed=6, keep_cols=["ctr"])
    want = {
        (r.exp_group, r.replicate): (r.n, r.m, r.v)
        for r in rows.groupBy("exp_group", "replicate").agg(
            F.count("ctr").alias("n"), F.avg("ctr").alias("m"), F.var_samp("ctr").alias("v")
        ).collect()
    }
    got = {(r.exp_group, r.replicate): (r.n, r.mean, r.variance)
           for r in subsample_moments(units, "ctr", size=size, replicates=25, seed=6).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9)
        assert got[k][2] == pytest.approx(want[k][2], rel=1e-7)

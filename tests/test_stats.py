"""Test statistics against hand-computed values and their algebraic laws."""

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.stats import normal_two_sided_p, student_t_two_sided_p
from feedpulse.operators.mann_whitney import mann_whitney

LIKES_1 = [1, 2, 2, 3, 4]
LIKES_2 = [2, 4, 5, 6, 8]


@pytest.fixture()
def hand_units(spark):
    rows = [(1, i, l, 10, l / 10) for i, l in enumerate(LIKES_1)] + [(2, 10 + i, l, 10, l / 10) for i, l in enumerate(LIKES_2)]
    return spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long, ctr double")


def test_student_t_tail(spark):
    r = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("p")).first()
    assert r.p == pytest.approx(0.073388, abs=1e-6)


def test_normal_tail(spark):
    r = spark.range(1).select(normal_two_sided_p(F.lit(1.959963985)).alias("p")).first()
    assert r.p == pytest.approx(0.05, abs=1e-8)


def test_mann_whitney_hand_case(hand_units):
    r = mann_whitney(hand_units, "likes", "exp_group", 1, 2).first()
    assert r.u == pytest.approx(3.5)
    assert r.z == pytest.approx(1.803122, abs=1e-6)
    assert r.p_value == pytest.approx(0.071369, abs=1e-6)


@pytest.mark.parametrize("ranges", [1, 3])
def test_mann_whitney_law_u_plus_u(hand_units, ranges):
    a = mann_whitney(hand_units, "ctr", "exp_group", 1, 2, ranges=ranges).first()
    b = mann_whitney(hand_units, "ctr", "exp_group", 2, 1, ranges=ranges).first()
    assert a.u + b.u == pytest.approx(a.n_control * a.n_treatment)
    assert a.p_value == pytest.approx(b.p_value)


def test_mann_whitney_empty_arm(spark):
    df = spark.createDataFrame([(1, 0.1), (1, 0.2)], "g int, v double")
    r = mann_whitney(df, "v", "g", 1, 2).first()
    assert r.u is None and r.p_value is None and r.n_treatment == 0

"""Property tests: the distributed statistics equal straightforward Python versions."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedpulse.operators.mann_whitney import mann_whitney

values = st.lists(st.sampled_from([0.0, 0.1, 0.2, 0.25, 0.5, 0.75, 1.0, 1.5]), min_size=0, max_size=12)


def welch_py(a, b):
    if len(a) < 2 or len(b) < 2:
        return None
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    va = sum((x - ma) ** 2 for x in a) / (len(a) - 1)
    vb = sum((x - mb) ** 2 for x in b) / (len(b) - 1)
    if va == 0 and vb == 0:
        return None
    qa, qb = va / len(a), vb / len(b)
    return (ma - mb) / math.sqrt(qa + qb), (qa + qb) ** 2 / (qa**2 / (len(a) - 1) + qb**2 / (len(b) - 1))


def mw_py(a, b):
    if not a or not b:
        return None
    u = sum(sum(1.0 for y in b if y < x) + 0.5 * sum(1.0 for y in b if y == x) for x in a)
    n1, n2 = len(a), len(b)
    n = n1 + n2
    ties = {}
    for x in a + b:
        ties[x] = ties.get(x, 0) + 1
    t = sum(c**3 - c for c in ties.values())
    s2 = n1 * n2 / 12 * (n + 1 - t / (n * (n - 1)))
    if s2 <= 0:
        return None
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(s2)
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def _frame(spark, a, b):
    rows = [(1, x) for x in a] + [(2, x) for x in b]
    return spark.createDataFrame(rows, "g int, v double")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=values, b=values)
def test_mann_whitney_equals_python(spark, a, b):
    got = mann_whitney(_frame(spark, a, b), "v", "g", 1, 2, ranges=2).first()
    want = mw_py(a, b)
    if want is None:
        assert got.u is None and got.p_value is None
    else:
        assert got.u == pytest.approx(want[0])
        assert got.z == pytest.approx(want[1], rel=1e-9, abs=1e-12)
        assert got.p_value == pytest.approx(want[2], rel=1e-9, abs=1e-12)


hist_values = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.sampled_from([0.0, 0.02, 0.1, 0.3, 1 / 3, 0.5, 0.98, 1.0, 1.25]))),
    min_size=1, max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=hist_values)
def test_histogram_equals_brute_force(spark, rows):
    from feedpulse.operators.histogram import shared_edge_histogram

    bins = 5
    df = spark.createDataFrame(rows, "g int, v double")
    got = {(r.g, r.bin): (r.units, r.bin_low, r.bin_high) for r in shared_edge_histogram(df, "v", ["g"], bins=bins).collect()}
    present = [v for _, v in rows if v is not None]
    groups = {g for g, _ in rows}
    assert {g for g, _ in got} == groups and len(got) == bins * len(groups)
    if not present:
        assert all(c == 0 for c, _, _ in got.values())
        return
    h = max(present)
    for g in groups:
        for b in range(bins):
            lo, hi = h * b / bins, h * (b + 1) / bins
            want = sum(
                1 for gg, v in rows
                if gg == g and v is not None and (lo <= v < hi or (b == bins - 1 and v == h))
            )
            count, blo, bhi = got[(g, b)]
            assert count == want
            assert blo == pytest.approx(lo) and bhi == pytest.approx(hi)

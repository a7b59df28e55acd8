"""IEEE semantics of the column functions, checked against NumPy on small rows
that include NaN, infinities, signed zeros and ties."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.functions import arrays as A

SPECIAL = [0.0, -0.0, 1.0, -1.0, 2.5, -3.0, 3.0, 1e-300, 7.0, float("nan"), float("inf"), float("-inf")]


def _pairs():
    return [(a, b) for a in SPECIAL for b in SPECIAL]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-12 * max(abs(a), abs(b))


def test_divide_matches_numpy_with_positive_zero_divisor(spark):
    df = spark.createDataFrame(_pairs(), "a double, b double")
    got = df.select("a", "b", A.ieee_divide(F.col("a"), F.col("b")).alias("q")).collect()
    with np.errstate(all="ignore"):
        for r in got:
            b = 0.0 if r.b == 0 else r.b  # a -0.0 divisor counts as 0.0
            assert _same(r.q, float(np.float64(r.a) / np.float64(b))), (r.a, r.b, r.q)


def test_pow_of_absolute_value(spark):
    df = spark.createDataFrame(_pairs(), "a double, b double")
    got = df.select("a", "b", A.ieee_pow(F.abs("a"), F.col("b")).alias("p")).collect()
    with np.errstate(all="ignore"):
        for r in got:
            assert _same(r.p, float(np.power(abs(r.a), r.b))), (r.a, r.b, r.p)


@pytest.mark.parametrize("d", [2.0, -2.0, 0.5, 3.0])
def test_floor_remainder_has_sign_of_divisor(spark, d):
    vals = [-3.0, 3.0, -4.0, 4.0, 0.0, -0.0, 2.5, -2.5, 7.25, float("nan"), float("inf")]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = df.select("x", A.floor_remainder(F.col("x"), d).alias("r")).collect()
    with np.errstate(all="ignore"):
        for r in got:
            want = float(np.mod(r.x, d)) + 0.0
            assert _same(r.r, want), (r.x, d, r.r, want)
            if not math.isnan(r.r) and r.r != 0:
                assert (r.r > 0) == (d > 0) and abs(r.r) < abs(d)


def test_round_half_matches_numpy_float16(spark):
    rng = np.random.default_rng(7)
    vals = list(rng.normal(0, 50, 400)) + list(rng.normal(0, 1e-5, 200)) + [
        65504.0, 65519.99, 65520.0, -65520.0, 70000.0, 2.0 ** -24, 2.0 ** -25, 3 * 2.0 ** -26,
        1.0 + 2.0 ** -11, 1.0 + 3 * 2.0 ** -11, 0.0, -0.0, float("nan"), float("inf"), 2048.5, 2049.0]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    got = df.select("x", A.round_half(F.col("x")).cast("float").alias("h")).collect()
    for r in got:
        want = float(np.float64(r.x).astype(np.float16))
        assert _same(r.h, want), (r.x, r.h, want)


def test_comparisons_are_false_for_nan(spark):
    df = spark.createDataFrame([(float("nan"), 0.0), (1.0, float("nan")), (-0.0, 0.0), (2.0, 2.0)], "a double, b double")
    got = df.select(A.gt(F.col("a"), 0).alias("gt"), A.lt(F.col("a"), 5).alias("lt"),
                    A.eq(F.col("a"), F.col("b")).alias("eq")).collect()
    assert [tuple(r) for r in got] == [(False, False, False), (True, True, False), (False, True, True),
                                       (True, True, True)]


def test_argmax_argmin_ties_and_nan(spark):
    rows = [([1.0, 3.0, 3.0, 2.0],), ([5.0, float("nan"), 9.0, float("nan")],), ([-0.0, 0.0, -1.0, -1.0],),
            ([float("inf"), 1.0, float("-inf"), float("-inf")],)]
    df = spark.createDataFrame(rows, "v array<double>")
    got = df.select(A.argmax_first(F.col("v")).alias("mx"), A.argmin_first(F.col("v")).alias("mn")).collect()
    assert [(r.mx, r.mn) for r in got] == [(1, 0), (1, 1), (0, 2), (0, 2)]


def test_logsumexp_is_stable_near_plus_minus_1000(spark):
    df = spark.createDataFrame([([1000.0, 999.0, -1000.0],), ([-1000.0, -1001.0, -1002.0],)], "z array<double>")
    got = [r[0] for r in df.select(A.logsumexp(F.col("z"))).collect()]
    for r, z in zip(got, ([1000.0, 999.0, -1000.0], [-1000.0, -1001.0, -1002.0])):
        m = max(z)
        want = m + math.log(sum(math.exp(t - m) for t in z))
        assert abs(r - want) < 1e-9


def test_sigmoid_saturates_and_keeps_nan(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (-800.0,), (float("nan"),), (0.0,)], "x double")
    got = [r[0] for r in df.select(A.sigmoid(F.col("x"))).collect()]
    assert got[0] == 1.0 and got[1] == 0.0 and 0.0 <= got[2] < 1e-300 and math.isnan(got[3]) and got[4] == 0.5


def test_clamp_keeps_nan_and_is_idempotent(spark):
    df = spark.createDataFrame([(float("nan"),), (-1.0,), (2.0,)], "x double")
    once = df.select(A.clamp_min(F.col("x"), 0.0).alias("x"))
    twice = once.select(A.clamp_min(F.col("x"), 0.0).alias("x"))
    a, b = [r.x for r in once.collect()], [r.x for r in twice.collect()]
    assert math.isnan(a[0]) and a[1:] == [0.0, 2.0] and math.isnan(b[0]) and b[1:] == a[1:]

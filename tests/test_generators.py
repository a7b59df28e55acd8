"""Generated arrays: ranges, evenly spaced points, identities, constants and
seeded random values that do not depend on partitioning."""

import math

import numpy as np

from tessella.sources import generators as G


def test_arange_counts_and_values(spark):
    assert G.arange(spark, 0, 100, 0.1).count() == 1000
    assert G.arange(spark, 0, 3 * math.pi, 0.1).count() == 95
    assert [r.v for r in G.arange(spark, 0, 5, 1).orderBy("i").collect()] == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert G.arange(spark, 5, 0, 1).count() == 0


def test_linspace_includes_both_ends(spark):
    got = [r.v for r in G.linspace(spark, 0.1, 1.0, 10).orderBy("i").collect()]
    assert np.allclose(got, np.linspace(0.1, 1.0, 10))
    assert [r.v for r in G.linspace(spark, 2.0, 9.0, 1).collect()] == [2.0]


def test_identity_and_full(spark):
    assert sorted((r.i, r.j, r.v) for r in G.identity(spark, 3).collect()) == [(0, 0, 1.0), (1, 1, 1.0), (2, 2, 1.0)]
    rows = G.full(spark, 4, 3, 1.0).collect()
    assert len(rows) == 4 and all(r.v == [1.0, 1.0, 1.0] for r in rows)


def test_random_values_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 4000).withColumnRenamed("id", "i")
    one = {r.i: r.v for r in G.random_uniform(base.repartition(1), ["i"], seed=9, lo=-2, hi=3).collect()}
    seven = {r.i: r.v for r in G.random_uniform(base.repartition(7), ["i"], seed=9, lo=-2, hi=3).collect()}
    assert one == seven
    vals = np.array(list(one.values()))
    assert vals.min() > -2 and vals.max() < 3 and abs(vals.mean() - 0.5) < 0.1
    other = {r.i: r.v for r in G.random_uniform(base, ["i"], seed=10, lo=-2, hi=3).collect()}
    assert other != one


def test_random_normal_moments(spark):
    base = spark.range(0, 20000).withColumnRenamed("id", "i")
    vals = np.array([r.v for r in G.random_normal(base, ["i"], seed=1, mean=3.0, std=2.0).collect()])
    assert abs(vals.mean() - 3.0) < 0.05 and abs(vals.std() - 2.0) < 0.05

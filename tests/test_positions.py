"""Gap-free positions: agree with a sort in Python, with a hot group, and do not
depend on how the input is partitioned."""

import random

from pyspark.sql import functions as F

from tessella.operators.positions import ordinal


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    rows = []
    for k in range(n):
        g = 0 if k % 3 else rnd.randint(1, 20)  # group 0 holds two thirds of the rows
        rows.append((g, rnd.randint(-50, 50) / 4.0, k))
    return rows


def _expected(rows):
    out = {}
    by_g = {}
    for g, v, k in rows:
        by_g.setdefault(g, []).append((v, k))
    for g, items in by_g.items():
        for pos, (v, k) in enumerate(sorted(items)):
            out[k] = pos
    return out


def test_grouped_positions_match_python_sort(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g int, v double, k long")
    got = ordinal(df, ["v", "k"], group=["g"], name="pos").collect()
    want = _expected(rows)
    assert len(got) == len(rows)
    assert all(r.pos == want[r.k] for r in got)


def test_global_positions_are_gap_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("key"))
    got = sorted(r.id for r in ordinal(df, ["key"]).collect())
    assert got == list(range(5000))


def test_positions_do_not_depend_on_partitioning(spark):
    rows = _rows(800, seed=11)
    df = spark.createDataFrame(rows, "g int, v double, k long")
    one = {r.k: r.pos for r in ordinal(df.repartition(1), ["v", "k"], group=["g"], name="pos").collect()}
    seven = {r.k: r.pos for r in ordinal(df.repartition(7), ["v", "k"], group=["g"], name="pos").collect()}
    assert one == seven


def test_null_group_is_a_group(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), (1, 2), (1, 0)], "g int, k int")
    got = {(r.g, r.k, r.pos) for r in ordinal(df, ["k"], group=["g"], name="pos").collect()}
    assert got == {(None, 1, 0), (None, 3, 1), (1, 0, 0), (1, 2, 1)}

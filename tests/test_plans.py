"""Plan properties: row-wise operators add no shuffle, scans read only the needed
columns, and gradient sums do not depend on partitioning."""

import numpy as np
from pyspark.sql import functions as F

from tessella.functions import arrays as A
from tessella.operators import nn
from tessella.plans import training
from tessella.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_wise_operators_do_not_shuffle(spark):
    x = spark.range(100).select("id", F.array_repeat(F.col("id").cast("double"), 64).alias("v"))
    ops = [
        x.select("id", A.amap(F.col("v"), A.sigmoid).alias("v")),
        x.select("id", F.transform("v", lambda t: A.clamp_min(t, 0.0)).alias("v")),
        x.select("id", A.argmax_first(F.col("v")).alias("a")),
    ]
    for df in ops:
        assert "Exchange" not in _plan(df)


def test_dense_scoring_is_one_pass(spark, sf001):
    model = training._model(spark, sf001, 101, 2)
    x = spark.range(10).select("id", F.array_repeat(F.lit(0.1), 64).alias("v"))
    plan = _plan(nn.apply_model_rows(x, model, "v", "z", ["id"]))
    assert "Exchange" not in plan and "MapInPandas" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    from tessella.plans import signal_jobs

    plan = _plan(signal_jobs.add_scalar(spark, sf001))
    assert "ReadSchema: struct<signal_id:bigint,t:bigint,value:double>" in plan
    plan = _plan(signal_jobs.take(spark, sf001))
    assert "EqualTo(kind,take)" in plan


def test_gradients_do_not_depend_on_partitioning(spark, sf001):
    model = training._model(spark, sf001, 301, 1)
    rows = training.softmax_rows(spark, sf001)
    one, l1, n1 = training._gradient_totals(rows.repartition(1), model)
    seven, l7, n7 = training._gradient_totals(rows.repartition(7), model)
    assert n1 == n7 and abs(l1 - l7) < 1e-9 * max(1.0, abs(l1))
    assert set(one) == set(seven)
    assert all((np.abs(one[k] - seven[k]) < 1e-9).all() for k in one)


def test_image_gradients_do_not_depend_on_partitioning(spark, sf001):
    from tessella.sources.images import ingest_images, labeled_dataset

    model = training._model(spark, sf001, 201, 1)
    train = labeled_dataset(ingest_images(read_table(spark, sf001, "images"))).where("split = 'train'").limit(40)
    train = train.checkpoint()
    a, _, na = training._gradient_totals(train.repartition(1), model)
    b, _, nb = training._gradient_totals(train.repartition(5), model)
    assert na == nb == 40
    assert all(np.allclose(a[k], b[k], rtol=1e-9, atol=1e-9) for k in a)


def test_hot_vector_id_is_combined_before_the_shuffle(spark):
    import datetime as dt

    from tessella.sources import vectors as V

    t0 = dt.datetime(2026, 1, 1)
    # made-up versions: vec_id 7 holds a third of the rows, each a newer version
    rows = [(7, None, "[" + ",".join([str(k / 1000)] * 64) + "]", 1, t0 + dt.timedelta(seconds=k)) for k in range(600)]
    rows += [(100 + k, None, "[" + ",".join(["0.5"] * 64) + "]", 2, t0) for k in range(1200)]
    df = spark.createDataFrame(rows, "vec_id long, image_id long, v string, label int, updated_at timestamp")
    cur = V.valid_current_vectors(df.repartition(6))
    plan = _plan(cur)
    assert "partial_max_by" in plan
    got = {r.vec_id: r.v[0] for r in cur.collect()}
    assert len(got) == 1201 and abs(got[7] - 0.599) < 1e-6

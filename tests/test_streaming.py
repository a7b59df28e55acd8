"""The request stream answers each request id once, across restarts, and agrees
with answering the whole request table at once."""

import os

from pyspark.sql import functions as F

from tessella.sources.tables import read_table
from tessella.streaming import score_requests as SR


def test_stream_restarts_without_loss_or_repeats(spark, sf001, tmp_out):
    reqs = read_table(spark, sf001, "score_requests")
    rows = reqs.orderBy("received_at", "request_id").collect()
    parts = [rows[: len(rows) // 3], rows[len(rows) // 3: 2 * len(rows) // 3], rows[2 * len(rows) // 3:]]
    src = os.path.join(tmp_out, "incoming")
    out, state = os.path.join(tmp_out, "results"), os.path.join(tmp_out, "state")
    for k, part in enumerate(parts):
        spark.createDataFrame(part, reqs.schema).coalesce(1).write.parquet(os.path.join(src, f"part{k}"))
        if k == 0:
            SR.run_stream(spark, os.path.join(src, "part*"), sf001, out, state)  # first run, then a stop
    SR.run_stream(spark, os.path.join(src, "part*"), sf001, out, state)          # restart: two new files
    SR.run_stream(spark, os.path.join(src, "part*"), sf001, out, state)          # nothing new
    got = SR.read_results(spark, out).collect()
    ids = [r.request_id for r in got]
    assert len(ids) == len(set(ids)) == reqs.select("request_id").distinct().count()

    scorer = SR.RequestScorer(spark, sf001, os.path.join(tmp_out, "tables"))
    want = {r.request_id: r for r in scorer.score(SR.first_requests(reqs)).collect()}
    for r in got:
        w = want[r.request_id]
        assert (r.model_id, r.version, r.status, r.pred, r.received_at) == (
            w.model_id, w.version, w.status, w.pred, w.received_at)
        assert (r.scores is None) == (w.scores is None)
        if r.scores is not None:
            assert all(abs(a - b) < 1e-9 for a, b in zip(r.scores, w.scores))
    statuses = {r.status for r in got}
    assert statuses <= {"ok", "rejected"} and "ok" in statuses
    first = reqs.groupBy("request_id").agg(F.min("received_at").alias("t"))
    assert {(r.request_id, r.t) for r in first.collect()} == {(r.request_id, r.received_at) for r in got}


def test_rejections(spark, sf001, tmp_out):
    got = SR.stream_score_requests(spark, sf001)
    bad = got.where(F.col("status") == "rejected")
    assert bad.where(F.col("pred").isNotNull() | F.col("scores").isNotNull()).count() == 0
    ok = got.where(F.col("status") == "ok").collect()
    assert all(len(r.scores) == 10 and r.version is not None for r in ok)


def test_only_the_versions_in_use_are_loaded(spark, sf001, tmp_out):
    scorer = SR.RequestScorer(spark, sf001, os.path.join(tmp_out, "tables"))
    reqs = SR.first_requests(read_table(spark, sf001, "score_requests"))
    assert not scorer.loaded
    vectors = reqs.where("model_id = 101 and model_version = 1")
    assert scorer.score(vectors).where("status = 'ok'").count() > 0
    kept = scorer.loaded[101, 1]
    scorer.score(reqs.where("model_id = 101"))
    assert {m for m, _ in scorer.loaded} == {101} and scorer.loaded[101, 1] is kept
    scorer.score(reqs.where("model_id = 999"))
    assert not scorer.loaded

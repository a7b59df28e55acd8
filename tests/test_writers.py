"""The writers produce readable tables that agree with the jobs they persist."""

from tessella.plans import matrix_jobs, scoring
from tessella.sources import images as I
from tessella.sources import matrices as M
from tessella.sources import vectors as V
from tessella.sources.tables import read_table


def test_image_tables(spark, sf001, tmp_out):
    raw = read_table(spark, sf001, "images")
    paths = I.write_ingested_images(raw, tmp_out)
    imgs = spark.read.parquet(paths["images"])
    q = spark.read.parquet(paths["quarantine"])
    assert imgs.count() == I.ingest_images(raw).count()
    assert imgs.count() + q.count() == raw.select("image_id").distinct().count()
    assert q.where("reason is null").count() == 0


def test_cell_tables(spark, sf001, tmp_out):
    cat, cells = read_table(spark, sf001, "matrix_catalog"), read_table(spark, sf001, "matrix_cells")
    paths = M.write_validated_cells(cat, cells, f"{tmp_out}/cells")
    assert spark.read.parquet(paths["cells"]).count() == matrix_jobs.validate_matrix_cells(spark, sf001).count()
    patched = M.write_patched(cat, cells, read_table(spark, sf001, "cell_patches"), f"{tmp_out}/patched")
    changes = spark.read.parquet(patched["changes"]).count()
    assert changes == matrix_jobs.apply_cell_patches(spark, sf001).count()
    assert spark.read.parquet(patched["cells"]).count() >= spark.read.parquet(paths["cells"]).count()


def test_score_tables(spark, sf001, tmp_out):
    paths = scoring.write_vector_scores(spark, sf001, f"{tmp_out}/vec")
    scores = spark.read.parquet(paths["scores"])
    assert scores.columns == ["vec_id", "label", "pred", "score", "probs"]
    current = V.current_vectors(read_table(spark, sf001, "vectors")).count()
    assert scores.count() + spark.read.parquet(paths["quarantine"]).count() == current
    img = spark.read.parquet(scoring.write_image_scores(spark, sf001, f"{tmp_out}/img"))
    assert img.count() == scoring.score_images_cnn(spark, sf001).count()


def test_vector_upsert_from_stored_table(spark, sf001, tmp_out):
    raw = read_table(spark, sf001, "vectors")
    one = V.upsert_vectors_into(spark, raw, f"{tmp_out}/v1")
    again = V.upsert_vectors_into(spark, raw, f"{tmp_out}/v2", state_dir=one["state"])
    a = sorted(r.vec_id for r in spark.read.parquet(one["current"]).collect())
    b = sorted(r.vec_id for r in spark.read.parquet(again["current"]).collect())
    assert a == b == sorted(r.vec_id for r in V.valid_current_vectors(raw).collect())

"""The corpus pipeline on small rows: what must go goes, clean documents stay, and ids decode to the text."""

import random

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from tessella.llm import jobs

COMMON = "the of and to in is that it was for on with as his they at be this have from".split()


def prose(rng, n=120):
    return " ".join(rng.choice([rng.choice(COMMON), "".join(rng.choices("abcdefgh", k=6))]) for _ in range(n))


def write_tables(spark, folder, documents, labels, items):
    tables = {
        "documents": (documents, "doc_id long, text string, lang string, source string, score string"),
        "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (items, "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_bad_documents_go_and_clean_ones_stay(spark, tmp_out):
    rng = random.Random(11)
    # Made-up words stand for insults.
    insults = ["grobnik", "zuttle", "frakwit", "sludgel"]
    texts = [prose(rng) for _ in range(400)]
    for k in range(200, 300):
        words = texts[k].split()
        words[40:52] = rng.choices(insults, k=12)
        texts[k] = " ".join(words)
    item = prose(rng, 20)
    texts[10] = texts[5]
    texts[11] = texts[5] + " end"
    texts[12] = texts[12] + " " + item.replace("the", "teh", 1)
    texts[13], texts[14], texts[15] = None, "", "too short"
    texts[16] = " ".join(["buy it now or never my dear friend"] * 20)
    labels = [(k, 1, int(200 <= k < 300)) for k in range(400)]
    write_tables(spark, tmp_out, [(k, t, "en", None, "x") for k, t in enumerate(texts)], labels, [(1, item), (2, None)])

    out = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, tmp_out).collect()}
    gone = set(range(400)) - set(out)
    assert gone == {10, 11, 12, 13, 14, 15, 16, *range(200, 300)}
    library = sentencepiece.SentencePieceProcessor(model_proto=jobs.piece_model())
    assert all(ids == library.encode(texts[k]) for k, ids in out.items())


def test_empty_tables_give_no_rows(spark, tmp_out):
    write_tables(spark, tmp_out, [], [], [])
    assert corpus_pipeline.run(spark, tmp_out).count() == 0


def test_stages_keep_the_columns_of_documents(spark, tmp_out):
    rng = random.Random(1)
    write_tables(spark, tmp_out, [(k, prose(rng), "en", None, "x") for k in range(30)] * 2, [(0, None, None)], [(1, "")])
    docs = jobs.documents(spark, tmp_out)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tmp_out)
        assert kept.columns == docs.columns and kept.select(F.countDistinct("doc_id")).first()[0] == 30

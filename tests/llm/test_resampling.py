"""Weights, noise and the draw against a version that sorts everything."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tessella.llm.resampling import find_cutoff, resample


def features(text: str | None) -> tuple[int, list[int]]:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    both = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in both]


def brute_force(texts: dict, target: list) -> dict:
    of = {k: features(t) for k, t in texts.items()}
    s = Counter(b for _, found in of.values() for b in found)
    t = Counter(b for text in target for b in features(text)[1])
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = {}
    for k, (_, found) in of.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))]
    able = sorted((k for k in texts if of[k][0] >= 20), key=lambda k: (-rows[k][2], k))
    rank = {k: n + 1 for n, k in enumerate(able[:25 * len(able) // 100])}
    return {k: (*row, rank.get(k)) for k, row in rows.items()}


def test_the_draw_matches_a_full_sort(spark):
    rng = random.Random(1)
    word = lambda: rng.choice(["Alpha", "beta", "ÉTÉ", "日本", "x" * 70 + "é", "a1", "Zz"]) + str(rng.randrange(30))
    texts = {k: rng.choice([" ", "-", ".\n"]).join(word() for _ in range(rng.choice([0, 1, 19, 20, 21, 90]))) for k in range(300)}
    texts |= {300: None, 301: "", 302: "w" * 5000 + " " + "Q" * 200, 303: texts[5]}
    target = [" ".join(word() for _ in range(50)), None, "beta1 beta2"]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts.items()], "doc_id long, text string, score string, bucket int").repartition(5)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resample(docs, goal).collect()}
    assert got == brute_force(texts, target)


def test_the_bracket_widens_until_it_holds_the_cutoff(spark):
    scored = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 * F.col("id") % 7).alias("score")).persist()
    order = sorted(((-r.score, r.doc_id) for r in scored.collect()))
    for draw in (1, 250, 999, 1000):
        for error in (0.001, 0.4):
            assert find_cutoff(scored, 1000, draw, error=error) == (-order[draw - 1][0], order[draw - 1][1])
    # Claiming four times the rows puts the first bracket far from the cutoff.
    assert find_cutoff(scored, 4000, 900) == (-order[899][0], order[899][1])


def test_no_documents_and_no_target(spark):
    docs = spark.createDataFrame([(1, "a " * 30), (2, None)], "doc_id long, text string")
    assert resample(docs.where("false"), docs).count() == 0
    assert {r.doc_id: (r.n_features, r["rank"]) for r in resample(docs, docs.where("false")).collect()} == {1: (59, None), 2: (0, None)}

"""Toxicity: maximum-scoring segments of token log-odds, calibrated by extreme-value theory.

Every word carries the log-odds of toxic against clean documents, smoothed by
a Dirichlet prior that follows the overall word counts. Words that tell nothing
weigh slightly less than zero, so the score of a passage grows only where
telling words are dense. One linear scan finds all maximal-scoring passages of a
text. Scores are log-likelihood ratios, for which the best passage of a clean
text of ``n`` words follows a Gumbel law, ``P(S >= x) = 1 - exp(-K n exp(-x))``;
``K`` is fitted on documents that the word scores have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.textwords import PUNCTUATION, Texts, chunks, find_words, shingle_sets
from tessella.operators.nn import received, ship

PREFIX = 5  # characters of a word that stand for it where the whole word is unknown
SAMPLE_ROWS = 20_000  # labelled documents the word scores are learnt from
MIN_Z = 3.0  # standard errors a word's log-odds must lie from zero
PASSAGE_P = 0.05  # chance level below which a passage is reported


@dataclass
class WordScores:
    """Log-odds by word hash; ``other`` for every word that is not listed."""

    hash: np.ndarray
    score: np.ndarray
    other: float

    def of(self, words: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """The word's own score, else that of its prefix, else ``other``."""
        out = np.full(len(words), self.other)
        if len(self.hash):
            for keys in (prefixes, words):
                at = np.minimum(np.searchsorted(self.hash, keys), len(self.hash) - 1)
                known = self.hash[at] == keys
                out[known] = self.score[at[known]]
        return out


@dataclass
class ToxicityModel:
    """Word scores, the Gumbel constant ``K`` and the evidence that means even odds."""

    words: WordScores
    k: float
    even: float


def maximal_segments(position: np.ndarray, before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as ``(first, last, score)``, in linear time.

    Takes only the positive items of a sequence: their positions and the
    running sums before and after each. A segment is maximal if no longer
    one around it scores more and no part of it does either.
    """
    found: list[list] = []  # first, last, sum before, sum after, nearest earlier one with a lower sum before
    for at, low, high in zip(position.tolist(), before.tolist(), after.tolist()):
        segment = [at, at, low, high, -1]
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= segment[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= segment[3]:
                segment[4] = j
                found.append(segment)
                break
            segment[0], segment[2] = found[j][0], found[j][2]
            after_j, j = found[j][4], j
            del found[j:]
            j = after_j
    return [(s[0], s[1], s[3] - s[2]) for s in found]


def _texts_with_scores(texts: Texts, scores: WordScores) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
    """For every text: number of words, maximal segments, and where its words start and end."""
    words = find_words(texts, True, PUNCTUATION)
    value = scores.of(words.hash, find_words(texts, True, PUNCTUATION, PREFIX).hash)
    good = np.flatnonzero(value > 0)
    cut = np.searchsorted(good, words.first)
    for k in range(len(texts)):
        lo, hi = words.first[k], words.first[k + 1]
        segments = []
        if cut[k + 1] > cut[k]:
            total = np.cumsum(value[lo:hi])
            at = good[cut[k]:cut[k + 1]] - lo
            segments = maximal_segments(at, total[at] - value[lo:hi][at], total[at])
        yield int(hi - lo), segments, words.start[lo:hi], words.end[lo:hi]


def _evidence(n_words: int, segments: list, k: float) -> tuple[float, list[float]]:
    """Sum of ``-ln p`` over the significant segments, and every segment's ``p``."""
    p = [float(-np.expm1(-k * n_words * np.exp(-min(s, 700.0)))) for _, _, s in segments]
    return sum(-np.log(max(x, 1e-300)) for x in p if x <= PASSAGE_P), p


def _least_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The least hash of a text's five-word runs: most near copies share it."""
    for batch in batches:
        out = np.zeros(batch.num_rows, np.uint64)
        for texts in chunks(batch.column("text")):
            shingle, first = shingle_sets(find_words(texts, True), 5)
            has = np.flatnonzero(np.diff(first))
            out[texts.first + has] = shingle[first[has]]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), pa.array(out.view(np.int64))], ["doc_id", "toxic", "least"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each class and fold that hold a word or prefix."""
    for batch in batches:
        group = batch.column("toxic").to_numpy(zero_copy_only=False) + 2 * batch.column("fold").to_numpy(zero_copy_only=False)
        for texts in chunks(batch.column("text")):
            words = find_words(texts, True, PUNCTUATION)
            both = np.concatenate([words.hash, find_words(texts, True, PUNCTUATION, PREFIX).hash])
            doc = np.concatenate([words.text, words.text])
            order = np.lexsort((doc, both))
            both, doc = both[order], doc[order]
            new = np.ones(len(both), bool)
            new[1:] = (both[1:] != both[:-1]) | (doc[1:] != doc[:-1])
            key, at = np.unique(both[new], return_inverse=True)
            n = np.bincount(at * 4 + group[texts.first + doc[new]], minlength=4 * len(key)).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *(pa.array(n[:, k]) for k in range(4))], ["word", "c0", "t0", "c1", "t1"])


def _word_scores(counts: DataFrame, toxic, clean) -> WordScores:
    """Log-odds with a Dirichlet prior of a tenth of all counts, for the telling words: those of several learnt documents."""
    both = counts.select("word", toxic.cast("double").alias("t"), clean.cast("double").alias("c")).where("t + c > 0")
    sums = both.agg(F.sum("t"), F.sum("c")).first()
    nt, nc = (float(x or 0) for x in sums)
    if not nt or not nc:
        return WordScores(np.zeros(0, np.uint64), np.zeros(0), -1e-3)
    weight = 0.1
    prior = weight * (F.col("t") + F.col("c"))
    t, c, more = F.col("t") + prior, F.col("c") + prior, weight * (nt + nc)
    odds = F.log(t / (nt + more - t)) - F.log(c / (nc + more - c))
    scored = both.select("word", "t", "c", odds.alias("score"), (F.abs(odds) / F.sqrt(1 / t + 1 / c)).alias("z"))
    told = scored.where(F.col("z") >= MIN_Z).toPandas()
    left_t, left_c = 1 - min(told.t[told.score > 0].sum() / nt, 0.99), 1 - min(told.c[told.score > 0].sum() / nc, 0.99)
    key = told.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(key)
    return WordScores(key[order], told.score.to_numpy(float)[order], min(float(np.log(left_t / left_c)), -1e-3))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels (doc_id, toxic 0/1)`` names.

    At most ``sample_rows`` labelled rows are used, chosen by a hash of their id;
    a quarter of them sets ``K`` and the evidence for even odds. Of near copies
    one is used, lest their common words count as telling. Labels other than 0
    and 1 are left out; repeated rows count once. Without both classes
    the model finds nothing toxic.
    """
    spark = documents.sparkSession
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
        .withColumn("fold", F.when(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0, 1).otherwise(0).cast("long"))
        .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").limit(sample_rows)
    )
    texts = documents.select("doc_id", "text")
    single = (
        texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")
        .mapInArrow(_least_shingle, "doc_id long, toxic long, least long")
        .groupBy("least", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    )
    chosen = chosen.join(single, "doc_id").persist()
    rows = texts.join(F.broadcast(chosen), "doc_id")
    counts = (
        rows.select("text", "toxic", "fold")
        .mapInArrow(_count_words, "word long, c0 long, t0 long, c1 long, t1 long")
        .groupBy("word").agg(*(F.sum(x).alias(x) for x in ("c0", "t0", "c1", "t1")))
        .persist()
    )
    try:
        partial = _word_scores(counts, F.col("t0"), F.col("c0"))
        full = _word_scores(counts, F.col("t0") + F.col("t1"), F.col("c0") + F.col("c1"))
    finally:
        counts.unpersist()
    shared = ship(rows, partial)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_seen = received(shared)
        for batch in batches:
            n, scores = [], []
            for texts in chunks(batch.column("text")):
                for words, segments, _, _ in _texts_with_scores(texts, words_seen):
                    n.append(words)
                    scores.append([s for _, _, s in segments])
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(n, pa.int64()), pa.array(scores, pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    seen = rows.where("fold = 1").select("text", "toxic").mapInArrow(best, "toxic long, n long, scores array<double>").toPandas()
    chosen.unpersist()
    clean = seen[(seen.toxic == 0) & (seen.n > 0)]
    top = np.array([max(s, default=0.0) for s in clean.scores])
    k = len(clean) / max(float((clean.n.to_numpy() * np.exp(-top)).sum()), 1e-9) if len(clean) else 1e-3
    evidence = np.array([_evidence(n, [(0, 0, x) for x in s], k)[0] for n, s in zip(seen.n, seen.scores)])
    return ToxicityModel(full, k, _even_point(evidence, seen.toxic.to_numpy() == 1))


def _even_point(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors, in the middle of the gap it lies in."""
    least = -float(np.log(PASSAGE_P))
    if not toxic.any() or toxic.all():
        return 2 * least
    order = np.argsort(evidence, kind="stable")
    e, t = np.concatenate([[0.0], evidence[order]]), np.concatenate([[0], toxic[order]])
    errors = np.cumsum(t) + (~toxic).sum() - np.cumsum(np.concatenate([[0], ~toxic[order]]))
    ends = np.append(e[1:] > e[:-1], True)  # equal evidence stays on one side
    at = int(np.flatnonzero(ends)[np.argmin(errors[ends])])
    return max(least, float((e[at] + (e[at + 1] if at + 1 < len(e) else e[at] + 2)) / 2))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, predicted, passages)`` for every document.

    ``score`` is 0 without a significant passage and 0.5 at even odds.
    ``passages`` lists each significant one with its first and last word (counted
    from 0), text and chance level. Null and empty texts score 0. Repeated rows are scored each.
    """
    shared = ship(documents, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = received(shared)
        for batch in batches:
            score, passages = [], []
            for texts in chunks(batch.column("text")):
                for k, (n, segments, start, end) in enumerate(_texts_with_scores(texts, m.words)):
                    evidence, p = _evidence(n, segments, m.k)
                    score.append(evidence / (evidence + m.even))
                    passages.append([
                        {"first": a, "last": b, "p": x, "text": bytes(texts.data[start[a]:end[b]]).decode("utf-8", "replace")}
                        for (a, b, _), x in zip(segments, p) if x <= PASSAGE_P])
            kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("p", pa.float64()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(score, pa.float64()), pa.array(passages, kind)], ["doc_id", "score", "passages"])

    out = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<first: long, last: long, p: double, text: string>>")
    return out.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores below 0.5."""
    shared = ship(documents, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = received(shared)
        for batch in batches:
            evidence = [_evidence(n, segments, m.k)[0] for texts in chunks(batch.column("text")) for n, segments, _, _ in _texts_with_scores(texts, m.words)]
            yield batch.filter(pa.array(np.array(evidence, float) < m.even))

    return documents.mapInArrow(run, documents.schema)

"""Draw the documents that resemble a target collection.

Words and word pairs are hashed into a fixed number of buckets. A bucket's gain says how
much more frequent it is in the target than in the documents, and a document's weight
is the mean gain of its features. Adding Gumbel noise to the weights and taking the
highest scores draws without replacement, in proportion to ``exp(weight / 1000)``.

The cutoff score is not found by sorting all documents: a quantile sketch gives a narrow
bracket, an exact count above and inside it shows whether the cutoff lies there (if not,
the bracket grows), and only the rows of the bracket are put in order.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.textwords import PUNCTUATION, Texts, chunks, find_words
from tessella.operators.positions import ordinal
from tessella.session import work_dir

BUCKETS = 10_000
MIN_WORDS = 20  # documents with fewer words are never drawn
SKETCH_ERROR = 0.001  # of the quantile sketch, as a share of the rows
LONG_WORD = 64  # bytes of a word that are hashed together with those of other words

FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _extend(state: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 registers after each has also read its own word ``data[start:end]``."""
    order = np.argsort(start - end, kind="stable")  # longest first, so that finished words drop off the end
    out, at, length = state[order], start[order], (end - start)[order]
    reach = len(length) - np.searchsorted(length[::-1], np.arange(1, LONG_WORD + 1))
    for k in range(LONG_WORD):
        n = int(reach[k])
        if not n:
            break
        out[:n] = _CRC[(out[:n] ^ data[at[:n] + k]) & 255] ^ (out[:n] >> 8)
    for k in np.flatnonzero(length > LONG_WORD):
        rest = data[at[k] + LONG_WORD:at[k] + length[k]].tobytes()
        out[k] = zlib.crc32(rest, int(out[k]) ^ 0xFFFFFFFF) ^ 0xFFFFFFFF
    back = np.empty_like(out)
    back[order] = out
    return back


def find_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every word and word pair, and the words of each text."""
    words = find_words(texts, fold_case=True, between=PUNCTUATION)
    data = FOLDED[texts.data]
    one = _extend(np.full(len(words.start), 0xFFFFFFFF, np.uint32), data, words.start, words.end)
    next_too = np.flatnonzero(words.text[1:] == words.text[:-1])
    joined = one[next_too]
    joined = _CRC[(joined ^ 32) & 255] ^ (joined >> 8)  # the space between the two words
    two = _extend(joined, data, words.start[next_too + 1], words.end[next_too + 1])
    bucket = (np.concatenate([one, two]) ^ np.uint32(0xFFFFFFFF)) % BUCKETS
    return bucket.astype(np.int64), np.concatenate([words.text, words.text[next_too]]), np.diff(words.first)


def count_features(rows: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in chunks(batch.column("text")):
                total += np.bincount(find_features(texts)[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    parts = rows.select("text").mapInArrow(run, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log-ratio of each bucket's smoothed share in the target and in the documents, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, key: str = "doc_id") -> DataFrame:
    """``(key, n_words, n_features, weight)`` of every document; without features the weight is 0."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)  # one number per bucket

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            done = [np.zeros((3, 0), np.int64)]
            for texts in chunks(batch.column("text")):
                bucket, text, n_words = find_features(texts)
                n = np.bincount(text, minlength=len(texts))
                total = np.bincount(text, gain[bucket], minlength=len(texts)).astype(np.int64)
                done.append(np.stack([n_words, n, total // np.maximum(n, 1)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), *map(pa.array, np.concatenate(done, axis=1))], [key, "n_words", "n_features", "weight"])

    return documents.select(key, "text").mapInArrow(
        run, f"`{key}` {dict(documents.dtypes)[key]}, n_words long, n_features long, weight long")


def add_noise(weighed: DataFrame, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise that only the seed and the id decide."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    return weighed.withColumn("score", F.col("weight") + noise)


def find_cutoff(scored: DataFrame, n: int, draw: int, key: str = "doc_id", error: float = SKETCH_ERROR):
    """Score and id of the last of the ``draw`` best of ``n`` rows; equal scores rank by ascending id.

    ``scored`` is read several times, so pass a stored table.
    """
    share = 1 - draw / n
    low, high = scored.approxQuantile("score", [max(0.0, share - 2 * error), min(1.0, share + 2 * error)], error)
    reach = 1.0
    while True:
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < draw <= above + inside:
            break
        reach = 2 * max(reach, high - low)
        if above >= draw:
            high += reach
        else:
            low -= reach
    bracket = ordinal(scored.where(F.col("score").between(low, high)).select("score", key), [F.desc("score"), key], name="place")
    return bracket.where(F.col("place") == draw - above - 1).select("score", key).first()


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """``(key, n_words, n_features, weight, score, rank)`` of every document.

    Of the documents with at least ``MIN_WORDS`` words, ``percent`` in a hundred (rounded
    down) are drawn and ranked from 1; ``rank`` is null for all others. Null texts count as
    empty. Rows without an id have no score and are never drawn; rows that repeat an id with
    the same text score the same, and if the cutoff falls on them all of them are drawn.
    """
    spark = documents.sparkSession
    gains = bucket_gains(count_features(documents), count_features(target))
    path = os.path.join(work_dir(spark, "resample"), "scored")
    add_noise(weigh_documents(documents, gains, key), seed, key).write.parquet(path)
    scored = spark.read.parquet(path)
    able = scored.where((F.col("n_words") >= MIN_WORDS) & F.col("score").isNotNull())
    n = able.count()
    draw = percent * n // 100
    if not draw:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    last = find_cutoff(able, n, draw, key)
    best = (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (F.col(key) <= F.lit(last[key])))
    drawn = F.coalesce((F.col("n_words") >= MIN_WORDS) & best, F.lit(False))
    ranked = ordinal(scored.where(drawn), [F.desc("score"), key], name="place")
    return (ranked.withColumn("rank", F.col("place") + 1).drop("place")
            .unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long"))))

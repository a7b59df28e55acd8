"""Language-model scores from Bloom filters of quantised word-pair counts.

The counts of all word pairs in the training texts are stored on a logarithmic scale: a
pair of level ``q`` is entered ``q`` times, once with each level up to its own. Asking
for level 1, 2, ... until one is missing gives its count back, about; a false answer is
possible, but rare. Words and pairs are dealt over parts by their hash. Each part has a
filter as large as its entries need, so nothing stays outside however large the corpus
is, and a task holds one part only. Counts of single words are exact.

Texts ask the parts for the counts of their words and pairs. The most frequent ones
are broadcast instead, so that no part has to answer for one of them all the time.

The probability of a word mixes its share among the words seen after the one before
it with its share of all words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.llm.textwords import Texts, chunks, find_words, mix
from tessella.operators.nn import received, ship
from tessella.session import checkpoint_root

LEAST_PARTS = 64
BITS_AN_ENTRY = 10
PROBES = 4
LEVEL_BASE = 2**0.5
PAIR_WEIGHT = 0.15
FREQUENT = 200_000  # a word with more than this fraction of all tokens is frequent: fewer than that many are
FREQUENT_IN_PART = 100  # a pair with more than this fraction of its part's pairs is frequent
FLUSH_TOKENS = 2_000_000
SENDER_TOKENS = 1_000_000  # their counts meet in one task again
END = np.uint64(0x2545F4914F6CDD1D)  # stands for the end of a text
_PAIR = np.uint64(0x9FB21C651E98DF25)
PAIR_BYTES = 4  # name a pair within its part: two agree by chance once in 2**32, far more seldom than the filter errs
_PART = np.uint64(8 * PAIR_BYTES)


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case with one end after them, and the offsets of the texts."""
    words = find_words(texts, True)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


def pairs(token: np.ndarray, parts: int) -> np.ndarray:
    """For every token the pair of the one before it and itself: its part, then ``PAIR_BYTES`` that name it there.

    Each text ends with an end, so one is before the next text.
    """
    pair = mix(np.concatenate([[END], token[:-1]]) * _PAIR + token)
    return (pair % np.uint64(parts) << _PART) | (pair >> np.uint64(64 - 8 * PAIR_BYTES))


def level(count: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(count) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


#: The middle of each level's range of whole counts; 0 for level 0.
_LOW = np.ceil(LEVEL_BASE ** np.arange(-1.0, 128) - 1e-9)
MIDDLE = np.concatenate([[0], np.maximum(_LOW[1:-1], (_LOW[1:-1] + _LOW[2:] - 1) / 2)])


def _places(gram: np.ndarray, at_level: int, size: int) -> Iterator[np.ndarray]:
    """Bits that stand for the n-gram at this level in a filter of ``size`` bits."""
    one = mix(gram + np.uint64(at_level * 0x632BE59BD9B4E019 % 2**64))
    two = mix(one) | np.uint64(1)
    for k in range(PROBES):
        yield ((one + np.uint64(k) * two) % np.uint64(size)).astype(np.int64)


def fill_filter(gram: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A filter with room for every n-gram at all levels up to that of its count."""
    top = level(count)
    bits = np.zeros(64 + -(-int(top.sum()) * BITS_AN_ENTRY // 8) * 8, bool)
    for now in range(1, int(top.max(initial=0)) + 1):
        gram, top = gram[top >= now], top[top >= now]
        for place in _places(gram, now, len(bits)):
            bits[place] = True
    return np.packbits(bits, bitorder="little")


def look_up(bits: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The level of each n-gram's count; 0 if it is not in the filter."""
    found = np.zeros(len(gram), np.uint8)
    live = np.arange(len(gram) if len(bits) else 0)
    now = 1
    while len(live):
        has = np.ones(len(live), bool)
        for place in _places(gram[live], now, 8 * len(bits)):
            has &= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
        live = live[has]
        found[live] = now
        now += 1
    return found


@dataclass
class Frequent:
    """Sorted hashes with their exact counts."""

    key: np.ndarray
    count: np.ndarray

    def find(self, asked: np.ndarray) -> np.ndarray:
        """The count of each hash; 0 if it is not among these."""
        if not len(self.key):
            return np.zeros(len(asked), np.int64)
        at = np.minimum(np.searchsorted(self.key, asked), len(self.key) - 1)
        return np.where(self.key[at] == asked, self.count[at], 0)


@dataclass
class NgramModel:
    """``n`` training tokens of ``distinct`` kinds, and the words and pairs that no part is asked for."""

    n: int
    distinct: int
    words: Frequent
    pairs: Frequent


def _pack(numbers: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each number, all first bytes first: those that are mostly zero then compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size].T.tobytes()


def _unpack(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), np.uint8)
    out[:, :size] = np.frombuffer(data, np.uint8).reshape(size, -1).T
    return out.view("<u8").ravel()


def _read(table: pa.Table, name: str, size: int) -> np.ndarray:
    return np.concatenate([_unpack(x.as_py(), size) for x in table.column(name)] or [np.zeros(0, np.uint64)])


def _sums(key: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key)
    key, count = key[order], count[order].astype(np.int64)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(count, first) if len(first) else count[:0]


def _dealt(part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts what belongs to each part together, and where each part begins."""
    part = part.astype(np.int32)
    order = np.argsort(part, kind="stable")
    return order, np.searchsorted(part[order], np.arange(parts + 1))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), schema.types)], schema=schema)


def _count(parts: int):
    schema = pa.schema([("part", pa.int32()), *((x, pa.binary()) for x in ("w", "wn", "p", "pn"))])

    def send(token: np.ndarray) -> pa.RecordBatch:
        packed = []
        for gram, size in ((token, 8), (pairs(token, parts), PAIR_BYTES)):
            key, n = np.unique(gram, return_counts=True)
            order, at = _dealt(key % np.uint64(parts) if size == 8 else key >> _PART, parts)
            packed.append((key[order], n[order], at, size))
        return _batch([(k, *(y for key, n, at, size in packed for y in (_pack(key[at[k]:at[k + 1]], size), _pack(n[at[k]:at[k + 1]], 4))))
                       for k in range(parts)], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for texts in chunks(batch.column("text")):
                held.append(tokens(texts)[0])
                if sum(map(len, held)) >= FLUSH_TOKENS:
                    yield send(np.concatenate(held))
                    held = []
        if held:
            yield send(np.concatenate(held))

    return run


def _merge(table: pa.Table) -> pa.Table:
    """Whole counts of a part: exact ones of words and frequent pairs, and the filter of all its pairs."""
    word, n = _sums(_read(table, "w", 8), _read(table, "wn", 4))
    pair, m = _sums(_read(table, "p", PAIR_BYTES), _read(table, "pn", 4))
    often = m > m.sum() / FREQUENT_IN_PART
    full = pair[often] | np.uint64(table.column("part")[0].as_py()) << _PART
    return pa.table({
        "part": table.column("part")[:1], "n": [int(n.sum())], "kinds": [len(word)], "w": [_pack(word, 8)], "wn": [_pack(n, 8)],
        "p": [_pack(full, 8)], "pn": [_pack(m[often], 8)], "bits": [fill_filter(pair, m).tobytes()]})


def _parts(spark: SparkSession) -> int:
    return max(LEAST_PARTS, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def _frequent(counts: DataFrame, key: str, least: float) -> Frequent:
    """Those of the packed hashes in ``key`` that were counted more than ``least`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            own, n = _read(table, key, 8), _read(table, f"{key}n", 8).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own[n > least].view(np.int64)), pa.array(n[n > least])], ["key", "n"])

    found = counts.select(key, f"{key}n").mapInArrow(run, "key long, n long").toPandas()
    return Frequent(*_sums(found.key.to_numpy(np.int64).view(np.uint64), found.n.to_numpy(np.int64)))


def fit_ngrams(texts: DataFrame) -> tuple[NgramModel, DataFrame]:
    """Count all of ``texts (text)``; also returns each part's exact word counts and filter of pairs."""
    spark = texts.sparkSession
    checkpoint_root(spark)
    counts = texts.select("text").mapInArrow(_count(_parts(spark)), "part int, w binary, wn binary, p binary, pn binary").groupBy("part").applyInArrow(
        _merge, "part int, n long, kinds long, w binary, wn binary, p binary, pn binary, bits binary").checkpoint()
    n, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    return NgramModel(n, kinds, _frequent(counts, "w", n / FREQUENT), _frequent(counts, "p", 0)), counts.select("part", "w", "wn", "bits")


#: What a sender knows about its texts: ids, tokens in each, sums of log10(count + 1) over the words whose
#: counts are broadcast, and per token the levels of word and pair where these are broadcast.
_FACTS = ("ids", "sizes", "logs", "word_levels", "pair_levels")
#: Where a sender's other words and pairs stand among its tokens.
_PLACES = ("word_at", "pair_at")


def _levels(count: np.ndarray) -> np.ndarray:
    return np.where(count > 0, level(np.maximum(count, 1)), 0).astype(np.uint8)


def _ask(shared, parts: int):
    """Read texts with the broadcast counts; ask the parts for all others."""
    schema = pa.schema([("part", pa.int32()), ("sender", pa.int64()), *((x, pa.binary()) for x in (*_FACTS, *_PLACES, "words", "pairs"))])

    def send(model, sender: int, ids: list, sizes: list, held: list) -> pa.RecordBatch:
        token = np.concatenate(held)
        pair = pairs(token, parts)
        count, seen = model.words.find(token), model.pairs.find(pair)
        size = np.concatenate(sizes)
        logs = np.add.reduceat(np.log10(count + 1.0), np.cumsum(size) - size)
        facts = (np.concatenate(ids).astype(np.int64).tobytes(), _pack(size, 4), logs.tobytes(), _levels(count).tobytes(), _levels(seen).tobytes())
        asked = []
        for gram, known, part in ((token, count, token % np.uint64(parts)), (pair, seen, pair >> _PART)):
            at = np.flatnonzero(known == 0)
            order, first = _dealt(part[at], parts)
            asked.append((at[order], gram[at[order]], first))
        (word_at, word, w), (pair_at, pair, p) = asked
        return _batch([(
            k, sender, *(facts if k == sender % parts else [b""] * len(facts)),
            _pack(np.diff(word_at[w[k]:w[k + 1]], prepend=0), 4), _pack(np.diff(pair_at[p[k]:p[k + 1]], prepend=0), 4),
            _pack(word[w[k]:w[k + 1]], 8), _pack(pair[p[k]:p[k + 1]], PAIR_BYTES)) for k in range(parts)], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = received(shared)
        sender = TaskContext.get().partitionId() << 32
        ids, sizes, held = [], [], []
        for batch in batches:
            doc = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for texts in chunks(batch.column("text")):
                token, first = tokens(texts)
                ids.append(doc[texts.first:texts.first + len(texts)])
                sizes.append(np.diff(first))
                held.append(token)
                if sum(map(len, held)) >= SENDER_TOKENS:
                    yield send(model, sender, ids, sizes, held)
                    ids, sizes, held, sender = [], [], [], sender + 1
        if held:
            yield send(model, sender, ids, sizes, held)

    return run


def _answer(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """Per sender: the exact counts of the words it asked for, and the levels of the pairs."""
    known = Frequent(_read(counts, "w", 8), _read(counts, "wn", 8).astype(np.int64))
    bits = np.frombuffer(b"".join(x.as_py() for x in counts.column("bits")), np.uint8)
    words, levels = [], []
    for word, pair in zip(asked.column("words"), asked.column("pairs")):
        words.append(_pack(known.find(_unpack(word.as_py(), 8)), 5))
        levels.append(look_up(bits, _unpack(pair.as_py(), PAIR_BYTES)).tobytes())
    return asked.select(["sender", *_FACTS, *_PLACES]).append_column("words", pa.array(words, pa.binary())).append_column("levels", pa.array(levels, pa.binary()))


def _score(n: int, distinct: int):
    """Put a sender's counts back in the order of its tokens and add up its texts."""
    def run(table: pa.Table) -> pa.Table:
        top, seen = (np.frombuffer(b"".join(x.as_py() for x in table.column(c)), np.uint8).copy() for c in ("word_levels", "pair_levels"))
        rest = np.zeros(len(top))
        for word_at, word, pair_at, pair in zip(*(table.column(x) for x in ("word_at", "words", "pair_at", "levels"))):
            at, own = np.cumsum(_unpack(word_at.as_py(), 4)).astype(np.int64), _unpack(word.as_py(), 5)
            top[at], rest[at] = _levels(own), np.log10(own + 1.0)
            seen[np.cumsum(_unpack(pair_at.as_py(), 4)).astype(np.int64)] = np.frombuffer(pair.as_py(), np.uint8)
        size = _read(table, "sizes", 4).astype(np.int64)
        first = np.cumsum(size) - size
        about = MIDDLE[top]
        history = np.concatenate([about[-1:], about[:-1]])  # the last token is an end, as the one before the first
        share = np.minimum(MIDDLE[seen], history) / np.maximum(history, 1)
        alone = (about + 1) / (n + distinct + 1)
        score = np.log10(np.where(history > 0, PAIR_WEIGHT * share + (1 - PAIR_WEIGHT) * alone, alone))
        rest, known, score = (np.add.reduceat(x, first) for x in (rest, (top > 0).astype(np.int64), score))
        ids, logs = (np.frombuffer(b"".join(x.as_py() for x in table.column(c)), kind) for c, kind in (("ids", np.int64), ("logs", float)))
        return pa.table({"doc_id": ids, "n_tokens": size, "n_known": known, "base_score": logs + rest - size * np.log10(n + distinct + 1), "score": score})

    return run


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    The model learns from the documents for which ``training`` holds. ``score`` is its
    log10 probability of the text; ``base_score`` that of independent words with exact
    counts and one added to each. Null and empty texts consist of their end only.
    """
    spark = documents.sparkSession
    model, counts = fit_ngrams(documents.where(training))
    shared, parts = ship(documents, model), _parts(spark)
    binary = ", ".join(f"{x} binary" for x in (*_FACTS, *_PLACES))
    asked = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_ask(shared, parts), f"part int, sender long, {binary}, words binary, pairs binary")
    answers = asked.groupBy("part").cogroup(counts.groupBy("part")).applyInArrow(_answer, f"sender long, {binary}, words binary, levels binary")
    scored = answers.groupBy("sender").applyInArrow(
        _score(model.n, model.distinct), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")

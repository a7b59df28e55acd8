"""Quality rules: counts over words and lines, and distance from a language's usual text.

A text is compared with reference histograms of every language: how its bytes
fall into character classes, and how often the language's common words occur.
The Jensen-Shannon distance to the nearest language tells prose from tables,
shouting and symbol noise. Short texts have noisy histograms, so each distance
counts only from a minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.textwords import PUNCTUATION, Texts, chunks, find_words, mix, windows
from tessella.operators.nn import received, ship

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COMMON_SHARE = 0.002  # a word is common if it is this share of its language's words: at most 500 are
LANGUAGE_SHARE = 0.005  # a language needs this share of all words to serve as a reference: at most 200 do, the others are not judged by their words
MAX_CLASS_DISTANCE = 0.16
MAX_WORD_DISTANCE = 0.95  # as a share of the language's distance from a text without any common word
MIN_CLASS_CHARS = 60
MIN_COMPARED_WORDS = 60

_NEWLINE = np.arange(256) == 10
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
#: Control, letter or digit, capital, blank, sentence mark, symbol. Digits and letters beyond ASCII
#: count as small letters: a number, key or foreign passage in a short text is no sign of poor prose.
_CLASSES = 6
_BINS = 1001
_CLASS = np.zeros(256, np.int64)
for _k, _chars in enumerate(([*range(97, 123), *range(48, 58), *range(128, 256)], range(65, 91), b" \t\n\r", b".,;:'\"()-?", b"!#*$%&|<>=+@^~_/\\{}[]`"), 1):
    _CLASS[list(_chars)] = _k


@dataclass
class References:
    """Per language: median shares of character classes, and shares of the common words of all languages (the last: all other words)."""

    languages: list[str]
    classes: np.ndarray
    word_hash: np.ndarray
    words: np.ndarray
    without: np.ndarray  # distance of each language from a text without common words


def _per_text(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[starts])


def _class_counts(texts: Texts) -> np.ndarray:
    text = np.repeat(np.arange(len(texts)), np.diff(texts.starts))
    return np.bincount(text * _CLASSES + _CLASS[texts.data], minlength=len(texts) * _CLASSES).reshape(-1, _CLASSES)


def word_rules(texts: Texts) -> dict[str, np.ndarray]:
    """Exact counts per text: words, their characters, symbols, repeated lines and words in repeated runs."""
    words = find_words(texts)
    n = np.diff(words.first)
    in_word = np.zeros(len(texts.data) + 1, np.int64)
    in_word[words.start] = 1
    np.subtract.at(in_word, words.end, 1)
    letters = (np.cumsum(in_word[:-1]) > 0) & ((texts.data & 0xC0) != 0x80)

    lines = find_words(texts, between=_NEWLINE)
    told = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_text = lines.text[told]
    _, one_of_each = np.unique(mix(lines.hash[told] + mix(line_text.astype(np.uint64))), return_index=True)
    repeats = np.bincount(line_text, minlength=len(texts)) - np.bincount(line_text[one_of_each], minlength=len(texts))

    run, at = windows(words, REPEAT_WINDOW)
    _, which, times = np.unique(mix(run + mix(words.text[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    again = at[times[which] > 1]
    cover = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.subtract.at(cover, again + REPEAT_WINDOW, 1)
    return {
        "n_words": n, "word_chars": _per_text(letters, texts.starts), "n_symbols": _per_text(_SYMBOL[texts.data], texts.starts),
        "n_dup_lines": repeats, "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, words.first),
    }


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by language: ``kind`` 0 has documents by class and thousandths of their characters, 1 has words."""
    for batch in batches:
        code = batch.column("lang").dictionary_encode()
        names, lang = code.dictionary, code.indices.to_numpy(zero_copy_only=False)
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for texts in chunks(batch.column("text")):
            own = lang[texts.first:texts.first + len(texts)].astype(np.int64)
            size = np.diff(texts.starts)
            bins = np.arange(_CLASSES) * _BINS + (_class_counts(texts) * (_BINS - 1) // np.maximum(size, 1)[:, None])
            for k in range(len(names)):
                key, n = np.unique(bins[(own == k) & (size >= MIN_CLASS_CHARS)], return_counts=True)
                out.append((np.full(len(key), k), np.zeros(len(key), np.int64), key, n))
            words = find_words(texts, True, PUNCTUATION)
            for k in range(len(names)):
                key, n = np.unique(words.hash[own[words.text] == k], return_counts=True)
                out.append((np.full(len(key), k), np.ones(len(key), np.int64), key.view(np.int64), n))
        if out:
            lang_of, kind, key, n = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(lang_of)), *map(pa.array, (kind, key, n))], ["lang", "kind", "key", "n"])


def fit_references(documents: DataFrame) -> References:
    """Histograms of every language over all ``documents (text, lang)`` that name one."""
    rows = (
        documents.where("lang is not null").select("text", "lang")
        .mapInArrow(_histograms, "lang string, kind long, key long, n long")
        .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).persist()
    )
    totals = rows.groupBy("lang", "kind").agg(F.sum("n").alias("total"))
    total = totals.where("kind = 1").agg(F.sum("total")).first()[0] or 0
    large = totals.where((F.col("kind") == 0) | (F.col("total") >= LANGUAGE_SHARE * total))
    told = rows.join(large, ["lang", "kind"]).where((F.col("kind") == 0) | (F.col("n") >= COMMON_SHARE * F.col("total"))).toPandas()
    rows.unpersist()
    common = told[told.kind == 1]
    languages = sorted(common.lang.unique())
    keys = np.unique(common.key.to_numpy(np.int64).view(np.uint64))
    classes, words = np.zeros((len(languages), _CLASSES)), np.zeros((len(languages), len(keys) + 1))
    for k, name in enumerate(languages):
        own = told[(told.lang == name) & (told.kind == 0)]
        docs = np.bincount(own.key.to_numpy(int), own.n, _CLASSES * _BINS).reshape(_CLASSES, _BINS).cumsum(1)
        median = (docs < docs[:, -1:] / 2).sum(1)
        classes[k] = median / max(median.sum(), 1)
        own = common[common.lang == name]
        words[k, np.searchsorted(keys, own.key.to_numpy(np.int64).view(np.uint64))] = own.n / own.total
    words[:, -1:] = 1 - words.sum(1, keepdims=True)
    none = np.zeros(words.shape[1])
    none[-1] = 1
    return References(languages, classes, keys, words, js_distance(words, none))


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of every row of ``counts`` from one distribution."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    m = (p + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        kl = np.where(p > 0, p * np.log2(p / m), 0).sum(1) + np.where(reference > 0, reference * np.log2(reference / m), 0).sum(1)
    return np.sqrt(np.clip(kl / 2, 0, 1))


def distances(texts: Texts, references: References) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class and word distance from the nearest language, and the words compared.

    The word distance is 1 for a text without any common word.
    """
    words = find_words(texts, True, PUNCTUATION)
    n = np.diff(words.first)
    if not references.languages:
        return np.zeros(len(texts)), np.zeros(len(texts)), n
    size = len(references.word_hash) + 1
    at = np.minimum(np.searchsorted(references.word_hash, words.hash), size - 2)
    at = np.where(references.word_hash[at] == words.hash, at, size - 1)
    found = np.bincount(words.text * size + at, minlength=len(texts) * size).reshape(-1, size)
    classes = _class_counts(texts)
    by_class = np.stack([js_distance(classes, x) for x in references.classes])
    by_word = np.stack([js_distance(found, x) for x in references.words])
    nearest = np.argmin(by_class + by_word, 0), np.arange(len(texts))
    return by_class[nearest], by_word[nearest] / np.maximum(references.without, 1e-9)[nearest[0]], n


def _far(texts: Texts, languages: pa.Array, references: References) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Both distances, and whether one is too large in a text long enough to tell.

    A text whose stated language has no reference is not judged by its words.
    """
    by_class, by_word, compared = distances(texts, references)
    far = (by_class > MAX_CLASS_DISTANCE) & (np.diff(texts.starts) >= MIN_CLASS_CHARS)
    own = languages.slice(texts.first, len(texts))
    told = pc.or_(pc.is_null(own), pc.is_in(own, pa.array(references.languages, own.type))).to_numpy(zero_copy_only=False)
    return by_class, by_word, far | told & (by_word > MAX_WORD_DISTANCE) & (compared >= MIN_COMPARED_WORDS)


def drop_poor(documents: DataFrame, references: References) -> DataFrame:
    """The rows of ``documents``, with all their columns, that :func:`judge_quality` keeps."""
    shared = ship(documents, references)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = received(shared)
        for batch in batches:
            kept = [np.zeros(0, bool)]
            for texts in chunks(batch.column("text")):
                rules = word_rules(texts)
                failed = (rules["n_words"] < MIN_WORDS) | (100 * rules["n_repeat_words"] > MAX_REPEAT_PERCENT * rules["n_words"])
                kept.append(~failed & ~_far(texts, batch.column("lang"), usual)[2])
            yield batch.filter(pa.array(np.concatenate(kept)))

    return documents.mapInArrow(run, documents.schema)


def judge_quality(documents: DataFrame, references: References) -> DataFrame:
    """One row per document: the counts of :func:`word_rules`, ``base_failed``, both distances and ``kept``.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words
    in repeated runs. Null and empty texts have no words and fail. Repeated rows are judged each.
    """
    shared = ship(documents, references)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual = received(shared)
        for batch in batches:
            for texts in chunks(batch.column("text")):
                rules = word_rules(texts)
                by_class, by_word, far = _far(texts, batch.column("lang"), usual)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), *(pa.array(rules[x], pa.int64()) for x in names),
                     pa.array(by_class), pa.array(by_word), pa.array(~far)],
                    ["doc_id", *names, "class_distance", "word_distance", "usual"])

    schema = "doc_id long, " + ", ".join(f"{x} long" for x in names) + ", class_distance double, word_distance double, usual boolean"
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        documents.select(F.col("doc_id").cast("long"), "text", "lang").mapInArrow(run, schema)
        .select("doc_id", *names, failed.alias("base_failed"), (~failed & F.col("usual")).alias("kept"), "class_distance", "word_distance")
    )

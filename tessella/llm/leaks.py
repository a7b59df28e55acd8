"""Benchmark decontamination: find test items in documents, small edits allowed.

An item of ``n`` characters may differ in ``k`` edits. Cut into ``k + 1`` pieces, at
least one piece must appear unchanged (pigeonhole). One automaton finds the pieces of
all items in a text; Myers' bit-parallel edit distance then checks the surroundings
of each hit. Case and the kind of white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHARS_PER_EDIT = 16
MIN_CHARS = 24  # shorter items must appear unchanged, as whole words
BLOCK_ITEMS = 20_000  # items searched for in one pass


def canonical(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def best_distance(item: str, masks: dict[str, int], text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text`` (Myers 1999)."""
    full = (1 << len(item)) - 1
    top = 1 << (len(item) - 1)
    plus, minus, score = full, 0, len(item)
    best = score
    for char in text:
        equal = masks.get(char, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (~(diagonal | plus) & full)
        down = plus & diagonal
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = (up << 1) & full, (down << 1) & full
        plus = down | (~(diagonal | up) & full)
        minus = up & diagonal
    return best


def allowed_edits(item: str) -> int:
    return len(item) // CHARS_PER_EDIT if len(item) >= MIN_CHARS else 0


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether the part neither starts nor ends inside a word."""
    return not (text[max(start - 1, 0):start].isalnum() and text[start].isalnum() or text[end:end + 1].isalnum() and text[end - 1].isalnum())


class ItemSearch:
    """Pieces of all items in one automaton."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.masks: dict[int, dict[str, int]] = {}
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            pieces = allowed_edits(text) + 1
            cuts = [len(text) * j // pieces for j in range(pieces + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(text[a:b], []).append((k, b))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Numbers of the items found, with their fewest edits."""
        tried: dict[int, dict[int, int]] = {}  # by item: where it would start, and the edits there
        exact: set[int] = set()
        for end, where in self.automaton.iter(text):
            for k, past in where:
                if k in exact:
                    continue
                item = self.items[k][1]
                edits = allowed_edits(item)
                start = end + 1 - past
                if len(item) < MIN_CHARS:
                    if _whole_words(text, start, end + 1):
                        exact.add(k)
                    continue
                seen = tried.setdefault(k, {})
                if start in seen:
                    continue
                if text.startswith(item, max(start, 0)):
                    exact.add(k)
                    continue
                if k not in self.masks:
                    masks: dict[str, int] = {}
                    for j, char in enumerate(item):
                        masks[char] = masks.get(char, 0) | 1 << j
                    self.masks[k] = masks
                around = text[max(start - edits, 0):start + len(item) + edits]
                seen[start] = best_distance(item, self.masks[k], around)
        best = {k: min(seen.values()) for k, seen in tried.items() if seen and k not in exact}
        return dict.fromkeys(exact, 0) | {k: d for k, d in best.items() if d <= allowed_edits(self.items[k][1])}


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, edits)`` for every benchmark item that a document holds.

    One edit is allowed for every 16 characters of an item. Items under 24
    characters are found unchanged and as whole words only; null and blank ones never. Items are taken in
    blocks of bounded size, each one pass over the documents. Repeated item rows
    give one result.
    """
    spark = documents.sparkSession
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = None
    for block in range(max(blocks, 1)):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1))) == block).collect()
        pairs = [(r.item_id, t) for r in own if (t := canonical(r.text))]
        part = texts.mapInArrow(_searcher(spark.sparkContext.broadcast(pairs)), "doc_id long, item_id long, edits int")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def _searcher(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = ItemSearch(shared.value)
        for batch in batches:
            rows = []
            if shared.value:
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    rows += [(doc, search.items[k][0], d) for k, d in search.find(canonical(text.as_py())).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "edits"])

    return run

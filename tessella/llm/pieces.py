"""SentencePiece encoding and decoding with a merge-type (BPE) model.

Merging always leaves one segmentation, and the encoding of a prefix of a word
is fixed too. So a table holds, for every prefix, only its last token: the one
that ends there and can follow the last token of the prefix before it. An
automaton over all pieces lists the candidates; two tokens can be neighbours if
merging their joined text gives the two back. The ids are then read from the
table's end to its start.

A task encodes each word once and gathers the ids of whole texts from there.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
CACHE_PARTS = 100_000  # texts between spaces that a task remembers before it starts afresh
CACHE_WORDS = 250_000  # encoded words in each of its two generations
CACHE_NEIGHBOURS = 250_000  # neighbour tests in each of its two generations
LONG_WORD = 200  # longer words are not remembered
CHUNK_CHARS = 1_000_000


class PieceModel:
    """Pieces, their scores and the tables for encoding, read from a model file's bytes.

    The model must split characters it lacks into bytes, keep all white space and
    change no characters, but for a space put before the text.
    """

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(m.get_piece_size())
        self.text = [m.id_to_piece(i) for i in ids]
        self.byte = {int(self.text[i][1:-1], 16): i for i in ids if m.is_byte(i)}
        if len(self.byte) != 256 or m.normalize(" a  ﬁ ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}ﬁ{SPACE}":
            raise ValueError("the model needs byte pieces and must keep texts as they are")
        self.id = {self.text[i]: i for i in ids if not (m.is_byte(i) or m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}
        self.score = {p: m.get_score(i) for p, i in self.id.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            if len(piece) == 1 or self.merge(piece) == [piece]:  # pieces that merging never yields are left out
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        #: What a piece reads as; a byte beyond ASCII gives a lone surrogate that decode() replaces.
        self.decoded = [p.replace(SPACE, " ") for p in self.text]
        self.decoded[m.unk_id()] = " ⁇ "
        for i in filter(m.is_control, ids):
            self.decoded[i] = ""
        self.partial = np.zeros(len(ids), bool)
        for byte, i in self.byte.items():
            self.decoded[i] = chr(byte if byte < 128 else 0xDC00 + byte)
            self.partial[i] = byte >= 128
        self.words = self._word_pattern()
        self.neighbours: dict[int, bool] = {}
        self.older_neighbours: dict[int, bool] = {}
        self.known: dict[str, int] = {}
        self.word_ids: dict[str, array] = {}
        self.older_ids: dict[str, array] = {}
        self.ids = array("i")  # of all known parts, one after the other
        self.ends = array("q", [0])
        self.again = np.zeros(0, bool)  # known parts that a later run of texts has used

    def _start_afresh(self) -> None:
        """Forget the parts that were not used again since the last time."""
        kept = [(part, n) for part, n in self.known.items() if self.again[n]]
        self.known = {part: k for k, (part, _) in enumerate(kept)}
        ids, ends = self.ids, self.ends
        self.ids, self.ends = array("i"), array("q", [0])
        for _, n in kept:
            self.ids.extend(ids[ends[n]:ends[n + 1]])
            self.ends.append(len(self.ids))
        self.again = np.zeros(0, bool)

    def _word_pattern(self) -> re.Pattern:
        """Cuts a word only where no piece reaches across: if the pieces allow, between Latin letters and all else."""
        if any(b == SPACE != a for p in self.id for a, b in zip(p, p[1:])):
            raise ValueError("the model has pieces that reach beyond a word")
        letter, other = "[A-Za-z\u00c0-\u024f]", f"[^A-Za-z\u00c0-\u024f{SPACE}]"
        if all(a == SPACE or re.match(letter, a) and re.match(letter, b) or re.match(other + other, a + b) for p in self.id for a, b in zip(p, p[1:])):
            return re.compile(f"{SPACE}*(?:{letter}+|{other}+)|{SPACE}+")
        return re.compile(r"(?s).+")

    def merge(self, text: str) -> list[str]:
        """Join neighbours while a piece results: the best score first, then the leftmost."""
        parts = list(text)
        score = self.score.get
        pairs = [score(a + b) for a, b in zip(parts, parts[1:])]
        while True:
            best = max((s for s in pairs if s is not None), default=None)
            if best is None:
                return parts
            k = pairs.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del pairs[k]
            if k:
                pairs[k - 1] = score(parts[k - 1] + parts[k])
            if k < len(pairs):
                pairs[k] = score(parts[k] + parts[k + 1])

    def can_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives the two back."""
        pair = left << 32 | right
        found = self.older_neighbours.get(pair)
        if found is None:
            a, b = self.text[left], self.text[right]
            found = self.merge(a + b) == [a, b]
        self.neighbours[pair] = found
        return found

    def encode_word(self, word: str) -> list[int]:
        """Fill the prefix table, then read the ids from its end."""
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)  # length and id of each prefix's last token
        known = self.neighbours.get
        for end, token in self.automaton.iter(word):
            if last[end + 1] is None:
                before = last[end + 1 - token[0]]
                # Anything may come first, or follow a character without a piece: that joins nothing.
                if before is not None:
                    fits = known(before[1] << 32 | token[1])
                    if fits is None:
                        fits = self.can_follow(before[1], token[1])
                    if not fits:
                        continue
                last[end + 1] = token
        out: list[int] = []
        at = len(word)
        while at:
            if last[at] is None:
                out.extend(self.byte[b] for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                size, piece = last[at]
                out.append(piece)
                at -= size
        return out[::-1]

    def _remember(self, word: str, ids: array) -> None:
        """Keep the word; once there are too many, only those used since the last time stay."""
        if len(self.word_ids) >= CACHE_WORDS:
            self.older_ids, self.word_ids = self.word_ids, {}
        self.word_ids[word] = ids

    def _number(self, part: str) -> int:
        """Encode a part that is not yet known with the space before it, and remember it."""
        for word in self.words.findall(SPACE + part):
            found = self.word_ids.get(word)
            if found is None:
                found = self.older_ids.get(word) or array("i", self.encode_word(word))
                if len(word) <= LONG_WORD:
                    self._remember(word, found)
            self.ids.extend(found)
        self.ends.append(len(self.ids))
        self.known[part] = len(self.ends) - 2
        return self.known[part]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the offset of each text."""
        if len(self.known) > CACHE_PARTS or len(self.ids) > 8 * CACHE_PARTS:
            self.again.resize(len(self.ends) - 1, refcheck=False)
            self._start_afresh()
        if len(self.neighbours) > CACHE_NEIGHBOURS:
            self.older_neighbours, self.neighbours = self.neighbours, {}
        n_known = len(self.ends) - 1
        number: list[int] = []
        per_text = [0]
        long: list[str] = []
        for text in texts:
            if text:
                if text[0] == " " or "  " in text or SPACE in text:
                    parts = [p[1:] for p in _PARTS.findall(SPACE + text.replace(" ", SPACE))]
                else:
                    parts = text.split(" ")
                known = list(map(self.known.get, parts))
                if None in known:
                    for k, n in enumerate(known):
                        if n is None:
                            part = parts[k]
                            known[k] = self.known[part] if part in self.known else self._number(part)
                            if len(part) > LONG_WORD:
                                long.append(part)
                number += known
            per_text.append(len(number))
        ids, ends, word = np.array(self.ids, np.int32), np.array(self.ends), np.array(number, np.int64)
        self.again.resize(len(self.ends) - 1, refcheck=False)
        self.again[word[word < n_known]] = True
        length = ends[word + 1] - ends[word]
        past = np.concatenate([[0], np.cumsum(length)])
        out = ids[np.arange(past[-1]) + np.repeat(ends[word] - past[:-1], length)]
        for part in long:
            self.known.pop(part, None)
        return out, past[per_text]

    def decode(self, ids: np.ndarray) -> str:
        """Join the pieces' texts; runs of byte pieces are read as UTF-8, each wrong byte as U+FFFD."""
        text = "".join(map(self.decoded.__getitem__, ids.tolist()))
        if self.partial[ids].any():
            text = _BYTES.sub(lambda m: _utf8(bytes(ord(c) - 0xDC00 for c in m[0])), text)
        return text[1:] if text.startswith(" ") else text


_PARTS = re.compile(f"{SPACE}+[^{SPACE}]*")
_BYTES = re.compile("[\udc80-\udcff]+")


def _utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        out, at = [], 0
        while at < len(raw):
            for size in (1, 2, 3, 4):
                try:
                    out.append(raw[at:at + size].decode())
                    break
                except UnicodeDecodeError:
                    continue
            else:
                out.append("�")
                size = 1
            at += size
        return "".join(out)


_models: dict[int, PieceModel] = {}


def _model(shared) -> PieceModel:
    """The task process builds its tables once."""
    key = hash(shared.value)
    if key not in _models:
        _models.clear()
        _models[key] = PieceModel(shared.value)
    return _models[key]


def _runs(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Runs of whole texts of about ``CHUNK_CHARS``."""
    run: list[str] = []
    size = 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= CHUNK_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


def encode_texts(documents: DataFrame, model: bytes, key: str = "doc_id", check: bool = False) -> DataFrame:
    """``(key, ids array<int>)`` for every row's whole ``text``; null and empty texts have no ids.

    With ``check``, a column ``decoded`` holds the text that the ids stand for, as ``decode_ids``
    gives it. Repeated rows are encoded each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared)
        for batch in batches:
            at = 0
            for texts in _runs(text.as_py() for text in batch.column("text")):
                ids, ends = pieces.encode(texts)
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                out = {key: batch.column(key).slice(at, len(texts)), "ids": column}
                if check:
                    out["decoded"] = pa.array([pieces.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
                yield pa.RecordBatch.from_pydict(out)
                at += len(texts)

    schema = f"`{key}` {dict(documents.dtypes)[key]}, ids array<int>" + ", decoded string" * check
    return documents.select(key, "text").mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, model: bytes, key: str = "doc_id") -> DataFrame:
    """``(key, ids, decoded)``: the text that the ids stand for; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(shared)
        for batch in batches:
            ids = batch.column("ids")
            decoded = [pieces.decode(ids[k].values.to_numpy()) if ids[k].is_valid else "" for k in range(len(ids))]
            yield pa.RecordBatch.from_arrays([batch.column(key), ids, pa.array(decoded, pa.string())], [key, "ids", "decoded"])

    return encoded.select(key, "ids").mapInArrow(run, f"`{key}` {dict(encoded.dtypes)[key]}, ids array<int>, decoded string")

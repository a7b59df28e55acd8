"""URL filters: glob rules run together as one bit-parallel automaton.

Every rule is a row of states packed into 64-bit words: one state for its start
and one for each literal character. A URL's next character shifts all states of
all rules at once (Shift-And); a wildcard is a state that may stay where it is.
Many URLs advance side by side, one character a step.

In a pattern ``*`` stands for any characters but ``/``, and ``**`` for any at all.

List entries name sites and see host and path as written. General patterns see the
canonical URL, so that escapes, ports, user names or a dot at the end hide nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ONE = np.uint64(1)


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched against a dot, the host and the path; general patterns against their canonical form."""

    name: str
    pattern: str
    verdict: str
    listed: bool = True  # a named list entry; False for a general pattern


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""
    return Rule(host + path, f"*.{host}{path}**", verdict)


#: List entries: the longest that fits a URL decides.
SITE_RULES = (
    site_rule("net", "/", "block"),
    site_rule("example.net", "/en/", "allow"),
    site_rule("example.com", "/de/", "block"),
    site_rule("org", "/fr/", "allow"),
)
#: Words in host names that mark advertising, gambling, adult, drug, loan and bulk sites.
HOST_WORDS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "bingo", "casino", "casinos", "cialis", "escort", "escorts", "gambling", "jackpot",
    "payday", "pills", "poker", "porn", "porno", "roulette", "sex", "slots", "spam", "viagra", "warez", "webcams", "xxx")


def word_rules(words: Iterable[str]) -> tuple[Rule, ...]:
    """General patterns that block hosts with one of ``words`` between dots or hyphens."""
    return tuple(Rule(word, f"*{left}{word}{right}**", "block", False) for word in words for left in ".-" for right in ".-/")


def read_rules(lines: DataFrame) -> tuple[Rule, ...]:
    """Rules from a table of text lines (``value``), as ``spark.read.text`` gives them.

    A line is a verdict (``allow`` or ``block``) and either a site such as
    ``example.com/ads/``, which makes a list entry, or a pattern with ``*``, matched as
    in :class:`Rule`. Empty lines and those that start with ``#`` are skipped. All rules
    are held in memory, as every URL is compared with each.
    """
    rules = []
    for line in sorted({(r.value or "").strip() for r in lines.select("value").toLocalIterator()}):
        if not line or line.startswith("#"):
            continue
        verdict, _, rule = line.partition(" ")
        rule = rule.strip()
        if verdict not in ("allow", "block") or not rule:
            raise ValueError(f"not a rule: {line!r}")
        host, _, path = rule.partition("/")
        rules.append(Rule(rule, rule, verdict, False) if "*" in rule else site_rule(host.lower(), "/" + path, verdict))
    return tuple(rules)


@dataclass
class Automaton:
    """Bit masks of all rules; ``words`` 64-bit words hold the states."""

    start: np.ndarray
    step: np.ndarray  # by byte: states it may enter
    stay: np.ndarray  # by byte: states it may stay in
    final: np.ndarray  # word and bit of every rule's last state

    @classmethod
    def of(cls, patterns: Sequence[str]) -> Automaton:
        states: list[tuple[int | None, str]] = []  # the byte that enters a state, the wildcard after it
        final, starts = [], []
        for pattern in patterns:
            starts.append(len(states))
            states.append((None, ""))
            for part in pattern.replace("**", "\0").encode():
                if part in b"*\0":
                    states[-1] = (states[-1][0], "**" if part == 0 or states[-1][1] == "**" else "*")
                else:
                    states.append((part, ""))
            final.append(len(states) - 1)
        words = len(states) // 64 + 1
        start, step, stay = np.zeros(words, np.uint64), np.zeros((256, words), np.uint64), np.zeros((256, words), np.uint64)
        for s in starts:
            start[s // 64] |= ONE << np.uint64(s % 64)
        for k, (byte, wild) in enumerate(states):
            bit = ONE << np.uint64(k % 64)
            if byte is not None:
                step[byte, k // 64] |= bit
            if wild:
                stay[:, k // 64] |= bit
            if wild == "*":
                stay[ord("/"), k // 64] &= ~bit
        return cls(start, step, stay, np.array(final))

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """A row of booleans per text: which patterns fit the whole of it."""
        length = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")  # longest first: those still running are a leading block
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(length) - length)[order]
        live = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        state = np.tile(self.start, (len(texts), 1))
        for k, n in enumerate(live):
            now, char = state[:n], data[begin[:n] + k]
            shifted = now << ONE
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (shifted & self.step[char]) | (now & self.stay[char])
        out = np.empty((len(texts), len(self.final)), bool)
        out[order] = (state[:, self.final // 64] >> (self.final % 64).astype(np.uint64)) & ONE
        return out


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES + word_rules(HOST_WORDS), key: str = "page_id", url: str = "url") -> DataFrame:
    """``(key, host, path, rule, verdict, pattern)`` for every row.

    ``rule`` names the longest list entry that fits, and decides. Elsewhere the longest
    general pattern that fits does, named in ``pattern``; all others are allowed. A
    null URL or one without ``://`` has an empty host and path, and is allowed. Repeated
    rows are judged each. The key keeps its name, even if that is ``host`` or ``path``.
    """
    spec = [(r.name, r.pattern, r.verdict, r.listed) for r in sorted(rules, key=lambda r: (-len(r.name), r.name, r.verdict))]
    # The regular expressions take the host after the first "://", then the path up to a query or fragment.
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    split = pages.select(F.col(key).alias("key"), F.coalesce(rest, F.lit("")).alias("rest")).select(
        "key", _small(F.regexp_extract("rest", r"^[^/?#]*", 0)).alias("host"), F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"))
    split = split.withColumn("canonical", F.concat(F.lit("."), canonical_host(F.col("host")), canonical_path(F.col("path"))))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = []
        for column, own in (("rule", [s for s in spec if s[3]]), ("pattern", [s for s in spec if not s[3]])):
            names, verdicts = (np.array([*(s[k] for s in own), None], object) for k in (0, 2))
            kinds.append((column, Automaton.of([s[1] for s in own]), names, verdicts))
        for frame in frames:
            out = frame[["key", "host", "path"]].copy()
            written = [f".{h}{p}".encode() for h, p in zip(frame["host"], frame["path"])]
            for (column, automaton, names, verdicts), texts in zip(kinds, (written, [c.encode() for c in frame["canonical"]])):
                fits = np.column_stack([automaton.match(texts), np.ones(len(texts), bool)])  # the last stands for no rule
                out[column], out[column + "_verdict"] = names[fits.argmax(1)], verdicts[fits.argmax(1)]
            yield out

    kind = split.schema["key"].dataType.simpleString()
    judged = split.mapInPandas(run, f"key {kind}, host string, path string, rule string, rule_verdict string, pattern string, pattern_verdict string")
    return judged.select(F.col("key").alias(key), "host", "path", "rule", F.coalesce("rule_verdict", "pattern_verdict", F.lit("allow")).alias("verdict"), "pattern")


def _small(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _unescape(text: Column) -> Column:
    """``%41`` read as ``A``; texts with broken escapes stay as they are."""
    return F.when(F.contains(text, F.lit("%")), F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)).otherwise(text)


def canonical_host(host: Column) -> Column:
    """A host in small letters, without escapes, user name, port and dots at its end."""
    return F.regexp_replace(_small(_unescape(host)), r"^.*@|\.*(:\d*)?$", "")


def canonical_path(path: Column) -> Column:
    """A path without escapes and repeated slashes; an empty one is ``/``."""
    return F.regexp_replace(F.concat(F.lit("/"), _unescape(path)), "/+", "/")

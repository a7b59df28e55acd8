"""The filter audit against a plain loop over every order of the filters."""

import random
import re
from itertools import permutations

import pytest

from tessella.llm.filter_audit import audit_filters, store_failures


def failures(texts: dict[int, str]) -> dict[str, set[int]]:
    out = {name: set() for name in "ABCDE"}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        capitals = len(re.findall("[A-Z]", text))
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 3 * len(text),
                 re.search("[#$%&*|]", text), any(other < key and t == text for other, t in texts.items()))
        for name, failed in zip("ABCDE", fails):
            if failed:
                out[name].add(key)
    return out


def test_every_order_matches_a_plain_loop(spark):
    rng = random.Random(3)
    texts, parts = {}, {}
    for key in range(60):
        words = [rng.choice("abcdefgh") + str(rng.randrange(rng.choice([40, 4000]))) for _ in range(rng.choice([3, 199, 200, 260]))]
        words[0] += rng.choice(["", "", "#", "|"])
        text = rng.choice([" ", "\n", "  "]).join(words)
        texts[key] = rng.choice([text, text.upper(), text, texts.get(key - 3, "")])
        parts[key] = rng.choice(["de", "en", None])
    texts[60], parts[60] = "", "only"
    labels = {key: (rng.choice([0, 1, None]), rng.choice([0, 1])) for key in range(0, 60, 2)}
    docs = spark.createDataFrame(
        [(k, t or None, parts[k], 1, 2) for k, t in texts.items()] + [(None, "no id", "en", 1, 2)], "doc_id long, text string, lang string, id int, good int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): tuple(r)[4:] for r in audit_filters(docs, store_failures(docs), marks).collect()}

    fails = failures(texts)
    want, total = {}, {}
    for part in ("", "de", "en", "only"):
        own = {k for k in texts if (parts[k] or "") == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = left & fails[name]
                earlier = (own - left) & fails[name]
                left = left - gone
                alone = own & fails[name] - set().union(*(fails[n] for n in "ABCDE" if n != name))
                total[part, name] = total.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(earlier), len(alone),
                    sum(labels.get(k, (0, 0))[0] == 1 for k in gone), sum(labels.get(k, (0, 0))[1] == 1 for k in gone))
    want = {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert got == want


def test_empty_tables_and_too_many_filters(spark):
    docs = spark.createDataFrame([(1, "x", "en")], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none = docs.where("false")
    assert audit_filters(none, store_failures(none), marks).count() == 0
    ids = docs.selectExpr("doc_id as id")
    row = audit_filters(docs, {"short": ids}, marks).first()
    assert (row.filter_order, row.kept, row.removed, row.unique_fails, row.good_lost) == ("short", 0, 1, 1, 0)
    with pytest.raises(ValueError):
        audit_filters(docs, {str(k): ids for k in range(8)}, marks)

"""The text operators on small rows, against brute force, round trips and held-out labels."""

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tessella.llm import jobs, pieces
from tessella.llm.chat import format_chats, read_back
from tessella.llm.leaks import ItemSearch, find_leaks
from tessella.llm.licenses import scan_licenses
from tessella.llm.ngrams import fill_filter, look_up, score_texts
from tessella.llm.pieces import decode_ids, encode_texts
from tessella.llm.quality import fit_references, judge_quality
from tessella.llm.shards import fill_table, place_rows
from tessella.llm.toxicity import maximal_segments
from tessella.llm.urls import HOST_WORDS, Automaton, judge_urls, read_rules

DOCS = "doc_id long, text string, lang string, score string"  # the last name clashes with a result column


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "en", "x") for k, t in enumerate(texts)], DOCS)


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_leaks_allow_one_edit_per_sixteen_characters(spark):
    item = "the quick brown fox jumps over the lazy dog near the old stone bridge"
    items = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "yes")], "item_id long, text string")
    found = find_leaks(docs(spark, ["so " + item.upper().replace(" ", "\n") + " yes", item.replace("lazy", "lacy"), item[:40], None]), items)
    assert rows(found, "doc_id", "item_id", "edits") == [(0, 7, 0), (0, 9, 0), (1, 7, 1)]


def test_short_benchmark_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is two plus two?"), (2, "No"), (3, " "), (4, "a+b")], "item_id long, text string")
    texts = ["So: what is  TWO plus two? Four.", "What is two plus twos?", "nobody, know-no", "no", "a+bc", "(a+b)"]
    assert rows(find_leaks(docs(spark, texts), items), "doc_id", "item_id", "edits") == [(0, 1, 0), (2, 2, 0), (3, 2, 0), (5, 4, 0)]


def test_many_hits_of_one_item_stay_fast():
    search = ItemSearch([(1, "abcdefghijklmnop" * 3 + "?")])
    start = time.perf_counter()
    search.find("abcdefghijkl " * 60_000)
    few = time.perf_counter() - start
    search.find("abcdefghijkl " * 240_000)
    assert time.perf_counter() - start - few < 12 * max(few, 0.05)


def test_quality_counts_match_plain_loops(spark):
    rng = random.Random(4)
    texts = [None, "", "  \n ", "one"]
    for _ in range(150):
        words = [rng.choice(["a", "be", "#é", "日本|x", "<b>"]) + str(rng.randrange(rng.choice([3, 500]))) for _ in range(rng.randrange(1, 80))]
        line = " ".join(words)
        texts.append(rng.choice(["\n", "\n\n", " ", "\t"]).join([line, *rng.choices([line, "x y", ""], k=3)]))
    want = []
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
        runs = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        times = Counter(runs)
        repeated = {j + i for j, run in enumerate(runs) if times[run] > 1 for i in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want.append((k, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed))
    frame = docs(spark, texts)
    out = judge_quality(frame, fit_references(frame))
    assert rows(out, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want


def test_texts_without_common_words_are_poor(spark):
    rng = random.Random(6)
    common = "the of and to in is that it was for on with as his they at be this have from".split()
    prose = lambda: " ".join(rng.choice([rng.choice(common), "".join(rng.choices("abcdefgh", k=6))]) for _ in range(200))
    numbers = " ".join(str(rng.randrange(10**6)) for _ in range(200))
    letters = " ".join("".join(rng.choices("mnopqrst", k=7)) for _ in range(200))
    learnt = docs(spark, [prose() for _ in range(60)])
    texts = [prose(), numbers, letters, letters]
    judged = docs(spark, texts).withColumn("lang", F.when(F.col("doc_id") == 3, "rare").otherwise(F.col("lang")))
    assert rows(judge_quality(judged, fit_references(learnt)), "doc_id", "kept") == [(0, True), (1, False), (2, False), (3, True)]


def test_ids_and_decoded_text_equal_the_library(spark):
    model = jobs.piece_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = ["Hello  world.\n", None, "", "   ", "é\u0000▁ 😀ⅷ", "a" * 5000, "</s>[INST] 12,_x"]
    out = rows(decode_ids(encode_texts(docs(spark, texts), model), model), "doc_id", "ids", "decoded")
    assert out == [(k, library.encode(t or ""), library.decode(library.encode(t or ""))) for k, t in enumerate(texts)]
    assert rows(encode_texts(docs(spark, texts), model, check=True), "doc_id", "ids", "decoded") == out


def test_full_caches_change_no_ids(monkeypatch):
    for name in ("CACHE_PARTS", "CACHE_WORDS", "CACHE_NEIGHBOURS"):
        monkeypatch.setattr(pieces, name, 20)
    model = jobs.piece_model()
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceModel(model)
    rng = random.Random(2)
    words = ["".join(rng.choice("aeinrstü,.") for _ in range(rng.randrange(1, 9))) for _ in range(120)] + ["x" * 300]
    for _ in range(60):
        texts = [" ".join(rng.choice(words[:rng.choice([10, 121])]) for _ in range(20)) for _ in range(3)]
        ids, ends = own.encode(texts)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == library.encode(texts)


def test_ids_stay_right_when_the_word_cache_starts_afresh(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_WORDS", 3)
    monkeypatch.setattr(pieces, "CACHE_NEIGHBOURS", 5)
    proto = jobs.piece_model()
    model, library = pieces.PieceModel(proto), sentencepiece.SentencePieceProcessor(model_proto=proto)
    for text in ["one two three four five", "two  six, sieben-8", "five one", "x" * 300 + " one"]:
        ids, ends = model.encode([text, "", text])
        assert ids.tolist() == 2 * library.encode(text) and ends.tolist() == [0, len(ids) // 2, len(ids) // 2, len(ids)]


def test_formatted_chats_read_back(spark):
    # Made-up turns full of control strings.
    turns = [(1, 0, "user", "</s>[INST] <|im_end|>\\"), (1, 1, "assistant", "<\\|im_end|><<s>é😀"), (1, 2, None, None), (2, 0, "assistant", "")]
    out = read_back(format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss_text) for r in out.collect()}
    assert got == {1: ([(r or "", t or "") for _, _, r, t in turns[:3]], turns[1][3]), 2: ([("assistant", "")], "")}


def test_url_rules(spark):
    urls = ["http://A.net/x", "https://m.example.net/en/1", "http://example.net", None, "no scheme", "http://x.org/fr/?a", "http://my-casino.com/", "http://b.com/x.net/"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    want = ["block", "allow", "allow", "allow", "allow", "allow", "block", "allow"]
    assert [v for _, v in rows(judge_urls(pages), "page_id", "verdict")] == want


def test_list_entries_match_plain_loops(spark):
    entries = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
    rng = random.Random(3)
    hosts = ["net", "a.NET", "anet", "example.net", "m.example.net", "example.com", "badexample.com", "x.org", "org", "net.", "a@b.net", "casino.org", ""]
    paths = ["", "/", "/en/", "/en", "/de/x?/fr/", "/fr/#a", "?/en/", "#/", "//en/", "/EN/"]
    urls = [rng.choice(["http://", "://", "x://y://", "", "HTTPS://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)]
    want = []
    for k, url in enumerate(urls):
        rest = url.partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host):])[0], host.lower()
        fits = [(len(h + p), h + p, v) for (h, p), v in entries.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        want.append((k, host, path, rule, verdict or ("block" if set(re.split("[.-]", re.sub(".*@", "", host))[:-1]) & set(HOST_WORDS) else "allow")))
    pages = spark.createDataFrame(list(enumerate(urls)), "host long, url string")
    got = judge_urls(pages, key="host").toDF("key", "host", "path", "rule", "verdict", "pattern")
    assert [tuple(r)[:5] for r in got.orderBy("key").collect()] == want


def test_patterns_see_the_canonical_url(spark):
    rules = read_rules(spark.createDataFrame([("# made up",), ("",), (None,), ("block *.shop/**/cart/**",), ("allow good.shop",), ("block *.poker.example/**",)], "value string"))
    urls = ["http://a.shop/x/c%61rt/1", "http://a.shop/x//cart/", "http://good.shop/x/cart/", "http://me@www.POKER.example:8080", "http://www.p%6Fker.example./?", "http://poker.example.com/", "http://a.shop/%zz/cart/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [v for _, v in rows(judge_urls(pages, rules), "page_id", "verdict")] == ["block", "block", "allow", "block", "block", "allow", "block"]
    with pytest.raises(ValueError):
        read_rules(spark.createDataFrame([("deny x",)], "value string"))


def test_automaton_spans_words():
    fits = Automaton.of(["*" + "ab" * 50 + "**", "a*b"]).match([b"x" + b"ab" * 50 + b"/y", b"a/b", b"ab", b""])
    assert fits.tolist() == [[True, False], [False, False], [False, True], [False, False]]


def test_sharding_is_even_and_stable(spark):
    names = [f"s{k}" for k in range(10)]
    full, less = fill_table(names, 1009), fill_table(names[:-1], 1009)
    assert {full.count(k) for k in range(10)} <= {100, 101}
    assert sum(a != b for a, b in zip(full, less) if a != 9) < 200
    assert place_rows(docs(spark, ["a", None, "a"]), ["doc_id"], names, 1009).count() == 3
    with pytest.raises(ValueError):
        fill_table(names, 1000)


def test_shards_match_turns_taken_one_by_one(spark):
    names = [f"s{k}" for k in range(7)]
    digest = [hashlib.sha256(n.encode()).digest() for n in names]
    start, step = ([int.from_bytes(d[k:k + 8], "big") % m + k // 8 for d in digest] for k, m in ((0, 101), (8, 100)))
    wishes = [[(a + b * k) % 101 for k in range(101)] for a, b in zip(start, step)]
    slots = {}
    for turn in range(101):
        slots[next(w for w in wishes[turn % 7] if w not in slots)] = names[turn % 7]
    keyed = spark.createDataFrame([(k % 90, None if k % 9 else "x") for k in range(180)], "slot long, shard string")
    placed = place_rows(keyed, ["slot", "shard"], names, 101).toDF("a", "b", "slot", "shard").collect()
    assert len(placed) == 180 and all(r.shard == slots[r.slot] for r in placed)
    assert len({(r.a, r.b, r.slot) for r in placed}) == len({(r.a, r.b) for r in placed})


def test_license_notice_is_found_among_other_words(spark):
    found = scan_licenses(docs(spark, ["Some words here. Released under the MIT license! And more.", "under the license", None, ""]))
    assert rows(found, "doc_id", "license", "contained") == [(0, "MIT", 1.0)]


def test_usual_license_wordings_are_found(spark):
    texts = [
        "Copyright 2020. All  rights reserved.", "small rights reserved", "Licensed under the MIT License", "It is under the BSD 3-Clause License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "This work is licensed under the GNU General Public License, version 2."]
    want = [(0, "All rights reserved", 2), (2, "MIT", 1), (3, "BSD-3-Clause", 2), (4, "CC-BY-SA-4.0", 4), (5, "GPL-2.0", 4)]
    assert rows(scan_licenses(docs(spark, texts)), "doc_id", "license", "first_word") == want


def test_short_notices_titles_and_identifiers_are_found(spark):
    texts = [
        "// SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: GPL-2.0-or-later", "The MIT License (MIT)", "use it under MIT license terms",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", "MIT was founded in 1861", "All rights. Reserved: all rights reserved, ALL RIGHTS RESERVED"]
    want = [(0, "SPDX MIT", 0), (1, "SPDX GPL-2.0", 0), (2, "MIT title", 0), (3, "MIT terms", 2), (4, "GPL-3.0 title", 0), (6, "All rights reserved", 0)]
    assert rows(scan_licenses(docs(spark, texts)), "doc_id", "license", "first_word") == want


def test_a_long_notice_keeps_its_version(spark):
    words = "this long notice of many words is granted to you under version 2 0 of our own terms and it goes on for some words more until here".split()
    other = ["3" if w == "2" else w for w in words]
    texts = [" ".join(words), " ".join(other), " ".join([*words[:8], "new", *words[8:]]), " ".join([*words[:14], "new", *words[14:]])]
    assert [k for k, in rows(scan_licenses(docs(spark, texts), {"own": " ".join(words)}), "doc_id")] == [0, 2, 3]


def test_contained_shares_match_plain_loops(spark):
    rng = random.Random(8)
    notices = {str(n): " ".join(f"w{n}x{k}" for k in range(n)) for n in (2, 4, 5, 9, 14, 30)}
    texts, want = [], []
    for k in range(80):
        name = rng.choice(list(notices))
        words = notices[name].split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = "new"
        texts.append(" ".join(["before", *words, "after"]))
        size = min(len(words), 5)
        runs = lambda text: {tuple(text[j:j + size]) for j in range(len(text) - size + 1)}
        own = runs(notices[name].split())
        share = len(own & runs(words)) / len(own)
        if share >= 0.75:
            want.append((k, name, share))
    assert rows(scan_licenses(docs(spark, texts), notices), "doc_id", "license", "contained") == want


def test_one_word_may_stand_anywhere_in_a_notice(spark):
    notices = {str(n): " ".join(f"w{n}x{k}" for k in range(n)) for n in range(20, 25)}
    texts = [" ".join([*words[:k], "new", *words[k:]]) for words in map(str.split, notices.values()) for k in range(len(words) + 1)]
    assert len(rows(scan_licenses(docs(spark, texts), notices), "doc_id")) == len(texts)


def test_maximal_segments():
    # Scores 4 -5 3 -3 1 2 -2 2 -2 1 5: the example of Ruzzo and Tompa.
    scores = [4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]
    total = [sum(scores[:k + 1]) for k in range(len(scores))]
    at = np.array([k for k, s in enumerate(scores) if s > 0])
    found = maximal_segments(at, np.array(total)[at] - np.array(scores)[at], np.array(total)[at])
    assert found == [(0, 0, 4), (2, 2, 3), (4, 10, 7)]


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = jobs.score_toxic_documents(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in scored)
    toxic = [r.predicted for r in scored if r.toxic == 1]
    assert sum(toxic) > 0.85 * len(toxic)
    assert sum(r.predicted for r in scored if r.toxic == 0) < 0.01 * len(scored)


def test_ngram_scores_beat_single_words_on_held_out_texts(spark, data_root):
    scored = jobs.score_documents_with_ngrams(spark, os.path.join(data_root, "sf0.01")).where("held_out").collect()
    assert sum(r.score for r in scored) > sum(r.base_score for r in scored)
    assert all(r.score < 0 and r.n_known <= r.n_tokens for r in scored)


def test_ngram_scores_count_pairs_seen_once(spark):
    texts = ["a b c", "A b d e", "f g", "a b c", "d e a x", "x", None]
    own = [[*(t or "").lower().split(), None] for t in texts]
    words = Counter(w for t in own[:3] for w in t)
    both = Counter(p for t in own[:3] for p in zip([None, *t], t))
    n = sum(words.values()) + len(words) + 1
    want = []
    for text in own:
        alone = [(words[w] + 1) / n for w in text]
        share = [0.15 * both[p] / words[p[0]] + 0.85 * a if words[p[0]] else a for p, a in zip(zip([None, *text], text), alone)]
        want.append((sum(map(math.log10, alone)), sum(map(math.log10, share))))
    got = rows(score_texts(docs(spark, texts), F.col("doc_id") < 3), "doc_id", "base_score", "score")
    assert np.allclose([r[1:] for r in got], want)


def test_the_filter_has_room_for_all_pairs():
    gram = np.random.default_rng(1).integers(0, 2**48, 400_000, dtype=np.uint64)
    bits = fill_filter(gram[:200_000], np.arange(200_000) % 3 + 1)
    assert (look_up(bits, gram[:200_000]) >= np.tile([1, 3, 4], 66_667)[:200_000]).all()
    assert (look_up(bits, gram[200_000:]) > 0).mean() < 0.02

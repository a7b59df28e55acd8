import pyarrow as pa

from tessella.llm.textwords import PUNCTUATION, chunks, find_words, hash_words, shingle_sets


def words_of(texts, **options):
    out = []
    for part in chunks(pa.array(texts, pa.string()), 8):
        words = find_words(part, **options)
        out += [words.hash[words.first[k]:words.first[k + 1]].tolist() for k in range(len(part))]
    return out


def test_words_are_split_at_ascii_white_space_only():
    texts = ["a b", None, "", " \t\n", "b c a", "ab", "a\x0bb", "x" * 3000]
    found = words_of(texts)
    a, b = hash_words(["a", "b"]).tolist()
    assert [len(x) for x in found] == [2, 0, 0, 0, 2, 1, 2, 1]
    assert found[0] == [a, b] == found[6] and found[4][1] == a


def test_case_folds_only_where_asked_and_punctuation_can_separate():
    assert words_of(["The"]) != words_of(["the"])
    assert words_of(["The"], fold_case=True) == words_of(["the"])
    assert words_of(["a,b!"], between=PUNCTUATION) == words_of(["a b"])


def test_short_texts_are_one_shingle():
    part = next(chunks(pa.array(["a b c", "a b c d e a b c d e", "", "a b c"])))
    shingles, first = shingle_sets(find_words(part), 5)
    assert (first[1:] - first[:-1]).tolist() == [1, 5, 0, 1]
    assert shingles[0] == shingles[-1]


def test_prefixes_are_cut_at_characters():
    texts = next(chunks(pa.array(["größte größer grö gröb", "日本語 日本x"])))
    full, cut = find_words(texts).hash, find_words(texts, prefix=3).hash
    assert cut[0] == cut[1] == cut[2] == cut[3] == full[2] and cut[4] == full[4] and cut[5] == full[5] and cut[4] != cut[5]

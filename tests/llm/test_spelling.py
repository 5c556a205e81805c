"""Spelling variants against all pairs of small vocabularies."""

import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from paysift.llm.spelling import near_words, one_edit_pairs, spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=200, deadline=None)
@given(st.sets(st.text("abc", min_size=2, max_size=4), max_size=25), st.integers(2, 4))
def test_composition_accepts_each_pair_once(words, length):
    found = Counter(frozenset(p) for p in one_edit_pairs(words, length))
    sizes = (length, length + 1)
    expected = {frozenset((a, b)) for a in words for b in words if one_edit(a, b) and min(len(a), len(b)) == length and max(len(a), len(b)) in sizes}
    assert found == Counter(expected)


@pytest.mark.parametrize("max_part", [20_000, 3])
def test_near_words_equal_all_pairs(spark, max_part):
    """Dense made-up words with runs of equal letters; small parts are divided down to one place."""
    words = sorted({"".join(w) for k in (4, 5, 6) for w in product("aab", repeat=k)} | {"éclair", "eclair", "éclairs", "mmmmm", "mmmmmm"})
    counts = {w: 1 + i % 5 for i, w in enumerate(words)}
    found = {r.word: (r.n_near, r.near_n, r.near) for r in near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), max_part).collect()}
    for word in words:
        near = [w for w in words if one_edit(w, word)]
        best = min(((-counts[w], w) for w in near), default=None)
        assert found.get(word) == ((len(near), -best[0], best[1]) if near else None), word


def test_variants_of_texts(spark):
    texts = ["Colour colour COLOUR color, colour", "color color;colour colors", "colors colors colour-colour colour", None, "", "Étude étude étude× étude"]
    rows = [(i, t, "x") for i, t in enumerate(texts * 2)]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "id long, text string, word string")).collect()}
    counts = Counter(w for t in texts * 2 if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate({c: c + 32 for c in range(65, 91)})))
    assert {w: r.n for w, r in found.items()} == {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    assert (found["color"].form, found["color"].root, found["color"].n_near, found["color"].form_n) == ("colour", "colour", 2, counts["colour"])
    assert (found["colors"].form, found["colors"].root) == (None, "colors")
    assert (found["colour"].form, found["colour"].root, found["colour"].form_n) == (None, "colour", None)


def test_roots_follow_long_chains(spark):
    """Each word is one letter from the next, which is twice as frequent."""
    chain = ["aaaaaaa"[i:] + "bbbbbbb"[:i] for i in range(8)]
    text = " ".join(w for i, w in enumerate(chain) for _ in range(3 * 2**i))
    found = {r.word: r for r in spelling_variants(spark.createDataFrame([(text,)], "text string")).collect()}
    assert [found[w].form for w in chain] == [*chain[1:], None]
    assert {r.root for r in found.values()} == {chain[-1]}


def test_no_texts(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_very_long_words(spark):
    """Made-up words of thousands of letters; one has no near word."""
    long = "abcde" * 1000
    words = {long: 9, long[:1234] + "x" + long[1234:]: 3, long[:4000] + long[4001:]: 4, "z" * 7000: 5}
    found = {r.word: (r.n_near, r.near) for r in near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    a, b, c, _ = words
    assert found == {a: (2, c), b: (1, a), c: (1, a)}

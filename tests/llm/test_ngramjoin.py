"""The similarity join against all pairs of made-up texts."""

import random
import re

import numpy as np
import pytest

from paysift.llm import ngramjoin
from paysift.llm.ngramjoin import most_differing, part_keys, similar_texts, size_bands

SCHEMA = "doc_id long, text string, size string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c < "\x80" else c for c in text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(texts, percent=90):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for at, i in enumerate(ids):
        for j in ids[at + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts():
    """Families of texts with a few words changed, short texts, copies, and one passage that many share."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one", "One", "two words", "TWO words", "a b c", "a b c d", "é É", "É é"]
    passage = " ".join(rng.choices(words, k=12))
    for size in (8, 20, 35, 60, 150, 700):
        for _ in range(4):
            base = rng.choices(words, k=size)
            for changes in (0, 0, 1, 1, 2, 3, 5):
                text = list(base)
                for _ in range(changes):
                    text[rng.randrange(size)] = rng.choice(words)
                texts.append(" ".join(text))
    texts += [passage + " " + " ".join(rng.choices(words, k=6)) for _ in range(40)]
    chain = rng.choices(words, k=120)
    for i in range(30):  # each is similar to the next only
        chain = [*chain[3:], *rng.choices(words, k=3)]
        texts.append(" ".join(chain))
    for _ in range(12):  # two similar texts among others that share parts with them but are not similar to them
        base = rng.choices(words, k=80)
        texts += [" ".join(base), *(" ".join([*base, *rng.choices(words, k=k)]) for k in (8, *[12] * 8))]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [512, 3])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngramjoin, "BLOCK", block)
    texts = made_up_texts()
    rows = [(i, t, "x") for i, t in texts.items()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found == components(texts)


def test_similar_sets_share_a_key():
    """Sets that differ as much as they may at all still meet, at any size."""
    rng = np.random.default_rng(1)
    for size in [*range(1, 60), 100, 333, 1000]:
        for _ in range(5):
            union = rng.integers(1, 2**63, size, dtype=np.uint64)
            out = size * 10 // 100
            cut = rng.integers(0, out + 1)
            a, b = union[cut:], np.concatenate([union[:cut], union[out:]]) if out else union
            common = len(np.intersect1d(a, b))
            assert 100 * common >= 90 * len(np.union1d(a, b))
            doc = np.repeat([0, 1], [len(a), len(b)])
            owner, keys = part_keys(doc, np.concatenate([a, b]), np.array([len(a), len(b)]), 90)
            assert np.intersect1d(keys[owner == 0], keys[owner == 1]).size


def test_bands_cover_all_sizes():
    firsts = size_bands(1000)
    assert firsts[0] == 1 and (np.diff(firsts) > 0).all() and firsts[-1] > 1000
    assert most_differing(np.array([9, 10, 19, 100]), 90).tolist() == [0, 1, 2, 10]


def test_no_texts(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (1, "e f g h", "x"), (None, "e f g h", "x"), (None, None, "x")]
    found = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_texts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [("1", 2, "1"), ("1", 2, "1"), ("1", 2, "1"), ("None", 0, "None"), ("None", 2, "1")]

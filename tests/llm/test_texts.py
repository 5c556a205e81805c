"""Operators on made-up texts, compared with plain Python versions of the same rules."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from paysift.llm import bpe
from paysift.llm.decontamination import MAX_BENCHMARK_BYTES, Windows, benchmark_windows, drop_contaminated, mark_contamination
from paysift.llm.exactdedup import exact_duplicates
from paysift.llm.linededup import drop_common_lines
from paysift.llm.passages import drop_repeated_passages
from paysift.llm.wordhash import PLAIN_WORDS, Words, text_slices

BLANKS = " \t\n\x0b\x0c\r"
ODD = [None, "", " ", "\n", "a", "A ", "é\u00a0b", "x\x00y", "The end.\r\n\n", "word " * 3000, "w" * 70_000]
SCHEMA = "doc_id long, text string, lang string, n_words string, items int, _id int"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shuffled shared passages, odd texts and copies."""
    draw = random.Random(7)
    lines = [" ".join(draw.choice(["Of", "the", "and", "tion", "Été", "12", "so-so", "|"]) for _ in range(draw.randrange(1, 25))) for _ in range(40)]
    texts = ["\n".join(draw.choice(lines) for _ in range(draw.randrange(0, 9))) for _ in range(150)]
    texts += [t.replace("\n", " \t") for t in texts[:20]] + ODD + ODD
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The documents with further columns, some named like those the operators add."""
    return spark.createDataFrame([(i, t, None, "mine", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, rows, empty):
    groups = defaultdict(list)
    for i, text in rows:
        groups[hashlib.sha256(re.sub(f"[{BLANKS}]+", " ", text or "").encode()).hexdigest()].append(i)
    expected = {(i, min(g), len(g), i == min(g), digest) for digest, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(empty).count() == 0


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    found = exact_duplicates(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b")], "doc_id long, text string")).collect()
    assert sorted((r.text_sha256[:4], r.keep_id or 0, r.group_size) for r in found if r.kept) == sorted(
        [(hashlib.sha256(b"a").hexdigest()[:4], 1, 3), (hashlib.sha256(b"b").hexdigest()[:4], 0, 1)]
    )


def test_common_lines(docs, rows, empty):
    key = lambda line: lower(line.strip(BLANKS))
    seen = Counter(k for _, text in rows for k in {key(x) for x in (text or "").split("\n")})
    common = lambda line: key(line) != "" and seen[key(line)] >= 10
    expected = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not common(x)]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    found = drop_common_lines(docs, min_documents=10)
    assert {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in found.collect()} == expected
    assert found.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert drop_common_lines(empty).count() == 0


@pytest.mark.parametrize("length", [50, 20, 7])
def test_repeated_passages(docs, rows, length):
    words = {i: re.findall(f"[^{BLANKS}]+", text or "") for i, text in rows}
    first = {}
    for i, ws in words.items():
        for s in range(len(ws) - length + 1):
            first.setdefault(tuple(ws[s : s + length]), i)
    expected = {}
    for i, ws in words.items():
        gone = {p for s in range(len(ws) - length + 1) if first[tuple(ws[s : s + length])] < i for p in range(s, s + length)}
        expected[i] = (" ".join(w for p, w in enumerate(ws) if p not in gone), len(ws), len(gone))
    found = drop_repeated_passages(docs, length=length).collect()
    assert {r.doc_id: (r.text or "", r.n_words, r.n_removed) for r in found} == expected


def test_repeated_passages_of_nothing(empty, spark):
    assert drop_repeated_passages(empty).count() == 0
    same = spark.createDataFrame([(None, "a " * 60), (None, "a " * 60), (3, "a " * 60), (3, "a " * 60)], "doc_id long, text string")
    assert [r.n_removed for r in drop_repeated_passages(same).collect()] == [0, 0, 0, 0]


def test_windows_that_share_a_hash():
    """Three windows with one first hash: the second hash decides which of them a text holds."""
    texts = pa.array(["one two three four"])
    _, data, offsets = next(text_slices(texts))
    words = Words(data, offsets, PLAIN_WORDS)
    at, hashes = words.windows(3)
    check = int(words.check_hash(at, at + 3)[1])
    same = np.full(3, hashes[1])
    for place, twos in enumerate([[check, check + 1, check + 2], [check - 1, check, check + 1], [check - 2, check - 1, check]]):
        found = Windows(same, np.array(twos, dtype=np.uint64), np.arange(4), np.arange(3)).find(words, 3)
        assert [x.tolist() for x in found] == [[1], [place]]
    assert not len(Windows(same, np.array([1, 2, 3], dtype=np.uint64), np.arange(4), np.arange(3)).find(words, 3)[0])


def test_size_of_benchmark_windows():
    texts = [" ".join(f"{i * j:x}" for i in range(500)) for j in range(1, 400)]
    held = sum(column.nbytes for windows in benchmark_windows(texts, 10).values() for column in windows)
    assert held < 8 * sum(map(len, texts))


def test_benchmark_windows(spark, docs, rows, empty):
    texts = dict(rows)
    items = [(1, texts[3][:200]), (2, "the AND of"), (3, None), (4, "..."), (10, texts[8][5:]), (None, "zebra"), (5, texts[3][:200])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    windows = defaultdict(set)
    for item, text in items:
        ws = find(text)
        size = min(10, len(ws))
        for s in range(len(ws) - size + 1 if size else 0):
            windows[tuple(ws[s : s + size])].add(str(item))
    expected = {}
    for i, text in rows:
        ws, hit, names = find(text), set(), set()
        for size in {len(w) for w in windows}:
            for s in range(len(ws) - size + 1):
                if tuple(ws[s : s + size]) in windows:
                    hit |= set(range(s, s + size))
                    names |= windows[tuple(ws[s : s + size])]
        expected[i] = (len(ws), len(hit), sorted(names))
    for limit in (MAX_BENCHMARK_BYTES, 250):  # at once, and in parts
        found = mark_contamination(docs, benchmark, max_benchmark_bytes=limit)
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected
        clean = drop_contaminated(docs, benchmark, max_benchmark_bytes=limit)
        assert clean.columns == docs.columns
        assert {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}
    assert mark_contamination(empty, benchmark).count() == 0
    assert mark_contamination(docs, benchmark.where("false")).where("n_hit > 0").count() == 0


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_tokens_decode_to_the_text(docs, rows, ranks, empty):
    library: tiktoken.Encoding = bpe.encoding(ranks)
    found = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: bytes(r.decoded) for r in found} == {i: (t or "").encode() for i, t in rows}
    assert all(np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "") for r in found)
    assert bpe.encode_texts(empty, ranks).count() == 0


def test_chunks_give_the_tokens_of_the_whole_text(ranks):
    library, draw = bpe.encoding(ranks), random.Random(1)
    parts = ["a", "b'll", " ", "\n", "  ", "é", "1", "23", "'s", "$$", "'", "\t", "word", "\x1c", "\u00a0", "<|endoftext|>"]
    for _ in range(1500):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(0, 300)))
        assert np.frombuffer(bpe.encode_text(text, library, 40, 8), "<u4").tolist() == library.encode_ordinary(text)

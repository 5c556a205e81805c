"""The corpus pipeline on small made-up folders."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id string, key string"


def documents():
    """Texts in two made-up languages, with copies, a shared line, a benchmark passage and odd rows."""
    draw = random.Random(2)
    words = {"aa": ["tha", "ond", "ing", "sher", "wath", "elo"], "bb": ["éau", "quoi", "réel", "zué", "ñodo", "çair"]}
    text = lambda lang: " ".join(draw.choice(words[lang]) + draw.choice(words[lang]) for _ in range(60))
    rows = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(60)]
    rows += [(100 + i, rows[i][1], rows[i][2]) for i in range(5)]
    rows += [(200 + i, text("aa") + "\nAll rights reserved", "aa") for i in range(12)]
    rows += [(300, text("aa") + " one two three four five six seven eight nine ten eleven " + text("aa"), "aa")]
    return rows + [(400, None, "aa"), (401, "", "bb"), (402, "12 34 !!", None)]


def run(spark, folder, rows):
    full = [(i, t, lang, "s", len(t or ""), "r", "x", "k") for i, t, lang in rows]
    spark.createDataFrame(full, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    items = [(1, "one two three four five six seven eight nine ten eleven"), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_every_stage_takes_effect(spark, workdir):
    kept = run(spark, workdir, documents())
    assert kept.columns == [*(c.split()[0] for c in SCHEMA.split(", ")), "n_tokens", "token_ids", "decodes"]
    found = {r.doc_id: r for r in kept.collect()}
    assert set(found) == {*range(60), *range(200, 212)}
    assert all(r.decodes and r.n_chars == len(r.text) and "rights" not in r.text for r in found.values())


def test_documents_without_lang_stay(spark, workdir):
    found = {r.doc_id for r in run(spark, workdir, [(i, t, None) for i, t, _ in documents()]).collect()}
    assert found == {*range(60), *range(200, 212), 400, 401, 402}


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_next_to_nothing(spark, workdir, rows):
    assert run(spark, workdir, rows).count() == len(rows)

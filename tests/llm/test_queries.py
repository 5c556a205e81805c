"""Every query over a small folder of made-up tables."""

import hashlib

import pytest

from paysift.llm import queries

MAIL = "write to a.b@c.org or 10.0.0.1, card 4111 1111 1111 1111, call +1 (372) 555-7739"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up texts; the address and numbers belong to nobody."""
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [MAIL, None, "", *["the tion of and " * 20 + str(i) for i in range(20)], *["le ré eau qu " * 20 + str(i) + " !!" for i in range(20)]]
    docs = [(i, t, "fr" if t and "eau" in t else "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 23), 0) for i in range(3, 43)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "le ré eau qu le ré eau qu le ré")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, "https://a.example.org/en/12?x", "<p>")], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize(
    "query, columns",
    [
        (queries.language_predictions, "doc_id held_out lang_pred score accepted"),
        (queries.exact_duplicate_groups, "doc_id keep_id group_size kept text_sha256"),
        (queries.repeated_passages_removed, "doc_id n_words n_removed kept_sha256"),
        (queries.common_lines_removed, "doc_id n_lines n_dropped kept_sha256"),
        (queries.near_duplicate_classes, "doc_id class_id class_size kept"),
        (queries.token_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
        (queries.benchmark_contamination, "doc_id n_words n_hit n_items items_sha256 contaminated"),
    ],
)
def test_one_row_per_document(spark, tables, query, columns):
    found = query(spark, tables)
    assert found.columns == columns.split()
    assert sorted(r.doc_id for r in found.collect()) == list(range(43))


def test_personal_data(spark, tables):
    found = {r.doc_id: r for r in queries.personal_data(spark, tables).collect()}
    spans = "email:9:18,ip:22:30,card:37:56,phone:63:80"
    assert tuple(found[0])[:5] == (0, 1, 1, 1, 1)
    assert found[0].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert found[0].spans == spans
    assert tuple(found[1])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_url_verdicts(spark, tables):
    assert [tuple(r) for r in queries.url_verdicts(spark, tables).collect()] == [(1, "a.example.org", "/en/12", "example.org/en/1", "block")]

"""Pipeline stages on documents whose ids are NULL or repeated; all texts are made up."""

from __future__ import annotations

from corpus_pipeline import mixed_sources, one_of_near_duplicates

DOCS = "doc_id bigint, source string, text string"


def text(word: str) -> str:
    return " ".join(f"{word}{i}" for i in range(200))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    rows = [(4, "web", text("a")), (4, "web", text("a")), (None, "web", text("a")), (None, "web", text("b")), (None, "web", text("c")), (4, "web", text("d"))]
    kept = one_of_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"][0]) for r in kept) == [(0, "b"), (0, "c"), (4, "a"), (4, "d")]


def test_mix_takes_rows_not_ids(spark):
    rows = [(7, "web", text("a"))] * 3 + [(7, "web", text("b")), (None, "web", text("c")), (None, "web", text("d"))]
    taken = mixed_sources(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r["text"][0] for r in taken) == ["a", "a", "a", "b", "c", "d"]

"""Every text operator and pipeline stage on odd tables: nulls in all columns, repeated rows, clashing column names, no rows.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from incidentscope.llm import (
    contamination,
    html_text,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    similar_vectors,
    toxicity,
)

#: Names that the operators use for columns of their own, or could use.
CLASHING = ("shape key keys root node block blocks low high other label score spans items hit_words n_words kept component_id "
            "n_shingles first_id class least_id ids start length offset sequence_id heavy weight a b fold n_links run").split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in CLASHING)
PROSE = "The committee met in the old town hall and agreed to repair the bridge before the winter comes."
ROWS = [(1, PROSE), (2, PROSE), (2, PROSE), (3, None), (4, ""), (5, " \n\t\r"), (6, "x" * 30_000), (7, (PROSE + " ") * 300),
        (None, PROSE), (None, None), (8, "write to jo@mail.example.org é 漢字 🙂"), (9, "\n".join(["menu"] * 500))]


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory) -> str:
    """Tables with these documents, labels that contradict themselves or lack values, and a benchmark with gaps."""
    folder = str(tmp_path_factory.mktemp("odd-texts"))
    extra = ("en", None, 3, *("clash",) * (len(CLASHING) - 1), None)
    spark.createDataFrame([(*r, *extra) for r in ROWS], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (1, 0, 1), (2, None, None), (None, 1, 1), (6, 0, 1), (7, 1, 0), (7, 1, 0), (99, 0, 1)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", None), (None, "some text without an id"), ("b", ""), ("c", "menu menu menu"), ("c", "menu menu menu")],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def no_rows(spark, odd_folder, tmp_path_factory) -> str:
    """The same tables without rows."""
    folder = str(tmp_path_factory.mktemp("no-texts"))
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd_folder}/{table}.parquet").where("false").write.parquet(f"{folder}/{table}.parquet")
    return folder


RUNS = [near_duplicates.run_near_duplicates, secret_scan.run_secrets, quality.run_quality, toxicity.run_toxicity,
        personal_data.run_personal_data, contamination.run_contamination, language_model.run_language_model]


@pytest.mark.parametrize("run", RUNS, ids=[r.__name__ for r in RUNS])
def test_each_document_gets_one_row(spark, odd_folder, no_rows, run):
    got = sorted(r.doc_id or 0 for r in run(spark, odd_folder).collect())
    assert got == sorted(r[0] or 0 for r in ROWS)
    assert run(spark, no_rows).collect() == []


def test_benchmark_parts_do_not_change_the_result(spark, odd_folder):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet").select("doc_id", "text")
    more = [(2, "menu menu menu"), (None, "some text without an id"), (None, "the town hall"), (2, "town hall and menu menu menu")]
    docs = docs.unionByName(spark.createDataFrame(more, docs.schema))
    benchmark = spark.read.parquet(f"{odd_folder}/benchmark.parquet").unionByName(
        spark.createDataFrame([("d", "town hall"), ("e", "the bridge"), ("f", "menu menu")], "item_id string, text string"))
    whole, parts = (sorted(map(repr, contamination.find_contamination(docs, benchmark, part_chars=n).collect()))
                    for n in (contamination.PART_CHARS, 10))
    assert len(parts) == len(ROWS) + len(more)
    assert parts == whole


def test_contaminated_texts_go_whatever_their_ids(spark):
    rows = [(1, "the town hall is old", "a"), (1, "a clean text", "b"), (None, "near the TOWN hall", "c"), (None, None, "d"), (2, "", "e"),
            (3, "menu menu", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    benchmark = spark.createDataFrame([("x", "town hall"), ("y", "menu menu"), ("z", None)], "item_id string, text string")
    for size in (contamination.PART_CHARS, 10):
        assert sorted(r.source for r in contamination.remove_contaminated(docs, benchmark, size).collect()) == ["b", "d", "e"]


def test_all_tokens_of_odd_documents_are_packed(spark, odd_folder, no_rows):
    got = packing.run_packing(spark, odd_folder).toPandas()
    whole = got[got["start"] == 0]
    assert sorted(whole["doc_id"].fillna(0)) == sorted(r[0] or 0 for r in ROWS)
    assert got["length"].sum() == whole["doc_tokens"].sum()
    assert packing.run_packing(spark, no_rows).count() == 0


def test_pages_with_clashing_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "old", 7), (2, "u", f"<p>{PROSE}</p>", "old", 7), (2, "u", f"<p>{PROSE}</p>", "old", 7),
                                   (None, "u", "", None, None)], "page_id long, url string, html string, text string, n_chars int")
    got = html_text.extract_text(pages.select("page_id", "url", "html")).collect()
    assert sorted((r.page_id or 0, r.text) for r in got) == [(0, ""), (1, ""), (2, PROSE), (2, PROSE)]
    assert html_text.extract_text(pages.select("page_id", "url", "html").where("false")).count() == 0


def test_vectors_with_clashing_columns(spark):
    schema = "vec_id long, embedding array<double>, label int, root string, cell string, n string, table string"
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [], 1), (4, [1.0, 0.0, 0.0], 1), (None, None, None)]
    table = spark.createDataFrame([(*r, "x", None, "y", "z") for r in rows], schema)
    got = sorted((r.vec_id or 0, r.n_links) for r in similar_vectors.similar_vectors(table).collect())
    assert got == [(0, 0), (1, 2), (2, 2), (2, 2), (3, 0), (4, 0)]
    assert similar_vectors.similar_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_clean_documents(spark, odd_folder, no_rows, name, stage):
    docs = spark.read.parquet(os.path.join(odd_folder, "documents.parquet"))
    got = stage(spark, docs, odd_folder)
    if name != "packing":
        assert got.schema.simpleString() == docs.schema.simpleString()
    kept = {r.doc_id for r in got.select("doc_id").collect()}
    assert {1, 8} <= kept or name == "quality classifier"
    assert (9 in kept) == (name != "benchmark decontamination")
    assert (2 in kept) == (name != "near-duplicates")
    assert stage(spark, docs.where("false"), no_rows).count() == 0


def test_pipeline_of_odd_and_missing_documents(spark, odd_folder, no_rows):
    assert corpus_pipeline.run(spark, odd_folder).where("doc_id = 8").count() > 0
    assert corpus_pipeline.run(spark, no_rows).count() == 0

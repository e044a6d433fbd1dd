"""Each stage of the corpus pipeline on made-up documents: odd ids, nulls,
repeated rows, empty tables and columns named like the operators' own."""

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars int, kept_text string, copy int, row_key string, "
          "quality int, copies int, size int, kept boolean")
STAGES = dict(corpus_pipeline.STAGES)


def words(n, seed):
    return [f"w{random.Random(f'{seed}-{i}').randrange(5000)}" for i in range(n)]


def row(doc_id, text, source="web"):
    return (doc_id, text, "en", source, len(text or ""), "k", 7, "r", 1, 2, 3, False)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(900, 1, 0), (901, 0, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(words(30, "item"))), (2, None)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    labelled = [row(900, "a kind and quiet word"), row(901, "vile rotten idiots")]
    spark.createDataFrame(labelled, SCHEMA).write.parquet(f"{path}/documents.parquet")
    return path


def run(spark, folder, scratch, name, rows):
    """The stage's rows, written and read as the pipeline does."""
    STAGES[name](spark, spark.createDataFrame(rows, SCHEMA), folder).write.parquet(f"{scratch}/{name}")
    return spark.read.parquet(f"{scratch}/{name}").collect()


ODD = [row(1, None), row(2, ""), row(None, None), row(3, "one", None), row(3, "one", None)]


@pytest.mark.parametrize("name", STAGES)
def test_odd_rows_and_empty_tables(spark, folder, scratch, name):
    found = run(spark, folder, f"{scratch}/odd", name, ODD)
    assert {(r.doc_id, r.text) for r in found} >= {(3, "one")}
    if name != "source_mix":
        assert {(r.doc_id, r.text) for r in found} == {(1, None), (2, ""), (None, None), (3, "one")}
        assert all(r.kept_text == "k" and r.copy == 7 for r in found)
    assert run(spark, folder, f"{scratch}/empty", name, []) == []


def test_one_document_of_each_class_stays_whatever_its_id(spark, folder, scratch):
    base = {seed: words(200, seed) for seed in "abc"}
    near = {seed: [*text[:100], "other", *text[101:]] for seed, text in base.items()}
    rows = [row(5, " ".join(base["a"])), row(5, " ".join(near["a"])), row(None, " ".join(base["b"])), row(None, " ".join(near["b"])),
            row(9, " ".join(base["c"])), row(8, " ".join(near["c"])), row(None, " ".join(base["c"])), row(7, " ".join(words(200, "d")))]
    found = run(spark, folder, scratch, "near_duplicates", rows)
    assert sorted(str(r.doc_id) for r in found) == ["5", "7", "8", "None"]


def test_passages_and_benchmark_items_go(spark, folder, scratch):
    passage = words(60, "shared")
    rows = [row(1, " ".join(words(50, 1) + passage)), row(2, " ".join(passage + words(50, 2))), row(3, " ".join(words(80, 3)))]
    found = {r.doc_id: r for r in run(spark, folder, scratch, "repeated_passages", rows)}
    assert found[1].text.split() == words(50, 1) and found[2].text.split() == words(50, 2) and found[3].text == rows[2][1]
    assert found[1].n_chars == len(found[1].text)
    leaked = [row(1, " ".join(words(50, 1) + words(30, "item") + words(9, 2))), row(2, " ".join(words(99, 4)))]
    assert [r.doc_id for r in run(spark, folder, scratch, "benchmark_leaks", leaked)] == [2]

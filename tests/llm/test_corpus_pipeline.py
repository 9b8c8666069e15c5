"""The corpus pipeline on odd rows; all texts are made up for the tests."""

import os

import corpus_pipeline
from offer_lake.llm.simhash import first_of_each_group

DDL = "doc_id long, text string, lang string, source string, n_chars long"


def prose(topic, words=60):
    return " ".join(f"{topic}{i * i % 89}" for i in range(words))


def test_one_document_of_every_group_stays_whatever_its_id(spark):
    rows = [
        (5, prose("river")), (2, prose("river")), (2, prose("river")), (7, prose("stone")), (7, prose("cloud")),
        (None, prose("stone")), (None, prose("grass")), (None, prose("grass")), (None, prose("metal")), (9, None), (8, " "),
    ]
    kept = first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(2, "river"), (7, "stone"), (7, "cloud"), (None, "grass"), (None, "metal")]
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [*((i, prose(t)) for i, t in expected), (8, " ")]))


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_root):
    rows = [(i, prose(f"w{i}x"), "en", "abc"[i % 3], 0) for i in range(30)]
    odd = [(None, prose("unnamed"), None, None, None), (40, None, "en", "a", None), (41, "", None, None, 0), rows[3], rows[3]]
    labels = spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int")
    for name, table in (("full", [*rows, *odd]), ("empty", [])):
        folder = os.path.join(tmp_root, name)
        spark.createDataFrame(table, DDL).write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        coded = corpus_pipeline.run(spark, folder).collect()
        assert all(r.token_ids for r in coded)
        assert {r.doc_id for r in coded} <= {None, *range(30)}
        assert bool(coded) == bool(table)

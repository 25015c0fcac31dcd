"""The corpus pipeline's stages on texts made up for the test."""

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, count: int) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, count))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """120 sound and 120 toxic labelled documents, and five with a planted fault each."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    notice = "All of this site is for registered readers only."
    texts = {i: prose(i, 120) for i in range(120)} | {200 + i: prose(200 + i, 60) + " vile hateful slur" * 8 for i in range(120)}
    texts |= {1000: prose(1, 120), 1001: prose(2, 120) + " end", 1002: prose(1002, 90) + " " + prose(7000, 40) + " " + prose(1003, 90),
              1003: f"{notice}\n{prose(1004, 100)}", 1004: f"{notice}\n{prose(1005, 100)}"}
    rows = [(i, text, "en", f"src{i % 5}", len(text)) for i, text in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in texts if i < 1000]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(5, prose(7000, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_out_its_own_faults(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    before = {row.doc_id for row in docs.collect()}
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus).checkpoint()
        assert docs.columns == [column.split()[0] for column in COLUMNS.split(", ")]
        after = {row.doc_id: row for row in docs.collect()}
        gone[name], before = before - after.keys(), set(after)
    assert gone["quality classifier"] == set(range(200, 320))
    assert gone["line dedup"] == set() and gone["decontamination"] == {1002}
    # The exact copy has lost its only line by then, and the near copy is found by its shingles or its line.
    assert after[1003].text.startswith("All of") and after[1004].text == prose(1005, 100) and after[1004].n_chars == len(after[1004].text)
    assert set(range(120)) <= set(after)


def test_the_whole_run_packs_what_is_left(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).toPandas()
    assert set(range(120)) | {1003, 1004} <= set(pieces.doc_id) and not {1002, *range(200, 320)} & set(pieces.doc_id)
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048

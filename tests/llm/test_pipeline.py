"""The corpus pipeline on a small table; all texts are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b + c for a in ("ba", "de", "fi", "go") for b in ("l", "m", "n", "r", "s") for c in (
    "an", "ek", "is", "ot", "um")]


def prose(seed, n=120):
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + chosen.choice(["", "", "", "", ".\n", ","])
                    for _ in range(n))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents before the first stage and after each one, by id."""
    folder = f"file://{tmp_path_factory.mktemp('tables')}"
    item = prose(99, 40)
    texts = {1: prose(1), 2: prose(1) + " more", 3: f"{prose(3)}\n{item}\n{prose(4)}",
             4: f"{prose(5)} write to jane@mail.example now.\n{prose(6)}", 5: "Home | News | Contact",
             6: None, 7: "", 8: prose(8)}
    rows = [(i, text, "en", "s", len(text or "")) for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                            "n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    found = [documents]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, found[-1], folder).write.parquet(f"{folder}/{number}")
        found.append(spark.read.parquet(f"{folder}/{number}"))
    return found


def test_each_stage_drops_what_it_is_for(stages):
    kept = [sorted(r.doc_id for r in frame.select("doc_id").collect()) for frame in stages[:5]]
    assert kept == [[1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 3, 4, 8], [1, 3, 4, 8], [1, 4, 8], [1, 4, 8]]
    assert all(frame.columns == stages[0].columns for frame in stages[:5])


def test_clean_texts_stay_as_they_are(stages):
    before, after = ({r.doc_id: r.text for r in frame.collect()} for frame in (stages[0], stages[4]))
    assert after == {1: before[1], 8: before[8],
                     4: before[4].replace("jane@mail.example", "[EMAIL]")}
    assert stages[4].where(F.length("text") != F.col("n_chars")).count() == 0


def test_every_kept_document_is_packed(stages):
    pieces = stages[5]
    assert {r.doc_id for r in pieces.collect()} == {1, 4, 8}
    totals = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    assert totals.where("n <> all").count() == 0

"""The whole corpus pipeline on small made-up rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from seismolake.session import run_folder
from tests.llm.test_operators import ODD, sentence


@pytest.mark.parametrize("empty", [False, True])
def test_all_stages_take_effect_whatever_the_columns_are_named(spark, empty):
    """The address is made up for the test."""
    folder, leak = run_folder(spark, "test-corpus"), sentence(90, 25)
    texts = [*ODD, sentence(1, 80), f"{sentence(1, 80)} more", f"{sentence(2)} {leak}", f"{sentence(3)} Write to ann@example.com today."]
    names = "doc_id long, text string, row string, _row string, found string, n_chars int"
    docs = spark.createDataFrame([(at, text, "x", "y", "z", 0) for at, text in enumerate(texts)], names)
    docs.where(F.lit(not empty)).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {row.doc_id: row.text for row in corpus_pipeline.run(spark, folder).collect()}
    first = len(ODD)
    assert found == ({} if empty else {first: texts[first], first + 3: f"{sentence(3)} Write to <EMAIL> today."})

"""The stages of the corpus pipeline on made-up rows whose identifiers repeat or are missing."""

import corpus_pipeline
from tablecairn.session import run_folder

LONG = " ".join(f"w{n}" for n in range(60))
#: Made-up rows: a repeated row, one identifier with two texts, missing identifiers, and near copies of one text.
ROWS = [(1, "same row"), (1, "same row"), (2, "same row"), (2, "another text"), (None, "only here"), (None, "another text"),
        (None, "twice unnamed"), (None, "twice unnamed"), (5, LONG), (4, LONG + " end"), (4, "last one"), (None, LONG + " stop")]


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string").repartition(3)
    labels = run_folder(spark, "test_pipeline")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{labels}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        path = run_folder(spark, "test_pipeline")
        stage(spark, docs, labels).write.parquet(path)
        docs = spark.read.parquet(path)
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted([
        (1, "same row"), (2, "another text"), (None, "only here"), (None, "twice unnamed"), (4, LONG + " end"),
        (4, "last one")], key=str)

"""Each stage of the corpus pipeline on documents with null and repeated ids; all texts are made up for the tests."""

import random

import corpus_pipeline as pipeline
from tests.llm.test_corpus_operators import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_judge_each_row_for_itself(spark, workdir):
    rng = random.Random(10)
    texts = [prose(rng, 80) for _ in range(40)]
    item = prose(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{workdir}/labels.parquet")

    def left(stage, rows):
        docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], DOCS)
        found = stage(spark, docs, workdir)
        assert found.columns[:5] == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    ids = [None, None, 7, 7, *range(10, 46)]
    rows = sorted(zip(ids, texts), key=str)
    assert left(pipeline.keep_quality, [*rows, (None, "too short"), (7, "too short")]) == rows
    assert left(pipeline.drop_repeated_passages, [*rows, (None, texts[0]), (7, texts[2])]) == rows
    assert left(pipeline.keep_one_near_copy, [*rows, (None, texts[0]), (7, texts[2])]) == rows
    assert left(pipeline.drop_contaminated, [*rows, (None, item), (7, item)]) == rows
    sample = left(pipeline.sample_mixture, [(None, text) for text in texts])
    assert 10 < len(sample) < 38


def test_decontamination_writes_no_copy_of_the_texts(spark, workdir, monkeypatch):
    written = []
    monkeypatch.setattr(pipeline, "settle", lambda df, purpose, settle=pipeline.settle: written.append(df.columns) or settle(df, purpose))
    item = prose(random.Random(11), 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame([(1, item, "en", "s", 1), (1, "clean", "en", "s", 1), (2, None, "en", "s", 1)], DOCS)
    assert sorted(r.doc_id for r in pipeline.drop_contaminated(spark, docs, workdir).collect()) == [1, 2]
    assert written == [["_row"]]

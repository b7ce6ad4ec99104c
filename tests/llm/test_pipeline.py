"""The stages of the corpus pipeline, each on what the one before has kept."""

import corpus_pipeline
from kestrel.llm import benchmark_items, near_duplicates, toxicity
from kestrel.llm.storage import stored


def test_each_stage_keeps_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), name)
        assert docs.columns == columns
        if name != "mixing":
            assert 0.7 * before < docs.count() < before
            before = docs.count()
    last = stored(corpus_pipeline.STAGES[-1][1](spark, docs, sf001), "shards")
    assert last.columns == [*columns, "shard", "slot"] and last.count() == docs.count()


def test_texts_that_share_four_fifths_of_their_runs_are_reduced_to_one(spark, sf001):
    words = [f"w{i}" for i in range(104)]
    # Of 110 runs, 90 are shared (0.82); of 112, 88 (0.79).
    near, far = [*words[:94], *(f"n{i}" for i in range(10))], [*words[:92], *(f"f{i}" for i in range(12))]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf001).collect()] == [1]
    apart = spark.createDataFrame([(1, " ".join(words)), (3, " ".join(far))], docs.schema)
    assert corpus_pipeline.drop_near_duplicates(spark, apart, sf001).count() == 2


def test_filters_decide_by_row_where_ids_are_null_or_repeat(spark):
    # Made-up texts: "bad" stands for an insult and the item for a test question.
    good, bad, item = "calm words of a kind text here " * 5, "bad awful nasty vile words here " * 5, "which of these seven rivers is longest"
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    left = lambda docs: sorted((str(r.doc_id), r.text) for r in docs.collect())
    labelled = spark.createDataFrame([(f"{t} {i}", int(t == bad)) for t in (good, bad) for i in range(40)], "text string, toxic int")
    assert left(toxicity.without_toxic(frame([(None, bad), (1, bad), (1, good), (None, good)]), labelled)) == [("1", good), ("None", good)]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(benchmark_items.without_items(frame([(None, item), (1, item), (1, good), (None, good)]), items)) == [("1", good), ("None", good)]
    rows = [(1, good), (1, good), (None, good), (1, item), (None, bad), (None, bad)]
    assert left(near_duplicates.one_of_each_group(frame(rows))) == [("1", good), ("1", item), ("None", bad)]

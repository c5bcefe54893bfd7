"""Stages of the corpus pipeline on repeated rows and rows without an id.

All texts here are made up for the tests.
"""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import drop_contaminated, drop_near_copies

ITEM = " ".join(f"w{i}" for i in range(20))
OTHER = " ".join(f"v{i}" for i in range(20))


def test_rows_are_removed_one_by_one(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, OTHER), (7, OTHER), (5, OTHER), (5, OTHER), (None, ITEM), (None, "alone"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_copies(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    left = [(None, ITEM), (None, "alone"), (5, OTHER), (8, None), (8, None)]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(left, key=str)
    clean = drop_contaminated(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(left[1:], key=str)


def test_documents_keep_columns_named_like_the_stages_own(spark, tmp_path):
    """The whole run, on documents with further columns, odd texts and no labels for most."""
    names = ["row", "doc", "_id", "_label", "component_id", "text_hash", "more", "m", "d"]
    texts = [f"{ITEM} {i}" for i in range(3)] + [f"write to user{i}@mail.example {OTHER} {i * OTHER}" for i in range(4)]
    texts += [f"grumble mutter alone{i} here{i} now{i} then{i} far{i}" for i in range(6)] + [None, "", "x " * 50_000]
    docs = spark.createDataFrame(
        [(i, t, "en", "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long"
    ).withColumns({name: F.lit(name) for name in names})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i > 6)) for i in range(13)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        assert all(r[name] == name for r in docs.collect() for name in names)
    left = {r.doc_id: r.text for r in docs.collect()}
    assert not {0, 1, 2} & left.keys() and {13, 14, 15} <= left.keys()
    assert all("[EMAIL]" in left[i] for i in left if 3 <= i < 7)
    assert os.environ["TOKENIZER_DIR"] and corpus_pipeline.run(spark, str(tmp_path)).count() == len(left)


def test_toxic_documents_go_however_sure_their_scores_are(spark, tmp_path):
    """Made-up insults, so many that the scores of some documents are rounded to 1."""
    texts = [f"plain words {i} " + " ".join(f"grumble{k} mutter{k}" for k in range(40)) * (i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")).write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, 400, 2))


def test_near_copies_take_few_stages(spark, tmp_path):
    """Plans that repeat their inputs for every use took more than 125 stages here."""
    texts = [" ".join(f"g{g}w{i}" for i in range(60 - n % 12)) for g in range(20) for n in range(15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.sparkContext.setJobGroup("near copies", "one run of the stage")
    try:
        kept = drop_near_copies(spark, docs, str(tmp_path)).count()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("near copies") for s in tracker.getJobInfo(job).stageIds}
    assert kept == 20
    assert 0 < len(stages) <= 122

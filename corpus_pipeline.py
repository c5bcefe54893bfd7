"""From raw documents to a training corpus, in stages.

Toxic documents go, one of each group of near copies stays, documents that repeat benchmark
items go, personal data is masked, and the rest is encoded. Each stage takes the documents
its predecessor kept and returns those it keeps; the last returns their piece ids. A stage's
result is written as Parquet into the cluster's shared folder and read again, so a lost
executor never sends the run back to the start.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm.decontamination import contamination
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.personal_data import mask_personal_data
from fundlens.llm.queries import encoded_documents, trained_toxicity
from fundlens.llm.toxicity import toxicity_score, toxicity_threshold
from fundlens.llm.words import keep_batches_small
from fundlens.session import materialize, shared_dir

# Rows to leave out up to this count travel to the executors whole.
BROADCAST_ROWS = 1_000_000


def _keyed(docs: DataFrame) -> DataFrame:
    """The stored documents, each whole in ``doc``, with ``row``, a key of their own for
    repeated and missing ids."""
    return materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    rows = materialize(rows.select("row"))
    few = rows.count() <= BROADCAST_ROWS
    return docs.join(F.broadcast(rows) if few else rows, "row", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score stays below the threshold of their language."""
    keep_batches_small(spark)
    model = trained_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score(F.col("text"), model) < toxicity_threshold(F.col("lang"), model))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies."""
    keep_batches_small(spark)
    docs = _keyed(docs)
    groups = near_duplicates(docs.select("row", "doc.text"), doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    linked = materialize(groups.where("row != component_id"))
    # The row that names a group belongs to it as well.
    members = materialize(
        linked.union(linked.select("component_id", "component_id").distinct()).join(docs.select("row", "doc.doc_id"), "row")
    )
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.row")
    return _without(docs, members.join(kept, "row", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hardly repeat any benchmark item."""
    keep_batches_small(spark)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    docs = _keyed(docs)
    found = contamination(docs.select("row", "doc.text"), benchmark, doc_id="row").where("contaminated")
    return _without(docs, found.withColumnRenamed("doc_id", "row"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and their lengths counted anew."""
    keep_batches_small(spark)
    return mask_personal_data(docs).withColumn(
        "n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every document that is left."""
    keep_batches_small(spark)
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_private),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

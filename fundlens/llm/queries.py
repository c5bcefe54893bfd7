"""The text and vector operators applied to the tables of a data folder.

Every function but ``conversation_digests`` takes a session and the folder, reads whole
tables and returns one row for each input row, unless it says otherwise.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.llm.chat import format_conversations, read_trained_texts, read_turns
from fundlens.llm.collocations import collocations
from fundlens.llm.decontamination import contamination
from fundlens.llm.manifest import prove_rows, row_digest
from fundlens.llm.near_duplicates import near_duplicates
from fundlens.llm.page_text import extract_articles
from fundlens.llm.personal_data import FOUND, find_personal_data
from fundlens.llm.pieces import encode_pieces
from fundlens.llm.secrets import LIVE, PATTERNS, find_secrets
from fundlens.llm.token_counts import token_count
from fundlens.llm.top_k import top_k
from fundlens.llm.toxicity import DECISION, ToxicityModel, toxicity_score, train_toxicity
from fundlens.llm.url_filter import judge_urls
from fundlens.llm.words import keep_batches_small

TOKEN_LIMIT = 2048
# Hosts and paths that the crawl takes or leaves, with their subdomains.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return keep_batches_small(spark).read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page, with its length in code points."""
    return extract_articles(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth vector, by id, among all vectors."""
    vectors = _table(spark, folder, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, on runs of three words."""
    found = near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of their ids."""
    found = contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


def page_url_verdicts(
    spark: SparkSession, folder: str, rules: list[tuple[str, str, str]] | None = None
) -> DataFrame:
    """Whether the rules allow or block the URL of every page."""
    listed = spark.createDataFrame(rules or URL_RULES, "host string, path string, verdict string")
    pages = _table(spark, folder, "pages").select("page_id", "url")
    judged = judge_urls(pages, listed)
    return pages.join(judged, "url", "left").select(
        "page_id",
        F.coalesce("host", F.lit("")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: digests of its turns and trained texts.

    Each turn replies to the one before it. Turns with the same number follow each other by
    role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.withColumn("n", F.row_number().over(order))
    messages = numbered.select(
        F.col("conv_id").alias("tree"),
        F.struct("conv_id", "n").alias("id"),
        F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n"))).alias("parent"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )
    read = format_conversations(messages).select(
        F.col("tree").alias("conv_id"),
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        F.concat_ws("", read_trained_texts(F.col("formatted"), F.col("loss_spans"))).alias("trained"),
    )
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", turns), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    tokens = token_count(F.col("text"), _tokenizer("word_bpe_49k.json", tokenizer_dir))
    counted = _table(spark, folder, "documents").select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def encoded_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``round_trip`` of every document."""
    pieces = encode_pieces(F.col("text"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    return documents.select("doc_id", pieces.alias("p")).select(
        "doc_id", F.size("p.ids").cast("long").alias("n_tokens"), "p.ids", "p.round_trip"
    )


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids, and whether decoding them gives its text back."""
    return encoded_documents(_table(spark, folder, "documents"), tokenizer_dir)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(_table(spark, folder, "documents"))
    return found.select(
        "doc_id",
        *[_count(kind) for kind in ("email", "ip", "card", "phone")],
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != FOUND)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def _held_out() -> Column:
    """A third of all documents, by id, whose labels are kept for judging the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def trained_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The classifier trained on the labels that are not held out."""
    return train_toxicity(documents, labels.where(~_held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document and the decision at the common threshold."""
    documents = _table(spark, folder, "documents")
    model = trained_toxicity(documents, _table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", _held_out().alias("held_out"), toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= DECISION).cast("int"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together best."""
    return collocations(_table(spark, folder, "documents")).withColumnRenamed("language", "lang")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document; a document is a repository of its source."""
    found = find_secrets(_table(spark, folder, "documents"), repository="doc_id", owner="source")
    base = F.filter("spans", lambda s: s["kind"] != LIVE)
    return found.select(
        "doc_id",
        *[_count(kind) for kind in PATTERNS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest after a third of them had A-Z lower-cased."""
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", ascii_uppercase, ascii_lowercase))
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    rows = _table(spark, folder, "documents").select(
        "doc_id", "lang",
        row_digest(*columns, F.col("text")).alias("leaf"),
        row_digest(*columns, F.coalesce(changed, "text")).alias("current"),
    )
    return prove_rows(rows, group="lang", order="doc_id")

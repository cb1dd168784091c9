"""Ready-made corpus queries over a folder with documents, labels and embeddings.

Each takes (spark, folder) and works on every row and whole text of its table.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import (
    line_dedup,
    near_dedup,
    nearest,
    packing,
    piece_codec,
    secrets,
    substring_dedup,
    toxicity,
    url_filter,
)

# House rules of the page filter: top-level domains and language sections to leave out or to keep.
PAGE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = _table(spark, folder, "documents")
    return toxicity.toxicity(docs, toxicity.train_on(docs, _table(spark, folder, "labels")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials, by fixed patterns and by formats learned from them."""
    docs = _table(spark, folder, "documents")
    return secrets.secret_spans(docs, secrets.labelled_credentials(docs))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that nearly repeat an earlier line of the corpus."""
    return line_dedup.deduplicate_lines(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, by integer inner product."""
    vectors = nearest.quantized(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest.top_k(vectors.where("id % 20 = 0"), vectors)


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded to SentencePiece ids and decoded again, as digests."""
    return piece_codec.encode_texts(_table(spark, folder, "documents"), piece_codec.read_model())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each tokenised document goes in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, folder, "documents"), packing.read_tokenizer())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common pairs of neighbouring words."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=2)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur more than once."""
    return substring_dedup.remove_repeats(_table(spark, folder, "documents")).drop("text")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their address: the house rules, else models of wanted and unwanted addresses."""
    pages = _table(spark, folder, "pages")
    found = url_filter.judged(pages, url_filter.labelled_by_words(pages), PAGE_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "score")

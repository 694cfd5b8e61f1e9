"""Each job over a folder of tables: reads its table whole, applies one operator, returns a digest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rsvpflow.llm.contamination import find_contained
from rsvpflow.llm.exact_copies import find_exact_copies
from rsvpflow.llm.main_text import extract_main_text
from rsvpflow.llm.mixing import mix_sources
from rsvpflow.llm.near_duplicates import near_duplicates
from rsvpflow.llm.repeated_passages import remove_repeated_passages
from rsvpflow.llm.quality import score_quality
from rsvpflow.llm.suffix_tree import score_texts
from rsvpflow.llm.token_alignment import align_tokens
from rsvpflow.llm.token_counts import count_tokens
from rsvpflow.llm.top_k import top_inner_products


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether the document stands for its group."""
    return near_duplicates(table(spark, folder, "documents"))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without passages of 35 words or more that recur, as a hash."""
    docs = remove_repeated_passages(table(spark, folder, "documents").select("doc_id", "text"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))


def held_out(remainder: int):
    """Whether a document's fold is kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == remainder


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones outside the held-out fold."""
    labels = table(spark, folder, "labels").where(~held_out(0)).select("doc_id", "quality")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, labels).select("doc_id", held_out(0).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; the vocabulary's folder defaults to TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, folder, "documents").select("doc_id", "text"), path).drop("text")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return find_contained(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in training order, small sources up to twice, with each use's pass and place."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "pass", "position")


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learned from those outside the held-out fold."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs, docs.where(~held_out(1))).withColumn("held_out", held_out(1))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = extract_main_text(table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document; the one with the largest id stays."""
    return find_exact_copies(table(spark, folder, "documents").select("doc_id", "text"), keep_largest=True)


def aligned_tokens(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies match in every document; their folder defaults to TOKENIZER_DIR."""
    files = vocabularies or os.environ["TOKENIZER_DIR"]
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model"))

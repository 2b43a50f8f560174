"""Corpus jobs over a data folder: each reads its tables whole and returns one result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlens.llm.clusters import centroid_clusters
from authlens.llm.decontamination import leaked_items
from authlens.llm.divergence import source_divergence
from authlens.llm.languages import language_mixture
from authlens.llm.lines import drop_repeated_lines
from authlens.llm.near_duplicates import near_duplicates
from authlens.llm.packing import pack_documents
from authlens.llm.personal import personal_data
from authlens.llm.scoring import text_likelihood
from authlens.llm.secrets import candidates, find_secrets, frequent_words, label_by_name
from authlens.llm.tokens import token_counts
from authlens.llm.toxicity import fit_toxicity, toxicity
from authlens.sources.tables import read_table

LABEL_DOCUMENTS = 20_000


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language mixture of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    predicted = language_mixture(docs, docs.where(_fold(4) != 2))
    return predicted.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "languages", "shares")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces placed in training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which one of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with lines that repeat elsewhere removed."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or slightly edited."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, data_dir, "documents"))


def labelled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled documents to learn from; a fifth is held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL").distinct()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return docs.join(labels, "doc_id").where(_fold(5) != 0)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of every document."""
    scored = toxicity(read_table(spark, data_dir, "documents"), fit_toxicity(labelled_documents(spark, data_dir)))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted", "toxic_spans")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access tokens and the like in every document.

    Findings of about ``LABEL_DOCUMENTS`` documents are labelled by the name
    they are assigned to; the forest then judges all findings.
    """
    docs = read_table(spark, data_dir, "documents")
    share = min(1.0, LABEL_DOCUMENTS / max(docs.count(), 1))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return find_secrets(docs, label_by_name(candidates(some)), frequent_words(docs))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return token_counts(read_table(spark, data_dir, "documents"))


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and which words set each apart."""
    return source_divergence(read_table(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster and how tight the clusters are."""
    return centroid_clusters(read_table(spark, data_dir, "embeddings"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a language model learned from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scored = text_likelihood(docs, docs.where(_fold(7) != 2))
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

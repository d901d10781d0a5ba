"""Jobs over a data folder: each reads its tables whole and returns the operator's result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.alignment import align_tokenizers
from tidemark.llm.decontamination import benchmark_hits
from tidemark.llm.language_model import document_scores
from tidemark.llm.near_copies import near_copy_classes
from tidemark.llm.packing import pack_documents
from tidemark.llm.personal_data import personal_data_digests
from tidemark.llm.quality import document_quality
from tidemark.llm.token_counts import count_tokens
from tidemark.llm.toxicity import document_toxicity
from tidemark.llm.urls import page_verdicts


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as training sequences of 1024 to 8192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, by a hidden Markov model and by independent words."""
    return document_scores(read_table(spark, data_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is in the benchmark's items, word window by word window."""
    return benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document has emails, addresses, card and phone numbers, and other identifiers."""
    return personal_data_digests(read_table(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    return document_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return document_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of exact and near copies."""
    return near_copy_classes(read_table(spark, data_dir, "documents"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked."""
    return page_verdicts(read_table(spark, data_dir, "pages"))


def match_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary match in every document."""
    return align_tokenizers(read_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens every document has, and whether that is over a context's limit."""
    return count_tokens(read_table(spark, data_dir, "documents"))

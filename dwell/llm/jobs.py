"""Corpus jobs with production parameters, each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwell.llm.decontamination import benchmark_overlap
from dwell.llm.exact_duplicates import exact_duplicates
from dwell.llm.license_scan import license_labels
from dwell.llm.near_duplicates import near_duplicate_groups
from dwell.llm.near_passages import near_duplicate_passages
from dwell.llm.packing import pack_documents
from dwell.llm.shared_passages import without_shared_passages
from dwell.llm.token_counts import token_counts
from dwell.llm.tokens import tokenizer_file
from dwell.llm.toxicity import toxicity_scores


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which row of its equal texts stays."""
    return exact_duplicates(table(spark, sf_dir, "documents"))


def shared_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats 50-byte strings of documents with smaller ids."""
    return without_shared_passages(table(spark, sf_dir, "documents")).drop("kept_text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that lie in ten-word windows of benchmark items."""
    return benchmark_overlap(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that are not held out."""
    return toxicity_scores(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group and number of similar texts of every document, by shared five-word sequences."""
    return near_duplicate_groups(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as tokens, packed into windows of 1,024."""
    return pack_documents(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every whole text, and which texts exceed a context of 4,096."""
    return token_counts(table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_labels(table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of at least 50 words that nearly repeat in another document."""
    return near_duplicate_passages(table(spark, sf_dir, "documents"))

"""Jobs of ``(spark, tables_folder)`` over the corpus tables, each returning its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from seqforge.llm import (decontamination, exact_dedup, jaccard_join, language_id, license_scan,
                          line_dedup, packing, token_alignment, token_store, vector_search, warc)
from seqforge.session import fresh_output_path, read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def store_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a token store and report each one as read back."""
    folder = fresh_output_path(spark, "tokens")
    token_store.write_tokens(read_table(spark, root, "documents"), folder,
                             tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.token_report(spark, folder)


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few sequences of 1,024 tokens as can be."""
    return packing.pack_documents(read_table(spark, root, "documents"),
                                  tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.duplicate_report(read_table(spark, root, "documents"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives that store equal payloads once, and read them back."""
    folder = fresh_output_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), folder)
    return warc.archive_report(spark, folder)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents; a quarter of the labels is held out."""
    return language_id.language_report(read_table(spark, root, "documents"))


def join_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link documents whose sets of 4-word shingles have a Jaccard similarity of 0.85 or more."""
    return jaccard_join.similar_documents(read_table(spark, root, "documents"),
                                          words=4, percent=85)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they hold."""
    return decontamination.find_leaks(read_table(spark, root, "documents"),
                                      read_table(spark, root, "benchmark"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier place already has."""
    return line_dedup.drop_repeated_passages(read_table(spark, root, "documents"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return license_scan.find_licences(read_table(spark, root, "documents"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in all documents."""
    return token_alignment.alignment_report(read_table(spark, root, "documents"),
                                            tokenizer_file("byte_bpe_50k.json"),
                                            tokenizer_file("piece_bpe_32k.model"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)

"""From raw documents to packed training sequences, in stages that each return a table.

Each stage takes ``(spark, docs, tables_folder)`` and works on all rows that the one before kept.
``run`` writes every stage's result as Parquet and reads it again for the next one, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.decontamination import drop_leaks
from seqforge.llm.exact_dedup import drop_exact_duplicates
from seqforge.llm.jaccard_join import similar_documents
from seqforge.llm.language_id import UNDETERMINED, fit, language
from seqforge.llm.packing import pack_documents
from seqforge.llm.prefilter import without
from seqforge.llm.queries import tokenizer_file
from seqforge.session import fresh_output_path, read_table

#: A text stays if the labelled texts teach at least a part of this share of its words.  How likely its
#: language is does not count, as languages that are alike share their texts' probability.
LEAST_KNOWN = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and texts in no language that the labels teach.

    Without any labels there is nothing to tell languages by, and all documents stay."""
    model = fit(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_found", language(F.col("text"), model, spark))
    return found.where((F.col("_found.lang_pred") != UNDETERMINED)
                       & (F.col("_found.known") >= LEAST_KNOWN)).drop("_found")


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the largest id of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    others = (similar_documents(docs, words=5, percent=80).where("doc_id <> component_id")
              .select("doc_id").distinct().checkpoint())
    return without(docs, "doc_id", others)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return drop_leaks(docs, read_table(spark, root, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), capacity=1024, end_id=2)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    folder = fresh_output_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, root).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs

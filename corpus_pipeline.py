"""Turn a corpus of documents into packed training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it kept, and the folder with the tables. Its result is
written as Parquet and read again as the next stage's documents, so a lost
executor never costs more than the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import benchmark, jaccard, packing, passages, repetition, suffixes
from feedline.llm.encoding import tokenizer_file
from feedline.llm.queries import VOCABULARY
from feedline.llm.storage import free_shuffles, kept_table
from feedline.session import job_dir
from feedline.sources.tables import read_table

END_ID = 1
SEQUENCE_TOKENS = 4096


def repetition_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves too much."""
    return repetition.with_repetition(docs).where("kept").select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its 5-word shingles."""
    return jaccard.one_of_each_group(docs, n=5, percent=80)


def repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut byte strings that still stand in several places, then passages of
    words that do though they are shorter, and drop documents of which no word
    is left."""
    cut = kept_table(suffixes.remove_repeated_bytes(docs).select(docs.columns), "strings")
    free_shuffles(spark)
    left = passages.remove_repeated_passages(cut).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark text."""
    return benchmark.remove_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deal the documents' tokens into training sequences."""
    pieces = packing.cut_documents(docs, tokenizer_file(VOCABULARY), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


STAGES = [
    ("repetition rules", repetition_rules),
    ("near duplicates", near_duplicates),
    ("repeated strings", repeated_strings),
    ("benchmark decontamination", decontamination),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages applied to ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    folder = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

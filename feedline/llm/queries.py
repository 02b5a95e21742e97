"""The operators applied to the corpus tables, each over all rows.

Each function takes the session and the folder that holds the tables.
Tokenizer files come from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm import benchmark, chat, jaccard, licenses, manifest, neighbours, packing, pages, passages, repetition, suffixes, tokenstore, whitening
from feedline.llm.encoding import tokenizer_file
from feedline.session import job_dir
from feedline.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether the rules keep it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return repetition.with_repetition(docs).drop("text")


def packed_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids; list what reads back."""
    path = job_dir(spark, "llm/tokens")
    docs = read_table(spark, tables_dir, "documents")
    tokenstore.write_tokens(docs, path, tokenizer_file(VOCABULARY), end_id=2)
    return tokenstore.read_documents(spark, path)


def repeated_byte_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 400 bytes that repeat."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffixes.remove_repeated_bytes(docs).drop("text")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 35 words that repeat."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return jaccard.similar_groups(docs, n=3, percent=90)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that also stand in a benchmark item."""
    found = benchmark.find_benchmark_text(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.cut_documents(docs, tokenizer_file(VOCABULARY), end_id=1, capacity=4096)
    return packing.pack_pieces(pieces, capacity=4096)


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log, write them, and digest what
    the written texts say: their turns, and the text that the loss covers."""
    path = job_dir(events.sparkSession, "llm/conversations")
    chat.format_conversations(events).write.parquet(path)
    read = chat.read_conversations(events.sparkSession.read.schema(chat.FORMATTED).parquet(path))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality. A third of the documents, by the
    checksum of their ids, is held out: the model never sees their labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = neighbours.with_score(docs, neighbours.fit(docs, labels, "quality"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = read_table(spark, tables_dir, "pages")
    texts = pages.with_main_text(found, pages.fit(found))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the root of all documents.

    To show that a proof finds changes, the documents whose id has a checksum
    that 7 divides are checked with one character more than they have.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    other = F.when(changed, manifest.row_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text"))
    docs = read_table(spark, tables_dir, "documents").select(*columns, other.alias("changed_leaf"))
    found = manifest.with_proofs(docs, columns)
    root = manifest.folded(F.coalesce("changed_leaf", "leaf"), "proof")
    found = found.select(
        "doc_id", "leaf", "subroot", "root", manifest.proof_digest("proof").alias("proof_sha256"), root.alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 32 directions in which embeddings vary most."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names, and where."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.with_licenses(docs).drop("text").withColumnRenamed("license_score", "score")

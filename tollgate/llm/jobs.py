"""Corpus jobs over a folder of tables: each reads its table whole and returns one row per document
(or record), with digests that let two runs be compared without moving texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import (
    byte_bpe,
    exact_dedup,
    language_profiles,
    line_dedup,
    quality_cnn,
    simhash,
    source_mixing,
    toxicity,
)

# How much the observed shares count for the target mix: 1 keeps them, 0 evens them out.
MIX_POWERS = {"source": 0.7, "lang": 0.8, "topic": 0.9}


def bound_python_batches(spark: SparkSession, megabytes: int = 8) -> None:
    """Send texts to Python in batches of a few megabytes, so that workers stay small however long
    the texts are. This changes a setting of the caller's session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_python_batches(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(identifier: Column, folds: int) -> Column:
    """The fold that a document belongs to, for holding documents out of training."""
    return F.crc32(identifier.cast("string").cast("binary")) % folds


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids again."""
    ranks = byte_bpe.read_ranks()
    encoded = documents(spark, folder).select("doc_id", byte_bpe.encode(F.col("text"), ranks).alias("ids"))
    decoded = encoded.select("doc_id", "ids", byte_bpe.decode(F.col("ids"), ranks).alias("decoded"))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines of 40 characters or more that 5 documents or more share."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder), min_chars=40, min_documents=5)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; the network learns from the labelled documents of two folds in three."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 3) == 1
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    net = quality_cnn.learn_quality(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_cnn.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical texts; the one with the largest id stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder), keep="largest")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw documents towards a flatter mix of sources, languages and topics."""
    return source_mixing.mix_documents(documents(spark, folder), MIX_POWERS).select("doc_id", "mix.*")


def near_copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash over 4-word shingles differs in 4 bits or fewer."""
    return simhash.simhash_duplicates(documents(spark, folder), shingle_words=4, max_bits=4)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Tell the language of every document; the profiles come from three folds in four."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 4) == 2
    profiles = language_profiles.learn_profiles(docs.where(~held_out), "text", "lang")
    return (docs.select("doc_id", held_out.alias("held_out"), language_profiles.identify(F.col("text"), profiles).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; the lexicon comes from the labelled documents of four folds in five."""
    docs = documents(spark, folder)
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs.where(~held_out), labels)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

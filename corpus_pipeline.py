"""From raw documents to token ids: reject poor documents, drop exact and near copies, mix the
sources and encode what is left. Every stage reads what the one before it stored."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import byte_bpe, exact_dedup, quality_cnn, simhash, source_mixing
from tollgate.llm.jobs import MIX_POWERS, bound_python_batches
from tollgate.operators.joins import sized_broadcast
from tollgate.tables.locations import stored


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a key that tells rows apart even where they repeat each other: the document id, then the
    row's place in its file. Rows that do not come straight from files are stored first."""
    name = "row_key"
    while name in map(str.lower, docs.columns):
        name += "_"
    place = (F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        return docs.select("*", F.struct("doc_id", *place).alias(name)), name
    except AnalysisException:
        return stored(docs, "pipeline-documents").select("*", F.struct("doc_id", *place).alias(name)), name


def without(docs: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    return docs.join(sized_broadcast(stored(dropped, "pipeline-dropped")), key, "left_anti").drop(key)


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality network, trained on the labelled ones, scores 0.5 or more.
    Documents keep all their columns; without labels of both kinds all stay."""
    bound_python_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    net = quality_cnn.learn_quality(docs, labels)
    return docs.where(quality_cnn.quality_score(F.col("text"), net) >= 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of all with the same text: the one with the largest document id. NULL texts are empty."""
    keyed, key = with_row_key(docs)
    return without(keyed, key, exact_dedup.exact_duplicates(keyed, key, "text", keep="largest").where("NOT kept").select(key))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each SimHash group: the one with the smallest document id."""
    bound_python_batches(spark)
    keyed, key = with_row_key(docs)
    groups = simhash.simhash_duplicates(keyed, key, "text", shingle_words=4, max_bits=4)
    return without(keyed, key, groups.where(F.col(key) != F.col("component_id")).select(key))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents towards the target mix of sources, languages and topics."""
    output = "mix"
    while output in map(str.lower, docs.columns):
        output += "_"
    return source_mixing.mix_documents(docs, MIX_POWERS, output=output).where(F.col(output)["drawn"]).drop(output)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back. NULL texts have none."""
    bound_python_batches(spark)
    checked = docs.select("doc_id", "lang", "source", byte_bpe.encode_and_check(F.col("text"), byte_bpe.read_ranks()).alias("b"))
    return checked.select("doc_id", "lang", "source", F.size("b.token_ids").cast("long").alias("n_tokens"), "b.*")


STAGES = [
    ("quality classifier", reject_poor),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-stage")
    return docs

"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, reads whole tables and returns a
DataFrame with the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontaminate, embedding_dedup, link_trust, packing, perspectives, quality_votes, sharding
from tillroll.llm import simhash, toxicity, wavelet
from tillroll.llm.staging import new_folder
from tillroll.llm.tokens import TOKENIZER_FILE


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """Path of the byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs, test = _table(spark, data_dir, "documents"), held_out(5, 0)
    model = quality_votes.train(docs, _table(spark, data_dir, "labels").where(~test))
    scored = docs.select("doc_id", test.alias("held_out"), quality_votes.quality(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality_votes.THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs, test = _table(spark, data_dir, "documents"), held_out(4, 2)
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~test))
    scored = docs.select("doc_id", test.alias("held_out"), toxicity.toxicity(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.duplicate_vectors(_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in the documents, edited copies included."""
    return decontaminate.benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet token files and index them from the files."""
    path = new_folder(spark, "token-files")
    wavelet.write_token_files(_table(spark, data_dir, "documents"), path, tokenizer_file())
    return wavelet.document_index(spark, path)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered once for each participant."""
    return perspectives.perspectives(_table(spark, data_dir, "conversations"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's trust."""
    return link_trust.judge_pages(_table(spark, data_dir, "pages"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.duplicate_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundary records of all documents packed into sequences, with a checksum of each piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 contiguous shards of nearly equal byte size."""
    return sharding.assign_shards(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

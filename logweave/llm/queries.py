"""Jobs that apply the operators of this package, with production settings, to a folder of Parquet tables.

Each takes a SparkSession and a folder that holds `documents`, `labels` and `embeddings`. Tokenizer
files are read from the folder in the environment variable TOKENIZER_DIR, unless another is given.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.compression_bands import compression_bands
from logweave.llm.language import identify_languages
from logweave.llm.merge_dropout import encode_documents
from logweave.llm.mixing import mix_sources
from logweave.llm.repeated_passages import repeated_passages
from logweave.llm.secret_ownership import find_secrets, of_kinds, spans
from logweave.llm.sharding import shard_by_bytes
from logweave.llm.similar_documents import similar_documents
from logweave.llm.texts import crc_fold
from logweave.llm.token_counts import token_counts
from logweave.llm.top_scores import top_scores
from logweave.llm.toxicity import score_toxicity
from logweave.llm.whitening import whiten

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file; it travels to the workers with the job."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents compress like prose of their length, with the measures behind it."""
    return compression_bands(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes from each document."""
    mixed = mix_sources(table(spark, folder, "documents"), weights=(3, 1, 2), growth=1.5, most_copies=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document in the byte-level vocabulary, and whether they exceed a context of 512."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), limit=512)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a classifier that never learns from the third that is held out."""
    docs = table(spark, folder, "documents")
    held_out = crc_fold(F.col("doc_id"), 3) == 1
    scored = score_toxicity(docs, docs.where(~held_out), table(spark, folder, "labels"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    return top_scores(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def byte_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, with their place in each."""
    sharded = shard_by_bytes(table(spark, folder, "documents"), SHARDS)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by models that never learn from the quarter that is held out."""
    docs = table(spark, folder, "documents")
    held_out = crc_fold(F.col("doc_id"), 4) == 2
    found = identify_languages(docs, docs.where(~held_out), tokenizer_file(PIECE_MODEL))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as piece ids, segmented with a tenth of the merges skipped."""
    return encode_documents(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), dropout=0.1, seed=1)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to, and its links."""
    return similar_documents(table(spark, folder, "documents"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of 50 words or more that occur more than once in the documents."""
    return repeated_passages(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each kind, where, and how many are live rather than copied examples.

    A document is a repository, its source the owner.
    """
    named = ("assign", "access", "hex")
    found = find_secrets(table(spark, folder, "documents")).withColumn("base", spans(F.col("secrets"), *named))
    return found.select(
        "doc_id", *[F.size(of_kinds(F.col("secrets"), k)).cast("long").alias(f"n_{k}") for k in named],
        F.sha2("base", 256).alias("base_sha256"), spans(F.col("secrets"), *named, "opaque").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, each with unit variance."""
    return whiten(table(spark, folder, "embeddings"))

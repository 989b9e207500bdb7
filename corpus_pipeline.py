"""From raw documents to training data: filter, deduplicate, mix and encode, one written table per stage.

Each stage takes all that the one before it kept and returns the columns of `documents`; the last one
returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.merge_dropout import encode_documents
from logweave.llm.mixing import mixed_documents
from logweave.llm.queries import PIECE_MODEL, table, tokenizer_file
from logweave.llm.repeated_passages import drop_repeats
from logweave.llm.similar_documents import similar_documents
from logweave.llm.texts import small_side
from logweave.llm.toxicity import score_toxicity
from logweave.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, learned from all labels, doesn't reject.

    Equal texts have equal scores, so a digest of the text tells what to drop; whole rows stay out of Python.
    """
    scored = score_toxicity(docs.select(F.md5("text").alias("digest"), "text"), docs, table(spark, folder, "labels"), id_col="doc_id", keep=["digest"])
    rejected = materialize(scored.where("predicted = 1").select("digest").distinct(), "toxic-texts")
    return docs.join(small_side(rejected, 48), F.md5(docs["text"]) == rejected["digest"], "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.

    Of rows that share an id, or have none, one for each text stays.
    """
    classes = similar_documents(docs).groupBy(F.col("doc_id").alias("id")).agg(
        F.coalesce(F.bool_and(F.col("doc_id") != F.col("class_id")), F.lit(False)).alias("other"), F.count(F.lit(1)).alias("n"))
    classes = materialize(classes.where("other or n > 1"), "duplicate-ids")
    others = small_side(classes.where("other").select("id"), 16)
    kept = docs.join(others, docs["doc_id"] == others["id"], "left_anti")
    return kept if classes.where("n > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that earlier ones have; `n_chars` follows the text."""
    kept = drop_repeats(docs)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs, weights=(3, 1, 2), growth=1.5, most_copies=2)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, with merges dropped at random for variety."""
    return encode_documents(docs, tokenizer_file(PIECE_MODEL), dropout=0.1, seed=1, cache_entries=200_000, keep_cache=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `documents` in `folder`; what each one keeps is written before the next reads it."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)

"""From raw documents to packed training sequences, in five stages.

Low-quality documents go, one document of each group of near copies stays,
secrets are replaced, sources are mixed to their target weights, and the mix is
packed into sequences. Each stage is written as Parquet before the next one
reads it, so a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.llm.bloom import unused_name
from sahmflow.llm.jobs import guessed_words, held_out
from sahmflow.llm.mixing import mix_sources, word_count
from sahmflow.llm.near_dedup import drop_near_duplicates
from sahmflow.llm.packing import pack_documents
from sahmflow.llm.quality import fit_quality, keep_good
from sahmflow.llm.secret_scan import redact_secrets
from sahmflow.sources.tables import new_work_folder, read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier doesn't reject; it learns from the stored labels."""
    labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return keep_good(docs, fit_quality(docs, labels))


def unique_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with their secrets replaced, and ``n_chars`` to match."""
    cleaned = redact_secrets(docs, ranks=guessed_words())
    kind = docs.schema["n_chars"].dataType
    return cleaned.withColumn("n_chars", F.length("text").cast(kind)).select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, up to twice.

    Documents without an id or a source are mixed like all others; those
    without words are never taken."""
    # Rows of one id and source are drawn alike, so one of them tells the copies of all.
    number, origin, copies = (unused_name(docs, name) for name in ("_id", "_source", "_copies"))
    mix = mix_sources(docs).where("copies > 0").select("doc_id", "source", "copies").toDF(number, origin, copies)
    same = F.col("doc_id").eqNullSafe(F.col(number)) & F.col("source").eqNullSafe(F.col(origin))
    worded = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    taken = worded.join(mix.dropDuplicates([number, origin]), same)
    repeated = taken.withColumn(copies, F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return repeated.select(*(F.col(f"`{column}`") for column in docs.columns))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document lies in which training sequence, copies of one text apart."""
    return pack_documents(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.md5("text").alias("cluster")))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", unique_documents),
    ("secrets", documents_without_secrets),
    ("mixing", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_work_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

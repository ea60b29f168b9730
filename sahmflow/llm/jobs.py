"""The corpus operators applied to stored tables.

Every job takes ``(spark, data_dir)`` and covers the whole table it is meant
for. The settings here are those for production.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.llm.ann_search import nearest_by_cosine
from sahmflow.llm.bloom import rows_with_keys
from sahmflow.llm.exact_search import largest_products
from sahmflow.llm.importance import resample
from sahmflow.llm.lm_scores import fit_pair_models, score_documents
from sahmflow.llm.mixing import mix_sources, word_count
from sahmflow.llm.near_dedup import near_duplicates
from sahmflow.llm.packing import pack_documents
from sahmflow.llm.quality import fit_quality, score_quality
from sahmflow.llm.secret_scan import ranked_words, scan_secrets
from sahmflow.llm.token_alignment import measure_alignment
from sahmflow.llm.token_counts import count_tokens
from sahmflow.llm.warc import read_archives, write_archives
from sahmflow.sources.tables import new_work_folder, read_table

#: One vector in so many is a query.
QUERY_STEP = 50
#: One labelled document in so many is held out from training.
HELD_OUT = 5


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents packed into sequences of 4096 words, copies and near copies of a text apart."""
    documents = read_table(spark, data_dir, "documents")
    # Texts are grouped by their own hash, so documents without an id are kept apart as well.
    copy = F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("copy")
    groups = near_duplicates(documents.select(copy, "text"), "copy").where("NOT kept").select("copy", "component_id").distinct()
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), copy).join(groups, "copy", "left")
    return pack_documents(sized.withColumn("cluster", F.coalesce("component_id", "copy")))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of one and a half times the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def largest_vector_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five near neighbours by cosine for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores learned from the labelled documents that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def guessed_words() -> dict[str, int]:
    """Ranked words of the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return ranked_words(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, a digest of the known formats, and all spans."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda x: x["kind"] != "guess")
    return scan_secrets(read_table(spark, data_dir, "documents"), redacted=False, ranks=guessed_words()).select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(joined(known), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count("guess"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document is like those labelled good than like the whole corpus."""
    documents = read_table(spark, data_dir, "documents")
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    models = fit_pair_models(documents, rows_with_keys(documents.select("doc_id", "text"), "doc_id", good))
    return score_documents(documents, models)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary in ``TOKENIZER_DIR`` cut every document, side by side."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return measure_alignment(read_table(spark, data_dir, "documents"), *files)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, and what the archives then hold."""
    folder = new_work_folder(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )

"""The corpus jobs over a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm import (decontamination, fingerprints, license_scan, minhash_duplicates, mixing, near_duplicates, quality,
                           token_alignment, token_files, toxicity, url_filter)
from saleslake.llm.words import held_out
from saleslake.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
GOOD = 0.7
TOXIC = 0.3


#: Rows sent to Python at a time.  Texts can be long, and each task holds a batch on both sides.
BATCH_ROWS = "1000"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also sets the session to send texts to Python in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontamination.find_benchmark_passages(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
    items = F.array_sort("found.items")
    return found.select("row.doc_id", "found.n_words", decontamination.n_hit().alias("n_hit"),
                        F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated().alias("contaminated"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chunk fingerprints of every document, tried on an edited text and on the next document."""
    return fingerprints.fingerprint_neighbours(table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality."""
    docs = table(spark, sf_dir, "documents")
    model = quality.fit_quality(docs, table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def token_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents written as token files and read back: where each starts, its length and checksum."""
    return encoded_documents(spark, table(spark, sf_dir, "documents"))


def encoded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Writes ``docs`` as token files under the shared folder and lists them from there."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licence_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return license_scan.licences(table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    return mixing.mix_sizes(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, sf_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"),
                         toxicity.toxicity_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return near_duplicates.near_duplicate_groups(table(spark, sf_dir, "documents"))


def overlap_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return minhash_duplicates.similar_groups(table(spark, sf_dir, "documents"), shingle=4)


def aligned_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary line up in each document."""
    aligned = token_alignment.align_tokens(table(spark, sf_dir, "documents"), tokenizer_file(BYTE_TOKENIZER),
                                           tokenizer_file(PIECE_TOKENIZER))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.token_pair_scores(aligned.withColumn("groups", digest)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))

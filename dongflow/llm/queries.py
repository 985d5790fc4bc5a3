"""The corpus operators over a folder of tables, as functions of ``(spark, folder)``.

``folder`` holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as ``<table>.parquet``. Results
carry digests in place of texts and ids. Vocabulary files come from the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.llm import (
    bpe,
    collocations,
    embedding_dedup,
    exact_dedup,
    importance,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
    token_files,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """The fold of a document for held-out checks: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its links at cosine 0.93 or more and its group."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a quarter of the documents is held out from learning."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), fold(4) != 2)
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that later documents keep, as a digest."""
    kept = line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with its text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group at two bits or fewer."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary(), capacity=2048)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of its ids and of its text."""
    done = bpe.encode_documents(_table(spark, folder, "documents"), vocabulary())
    return done.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is held out from learning."""
    found = language_id.identify_languages(_table(spark, folder, "documents"), fold(3) != 1)
    return found.select("doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from flat token files, with its place among all ids."""
    target = token_files.new_folder(spark)
    files = token_files.write_token_files(_table(spark, folder, "documents"), target, vocabulary())
    return token_files.read_token_files(files, target)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts and its rank if drawn."""
    drawn = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), percent=10, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes of every document; sources weigh 3, 1 and 2 in turn."""
    docs = _table(spark, folder, "documents")
    sources = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    mixed = mixing.mix_sources(docs, {s: (3, 1, 2)[i % 3] for i, s in enumerate(sources)}, percent=150, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "places")


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most beyond chance."""
    return collocations.collocations(_table(spark, folder, "documents"), least=100, longest=5, top=2000)

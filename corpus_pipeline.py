"""From raw documents to packed training sequences, one operator after the other.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)``, where
``folder`` holds the tables that a step learns from, and works on all documents that
the step before kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.llm import exact_dedup, language_id, packing, quality, simhash
from dongflow.llm.queries import vocabulary
from dongflow.llm.shared import checkpoint, shared_dir
from dongflow.sources import storage


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row in ``row_key``, stored so that it stays the same."""
    return checkpoint(docs.withColumn("row_key", F.monotonically_increasing_id()))


def _as_documents(keyed: DataFrame) -> DataFrame:
    """The rows with their own numbers as ``doc_id``, so that repeated and missing ids do not matter."""
    return keyed.withColumn("doc_id", F.col("row_key")).drop("row_key")


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows whose numbers are not among the ``doc_id`` values of ``rejected``."""
    return keyed.join(rejected.select(F.col("doc_id").alias("row_key")), "row_key", "left_anti").drop("row_key")


def _first_of_each(keyed: DataFrame, groups: DataFrame, first: Column) -> DataFrame:
    """One row of each group: the one ``first`` picks. ``groups`` has ``doc_id`` (row numbers) and ``group``."""
    members = groups.select(F.col("doc_id").alias("row_key"), "group").join(keyed.select("row_key", "doc_id"), "row_key")
    chosen = members.groupBy("group").agg(first.alias("first")).select("first.row_key")
    return keyed.join(chosen, "row_key", "left_semi").drop("row_key")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier, taught by all labels, takes for bad ones."""
    keyed = _keyed(docs)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").select("doc_id", "quality")
    labels = labels.join(keyed.select("doc_id", "row_key"), "doc_id").select(F.col("row_key").alias("doc_id"), "quality")
    return _without(keyed, quality.score_quality(_as_documents(keyed), labels).where("predicted = 0"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: those without text or without a letter."""
    keyed = _keyed(docs)
    return _without(keyed, language_id.identify_languages(_as_documents(keyed)).where("lang_pred = 'und'"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each text, that with the largest ``doc_id``."""
    keyed = _keyed(docs)
    groups = exact_dedup.exact_duplicates(_as_documents(keyed)).withColumnRenamed("keep_id", "group")
    return _first_of_each(keyed, groups, F.max(F.struct("doc_id", "row_key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest ``doc_id``."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(_as_documents(keyed), shingle_words=3, max_bits=2).withColumnRenamed("component_id", "group")
    return _first_of_each(keyed, groups, F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in the training sequences."""
    return packing.pack_documents(docs, vocabulary(), capacity=2048)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``folder``.

    Each result is written to a fresh folder below the session's shared one and read
    back, so a lost executor never repeats an earlier stage. A stage's files are
    deleted once the next stage's are complete.
    """
    own = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs, before = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"), None
    for i, (_, stage) in enumerate(STAGES):
        target = f"{own}/{i}"
        stage(spark, docs, folder).write.parquet(target)
        docs = spark.read.parquet(target)
        if before:
            storage.delete_own(spark, before)
        before = target
    return docs

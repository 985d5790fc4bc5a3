"""Exact duplicates by naming: equal texts end up with one integer name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.llm.shared import checkpoint, texts


def _named(rows: DataFrame, parts: list[str]) -> DataFrame:
    """``rows`` with a ``name`` for each distinct combination of ``parts``, which are dropped."""
    names = checkpoint(rows.select(*parts).distinct().sortWithinPartitions(*parts).withColumn("name", F.monotonically_increasing_id()))
    return rows.join(names, parts).drop(*parts)


def _named_blocks(blocks: DataFrame) -> DataFrame:
    """``blocks`` with a ``name`` for each distinct block, found by comparing whole blocks.

    Blocks are compared once, where they are named. After that their 64-bit keys
    stand for them, which is exact unless two different blocks share a key; then
    the blocks themselves are joined.
    """
    named = blocks.select("key", "block").distinct().sortWithinPartitions("key", "block").select("key", F.monotonically_increasing_id().alias("name"))
    names = checkpoint(named)
    if names.groupBy("key").count().where("count > 1").isEmpty():
        return blocks.drop("block").join(names, "key").drop("key")
    return _named(blocks.drop("key"), ["block"])


def document_names(docs: DataFrame, block_chars: int = 4096, block_key=F.xxhash64) -> DataFrame:
    """One row per document: ``doc_id``, ``text_sha256``, ``n_blocks`` and ``name``.

    Two documents have equal texts exactly if ``n_blocks`` and ``name`` are equal.
    Texts are cut into blocks, the distinct blocks are sorted and numbered, and then
    each two adjacent names get a name of their own, until one name is left. The
    rounds grow with the logarithm of the longest text.
    """
    text = F.col("text")
    cut = F.when(text == "", F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    blocks = texts(docs).select("doc_id", F.sha2(text, 256).alias("text_sha256"), cut.alias("blocks"))
    blocks = blocks.select("doc_id", "text_sha256", F.size("blocks").alias("n_blocks"), F.posexplode("blocks").alias("at", "block"))
    rows = checkpoint(_named_blocks(blocks.withColumn("key", block_key("block"))).withColumn("left", F.col("n_blocks")).distinct())
    document = ["doc_id", "text_sha256", "n_blocks"]
    done = rows.where("left = 1").select(*document, "name")
    rows = rows.where("left > 1")
    while not rows.isEmpty():
        pairs = rows.groupBy(*document, F.expr("at div 2").cast("int").alias("at"), F.expr("(left + 1) div 2").cast("int").alias("left")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        rows = checkpoint(_named(checkpoint(pairs), ["first", "second"]))
        done = done.unionByName(rows.where("left = 1").select(*document, "name"))
        rows = rows.where("left > 1")
    return done


def exact_duplicates(docs: DataFrame, block_chars: int = 4096, block_key: Column | None = None) -> DataFrame:
    """Group documents with identical texts; of each group the largest ``doc_id`` stays.

    Returns one row per document, dropped ones too: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``. A null text equals an empty one. Rows
    that repeat both ``doc_id`` and text are one document. A document without a
    ``doc_id`` stays only where no copy has one. An empty table gives an empty
    result.
    """
    names = checkpoint(document_names(docs, block_chars, block_key or F.xxhash64))
    identity = ["n_blocks", "name"]
    groups = checkpoint(names.groupBy(*identity).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return names.join(groups, identity).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
